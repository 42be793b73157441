"""Monitoring: dashboard panels, outages and alerts from tables of metric samples."""
