"""Shared streaming utilities: starting and resuming jobs, table replay and progress reporting."""
