"""Source connectors for tables, folders, feeds and the event log."""
