"""Product catalogs, caches and message queues, rebuilt from their operation log."""
