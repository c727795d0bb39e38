"""Data sources and sinks: stored tables, CSV deliveries, JSON reports and merges."""
