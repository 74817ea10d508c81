"""Sinks: CSV and JSON outputs and partitioned landing tables."""
