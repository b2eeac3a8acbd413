"""Scans, sources and sinks: Parquet lake folders, CSV exports, topic messages and listings."""
