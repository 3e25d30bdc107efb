"""Readers and writers: feed scans, text/CSV sources and sinks, reports, upsert tables."""
