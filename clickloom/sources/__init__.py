"""Readers and writers: project tables, text, JSON, JDBC, key-value files and stream sources."""
