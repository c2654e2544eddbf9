"""Sinks: append-once table folders, text lines, JDBC tables and user callbacks."""
