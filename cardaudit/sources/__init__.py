"""Readers and writers: tables, the fact table, CSV dumps and sinks, JDBC."""
