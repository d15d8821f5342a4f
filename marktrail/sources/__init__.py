"""Readers and writers: warehouse tables, configuration files, JSON extracts."""
