"""Readers and writers: stored tables, JSON documents, CSV directories and layer files."""
