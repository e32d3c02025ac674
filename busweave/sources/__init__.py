"""Readers and writers of the raw feeds and network tables."""
