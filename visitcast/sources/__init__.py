"""Readers and writers for input tables, daily shards, text files, zip archives and datasets."""
