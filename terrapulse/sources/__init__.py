"""Scans, readers and writers for every file format the pipeline touches."""
