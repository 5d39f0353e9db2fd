"""Readers and writers: landed tables, ZIP archives, API pages, sinks and
shared checkpoint storage."""
