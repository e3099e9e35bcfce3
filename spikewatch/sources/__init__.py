"""Readers for access-log tables, text log folders and topic messages."""
