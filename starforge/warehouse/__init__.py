"""Stored star tables, staged publication and incremental loads."""
