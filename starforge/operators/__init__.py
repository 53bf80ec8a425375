"""Reusable relational building blocks: keys, lookups, checks, bounded broadcasts."""
