"""Continuous aggregates over the rental and payment change streams."""
