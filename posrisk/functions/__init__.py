"""Reusable column expressions, statistics and distributed ranking."""
