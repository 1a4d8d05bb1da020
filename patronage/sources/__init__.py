"""Readers of the raw feeds and the stored tables."""
