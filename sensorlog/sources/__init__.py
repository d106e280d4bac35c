"""Readers, writers and external sources: stored tables, listings, downloads, landing zone."""
