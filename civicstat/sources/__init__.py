"""Readers for the portal listing, fetched files and statistical tables."""
