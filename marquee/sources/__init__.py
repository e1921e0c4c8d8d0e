"""Readers for extracts, delivery files and landing folders."""
