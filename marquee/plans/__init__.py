"""Catalogue jobs composed from the operators."""
