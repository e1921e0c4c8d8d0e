"""Preparation of training text: deduplication, filtering, extraction and mixing of documents.

Every operator takes DataFrames and returns DataFrames; ``jobs`` holds the entry
points over a folder with one parquet dataset per table (documents, labels,
pages, benchmark).
"""
