"""Helpers for tests over small tables that a test builds itself."""

from __future__ import annotations

import pytest


@pytest.fixture
def stored(spark, tmp_path):
    """Write rows as Parquet and read them back, as the jobs see their tables."""

    def store(rows, schema="doc_id long, text string, source string"):
        path = str(tmp_path / f"table-{len(list(tmp_path.iterdir()))}")
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(path)
        return spark.read.parquet(path)

    return store
