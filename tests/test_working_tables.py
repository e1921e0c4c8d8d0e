"""Working tables live as long as the block they were written in; distinct rows are found in tasks of bounded size."""

from __future__ import annotations

import pytest

from marquee.operators import distribution
from marquee.operators.distribution import materialize, working_tables
from marquee.operators.profiles import recurring_collaborators


def test_working_tables_are_deleted_with_their_block(spark):
    with working_tables(spark):
        with working_tables(spark):
            inner, passed = materialize(spark.range(3)), materialize(spark.range(4), keep=True)
        with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
            inner.collect()
        kept = materialize(passed, keep=True)
    with pytest.raises(Exception, match="FILE_NOT_EXIST|does not exist"):
        passed.collect()
    assert kept.count() == 4


def test_tasks_grow_in_number_with_distinct_rows_and_pairs(spark, monkeypatch):
    monkeypatch.setattr(distribution, "TASK_ROWS", 100)
    rows = spark.range(450).selectExpr("CAST(id % 300 AS string) AS tconst", "CAST(id % 100 AS string) AS nconst")
    found = distribution.distinct_rows(rows)
    assert found.count() == 300 and found.rdd.getNumPartitions() == 5
    credits = spark.range(40).crossJoin(spark.range(2).toDF("title")).selectExpr("CAST(title AS string) AS tconst", "CAST(id AS string) AS nconst")
    pairs = recurring_collaborators(credits)
    assert pairs.count() == 780 and pairs.rdd.getNumPartitions() == 16
