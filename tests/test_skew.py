"""Results do not change when joins are shuffled and the hot person's partitions are split,
as they are on large inputs."""

from __future__ import annotations

from contextlib import contextmanager

import pytest

from marquee.plans import jobs

SKEWED_PLAN = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.shuffle.partitions": "16",
}


@contextmanager
def settings(spark, values):
    previous = {k: spark.conf.get(k, None) for k in values}
    for k, v in values.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _rows(df):
    rows = [tuple(round(v, 12) if isinstance(v, float) else v for v in r) for r in df.collect()]
    return sorted(rows, key=repr)


@pytest.mark.parametrize("name", [
    "orphan_credits", "people_credit_counts", "top_title_credits", "co_credit_components",
    "collaboration_distance", "people_rank", "most_credited_people_top_titles", "top_titles",
    "top_titles_per_type",
])
def test_same_rows_under_shuffled_skew_split_joins(spark, data_dir, name):
    expected = _rows(getattr(jobs, name)(spark, data_dir))
    with settings(spark, SKEWED_PLAN):
        got = _rows(getattr(jobs, name)(spark, data_dir))
    assert got == expected
