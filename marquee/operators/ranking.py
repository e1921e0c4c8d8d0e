"""Ranking operators: joins of titles with ratings, vote means, scores and ranks.

Ranks use a total order: score descending with NULL scores last, then an id
ascending. Equal scores are decided on an exact decimal key, never on doubles.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.columns import (
    exact_product,
    exact_ratio,
    rating_weighted_score,
    ratio_score,
)
from marquee.operators.distribution import hash_partitioned, materialize

MEAN = "averageNumberOfVotes"
SCORE = "score"
RANK = "scoreRank"
_KEY = "_rank_key"


@dataclass(frozen=True)
class ScoreRule:
    """How a score is computed and which exact key orders it.

    ``score(mean)`` returns the double score; ``key()`` returns an exact decimal
    that orders like the score when the mean is positive.
    """

    score: Callable[[Column], Column]
    key: Callable[[], Column]


# votes / rating x mean: a low rating raises the score.
VOTES_PER_RATING = ScoreRule(
    score=lambda mean: ratio_score("numVotes", "averageRating", mean),
    key=lambda: exact_ratio("numVotes", "averageRating"),
)

# votes / mean x rating: a high rating raises the score.
RATING_WEIGHTED = ScoreRule(
    score=lambda mean: rating_weighted_score("numVotes", "averageRating", mean),
    key=lambda: exact_product("numVotes", "averageRating"),
)


def rated_titles(
    titles: DataFrame,
    ratings: DataFrame,
    title_type: str | None = None,
    join_partitions: int | None = None,
    title_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Ratings joined to their titles on ``tconst`` (inner).

    With ``title_type`` only titles of exactly that type take part (no case or
    space folding). ``join_partitions`` optionally hash-partitions both inputs on
    the key first. ``title_columns`` keeps only those title columns, so that the
    join shuffles narrow rows. Columns: the ratings columns, then the title columns.
    """
    if title_type is not None:
        titles = titles.filter(F.col("titleType") == F.lit(title_type))
    if title_columns is not None:
        titles = titles.select("tconst", *[c for c in title_columns if c != "tconst"])
    ratings = ratings.select("tconst", "averageRating", "numVotes")
    titles = hash_partitioned(titles, join_partitions, "tconst")
    ratings = hash_partitioned(ratings, join_partitions, "tconst")
    return ratings.join(titles, "tconst")


def with_overall_mean(df: DataFrame, value: str = "numVotes", name: str = MEAN) -> DataFrame:
    """Add the mean of ``value`` over all rows (NULLs ignored) as a column.

    The mean is a scalar subquery: a partial-then-final aggregate, so no single
    task ever holds the rows.
    """
    mean = df.select(F.avg(value).cast("double")).scalar()
    return df.withColumn(name, mean)


def with_group_mean(
    df: DataFrame,
    group: str,
    value: str = "numVotes",
    name: str = MEAN,
) -> DataFrame:
    """Add the mean of ``value`` within each ``group`` value (NULL is a group of its own).

    The means are aggregated first and joined back null-safely; the small means
    table is written first, so the planner
    knows its size when it picks the join.
    """
    means = df.groupBy(group).agg(F.avg(value).cast("double").alias(name))
    means = materialize(means.withColumnRenamed(group, "_group"))
    joined = df.join(means, df[group].eqNullSafe(means["_group"]))
    return joined.drop("_group")


def with_score(df: DataFrame, rule: ScoreRule = VOTES_PER_RATING, mean: str = MEAN) -> DataFrame:
    """Add ``score`` and the hidden exact ordering key of ``rule``."""
    mean_col = F.col(mean)
    key = rule.key()
    score = rule.score(mean_col)
    ordered_key = (
        F.when(score.isNull(), F.lit(None))
        .when(mean_col > 0, key)
        .when(mean_col < 0, -key)
        .otherwise(key - key)
    )
    return df.withColumn(SCORE, score).withColumn(_KEY, ordered_key)


def rank_order(tie: str = "tconst") -> list[Column]:
    """Score descending (exact key, NULLs last), then ``tie`` ascending."""
    return [F.col(_KEY).desc_nulls_last(), F.col(tie).asc_nulls_last()]


def top_k(df: DataFrame, k: int, rank: str = RANK, tie: str = "tconst") -> DataFrame:
    """The first ``k`` rows of a scored frame, numbered from 1.

    ``orderBy().limit()`` plans as a per-partition top-k plus one merge of at
    most k rows per partition; only those k rows are then numbered.
    """
    order = rank_order(tie)
    top = df.orderBy(*order).limit(int(k))
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return numbered.drop(_KEY)


def top_k_per_group(
    df: DataFrame,
    groups: Sequence[str],
    k: int,
    rank: str = RANK,
    tie: str = "tconst",
) -> DataFrame:
    """The first ``k`` rows of each group, numbered from 1 within the group.

    A ``row_number() <= k`` filter lets Spark cut every group to k rows inside
    each input partition before the shuffle, so even a group holding most rows
    sends only k rows per partition to its final task.
    """
    w = Window.partitionBy(*groups).orderBy(*rank_order(tie))
    ranked = df.withColumn(rank, F.row_number().over(w).cast("int"))
    return ranked.filter(F.col(rank) <= int(k)).drop(_KEY)


def rank_all(df: DataFrame, rank: str = RANK, tie: str = "tconst") -> DataFrame:
    """Number every row of a scored frame from 1, without a single-task window.

    The rows are range-partitioned and sorted, written once to the checkpoint
    folder, and each partition's numbers are offset by the row counts of the
    partitions before it (one small row per partition).
    """
    order = rank_order(tie)
    sorted_rows = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    sorted_rows = materialize(sorted_rows)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"), F.min("_id").alias("_first"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_first", "_offset")
    )
    numbered = sorted_rows.join(F.broadcast(offsets), "_part").withColumn(
        rank, (F.col("_offset") + F.col("_id") - F.col("_first") + 1).cast("int")
    )
    return numbered.drop("_part", "_id", "_first", "_offset", _KEY)
