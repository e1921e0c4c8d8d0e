"""Approximate summaries for choosing thresholds and spotting skew at scale.

All of them are mergeable aggregates: each partition builds a small summary,
and only the summaries are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.ranking import rated_titles

# Rank error of percentile_approx is 1 / accuracy.
QUANTILE_ACCURACY = 10_000
# DataSketches HLL: 2^12 buckets, about 1.6% relative error, exact coupon counts
# for small groups.
HLL_LG_K = 12


def vote_quantiles(titles: DataFrame, ratings: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Approximate vote-count quantiles per exact title type (NULL is a group).

    Each returned value is a vote count of the group whose rank is within
    1/``QUANTILE_ACCURACY`` of the asked quantile.
    """
    rated = rated_titles(titles, ratings, title_columns=("titleType",)).filter(F.col("numVotes").isNotNull())
    agg = rated.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("rated_titles"),
        F.percentile_approx("numVotes", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    names = [f"q{int(round(q * 100))}" for q in quantiles]
    return agg.select(
        "titleType", "rated_titles", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def distinct_people_per_type(credits: DataFrame, titles: DataFrame) -> DataFrame:
    """Exact credit rows and approximate distinct people per title type of the credited title."""
    typed = credits.select("tconst", "nconst").join(titles.select("tconst", "titleType"), "tconst")
    return typed.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("credits"),
        F.hll_sketch_estimate(F.hll_sketch_agg("nconst", HLL_LG_K)).alias("approx_people"),
    )


def heavy_hitters(df: DataFrame, key: str, share: float = 0.01, candidate_share: float = 0.005) -> DataFrame:
    """Keys holding at least ``share`` of all rows, with their row counts.

    A frequent-items summary (bounded by 1 / ``candidate_share`` entries per
    partition) proposes candidates that include every key above
    ``candidate_share``; the candidates are then counted in one more pass,
    broadcast as a list whose length the summary bounds. No per-key shuffle
    of the whole table is needed, however skewed it is.
    """
    candidates = df.stat.freqItems([key], candidate_share).select(
        F.explode(F.col(f"{key}_freqItems")).alias(key)
    )
    total = df.select(F.count(F.lit(1))).scalar()
    counted = (
        df.select(key)
        .join(F.broadcast(candidates), key, "left_semi")
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("approx_credits"))
    )
    return counted.filter(F.col("approx_credits") >= F.lit(share) * total)


# Expected-result SQL (DuckDB dialect) for the exact counts behind the sketches, used to test them.
EXACT_VOTE_COUNTS_SQL = """
SELECT b.titleType, count(*) AS rated_titles
FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
WHERE r.numVotes IS NOT NULL GROUP BY b.titleType
"""

EXACT_DISTINCT_PEOPLE_SQL = """
SELECT b.titleType, count(*) AS credits, count(DISTINCT p.nconst) AS people
FROM title_principals p JOIN title_basics b ON p.tconst = b.tconst GROUP BY b.titleType
"""

EXACT_CREDIT_HOLDERS_SQL = """
SELECT nconst, count(*) AS credits, (SELECT count(*) FROM title_principals) AS total
FROM title_principals GROUP BY nconst
"""
