"""Column functions and a property test of the ranking against exact fractions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import ingest_parts, strip_suffix, trim_control, within_tolerance
from marquee.plans import report


def test_ingest_parts_are_zero_padded():
    assert ingest_parts("2024-03-05 06:00:00.000") == ("2024", "03", "05")
    assert ingest_parts(dt.date(2024, 1, 2)) == ("2024", "01", "02")
    assert ingest_parts(dt.datetime(2023, 12, 31, 23, 59)) == ("2023", "12", "31")


def test_text_functions(spark):
    # Made-up values around the trimming and suffix rules.
    rows = [(" \tkey\n", "a.tsv.tsv", 5, 7), ("\x01x\x20", "my_tsv_x.tsv", 5, 5), (None, "plain", 1, 4)]
    df = spark.createDataFrame(rows, "k STRING, name STRING, a INT, b INT")
    got = df.select(
        trim_control("k").alias("k"), strip_suffix("name", ".tsv").alias("stem"),
        within_tolerance("a", "b", 2).alias("ok"),
    ).collect()
    assert [(r.k, r.stem, r.ok) for r in got] == [
        ("key", "a.tsv", True), ("x", "my_tsv_x", True), (None, "plain", False)]


TITLES = T.StructType([T.StructField(c, t) for c, t in [
    ("tconst", T.StringType()), ("titleType", T.StringType()), ("primaryTitle", T.StringType()),
    ("originalTitle", T.StringType()), ("isAdult", T.ShortType()), ("startYear", T.StringType()),
    ("endYear", T.StringType()), ("runtimeMinutes", T.IntegerType()), ("genres", T.StringType())]])
RATINGS = T.StructType([T.StructField("tconst", T.StringType()), T.StructField("averageRating", T.DecimalType(3, 1)),
                        T.StructField("numVotes", T.IntegerType())])

# Made-up ratings: small value ranges so that equal ratios, zero ratings and NULLs are frequent.
rating_rows = st.lists(
    st.tuples(
        st.sampled_from(["movie", "movie", "movie", "short", "Movie"]),
        st.one_of(st.none(), st.integers(0, 20).map(lambda r: Decimal(r) / 2)),
        st.one_of(st.none(), st.integers(0, 60)),
    ),
    min_size=1, max_size=40,
)


def _expected_top(rows, k):
    movies = [(f"tt{i:03d}", r, v) for i, (t, r, v) in enumerate(rows) if t == "movie"]
    votes = [v for _, _, v in movies if v is not None]
    if not votes or sum(votes) == 0:
        keyed = [(None, t) for t, _, _ in movies] if not votes else [
            (None if r is None or v is None or r == 0 else Fraction(0), t) for t, r, v in movies]
    else:
        keyed = [(None if r is None or v is None or r == 0 else Fraction(v) / Fraction(str(r)), t) for t, r, v in movies]
    ordered = sorted(keyed, key=lambda kv: (kv[0] is None, -(kv[0] or 0), kv[1]))
    return [t for _, t in ordered[:k]]


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rating_rows, k=st.integers(1, 8), parts=st.integers(1, 5))
def test_top_titles_match_exact_fractions(spark, rows, k, parts):
    titles = spark.createDataFrame(
        [(f"tt{i:03d}", t, "x", "x", 0, None, None, None, None) for i, (t, _, _) in enumerate(rows)], TITLES
    ).repartition(parts)
    ratings = spark.createDataFrame(
        [(f"tt{i:03d}", r, v) for i, (_, r, v) in reversed(list(enumerate(rows)))], RATINGS
    ).repartition(parts)
    top = sorted(report.top_titles(titles, ratings, k=k).collect(), key=lambda r: r.scoreRank)
    assert [r.tconst for r in top] == _expected_top(rows, k)
    assert [r.scoreRank for r in top] == list(range(1, len(top) + 1))
    ranked = report.rated_movie_scores(titles, ratings).filter(F.col("scoreRank") <= k).orderBy("scoreRank")
    assert [r.tconst for r in ranked.collect()] == [r.tconst for r in top]


def test_group_mean_agrees_with_window_mean(spark, data_dir):
    from pyspark.sql import Window

    from marquee.catalog import read_table
    from marquee.operators.ranking import rated_titles, with_group_mean

    rated = rated_titles(read_table(spark, data_dir, "title_basics"), read_table(spark, data_dir, "title_ratings"),
                         title_columns=("titleType",))
    joined = with_group_mean(rated, "titleType").select("tconst", "averageNumberOfVotes")
    windowed = rated.select("tconst", F.avg("numVotes").over(Window.partitionBy("titleType")).alias("w"))
    got = {r.tconst: r.averageNumberOfVotes for r in joined.collect()}
    want = {r.tconst: r.w for r in windowed.collect()}
    assert got.keys() == want.keys()
    assert all((got[t] is None and want[t] is None) or abs(got[t] - want[t]) < 1e-9 for t in got)
