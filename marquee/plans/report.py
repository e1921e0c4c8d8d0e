"""The film report: top titles by score, the people credited on them and their
alternate titles, plus the previews printed for the run log.

Titles are the hub: ratings and credits reach them by ``tconst``, alternate
titles by ``titleId``, and credits reach people by ``nconst``. All joins are
inner: unmatched rows and NULL keys drop out and repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.distribution import materialize
from marquee.operators.ranking import (
    MEAN,
    RANK,
    SCORE,
    VOTES_PER_RATING,
    ScoreRule,
    rank_all,
    rated_titles,
    top_k,
    with_overall_mean,
    with_score,
)

TOP_K = 20
MOVIE = "movie"
CREDITS_PREVIEW_ROWS = 200
ALIASES_PREVIEW_ROWS = 1000

TOP_TITLE_COLUMNS = (
    "tconst", "averageRating", "numVotes", "titleType", "primaryTitle", "originalTitle",
    "isAdult", "startYear", "endYear", "runtimeMinutes", "genres", MEAN, SCORE, RANK,
)
CREDIT_COLUMNS = (
    RANK, SCORE, "tconst", "originalTitle", "ordering", "job",
    "primaryName", "primaryProfession", "knownForTitles",
)
ALIAS_COLUMNS = (
    RANK, SCORE, "tconst", "originalTitle", "AKAordering", "AKATitle", "AKAregion", "AKAattributes",
)


def scored_movies(
    titles: DataFrame,
    ratings: DataFrame,
    title_type: str = MOVIE,
    rule: ScoreRule = VOTES_PER_RATING,
    join_partitions: int | None = None,
    title_columns=(),
) -> DataFrame:
    """Rated titles of one exact type with the type's mean vote count and a score.

    Only ``title_columns`` of the titles are carried (none by default), so the
    join and the mean's aggregate shuffle ids, ratings and votes only.
    """
    rated = rated_titles(titles, ratings, title_type=title_type, join_partitions=join_partitions,
                         title_columns=title_columns)
    return with_score(with_overall_mean(rated), rule)


def top_titles(
    titles: DataFrame,
    ratings: DataFrame,
    k: int = TOP_K,
    title_type: str = MOVIE,
    rule: ScoreRule = VOTES_PER_RATING,
    join_partitions: int | None = None,
) -> DataFrame:
    """The ``k`` rated titles of ``title_type`` with the highest score.

    The mean is taken over all rated titles of the type. Adult titles and low
    vote counts are not excluded; NULL scores rank last and ties go to the
    smaller ``tconst``. The ranking runs on narrow rows; only the k winners,
    broadcast (at most k rows), pick up their title columns from a scan of the
    titles.
    """
    scored = scored_movies(titles, ratings, title_type, rule, join_partitions)
    winners = F.broadcast(top_k(scored, k))
    described = titles.filter(F.col("titleType") == F.lit(title_type)).join(winners, "tconst")
    return described.select(*TOP_TITLE_COLUMNS)


def rated_movie_scores(
    titles: DataFrame,
    ratings: DataFrame,
    title_type: str = MOVIE,
    rule: ScoreRule = VOTES_PER_RATING,
) -> DataFrame:
    """Every rated title of ``title_type`` with the mean, its score and its rank among all of them."""
    scored = scored_movies(titles, ratings, title_type, rule)
    ranked = rank_all(scored)
    return ranked.select("tconst", "averageRating", "numVotes", MEAN, SCORE, RANK)


def _top_keys(top: DataFrame) -> DataFrame:
    # At most k rows, so broadcasting them is bounded by the report size.
    return F.broadcast(top.select("tconst", "originalTitle", SCORE, RANK))


def top_title_credits(top: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Every credit of the top titles whose person is known, with the person's details.

    The large credits table meets the k top titles in a broadcast join, so it is
    never shuffled. The matched credits are written first, so the planner knows
    their size when it joins them to the people.
    """
    matched = credits.select("tconst", "ordering", "nconst", "job").join(_top_keys(top), "tconst")
    matched = materialize(matched)
    named = people.select("nconst", "primaryName", "primaryProfession", "knownForTitles").join(
        matched, "nconst"
    )
    return named.select(*CREDIT_COLUMNS)


def top_title_aliases(top: DataFrame, aliases: DataFrame) -> DataFrame:
    """Every alternate-title row of the top titles, original titles and repeats included."""
    akas = aliases.select(
        F.col("titleId").alias("tconst"),
        F.col("ordering").alias("AKAordering"),
        F.col("title").alias("AKATitle"),
        F.col("region").alias("AKAregion"),
        F.col("attributes").alias("AKAattributes"),
    )
    return akas.join(_top_keys(top), "tconst").select(*ALIAS_COLUMNS)


def preview_top_titles(top: DataFrame, rows: int = TOP_K) -> DataFrame:
    """The top titles in rank order, at most ``rows`` of them."""
    return top.orderBy(RANK).limit(rows)


def preview_credits(credits: DataFrame, rows: int = CREDITS_PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` report credits by rank, then credit position."""
    return credits.orderBy(RANK, "ordering").limit(rows)


def preview_aliases(aliases: DataFrame, rows: int = ALIASES_PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` report aliases by rank, then alias position."""
    return aliases.orderBy(RANK, "AKAordering").limit(rows)


# Expected-result SQL (DuckDB dialect) over the catalogue tables, used to test the jobs.
# The exact ordering key (votes x 10) / (rating x 10) is a quotient of two exact
# integers, so equal ratios give equal doubles.
RATED_MOVIE_SCORES_SQL = """
WITH rated AS (
  SELECT r.tconst, r.averageRating, r.numVotes, b.titleType, b.primaryTitle, b.originalTitle,
         b.isAdult, b.startYear, b.endYear, b.runtimeMinutes, b.genres
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
  WHERE b.titleType = 'movie'
), scored AS (
  SELECT *, avg(numVotes) OVER () AS averageNumberOfVotes,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) / CAST(averageRating AS DOUBLE) END
           * avg(numVotes) OVER () AS score,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) * 10 / round(averageRating * 10) END AS rank_key
  FROM rated
)
SELECT tconst, averageRating, numVotes, averageNumberOfVotes, score,
       CAST(row_number() OVER (ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END
                               DESC NULLS LAST, tconst) AS INTEGER) AS scoreRank
FROM scored
"""

TOP_TITLES_SQL = """
WITH rated AS (
  SELECT r.tconst, r.averageRating, r.numVotes, b.titleType, b.primaryTitle, b.originalTitle,
         b.isAdult, b.startYear, b.endYear, b.runtimeMinutes, b.genres
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
  WHERE b.titleType = 'movie'
), scored AS (
  SELECT *, avg(numVotes) OVER () AS averageNumberOfVotes,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) / CAST(averageRating AS DOUBLE) END
           * avg(numVotes) OVER () AS score,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) * 10 / round(averageRating * 10) END AS rank_key
  FROM rated
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END
                                    DESC NULLS LAST, tconst) AS INTEGER) AS scoreRank
  FROM scored
)
SELECT tconst, averageRating, numVotes, titleType, primaryTitle, originalTitle, isAdult,
       startYear, endYear, runtimeMinutes, genres, averageNumberOfVotes, score, scoreRank
FROM ranked WHERE scoreRank <= 20
"""

TOP_TITLES_BY_RATING_VARIANT_SQL = """
WITH rated AS (
  SELECT r.tconst, r.averageRating, r.numVotes, b.titleType, b.primaryTitle, b.originalTitle,
         b.isAdult, b.startYear, b.endYear, b.runtimeMinutes, b.genres
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
  WHERE b.titleType = 'movie'
), scored AS (
  SELECT *, avg(numVotes) OVER () AS averageNumberOfVotes,
         CAST(numVotes AS DOUBLE) / avg(numVotes) OVER () * CAST(averageRating AS DOUBLE) AS score,
         CAST(numVotes AS HUGEINT) * CAST(round(averageRating * 10) AS HUGEINT) AS rank_key
  FROM rated
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END
                                    DESC NULLS LAST, tconst) AS INTEGER) AS scoreRank
  FROM scored
)
SELECT tconst, averageRating, numVotes, titleType, primaryTitle, originalTitle, isAdult,
       startYear, endYear, runtimeMinutes, genres, averageNumberOfVotes, score, scoreRank
FROM ranked WHERE scoreRank <= 20
"""

TOP_TITLE_CREDITS_SQL = f"""
WITH top AS ({TOP_TITLES_SQL})
SELECT t.scoreRank, t.score, t.tconst, t.originalTitle, p.ordering, p.job,
       n.primaryName, n.primaryProfession, n.knownForTitles
FROM title_principals p JOIN top t ON p.tconst = t.tconst JOIN name_basics n ON p.nconst = n.nconst
"""

TOP_TITLE_ALIASES_SQL = f"""
WITH top AS ({TOP_TITLES_SQL})
SELECT t.scoreRank, t.score, t.tconst, t.originalTitle, a.ordering AS AKAordering,
       a.title AS AKATitle, a.region AS AKAregion, a.attributes AS AKAattributes
FROM title_akas a JOIN top t ON a.titleId = t.tconst
"""

TOP_TITLES_PREVIEW_SQL = f"SELECT * FROM ({TOP_TITLES_SQL}) ORDER BY scoreRank LIMIT 20"
TOP_TITLE_CREDITS_PREVIEW_SQL = f"SELECT * FROM ({TOP_TITLE_CREDITS_SQL}) ORDER BY scoreRank, ordering LIMIT 200"
TOP_TITLE_ALIASES_PREVIEW_SQL = f"SELECT * FROM ({TOP_TITLE_ALIASES_SQL}) ORDER BY scoreRank, AKAordering LIMIT 1000"
