"""Breakdowns and audits around the film report: rankings per type and per
genre, who holds the top titles' credits, and which credits the report drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.distribution import materialize
from marquee.operators.quality import distinct_credits
from marquee.operators.ranking import (
    MEAN,
    RANK,
    SCORE,
    rated_titles,
    top_k_per_group,
    with_group_mean,
    with_score,
)
from marquee.plans.report import TOP_K, scored_movies


def title_type_mean_votes(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean vote count and number of rated titles per exact ``titleType`` (NULL is a group)."""
    return rated_titles(titles, ratings, title_columns=("titleType",)).groupBy("titleType").agg(
        F.avg("numVotes").cast("double").alias(MEAN),
        F.count(F.lit(1)).alias("rated_titles"),
    )


def top_titles_per_type(titles: DataFrame, ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` best rated titles of every type, each scored against its own type's mean."""
    rated = rated_titles(titles, ratings, title_columns=("titleType",))
    scored = with_score(with_group_mean(rated, "titleType"))
    return top_k_per_group(scored, ["titleType"], k).select(
        "titleType", "tconst", "averageRating", "numVotes", MEAN, SCORE, RANK
    )


def top_titles_per_genre(titles: DataFrame, ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """For each genre named in a movie's comma list, its ``k`` movies with the highest report score."""
    scored = scored_movies(titles, ratings, title_columns=("genres",)).filter(F.col("genres").isNotNull())
    by_genre = scored.withColumn("genre", F.explode(F.split("genres", ",", -1)))
    return top_k_per_group(by_genre, ["genre"], k, rank="genreRank").select(
        "genre", "tconst", SCORE, "genreRank"
    )


def _top_credits(top: DataFrame, credits: DataFrame) -> DataFrame:
    keys = F.broadcast(top.select("tconst", RANK))
    return distinct_credits(
        credits.select("tconst", "ordering", "nconst", "category").join(keys, "tconst")
    )


def _people_keys(people: DataFrame) -> DataFrame:
    return people.select("nconst", "primaryName")


def most_credited_people(top: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """People ranked by how many distinct credits they hold on the top titles."""
    matched = materialize(_top_credits(top, credits))
    known = _people_keys(people).join(matched, "nconst")
    return known.groupBy("nconst", "primaryName").agg(
        F.count(F.lit(1)).alias("credits"),
        F.countDistinct("tconst").alias("titles"),
        F.min(RANK).cast("int").alias("best_rank"),
    )


def dropped_top_title_credits(top: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct credits of the top titles that the credit report drops: their person is unknown."""
    matched = _top_credits(top, credits)
    return matched.join(people.select("nconst"), "nconst", "left_anti").select(
        RANK, "tconst", "ordering", "nconst", "category"
    )


def top_title_people_roles(top: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """Per top title and credit category: distinct known people and distinct credits."""
    matched = materialize(_top_credits(top, credits))
    known = people.select("nconst").join(matched, "nconst")
    return known.groupBy(RANK, "tconst", "category").agg(
        F.countDistinct("nconst").alias("people"),
        F.count(F.lit(1)).alias("credits"),
    )


# Expected-result SQL (DuckDB dialect) over the catalogue tables, used to test the jobs.
TITLE_TYPE_MEAN_VOTES_SQL = """
SELECT b.titleType, avg(r.numVotes) AS averageNumberOfVotes, count(*) AS rated_titles
FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
GROUP BY b.titleType
"""

TOP_TITLES_PER_TYPE_SQL = """
WITH rated AS (
  SELECT b.titleType, r.tconst, r.averageRating, r.numVotes
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
), scored AS (
  SELECT *, avg(numVotes) OVER (PARTITION BY titleType) AS averageNumberOfVotes,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) / CAST(averageRating AS DOUBLE) END
           * avg(numVotes) OVER (PARTITION BY titleType) AS score,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) * 10 / round(averageRating * 10) END AS rank_key
  FROM rated
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY titleType
             ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END DESC NULLS LAST, tconst)
             AS INTEGER) AS scoreRank
  FROM scored
)
SELECT titleType, tconst, averageRating, numVotes, averageNumberOfVotes, score, scoreRank
FROM ranked WHERE scoreRank <= 20
"""

TOP_TITLES_PER_GENRE_SQL = """
WITH rated AS (
  SELECT r.tconst, r.averageRating, r.numVotes, b.genres
  FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
  WHERE b.titleType = 'movie'
), scored AS (
  SELECT *, CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) / CAST(averageRating AS DOUBLE) END
           * avg(numVotes) OVER () AS score,
         CASE WHEN averageRating <> 0
              THEN CAST(numVotes AS DOUBLE) * 10 / round(averageRating * 10) END AS rank_key
  FROM rated
), by_genre AS (
  SELECT unnest(string_split(genres, ',')) AS genre, tconst, score, rank_key
  FROM scored WHERE genres IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY genre
             ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END DESC NULLS LAST, tconst)
             AS INTEGER) AS genreRank
  FROM by_genre
)
SELECT genre, tconst, score, genreRank FROM ranked WHERE genreRank <= 20
"""

_TOP_CREDITS_SQL = """
WITH top AS ({top}),
credits AS (SELECT DISTINCT p.tconst, p.ordering, p.nconst, p.category, t.scoreRank
            FROM title_principals p JOIN top t ON p.tconst = t.tconst)
"""


def _with_top(body: str) -> str:
    from marquee.plans.report import TOP_TITLES_SQL

    return _TOP_CREDITS_SQL.format(top=TOP_TITLES_SQL) + body


MOST_CREDITED_PEOPLE_TOP_TITLES_SQL = _with_top("""
SELECT c.nconst, n.primaryName, count(*) AS credits, count(DISTINCT c.tconst) AS titles,
       CAST(min(c.scoreRank) AS INTEGER) AS best_rank
FROM credits c JOIN name_basics n ON c.nconst = n.nconst
GROUP BY c.nconst, n.primaryName
""")

DROPPED_TOP_TITLE_CREDITS_SQL = _with_top("""
SELECT c.scoreRank, c.tconst, c.ordering, c.nconst, c.category
FROM credits c WHERE c.nconst NOT IN (SELECT nconst FROM name_basics)
""")

TOP_TITLE_PEOPLE_ROLES_SQL = _with_top("""
SELECT c.scoreRank, c.tconst, c.category, count(DISTINCT c.nconst) AS people, count(*) AS credits
FROM credits c WHERE c.nconst IN (SELECT nconst FROM name_basics)
GROUP BY c.scoreRank, c.tconst, c.category
""")
