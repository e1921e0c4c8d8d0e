"""The catalogue as nested documents for a search index, one for each title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def search_documents(titles: DataFrame, ratings: DataFrame, aliases: DataFrame, credits: DataFrame, people: DataFrame) -> DataFrame:
    """One document per title: its rating, genres, different names (sorted) and known people (by credit position).

    Lists without entries are empty, never NULL. Repeated alias and credit rows count once.
    """
    other_names = aliases.groupBy(F.col("titleId").alias("tconst")).agg(F.collect_set("title").alias("other_names"))
    named = credits.select("tconst", "ordering", "nconst", "category").distinct().join(people.select("nconst", "primaryName"), "nconst")
    entry = F.struct("ordering", "nconst", "primaryName", "category")
    crew = named.groupBy("tconst").agg(F.array_sort(F.collect_set(entry)).alias("crew"))
    found = titles.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left").join(other_names, "tconst", "left").join(crew, "tconst", "left")
    own_names = F.array_compact(F.array("primaryTitle", "originalTitle"))
    credited = F.transform("crew", lambda c: F.struct(c.nconst.alias("nconst"), c.primaryName.alias("primaryName"), c.category.alias("category")))
    return found.select(
        "tconst", "titleType", "startYear", "averageRating", "numVotes",
        F.coalesce(F.split("genres", ","), F.array().cast("array<string>")).alias("genres"),
        F.array_sort(F.array_union(own_names, F.coalesce("other_names", F.array().cast("array<string>")))).alias("names"),
        F.coalesce(credited, F.array().cast("array<struct<nconst: string, primaryName: string, category: string>>")).alias("people"),
    )


def export_documents(spark: SparkSession, documents: DataFrame, path: str) -> DataFrame:
    """Write ``documents`` to the new folder ``path`` as JSON, one per line; returns them read back."""
    documents.write.json(path)
    return spark.read.schema(documents.schema).json(path)


# Expected-result SQL (DuckDB dialect) of the documents.
SEARCH_DOCUMENTS_SQL = """
WITH names AS (
  SELECT tconst, list(DISTINCT name ORDER BY encode(name)) AS names FROM (
    SELECT tconst, primaryTitle AS name FROM title_basics UNION SELECT tconst, originalTitle FROM title_basics UNION SELECT titleId, title FROM title_akas
  ) WHERE name IS NOT NULL GROUP BY tconst
), crew AS (
  SELECT tconst, list({'nconst': nconst, 'primaryName': primaryName, 'category': category} ORDER BY ordering, nconst) AS people
  FROM (SELECT DISTINCT tconst, ordering, nconst, category FROM title_principals) JOIN name_basics USING (nconst) GROUP BY tconst
)
SELECT t.tconst, t.titleType, t.startYear, r.averageRating, r.numVotes, coalesce(string_split(t.genres, ','), []) AS genres,
       coalesce(n.names, []) AS names, coalesce(c.people, []) AS people
FROM title_basics t LEFT JOIN title_ratings r USING (tconst) LEFT JOIN names n USING (tconst) LEFT JOIN crew c USING (tconst)
"""
