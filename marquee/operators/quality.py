"""Data-quality checks of the catalogue extracts: dangling keys, exact repeats,
list fields that point at unknown titles, and per-key counts.

Repeated credit and alias rows are exact copies (equal in every column), so a
distinct ``(id, ordering)`` pair stands for one logical row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    return df.select(F.col(key)).distinct().withColumn(flag, F.lit(True))


def _unique_keys(df: DataFrame, key: str, flag: str) -> DataFrame:
    # Titles and people hold one row per key, so no aggregate is needed; joining
    # the scanned keys directly lets adaptive execution split a hot key's
    # partition on the other side.
    return df.select(F.col(key)).withColumn(flag, F.lit(True))


def orphan_ratings(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Ratings whose ``tconst`` equals no title's ``tconst``."""
    return ratings.join(titles.select("tconst"), "tconst", "left_anti")


def distinct_credits(credits: DataFrame) -> DataFrame:
    """One row per ``(tconst, ordering)`` credit; exact repeats collapse.

    Rows sharing ``(tconst, ordering)`` are whole copies, so a plain distinct
    over the selected columns (a hash aggregate keyed on the credit) is enough.
    """
    return credits.distinct()


def orphan_credits(credits: DataFrame, titles: DataFrame, people: DataFrame) -> DataFrame:
    """Distinct credits whose title or person is missing, with one flag for each.

    Credits are joined to people on the person id, where one person may hold a
    large share of all credits; that partition is split by adaptive execution.
    """
    flagged = (
        distinct_credits(credits.select("tconst", "ordering", "nconst"))
        .join(_unique_keys(titles, "tconst", "_title"), "tconst", "left")
        .join(_unique_keys(people, "nconst", "_person"), "nconst", "left")
        .select(
            "tconst",
            "ordering",
            "nconst",
            F.col("_title").isNull().alias("missing_title"),
            F.col("_person").isNull().alias("missing_person"),
        )
    )
    return flagged.filter(F.col("missing_title") | F.col("missing_person"))


def repeated_rows(df: DataFrame, source: str, id_column: str) -> DataFrame:
    """Rows that occur at least twice (equal in every column, NULLs equal), with their copies."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return counted.filter(F.col("copies") >= 2).select(
        F.lit(source).alias("source"),
        F.col(id_column).alias("id"),
        F.col("ordering"),
        F.col("copies"),
    )


def duplicate_row_counts(credits: DataFrame, aliases: DataFrame) -> DataFrame:
    """Repeated rows of the credit and alias extracts with their number of copies."""
    return repeated_rows(credits, "title_principals", "tconst").unionByName(
        repeated_rows(aliases, "title_akas", "titleId")
    )


def known_for_resolution(people: DataFrame, titles: DataFrame) -> DataFrame:
    """Each person's known-for list split on commas, one row per entry, checked against titles."""
    entries = people.filter(F.col("knownForTitles").isNotNull()).select(
        "nconst", F.posexplode(F.split("knownForTitles", ",", -1)).alias("_pos", "tconst")
    )
    return entries.join(_unique_keys(titles, "tconst", "_known"), "tconst", "left").select(
        "nconst",
        (F.col("_pos") + 1).cast("int").alias("position"),
        "tconst",
        F.col("_known").isNotNull().alias("resolved"),
    )


def people_credit_counts(credits: DataFrame, people: DataFrame) -> DataFrame:
    """Credit, title and category counts for every person id in the credits, known or not.

    Credits are dealt out by title and sorted there, which puts repeated rows side by side
    and marks one credit of each person to count the title. Rows then combine by person and
    category, so a person holding a large share of all credits does not gather in one task,
    and no task has to remember all titles of its people.
    """
    of_title = Window.partitionBy("tconst", "nconst").orderBy("ordering", "category")
    place = F.struct("ordering", "category")
    marked = credits.select("tconst", "ordering", "nconst", "category").repartition("tconst").select(
        "nconst", "category", F.lag(place).over(of_title).eqNullSafe(place).alias("_copy"),
        (F.col("tconst").isNotNull() & (F.row_number().over(of_title) == 1)).alias("_title"),
    ).filter(~F.col("_copy"))
    by_category = marked.groupBy("nconst", "category").agg(
        F.count(F.lit(1)).alias("credits"), F.count_if("_title").alias("titles")
    )
    counts = by_category.groupBy("nconst").agg(
        F.sum("credits").alias("credits"), F.sum("titles").alias("titles"), F.count("category").alias("categories")
    )
    return counts.join(_keys(people, "nconst", "_known"), "nconst", "left").select(
        "nconst", "credits", "titles", "categories", F.col("_known").isNotNull().alias("known")
    )


def alias_counts_per_title(aliases: DataFrame, titles: DataFrame) -> DataFrame:
    """Per alias ``titleId``: distinct positions, distinct regions, any original title, known title."""
    counts = aliases.groupBy("titleId").agg(
        F.countDistinct("ordering").alias("aliases"),
        F.countDistinct("region").alias("regions"),
        F.coalesce(F.max(F.col("isOriginalTitle") == 1), F.lit(False)).alias("has_original"),
    )
    known = _keys(titles, "tconst", "_known").withColumnRenamed("tconst", "titleId")
    return counts.join(known, "titleId", "left").select(
        "titleId", "aliases", "regions", "has_original", F.col("_known").isNotNull().alias("known_title")
    )


# Expected-result SQL (DuckDB dialect) over the catalogue tables, used to test the checks.
ORPHAN_RATINGS_SQL = """
SELECT r.tconst, r.averageRating, r.numVotes FROM title_ratings r
WHERE NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = r.tconst)
"""

ORPHAN_CREDITS_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering, nconst FROM title_principals),
f AS (
  SELECT c.tconst, c.ordering, c.nconst,
         NOT EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = c.tconst) AS missing_title,
         NOT EXISTS (SELECT 1 FROM name_basics n WHERE n.nconst = c.nconst) AS missing_person
  FROM c)
SELECT * FROM f WHERE missing_title OR missing_person
"""

DUPLICATE_ROW_COUNTS_SQL = """
SELECT 'title_principals' AS source, tconst AS id, ordering, count(*) AS copies
FROM title_principals GROUP BY tconst, ordering, nconst, category, job, characters
HAVING count(*) >= 2
UNION ALL
SELECT 'title_akas' AS source, titleId AS id, ordering, count(*) AS copies
FROM title_akas GROUP BY titleId, ordering, title, region, language, types, attributes,
      isOriginalTitle HAVING count(*) >= 2
"""

KNOWN_FOR_RESOLUTION_SQL = """
WITH e AS (
  SELECT nconst, unnest(generate_series(1, len(string_split(knownForTitles, ',')))) AS position,
         unnest(string_split(knownForTitles, ',')) AS tconst
  FROM name_basics WHERE knownForTitles IS NOT NULL)
SELECT e.nconst, CAST(e.position AS INTEGER) AS position, e.tconst,
       EXISTS (SELECT 1 FROM title_basics b WHERE b.tconst = e.tconst) AS resolved
FROM e
"""

PEOPLE_CREDIT_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT tconst, ordering, nconst, category FROM title_principals)
SELECT nconst, count(*) AS credits, count(DISTINCT tconst) AS titles,
       count(DISTINCT category) AS categories,
       nconst IN (SELECT nconst FROM name_basics) AS known
FROM c GROUP BY nconst
"""

ALIAS_COUNTS_PER_TITLE_SQL = """
SELECT titleId, count(DISTINCT ordering) AS aliases, count(DISTINCT region) AS regions,
       coalesce(bool_or(isOriginalTitle = 1), false) AS has_original,
       titleId IN (SELECT tconst FROM title_basics) AS known_title
FROM title_akas GROUP BY titleId
"""
