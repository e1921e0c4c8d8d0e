"""Profiles of people and titles: careers, recurring collaborators and titles under a second id.

Credits are reduced to distinct links before they are counted, so repeated rows change
nothing. Counts per person combine before the shuffle, so that a person with a large
share of all credits needs no large task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.distribution import distinct_rows, materialize, tasks_for


def most_frequent(rows: DataFrame, group: str, value: str) -> DataFrame:
    """The value that most rows of each group hold; of equals the smallest. NULL values don't count."""
    counts = rows.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(group).agg(F.min(F.struct(-F.col("_n"), value))[value].alias(value))


def career_summaries(people: DataFrame, credits: DataFrame, titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per person: known titles, first and last year, mean rating by votes, main category and genre.

    A title counts once however many credits link it to the person. Years that aren't four
    digits are ignored, and the mean leaves out titles without a rating or votes.
    """
    links = credits.groupBy("tconst", "nconst").agg(F.collect_set("category").alias("categories"))
    described = titles.select("tconst", F.when(F.col("startYear").rlike(r"\A[0-9]{4}\z"), F.col("startYear").cast("int")).alias("year"), "genres")
    described = described.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")
    known = materialize(links.join(described, "tconst"))
    rated = F.col("averageRating").isNotNull() & F.col("numVotes").isNotNull()
    weight = F.when(rated, F.col("numVotes"))
    totals = known.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"), F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.count(F.when(rated, 1)).alias("rated_titles"),
        F.try_divide(F.sum(F.col("averageRating") * weight).cast("double"), F.sum(weight)).alias("mean_rating"),
    )
    main_category = most_frequent(known.select("nconst", F.explode("categories").alias("main_category")), "nconst", "main_category")
    genres = F.explode(F.array_distinct(F.split("genres", ",")))
    main_genre = most_frequent(known.select("nconst", genres.alias("main_genre")), "nconst", "main_genre")
    found = people.select("nconst").join(totals, "nconst", "left").join(main_category, "nconst", "left").join(main_genre, "nconst", "left")
    return found.fillna(0, ["titles", "rated_titles"])


def recurring_collaborators(credits: DataFrame, least: int = 2) -> DataFrame:
    """Pairs of people (a before b) credited together on at least ``least`` titles, with that number.

    People on fewer titles with company can't be in such a pair and are dropped first,
    which leaves out most of the long tail. Pairs meet on their title and are counted by
    pair, so one person's pairs are spread over all tasks, whose number grows with the pairs.
    """
    links = materialize(distinct_rows(credits.select("tconst", "nconst").filter("tconst IS NOT NULL AND nconst IS NOT NULL")))
    shared = links.groupBy("tconst").count().filter("count > 1").select("tconst")
    links = materialize(links.join(shared, "tconst"))
    often = materialize(links.groupBy("nconst").count().filter(F.col("count") >= least).select("nconst"))
    links = materialize(links.join(often, "nconst"))
    people = F.col("count")
    tasks = tasks_for(links.groupBy("tconst").count().agg(F.sum(people * (people - 1) / 2)).first()[0] or 0)
    a, b = links.select("tconst", F.col("nconst").alias("person_a")), links.select("tconst", F.col("nconst").alias("person_b"))
    pairs = a.join(b, "tconst").filter("person_a < person_b").select("person_a", "person_b").repartition(tasks, "person_a", "person_b")
    return pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("shared_titles")).filter(F.col("shared_titles") >= least)


def _name(column: str) -> Column:
    """A title's name for comparison: lower case, single spaces; NULL if blank."""
    return F.nullif(F.trim(F.regexp_replace(F.lower(column), r"\s+", " ")), F.lit(""))


def _names(rows: DataFrame, *columns: str) -> DataFrame:
    return rows.select("tconst", F.explode(F.array(*[_name(c) for c in columns])).alias("name")).filter("name IS NOT NULL")


def _year(column: str) -> Column:
    return F.when(F.trim(column).rlike(r"\A[0-9]+\z"), F.trim(column).try_cast("int"))


def same_names(new: DataFrame, titles: DataFrame, aliases: DataFrame) -> DataFrame:
    """For every new title, how many catalogue titles share a name with it, and the likeliest of them.

    New titles are compared by their primary and original title, catalogue titles by their
    aliases, too. The likeliest has the same type, then the nearest start year, then the
    smallest id. Titles of one name are counted per name, and reduced to one for each type
    and year, so a common name never meets all its bearers: those that hold both names of a
    new title are counted per pair of names and taken off once.
    """
    own = materialize(new.select(
        F.col("tconst").alias("new_tconst"), F.col("titleType").alias("type"), _year("startYear").alias("year"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(_name("primaryTitle"), _name("originalTitle"))))).alias("names"),
    ))
    asked = own.select("new_tconst", "type", "year", F.explode("names").alias("name"))
    known = _names(titles, "primaryTitle", "originalTitle").union(
        _names(aliases.select(F.col("titleId").alias("tconst"), "title").join(titles.select("tconst"), "tconst", "left_semi"), "title")
    )
    known = materialize(known.join(materialize(asked.select("name").distinct()), "name", "left_semi").distinct())

    bearers = known.groupBy("name").agg(F.count(F.lit(1)).alias("bearers"))
    both = known.groupBy("tconst").agg(F.array_sort(F.collect_list("name")).alias("names")).filter("size(names) > 1")
    both = both.select(F.posexplode("names").alias("i", "first"), "names").select("first", F.explode(F.slice("names", F.col("i") + 2, F.size("names"))).alias("second"))
    both = both.groupBy("first", "second").agg(F.count(F.lit(1)).alias("both"))
    single = asked.join(bearers, "name").groupBy("new_tconst").agg(F.sum("bearers").alias("bearers"))
    double = own.filter("size(names) = 2").select("new_tconst", F.col("names")[0].alias("first"), F.col("names")[1].alias("second")).join(both, ["first", "second"])

    kinds = known.join(titles.select("tconst", F.col("titleType").alias("known_type"), _year("startYear").alias("known_year")), "tconst")
    kinds = kinds.groupBy("name", "known_type", "known_year").agg(F.min("tconst").alias("tconst"))
    apart = F.abs(F.col("year") - F.col("known_year"))
    order = F.struct((~F.col("type").eqNullSafe(F.col("known_type"))).alias("other"), apart.isNull().alias("unknown"), apart.alias("apart"), F.col("tconst").alias("id"))
    best = asked.join(kinds, "name").groupBy("new_tconst").agg(F.min(order)["id"].alias("best_tconst"))
    found = own.select("new_tconst").join(single, "new_tconst", "left").join(double.select("new_tconst", "both"), "new_tconst", "left").join(best, "new_tconst", "left")
    zero = F.lit(0).cast("long")
    return found.select("new_tconst", (F.coalesce("bearers", zero) - F.coalesce("both", zero)).alias("candidates"), "best_tconst")


# Expected-result SQL (DuckDB dialect) over the catalogue tables, used to test the jobs.
PEOPLE_CAREER_SUMMARY_SQL = """
WITH links AS (
  SELECT DISTINCT c.nconst, c.tconst, b.genres, CASE WHEN regexp_full_match(b.startYear, '[0-9]{4}') THEN CAST(b.startYear AS INTEGER) END AS year,
         r.averageRating AS rating, r.numVotes AS votes
  FROM title_principals c JOIN title_basics b ON b.tconst = c.tconst LEFT JOIN title_ratings r ON r.tconst = c.tconst
), totals AS (
  SELECT nconst, count(*) AS titles, min(year) AS first_year, max(year) AS last_year,
         count(*) FILTER (WHERE rating IS NOT NULL AND votes IS NOT NULL) AS rated_titles,
         CASE WHEN sum(votes) FILTER (WHERE rating IS NOT NULL) > 0
              THEN CAST(sum(rating * votes) AS DOUBLE) / CAST(sum(votes) FILTER (WHERE rating IS NOT NULL) AS DOUBLE) END AS mean_rating
  FROM links GROUP BY nconst
), categories AS (
  SELECT nconst, category, count(DISTINCT tconst) AS n FROM title_principals WHERE tconst IN (SELECT tconst FROM title_basics) GROUP BY nconst, category
  QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY n DESC, category) = 1
), genres AS (
  SELECT nconst, genre, count(DISTINCT tconst) AS n FROM (SELECT nconst, tconst, unnest(string_split(genres, ',')) AS genre FROM links) GROUP BY nconst, genre
  QUALIFY row_number() OVER (PARTITION BY nconst ORDER BY n DESC, genre) = 1
)
SELECT p.nconst, coalesce(t.titles, 0) AS titles, t.first_year, t.last_year, coalesce(t.rated_titles, 0) AS rated_titles, t.mean_rating,
       c.category AS main_category, g.genre AS main_genre
FROM name_basics p LEFT JOIN totals t USING (nconst) LEFT JOIN categories c USING (nconst) LEFT JOIN genres g USING (nconst)
"""

RECURRING_COLLABORATORS_SQL = """
WITH links AS (SELECT DISTINCT tconst, nconst FROM title_principals)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS shared_titles
FROM links a JOIN links b ON a.tconst = b.tconst AND a.nconst < b.nconst GROUP BY ALL HAVING count(*) >= 2
"""
