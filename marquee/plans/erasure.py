"""Deletion requests: people removed from the stored catalogue and the published credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.dated_tables import day_counts, delete_rows, read_day, replace_day
from marquee.operators.distribution import materialize
from marquee.plans import report
from marquee.schemas import INGEST_COLUMNS


def _stored_rows(spark: SparkSession, tables: dict[str, str], name: str) -> DataFrame:
    """(table_name, load_date, ``name``): the rows of every stored day, counted now."""
    parts = [day_counts(spark, table).select(F.lit(key).alias("table_name"), F.to_date(F.concat_ws("-", *INGEST_COLUMNS)).alias("load_date"), F.col("rows").alias(name))
             for key, table in tables.items()]
    return materialize(parts[0].union(parts[1]).union(parts[2]))


def erase_people(spark: SparkSession, requests: DataFrame, titles: DataFrame, ratings: DataFrame, tables: dict[str, str], report_date) -> DataFrame:
    """Remove the people in ``requests`` (column ``nconst``, exact text) from all stored days.

    ``tables`` names the dated tables 'people', 'credits' and 'top_title_credits'. The last
    is computed anew for ``report_date`` from what remains of that day. Each step can be
    repeated, so running a failed job again finishes it. Returns the rows of each table and
    day before and after.
    """
    requested = materialize(requests.select("nconst").filter("nconst IS NOT NULL").distinct())
    before = _stored_rows(spark, tables, "rows_before")
    for name in ("credits", "people"):
        delete_rows(spark, tables[name], requested, "nconst")
    top = materialize(report.top_titles(titles, ratings))
    credits, people = (read_day(spark, tables[name], report_date) for name in ("credits", "people"))
    replace_day(spark, report.top_title_credits(top, credits, people), tables["top_title_credits"], report_date)
    found = before.join(_stored_rows(spark, tables, "rows_after"), ["table_name", "load_date"], "full_outer")
    return found.fillna(0, ["rows_before", "rows_after"])
