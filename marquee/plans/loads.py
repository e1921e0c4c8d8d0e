"""Loading extracts into dated tables, and the film report publisher.

A full refresh makes the file the table's only day; a daily refresh makes it
the run date's day and keeps the others. "Daily" means only that: there is no
key merge or change detection between days.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.dated_tables import overwrite_table, read_day, replace_day
from marquee.operators.distribution import materialize
from marquee.operators.publication import publish
from marquee.plans import report
from marquee.schemas import INGEST_COLUMNS
from marquee.sources.tsv import read_extract

EXTRACT_ORDER = ("titles", "ratings", "credits", "aliases", "people")
REPORTS = ("top_titles", "top_title_credits", "top_title_aliases")


def full_refresh(spark: SparkSession, path: str, extract: str, table: str, run_instant) -> DataFrame:
    """Load an extract file as the run date's snapshot, replacing the whole table; returns the table."""
    overwrite_table(spark, read_extract(spark, path, extract), table, run_instant)
    return spark.table(table)


def daily_refresh(spark: SparkSession, path: str, extract: str, table: str, run_instant) -> DataFrame:
    """Load an extract file as the run date's day, keeping other days; returns the table."""
    replace_day(spark, read_extract(spark, path, extract), table, run_instant)
    return spark.table(table)


def stored_counts(spark: SparkSession, tables: dict[str, str], label: str) -> DataFrame:
    """Rows read back per stored table and load day: ``label``, row_count and the ingest columns."""
    parts = [
        spark.table(table).groupBy(*INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias(label), "row_count", *INGEST_COLUMNS)
        for name, table in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def publish_report(
    spark: SparkSession,
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    aliases: DataFrame,
    tables: dict[str, str],
    run_instant,
    k: int = report.TOP_K,
    title_type: str = report.MOVIE,
    join_partitions: int | None = None,
    keep_days: bool = False,
) -> DataFrame:
    """Store the top titles, their credits and their aliases under one run date.

    The top titles are computed once and written to the checkpoint folder, so
    all three tables use the same ranking. They become current in one step: a run
    that fails changes none of them (see ``marquee.operators.publication``).
    With ``keep_days`` the tables keep the reports of other run dates.
    ``tables`` maps each report name (``top_titles``, ``top_title_credits``,
    ``top_title_aliases``) to a table name. Returns the rows read back per table.
    """
    top = materialize(report.top_titles(titles, ratings, k=k, title_type=title_type, join_partitions=join_partitions))
    publish(spark, {tables[name]: rows for name, rows in report_outputs(top, credits, people, aliases).items()},
            report_log(tables), run_instant, keep_days)
    return stored_counts(spark, {name: tables[name] for name in REPORTS}, "report")


def report_outputs(top: DataFrame, credits: DataFrame, people: DataFrame, aliases: DataFrame) -> dict[str, DataFrame]:
    """The rows of each report table, given the stored top titles."""
    return dict(zip(REPORTS, (top, report.top_title_credits(top, credits, people), report.top_title_aliases(top, aliases)), strict=True))


def report_log(tables: dict[str, str]) -> str:
    """The log table that the report tables share."""
    return f"{tables['top_titles']}_log"


@dataclass(frozen=True)
class ReportParameters:
    """Parameters of a report run, as read from the job settings."""

    top_k: int = report.TOP_K
    title_type: str = report.MOVIE
    run_instant: str | None = None
    join_partitions: int | None = None
    reconcile_tolerance: int = 0


def _whole_number(text: str | None) -> int | None:
    text = (text or "").strip()
    return int(text) if text.isdigit() else None


def report_parameters(settings: DataFrame) -> ReportParameters:
    """Typed report parameters from a key/value settings table.

    The settings are cleaned first (trimmed keys and values, latest setting
    wins); keys are ``top_k``, ``title_type``, ``run_instance_time``,
    ``join_partitions`` and ``reconcile_tolerance``. A missing, empty or
    unusable value falls back to the default. Only the wanted keys reach the
    driver: a handful of rows.
    """
    from marquee.operators.settings import clean_settings

    wanted = ["top_k", "title_type", "run_instance_time", "join_partitions", "reconcile_tolerance"]
    values = {r.Field: r.FieldValue for r in clean_settings(settings).filter(F.col("Field").isin(wanted)).collect()}
    defaults = ReportParameters()
    top_k = _whole_number(values.get("top_k"))
    tolerance = _whole_number(values.get("reconcile_tolerance"))
    partitions = _whole_number(values.get("join_partitions"))
    return ReportParameters(
        top_k=top_k if top_k else defaults.top_k,
        title_type=values.get("title_type") or defaults.title_type,
        run_instant=values.get("run_instance_time") or None,
        join_partitions=partitions if partitions else None,
        reconcile_tolerance=tolerance if tolerance is not None else defaults.reconcile_tolerance,
    )


def publish_report_from_settings(
    spark: SparkSession,
    settings: DataFrame,
    titles: DataFrame,
    ratings: DataFrame,
    credits: DataFrame,
    people: DataFrame,
    aliases: DataFrame,
    tables: dict[str, str],
) -> DataFrame:
    """Publish the report with top-k, title type, run instant and join partitions from the settings."""
    params = report_parameters(settings)
    if params.run_instant is None:
        raise ValueError("the settings name no run_instance_time")
    return publish_report(spark, titles, ratings, credits, people, aliases, tables, params.run_instant,
                          k=params.top_k, title_type=params.title_type, join_partitions=params.join_partitions)


def nightly_catalog_run(
    spark: SparkSession,
    extract_paths: dict[str, str],
    extract_tables: dict[str, str],
    report_tables: dict[str, str],
    run_instant,
) -> DataFrame:
    """Full refresh of all five extracts under one run date, then the report from the stored day.

    ``extract_paths`` and ``extract_tables`` are keyed by extract name (titles,
    ratings, credits, aliases, people). Returns rows read back per stored table.
    """
    for extract in EXTRACT_ORDER:
        full_refresh(spark, extract_paths[extract], extract, extract_tables[extract], run_instant)
    stored = {
        e: read_day(spark, extract_tables[e], run_instant).drop(*INGEST_COLUMNS) for e in EXTRACT_ORDER
    }
    publish_report(
        spark,
        stored["titles"],
        stored["ratings"],
        stored["credits"],
        stored["people"],
        stored["aliases"],
        report_tables,
        run_instant,
    )
    all_tables = {e: extract_tables[e] for e in EXTRACT_ORDER}
    all_tables.update({r: report_tables[r] for r in REPORTS})
    return stored_counts(spark, all_tables, "table_name")
