"""Processing daily deliveries: line counts, validation, quarantine, the replay
into a dated table, the newest value per title and the changes they bring.

All functions take the delivery lines as a DataFrame with columns
``file_name``, ``delivered_at``, ``line_no``, ``line`` (see
``marquee.sources.deliveries``), whether they come from a table or from files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import within_tolerance
from marquee.operators.dated_tables import drop_partitions, quoted_table, replace_table, session_setting, sql_text, table_exists
from marquee.operators.distribution import materialize
from marquee.operators.profiles import same_names
from marquee.operators.ranking import MEAN, RANK, SCORE, top_k_per_group, with_group_mean, with_score
from marquee.schemas import INGEST_COLUMNS, TITLE_BASICS
from marquee.sources.deliveries import (
    BASICS_PREFIX,
    DELIVERY_KEY,
    RATINGS_PREFIX,
    business_date,
    data_lines,
    distinct_lines,
    file_kind,
    latest_only,
    parse_basics,
    parse_ratings,
    with_fields,
)

RATINGS_COLUMNS = ("tconst", "averageRating", "numVotes")
BASICS_COLUMNS = tuple(TITLE_BASICS.fieldNames())
REPLAY_COLUMNS = ("source_file", *RATINGS_COLUMNS, *INGEST_COLUMNS)
INT_MAX = 2147483647


def count_file_lines(lines: DataFrame) -> DataFrame:
    """Per delivery: all lines, and the data lines a load should yield (non-blank minus the header)."""
    counted = with_fields(distinct_lines(lines)).groupBy(*DELIVERY_KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count(F.when(~F.col("_blank"), 1)) - 1).alias("data_lines"),
    )
    return counted.select("file_name", "delivered_at", "lines", F.col("data_lines").cast("bigint"))


def _integer_within(field: Column, low: int, high: int, signed: bool) -> Column:
    """The text is an integer (with an optional sign when ``signed``) between ``low`` and ``high``."""
    pattern = r"^[+-]?[0-9]+$" if signed else r"^[0-9]+$"
    number = field.try_cast("double")
    return field.rlike(pattern) & (number >= low) & (number <= high)


def _raw(i: int) -> Column:
    return F.get(F.col("_fields"), i)


def ratings_problem() -> Column:
    """Why a ratings data line is malformed, or NULL when it loads cleanly."""
    rating, votes = _raw(1), _raw(2)
    return (
        F.when(F.size("_fields") != 3, "field_count")
        .when((rating != "\\N") & ~rating.rlike(r"^[0-9]+(\.[0-9])?$"), "bad_rating")
        .when((votes != "\\N") & ~_integer_within(votes, 0, INT_MAX, signed=False), "bad_votes")
    )


def basics_problem() -> Column:
    """Why a title data line is malformed, or NULL when it loads cleanly."""
    adult, runtime = _raw(4), _raw(7)
    return (
        F.when(F.size("_fields") != 9, "field_count")
        .when((adult != "\\N") & ~_integer_within(adult, -32768, 32767, signed=True), "bad_is_adult")
        .when((runtime != "\\N") & ~_integer_within(runtime, -INT_MAX - 1, INT_MAX, signed=True), "bad_runtime")
    )


def classify_ratings_lines(lines: DataFrame) -> DataFrame:
    """Ratings data lines with ``reason`` (NULL when well formed) and typed fields."""
    from marquee.sources.deliveries import typed_field
    from marquee.schemas import TITLE_RATINGS

    rows = data_lines(lines, RATINGS_PREFIX).withColumn("reason", ratings_problem())
    fields = [typed_field(i, f.dataType).alias(f.name) for i, f in enumerate(TITLE_RATINGS.fields)]
    return rows.select("file_name", "delivered_at", "line_no", "line", "reason", *fields)


def quarantine_malformed_lines(lines: DataFrame) -> DataFrame:
    """Malformed ratings data lines with the reason, one row per line."""
    classified = classify_ratings_lines(lines)
    return classified.filter(F.col("reason").isNotNull()).select(
        "file_name", "delivered_at", "line_no", "line", "reason"
    )


def loadable_ratings(lines: DataFrame) -> DataFrame:
    """Well-formed ratings data lines as typed rows; never a line that is quarantined."""
    classified = classify_ratings_lines(lines)
    return classified.filter(F.col("reason").isNull()).select(
        "file_name", "delivered_at", "line_no", *RATINGS_COLUMNS
    )


def read_well_formed_ratings(lines: DataFrame) -> DataFrame:
    """Well-formed ratings rows of every delivery; a malformed line gives no row, whatever columns are read."""
    return loadable_ratings(lines).drop("line_no")


def validate_delivery_files(lines: DataFrame) -> DataFrame:
    """Per delivery: kind, header check, data lines and malformed data lines."""
    rows = with_fields(distinct_lines(lines)).withColumn("kind", file_kind())
    expected = (
        F.when(F.col("kind") == "ratings", F.lit("\t".join(RATINGS_COLUMNS).lower()))
        .when(F.col("kind") == "basics", F.lit("\t".join(BASICS_COLUMNS).lower()))
    )
    problem = F.when(F.col("kind") == "ratings", ratings_problem()).when(F.col("kind") == "basics", basics_problem())
    is_data = (F.col("line_no") > 1) & ~F.col("_blank")
    summary = rows.groupBy(*DELIVERY_KEY, "kind").agg(
        F.coalesce(F.max(F.when(F.col("line_no") == 1, F.lower("_text") == expected)), F.lit(False)).alias("header_ok"),
        (F.count(F.when(~F.col("_blank"), 1)) - 1).cast("bigint").alias("data_lines"),
        F.count(F.when(is_data & problem.isNotNull(), 1)).cast("bigint").alias("malformed_lines"),
    )
    return summary.select("file_name", "delivered_at", "kind", "header_ok", "data_lines", "malformed_lines")


def parse_ratings_deliveries(lines: DataFrame) -> DataFrame:
    """Every ratings data line of every delivery, typed, with its delivery."""
    return parse_ratings(lines)


def parse_basics_deliveries(lines: DataFrame) -> DataFrame:
    """Every title data line of every delivery, typed, with its delivery."""
    return parse_basics(lines)


def latest_ratings_rows(lines: DataFrame) -> DataFrame:
    """Parsed ratings rows of the latest delivery of each file, with line number and business date."""
    rows = parse_ratings(latest_only(lines.filter(F.col("file_name").startswith(RATINGS_PREFIX))),
                         keep=("file_name", "delivered_at", "line_no"))
    return rows.withColumn("business_date", business_date())


def latest_rating_per_title(lines: DataFrame) -> DataFrame:
    """The newest delivered rating of every title.

    Only the latest delivery of each file counts. Per title the row of the
    latest business day wins, then the latest delivery, then the largest line
    number, then the last file name; its values win even when NULL. The winner is chosen by a max over
    an ordering struct, which Spark combines map-side.
    """
    rows = latest_ratings_rows(lines).filter(F.col("tconst").isNotNull())
    order = F.struct("business_date", "delivered_at", "line_no", "file_name")
    best = rows.groupBy("tconst").agg(
        F.max_by(F.struct("averageRating", "numVotes", "business_date"), order).alias("_best")
    )
    return best.select("tconst", "_best.averageRating", "_best.numVotes", "_best.business_date")


def replay_rows(lines: DataFrame) -> DataFrame:
    """The rows a replay of all ratings deliveries leaves: the latest delivery of each file
    name, stamped with its business day and source file."""
    rows = latest_ratings_rows(lines)
    day = F.col("business_date")
    return rows.select(
        F.col("file_name").alias("source_file"),
        *RATINGS_COLUMNS,
        F.date_format(day, "yyyy").alias("IngestYear"),
        F.date_format(day, "MM").alias("IngestMonth"),
        F.date_format(day, "dd").alias("IngestDay"),
    )


def clear_withdrawn_files(spark: SparkSession, lines: DataFrame, table: str) -> None:
    """Drop the stored rows of ratings files whose latest delivery in ``lines`` has no data rows.

    Such a delivery withdraws all its file held, but leaves no rows to overwrite the
    old ones with. The list holds one name for each empty file, no rows.
    """
    if not table_exists(spark, table):
        return
    latest = latest_only(lines.filter(F.col("file_name").startswith(RATINGS_PREFIX)))
    filled = latest_ratings_rows(lines).select("file_name").distinct()
    empty = latest.select("file_name").distinct().join(filled, "file_name", "left_anti")
    parts = [
        f"PARTITION (IngestYear = '{r.day:%Y}', IngestMonth = '{r.day:%m}', IngestDay = '{r.day:%d}', "
        f"source_file = {sql_text(r.file_name)})"
        for r in empty.withColumn("day", business_date()).filter("day IS NOT NULL").collect()
    ]
    if parts:
        spark.sql(f"ALTER TABLE {quoted_table(table)} DROP IF EXISTS {', '.join(parts)}")


def apply_deliveries(spark: SparkSession, rows: DataFrame, files: DataFrame, table: str, fmt: str = "orc") -> None:
    """Write replayed ratings rows into a dated table, replacing the earlier rows of ``files``.

    ``files`` has the names (``source_file``) of all applied files, also of those without rows. The table is partitioned by IngestYear, IngestMonth and IngestDay: the days of
    the files are written anew with the rows of their other files, so thousands of small
    files a day make no folders of their own. Applying the same deliveries again changes nothing.
    """
    parts = list(INGEST_COLUMNS)
    rows = rows.select("source_file", *RATINGS_COLUMNS, *parts)
    if not table_exists(spark, table):
        rows.hint("rebalance", *parts).write.format(fmt).partitionBy(*parts).saveAsTable(table)
        return
    files = materialize(files.select("source_file").distinct())
    day = F.coalesce(F.concat_ws("-", *parts), F.lit(""))
    named = F.coalesce(F.date_format(business_date("source_file"), "yyyy-MM-dd"), F.lit(""))
    days = [r.day for r in files.select(named.alias("day")).distinct().collect()]  # bounded by the calendar
    stored = spark.table(table).select(*rows.columns).filter(day.isin(days))
    applied = materialize(stored.join(files, "source_file", "left_anti").select(*rows.columns).unionByName(rows))
    filled = {r.day for r in applied.select(day.alias("day")).distinct().collect()}
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        applied.select(*spark.table(table).columns).hint("rebalance", *parts).write.insertInto(table, overwrite=True)
    emptied = set(days) - filled
    if emptied:
        drop_partitions(spark, table, lambda partition: "-".join(partition[c] for c in parts) in emptied)


def _applied(table: str) -> str:
    return f"{table}_applied"


def not_superseded(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """``lines`` without the deliveries that are older than one of the same file applied to ``table`` before.

    The instants come from a table beside it with one row for each applied delivery, so
    that also a delivery without rows counts. The newest one itself may be applied again.
    """
    if not table_exists(spark, _applied(table)):
        return lines
    newest = spark.table(_applied(table)).groupBy("file_name").agg(F.max("delivered_at").alias("_newest"))
    known = lines.select(*DELIVERY_KEY).distinct().join(newest, "file_name")
    return lines.join(materialize(known.filter("delivered_at < _newest").select(*DELIVERY_KEY)), list(DELIVERY_KEY), "left_anti")


def record_applied(lines: DataFrame, table: str) -> None:
    """Note the newest delivery of each file in ``lines`` as applied to ``table``; call it once its rows are written."""
    lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at")).coalesce(1).write.mode("append").saveAsTable(_applied(table))


def read_replayed(spark: SparkSession, table: str) -> DataFrame:
    """A replayed ratings table with its columns in report order.

    A stream writes in a session of its own, so the files that this one listed before may be gone.
    """
    spark.catalog.refreshTable(quoted_table(table))
    return spark.table(table).select(*REPLAY_COLUMNS)


def replay_ratings_deliveries(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Load every ratings delivery into ``table`` as its business day; a redelivery replaces
    the earlier rows of its file, also when it holds none. Returns the table read back.

    Deliveries may come in any order and over several calls: an older one never replaces a
    newer one, and applying the same ones again changes nothing."""
    lines = not_superseded(spark, lines.filter(F.col("file_name").startswith(RATINGS_PREFIX)), table)
    files = lines.select(F.col("file_name").alias("source_file"))
    apply_deliveries(spark, replay_rows(lines), files, table)
    record_applied(lines, table)
    return read_replayed(spark, table)


def split_ratings_lines(spark: SparkSession, lines: DataFrame, loaded_table: str, quarantine_table: str) -> DataFrame:
    """Store well-formed ratings rows in one table and malformed lines in another, replacing both.

    Every data line is judged once, so none is in both. Returns the quarantine read back."""
    classified = materialize(classify_ratings_lines(lines))
    good, bad = classified.filter("reason IS NULL"), classified.filter("reason IS NOT NULL")
    replace_table(spark, good.select("file_name", "delivered_at", "line_no", *RATINGS_COLUMNS), loaded_table)
    replace_table(spark, bad.select("file_name", "delivered_at", "line_no", "line", "reason"), quarantine_table)
    return spark.table(quarantine_table)


def archive_lines(spark: SparkSession, lines: DataFrame, table: str) -> DataFrame:
    """Add every line of the files that ``table`` does not hold yet, and the number of the run; returns the table.

    Each run writes its own partition and counts as done once that is complete, so a
    failed run leaves no file in part. A run without new files adds nothing."""
    run = 1
    if table_exists(spark, table):
        stored = spark.table(table)
        lines = lines.join(stored.select(*DELIVERY_KEY).distinct(), list(DELIVERY_KEY), "left_anti")
        run = (stored.agg(F.max("run")).first()[0] or 0) + 1
    added = materialize(lines.withColumn("run", F.lit(run)))
    added.write.mode("append").partitionBy("run").saveAsTable(table)
    return spark.table(table)


def merge_ratings(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Current ratings updated by key: delivered values win (even NULL), new keys are added.

    ``delivered`` holds one row per ``tconst`` (as ``latest_rating_per_title``).
    """
    cur = current.select(
        "tconst",
        F.col("averageRating").cast("decimal(38,18)").alias("_cur_rating"),
        F.col("numVotes").alias("_cur_votes"),
        (F.col("source") if "source" in current.columns else F.lit("extract")).alias("_cur_source"),
    )
    new = delivered.select(
        "tconst",
        F.col("averageRating").cast("decimal(38,18)").alias("_new_rating"),
        F.col("numVotes").alias("_new_votes"),
        F.lit(True).alias("_delivered"),
    )
    merged = cur.join(new, "tconst", "full_outer")
    hit = F.col("_delivered").isNotNull()
    return merged.select(
        "tconst",
        F.when(hit, F.col("_new_rating")).otherwise(F.col("_cur_rating")).alias("averageRating"),
        F.when(hit, F.col("_new_votes")).otherwise(F.col("_cur_votes")).alias("numVotes"),
        F.when(hit, F.lit("delivery")).otherwise(F.col("_cur_source")).alias("source"),
    )


def upsert_ratings_table(spark: SparkSession, table: str, delivered: DataFrame) -> DataFrame:
    """Merge delivered ratings into a stored current-ratings table, in place; returns it read back.

    The merged rows take the table's place only once they are written in full.
    """
    replace_table(spark, merge_ratings(spark.table(table), delivered), table)
    return spark.table(table)


def _day_values(lines: DataFrame) -> DataFrame:
    """Per title and business day, the row of that day's latest delivery with the largest line number."""
    rows = latest_ratings_rows(lines).filter(F.col("tconst").isNotNull())
    order = F.struct("delivered_at", "line_no", "file_name")
    best = rows.groupBy("tconst", "business_date").agg(
        F.max_by(F.struct("averageRating", "numVotes"), order).alias("_v")
    )
    return best.select("tconst", "business_date", "_v.averageRating", "_v.numVotes")


def ratings_day_changes(lines: DataFrame) -> DataFrame:
    """For each title and delivered day, the change since the previous day it was delivered."""
    days = _day_values(lines)
    w = Window.partitionBy("tconst").orderBy("business_date")
    with_prev = days.select(
        "tconst",
        "business_date",
        F.lag("business_date").over(w).alias("prev_date"),
        F.lag("averageRating").over(w).alias("prev_rating"),
        F.lag("numVotes").over(w).alias("prev_votes"),
        F.col("averageRating").alias("rating"),
        F.col("numVotes").alias("votes"),
    ).filter(F.col("prev_date").isNotNull())
    return with_prev.select(
        "tconst", "business_date", "prev_date", "prev_rating", "prev_votes", "rating", "votes",
        (~F.col("rating").eqNullSafe(F.col("prev_rating"))).alias("rating_changed"),
        (F.col("votes").cast("bigint") - F.col("prev_votes").cast("bigint")).alias("votes_delta"),
    )


def reconcile_replay(lines: DataFrame, replayed: DataFrame, tolerance: int = 0) -> DataFrame:
    """Each ratings delivery against the rows its file holds in the replayed table."""
    ratings_lines = lines.filter(F.col("file_name").startswith(RATINGS_PREFIX))
    files = count_file_lines(ratings_lines).withColumn(
        "superseded",
        F.col("delivered_at") < F.max("delivered_at").over(Window.partitionBy("file_name")),
    ).withColumn("business_date", business_date())
    stored = replayed.groupBy("source_file", *INGEST_COLUMNS).agg(F.count(F.lit(1)).alias("table_count"))
    stored = stored.select(
        F.col("source_file").alias("file_name"),
        F.to_date(F.concat_ws("-", *INGEST_COLUMNS)).alias("business_date"),
        "table_count",
    )
    joined = files.join(stored, ["file_name", "business_date"], "left")
    table_count = F.coalesce(F.col("table_count"), F.lit(0)).cast("bigint")
    return joined.select(
        "file_name", "delivered_at", "superseded",
        F.col("data_lines").alias("file_count"),
        table_count.alias("table_count"),
        within_tolerance(F.col("data_lines"), table_count, tolerance).alias("matches"),
    )


def top_titles_per_load_day(lines: DataFrame, titles: DataFrame, title_type: str = "movie", k: int = 20) -> DataFrame:
    """The top-k ranking recomputed for every delivered business day from that day's ratings."""
    days = _day_values(lines)
    kind = titles.filter(F.col("titleType") == title_type).select("tconst")
    rated = days.join(kind, "tconst")
    scored = with_score(with_group_mean(rated, "business_date"))
    return top_k_per_group(scored, ["business_date"], k).select("business_date", "tconst", MEAN, SCORE, RANK)


def newest_delivered_titles(lines: DataFrame) -> DataFrame:
    """The delivered row of each title that counts, as ``tconst`` and a struct ``_d`` with its day and other columns."""
    rows = parse_basics(latest_only(lines.filter(F.col("file_name").startswith(BASICS_PREFIX))),
                        keep=("file_name", "delivered_at", "line_no"))
    rows = rows.withColumn("business_date", business_date()).filter(F.col("tconst").isNotNull())
    others = [c for c in BASICS_COLUMNS if c != "tconst"]
    order = F.struct("business_date", "line_no", "delivered_at", "file_name")
    return rows.groupBy("tconst").agg(F.max_by(F.struct("business_date", *others), order).alias("_d"))


def reregistered_titles(lines: DataFrame, titles: DataFrame, aliases: DataFrame) -> DataFrame:
    """Delivered titles with an unknown id, and the catalogue titles that share a name with them."""
    new = newest_delivered_titles(lines).join(titles.select("tconst"), "tconst", "left_anti").select("tconst", "_d.*")
    return same_names(new, titles, aliases)


def title_changes_from_deliveries(lines: DataFrame, titles: DataFrame) -> DataFrame:
    """Each delivered title against the title extract: 'new', 'changed' (with the columns) or 'same'."""
    best = newest_delivered_titles(lines)
    others = [c for c in BASICS_COLUMNS if c != "tconst"]
    known = titles.select("tconst", *[F.col(c).alias(f"_old_{c}") for c in others], F.lit(True).alias("_known"))
    joined = best.join(known, "tconst", "left")
    differs = F.filter(
        F.array(*[F.when(~F.col(f"_d.{c}").eqNullSafe(F.col(f"_old_{c}")), F.lit(c)) for c in others]),
        lambda x: x.isNotNull(),
    )
    is_new = F.col("_known").isNull()
    kind = F.when(is_new, "new").when(F.size(differs) > 0, "changed").otherwise("same")
    return joined.select(
        "tconst",
        F.col("_d.business_date").alias("business_date"),
        kind.alias("change_kind"),
        F.when(is_new, F.array().cast(T.ArrayType(T.StringType()))).otherwise(differs).alias("changed_columns"),
    )


def daily_line_counts(lines: DataFrame, close_after_days: int = 4) -> DataFrame:
    """Per business day: deliveries that landed before the day closed, their data lines, and
    the deliveries dropped as too late. Days without a counted delivery are left out."""
    files = count_file_lines(lines).withColumn("business_date", business_date())
    closes = F.to_timestamp_ntz(F.col("business_date")) + F.make_dt_interval(days=F.lit(close_after_days))
    on_time = F.col("delivered_at") < closes
    totals = files.groupBy("business_date").agg(
        F.count(F.when(on_time, 1)).alias("files"),
        F.coalesce(F.sum(F.when(on_time, F.col("data_lines"))), F.lit(0)).cast("bigint").alias("data_lines"),
        F.count(F.when(~on_time, 1)).alias("late_dropped"),
    )
    return totals.filter(F.col("files") > 0)


def top_titles_with_deliveries(lines: DataFrame, titles: DataFrame, ratings: DataFrame, k: int = 20) -> DataFrame:
    """The top titles over the extract ratings merged with the newest delivered ones."""
    from marquee.plans import report

    merged = merge_ratings(ratings, latest_rating_per_title(lines))
    top = report.top_titles(titles, merged.select("tconst", "averageRating", "numVotes"), k=k)
    return top.select("tconst", "averageRating", "numVotes", MEAN, SCORE, RANK)


# Delivery cadence of each file kind in days: ratings daily, titles weekly.
CADENCE_DAYS = {"ratings": 1, "basics": 7}


def missing_delivery_days(lines: DataFrame, cadence_days: dict[str, int] | None = None) -> DataFrame:
    """Business days without any delivered file, per file kind.

    Expected days run from each kind's first to its last delivered business
    day in steps of the kind's cadence. The calendar is generated from two
    dates per kind, so it grows with the span of days, not with the data.
    """
    cadence_days = cadence_days or CADENCE_DAYS
    cadence = F.create_map(*[x for kind, days in cadence_days.items() for x in (F.lit(kind), F.lit(days))])
    delivered = lines.select("file_name").distinct().select(
        file_kind().alias("kind"), business_date().alias("business_date")
    ).filter(F.col("kind").isNotNull() & F.col("business_date").isNotNull()).distinct()
    spans = delivered.groupBy("kind").agg(F.min("business_date").alias("_first"), F.max("business_date").alias("_last"))
    step = F.make_interval(days=F.element_at(cadence, F.col("kind")))
    calendar = spans.select("kind", F.explode(F.sequence("_first", "_last", step)).alias("business_date"))
    return calendar.join(delivered, ["kind", "business_date"], "left_anti")


def late_deliveries(lines: DataFrame, due_hours: int = 30) -> DataFrame:
    """Every delivery with its lateness against business day + ``due_hours`` and its delivery number."""
    files = lines.select(*DELIVERY_KEY).distinct().withColumn("business_date", business_date())
    due = F.to_timestamp_ntz(F.col("business_date")) + F.make_dt_interval(hours=F.lit(due_hours))
    lateness = F.timestamp_diff("MICROSECOND", due, F.col("delivered_at")).cast("double") / 3.6e9
    number = F.row_number().over(Window.partitionBy("file_name").orderBy("delivered_at"))
    return files.select(
        "file_name", "delivered_at", "business_date",
        lateness.alias("lateness_hours"),
        (F.col("delivered_at") > due).alias("is_late"),
        number.cast("int").alias("delivery_no"),
    )


# Expected-result SQL (DuckDB dialect) over the delivery lines, used to test the jobs.
_LINES_SQL = r"""
WITH l AS (
  SELECT DISTINCT file_name, delivered_at, line_no, line FROM delivery_lines
), t AS (
  SELECT *, regexp_replace(line, '\r$', '') AS text FROM l
), f AS (
  SELECT *, text = '' AS blank, string_split(text, chr(9)) AS fields,
         CAST(regexp_extract(file_name, '\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.', 1) AS DATE) AS business_date
  FROM t
)
"""

COUNT_FILE_LINES_SQL = _LINES_SQL + """
SELECT file_name, delivered_at, count(*) AS lines, count(*) FILTER (WHERE NOT blank) - 1 AS data_lines
FROM f GROUP BY file_name, delivered_at
"""

_RATINGS_ROWS_SQL = _LINES_SQL + r""", r AS (
  SELECT file_name, delivered_at, line_no, business_date,
         CASE WHEN fields[1] IN ('\N', '') THEN NULL ELSE fields[1] END AS tconst,
         CASE WHEN fields[2] IN ('\N', '') THEN NULL
              WHEN regexp_full_match(fields[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
              THEN TRY_CAST(fields[2] AS DECIMAL(38,18)) END AS averageRating,
         CASE WHEN fields[3] IN ('\N', '') THEN NULL
              WHEN regexp_full_match(fields[3], '[+-]?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END AS numVotes
  FROM f WHERE file_name LIKE 'title.ratings.%' AND line_no > 1 AND NOT blank
)
"""

PARSE_RATINGS_DELIVERIES_SQL = _RATINGS_ROWS_SQL + """
SELECT file_name, delivered_at, tconst, averageRating, numVotes FROM r
"""

QUARANTINE_MALFORMED_LINES_SQL = _LINES_SQL + r""", q AS (
  SELECT file_name, delivered_at, line_no, line,
         CASE WHEN len(fields) <> 3 THEN 'field_count'
              WHEN fields[2] <> '\N' AND NOT regexp_full_match(fields[2], '[0-9]+(\.[0-9])?') THEN 'bad_rating'
              WHEN fields[3] <> '\N' AND NOT (regexp_full_match(fields[3], '[0-9]+')
                   AND TRY_CAST(fields[3] AS DOUBLE) <= 2147483647) THEN 'bad_votes' END AS reason
  FROM f WHERE file_name LIKE 'title.ratings.%' AND line_no > 1 AND NOT blank
)
SELECT * FROM q WHERE reason IS NOT NULL
"""

LATEST_RATING_PER_TITLE_SQL = _RATINGS_ROWS_SQL + """, latest AS (
  SELECT * FROM r WHERE (file_name, delivered_at) IN
    (SELECT (file_name, max(delivered_at)) FROM delivery_lines GROUP BY file_name)
)
SELECT tconst, w.r AS averageRating, w.v AS numVotes, w.d AS business_date
FROM (SELECT tconst, arg_max({'r': averageRating, 'v': numVotes, 'd': business_date},
                             (business_date, delivered_at, line_no, file_name)) AS w
      FROM latest WHERE tconst IS NOT NULL GROUP BY tconst)
"""

UPSERT_CURRENT_RATINGS_SQL = f"""
WITH d AS ({LATEST_RATING_PER_TITLE_SQL})
SELECT coalesce(d.tconst, c.tconst) AS tconst,
       CASE WHEN d.tconst IS NOT NULL THEN d.averageRating ELSE CAST(c.averageRating AS DECIMAL(38,18)) END
         AS averageRating,
       CASE WHEN d.tconst IS NOT NULL THEN d.numVotes ELSE c.numVotes END AS numVotes,
       CASE WHEN d.tconst IS NOT NULL THEN 'delivery' ELSE 'extract' END AS source
FROM title_ratings c FULL OUTER JOIN d ON c.tconst = d.tconst
"""

RATINGS_DAY_CHANGES_SQL = _RATINGS_ROWS_SQL + """, latest AS (
  SELECT * FROM r WHERE (file_name, delivered_at) IN
    (SELECT (file_name, max(delivered_at)) FROM delivery_lines GROUP BY file_name)
), days AS (
  SELECT tconst, business_date, w.r AS rating, w.v AS votes
  FROM (SELECT tconst, business_date,
               arg_max({'r': averageRating, 'v': numVotes}, (delivered_at, line_no, file_name)) AS w
        FROM latest WHERE tconst IS NOT NULL GROUP BY tconst, business_date)
), w AS (
  SELECT tconst, business_date,
         lag(business_date) OVER (PARTITION BY tconst ORDER BY business_date) AS prev_date,
         lag(rating) OVER (PARTITION BY tconst ORDER BY business_date) AS prev_rating,
         lag(votes) OVER (PARTITION BY tconst ORDER BY business_date) AS prev_votes,
         rating, votes
  FROM days
)
SELECT tconst, business_date, prev_date, prev_rating, prev_votes, rating, votes,
       rating IS DISTINCT FROM prev_rating AS rating_changed,
       CAST(votes AS BIGINT) - CAST(prev_votes AS BIGINT) AS votes_delta
FROM w WHERE prev_date IS NOT NULL
"""

LATE_DELIVERIES_SQL = _LINES_SQL + """, d AS (SELECT DISTINCT file_name, delivered_at, business_date FROM f)
SELECT file_name, delivered_at, business_date,
       epoch_us(delivered_at - (CAST(business_date AS TIMESTAMP) + INTERVAL 30 HOUR)) / 3.6e9 AS lateness_hours,
       delivered_at > CAST(business_date AS TIMESTAMP) + INTERVAL 30 HOUR AS is_late,
       CAST(row_number() OVER (PARTITION BY file_name ORDER BY delivered_at) AS INTEGER) AS delivery_no
FROM d
"""

DAILY_LINE_COUNTS_SQL = _LINES_SQL + """
, d AS (
  SELECT file_name, delivered_at, any_value(business_date) AS business_date,
         count(*) FILTER (WHERE NOT blank) - 1 AS data_lines
  FROM f GROUP BY file_name, delivered_at
), c AS (
  SELECT *, delivered_at < CAST(business_date AS TIMESTAMP) + INTERVAL 4 DAY AS on_time FROM d
)
SELECT business_date, count(*) FILTER (WHERE on_time) AS files,
       coalesce(sum(data_lines) FILTER (WHERE on_time), 0) AS data_lines,
       count(*) FILTER (WHERE NOT on_time) AS late_dropped
FROM c GROUP BY business_date HAVING count(*) FILTER (WHERE on_time) > 0
"""

MISSING_DELIVERY_DAYS_SQL = r"""
WITH d AS (
  SELECT DISTINCT CASE WHEN file_name LIKE 'title.ratings.%' THEN 'ratings'
                       WHEN file_name LIKE 'title.basics.%' THEN 'basics' END AS kind,
         CAST(regexp_extract(file_name, '\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.', 1) AS DATE) AS business_date
  FROM delivery_lines
), s AS (
  SELECT kind, min(business_date) AS f, max(business_date) AS l,
         CASE kind WHEN 'ratings' THEN 1 ELSE 7 END AS step
  FROM d WHERE kind IS NOT NULL GROUP BY kind
), c AS (
  SELECT kind, CAST(unnest(generate_series(f, l, to_days(step))) AS DATE) AS business_date FROM s
)
SELECT kind, business_date FROM c
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.kind = c.kind AND d.business_date = c.business_date)
"""

_BASICS_ROWS_SQL = _LINES_SQL + r""", b AS (
  SELECT file_name, delivered_at, line_no, business_date,
         CASE WHEN fields[1] IN ('\N', '') THEN NULL ELSE fields[1] END AS tconst,
         CASE WHEN fields[2] IN ('\N', '') THEN NULL ELSE fields[2] END AS titleType,
         CASE WHEN fields[3] IN ('\N', '') THEN NULL ELSE fields[3] END AS primaryTitle,
         CASE WHEN fields[4] IN ('\N', '') THEN NULL ELSE fields[4] END AS originalTitle,
         CASE WHEN fields[5] IN ('\N', '') THEN NULL
              WHEN regexp_full_match(fields[5], '[+-]?[0-9]+') THEN TRY_CAST(fields[5] AS SMALLINT) END AS isAdult,
         CASE WHEN fields[6] IN ('\N', '') THEN NULL ELSE fields[6] END AS startYear,
         CASE WHEN fields[7] IN ('\N', '') THEN NULL ELSE fields[7] END AS endYear,
         CASE WHEN fields[8] IN ('\N', '') THEN NULL
              WHEN regexp_full_match(fields[8], '[+-]?[0-9]+') THEN TRY_CAST(fields[8] AS INTEGER) END AS runtimeMinutes,
         CASE WHEN fields[9] IN ('\N', '') THEN NULL ELSE fields[9] END AS genres
  FROM f WHERE file_name LIKE 'title.basics.%' AND line_no > 1 AND NOT blank
)
"""

PARSE_BASICS_DELIVERIES_SQL = _BASICS_ROWS_SQL + """
SELECT file_name, delivered_at, tconst, titleType, primaryTitle, originalTitle, isAdult, startYear, endYear,
       runtimeMinutes, genres
FROM b
"""

VALIDATE_DELIVERY_FILES_SQL = _LINES_SQL + r""", k AS (
  SELECT *, CASE WHEN file_name LIKE 'title.ratings.%' THEN 'ratings'
                 WHEN file_name LIKE 'title.basics.%' THEN 'basics' END AS kind
  FROM f
), m AS (
  SELECT *,
    CASE kind
      WHEN 'ratings' THEN len(fields) <> 3
        OR (fields[2] <> '\N' AND NOT regexp_full_match(fields[2], '[0-9]+(\.[0-9])?'))
        OR (fields[3] <> '\N' AND NOT (regexp_full_match(fields[3], '[0-9]+')
                                       AND TRY_CAST(fields[3] AS DOUBLE) <= 2147483647))
      WHEN 'basics' THEN len(fields) <> 9
        OR (fields[5] <> '\N' AND NOT (regexp_full_match(fields[5], '[+-]?[0-9]+')
                                       AND TRY_CAST(fields[5] AS DOUBLE) BETWEEN -32768 AND 32767))
        OR (fields[8] <> '\N' AND NOT (regexp_full_match(fields[8], '[+-]?[0-9]+')
                                       AND TRY_CAST(fields[8] AS DOUBLE) BETWEEN -2147483648 AND 2147483647))
    END AS bad,
    CASE kind
      WHEN 'ratings' THEN 'tconst' || chr(9) || 'averagerating' || chr(9) || 'numvotes'
      WHEN 'basics' THEN 'tconst' || chr(9) || 'titletype' || chr(9) || 'primarytitle' || chr(9) || 'originaltitle'
                         || chr(9) || 'isadult' || chr(9) || 'startyear' || chr(9) || 'endyear' || chr(9)
                         || 'runtimeminutes' || chr(9) || 'genres'
    END AS expected
  FROM k
)
SELECT file_name, delivered_at, kind,
       coalesce(bool_or(CASE WHEN line_no = 1 THEN lower(text) = expected END), false) AS header_ok,
       count(*) FILTER (WHERE NOT blank) - 1 AS data_lines,
       count(*) FILTER (WHERE line_no > 1 AND NOT blank AND bad) AS malformed_lines
FROM m GROUP BY file_name, delivered_at, kind
"""

LATEST_RATINGS_ROWS_SQL = _RATINGS_ROWS_SQL + """, latest AS (
  SELECT * FROM r WHERE (file_name, delivered_at) IN
    (SELECT (file_name, max(delivered_at)) FROM delivery_lines GROUP BY file_name)
)
"""

REPLAY_RATINGS_DELIVERIES_SQL = LATEST_RATINGS_ROWS_SQL + """
SELECT file_name AS source_file, tconst, averageRating, numVotes,
       strftime(business_date, '%Y') AS IngestYear, strftime(business_date, '%m') AS IngestMonth,
       strftime(business_date, '%d') AS IngestDay
FROM latest
"""

RECONCILE_ALL_DELIVERIES_SQL = LATEST_RATINGS_ROWS_SQL + """, stored AS (
  SELECT file_name, business_date, count(*) AS n FROM latest GROUP BY file_name, business_date
), d AS (
  SELECT file_name, delivered_at, any_value(business_date) AS business_date,
         count(*) FILTER (WHERE NOT blank) - 1 AS data_lines
  FROM f WHERE file_name LIKE 'title.ratings.%' GROUP BY file_name, delivered_at
)
SELECT d.file_name, d.delivered_at,
       d.delivered_at < max(d.delivered_at) OVER (PARTITION BY d.file_name) AS superseded,
       d.data_lines AS file_count, coalesce(s.n, 0) AS table_count,
       abs(d.data_lines - coalesce(s.n, 0)) <= 0 AS matches
FROM d LEFT JOIN stored s ON s.file_name = d.file_name AND s.business_date = d.business_date
"""

TOP_TITLES_PER_LOAD_DAY_SQL = LATEST_RATINGS_ROWS_SQL + """, days AS (
  SELECT tconst, business_date, w.r AS rating, w.v AS votes
  FROM (SELECT tconst, business_date,
               arg_max({'r': averageRating, 'v': numVotes}, (delivered_at, line_no, file_name)) AS w
        FROM latest WHERE tconst IS NOT NULL GROUP BY tconst, business_date)
), rated AS (
  SELECT d.* FROM days d JOIN title_basics t ON d.tconst = t.tconst WHERE t.titleType = 'movie'
), scored AS (
  SELECT *, avg(votes) OVER (PARTITION BY business_date) AS averageNumberOfVotes,
         CASE WHEN rating <> 0 THEN CAST(votes AS DOUBLE) / CAST(rating AS DOUBLE) END
           * avg(votes) OVER (PARTITION BY business_date) AS score,
         CASE WHEN rating <> 0 THEN CAST(votes AS DOUBLE) * 10 / round(rating * 10) END AS rank_key
  FROM rated
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY business_date
             ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END DESC NULLS LAST, tconst)
             AS INTEGER) AS scoreRank
  FROM scored
)
SELECT business_date, tconst, averageNumberOfVotes, score, scoreRank FROM ranked WHERE scoreRank <= 20
"""

TITLE_CHANGES_FROM_DELIVERIES_SQL = _BASICS_ROWS_SQL + """, latest AS (
  SELECT * FROM b WHERE (file_name, delivered_at) IN
    (SELECT (file_name, max(delivered_at)) FROM delivery_lines GROUP BY file_name)
), best AS (
  SELECT tconst, arg_max({'d': business_date, 'titleType': titleType, 'primaryTitle': primaryTitle,
                          'originalTitle': originalTitle, 'isAdult': isAdult, 'startYear': startYear,
                          'endYear': endYear, 'runtimeMinutes': runtimeMinutes, 'genres': genres},
                         (business_date, line_no, delivered_at, file_name)) AS w
  FROM latest WHERE tconst IS NOT NULL GROUP BY tconst
), cmp AS (
  SELECT b.tconst, b.w.d AS business_date, t.tconst IS NULL AS is_new,
         list_filter([
           CASE WHEN b.w.titleType IS DISTINCT FROM t.titleType THEN 'titleType' END,
           CASE WHEN b.w.primaryTitle IS DISTINCT FROM t.primaryTitle THEN 'primaryTitle' END,
           CASE WHEN b.w.originalTitle IS DISTINCT FROM t.originalTitle THEN 'originalTitle' END,
           CASE WHEN b.w.isAdult IS DISTINCT FROM t.isAdult THEN 'isAdult' END,
           CASE WHEN b.w.startYear IS DISTINCT FROM t.startYear THEN 'startYear' END,
           CASE WHEN b.w.endYear IS DISTINCT FROM t.endYear THEN 'endYear' END,
           CASE WHEN b.w.runtimeMinutes IS DISTINCT FROM t.runtimeMinutes THEN 'runtimeMinutes' END,
           CASE WHEN b.w.genres IS DISTINCT FROM t.genres THEN 'genres' END], lambda x: x IS NOT NULL) AS changed
  FROM best b LEFT JOIN title_basics t ON b.tconst = t.tconst
)
SELECT tconst, business_date,
       CASE WHEN is_new THEN 'new' WHEN len(changed) > 0 THEN 'changed' ELSE 'same' END AS change_kind,
       CASE WHEN is_new THEN []::VARCHAR[] ELSE changed END AS changed_columns
FROM cmp
"""

TOP_TITLES_WITH_DELIVERIES_SQL = f"""
WITH m AS ({UPSERT_CURRENT_RATINGS_SQL}),
rated AS (
  SELECT m.tconst, m.averageRating, m.numVotes FROM m JOIN title_basics b ON m.tconst = b.tconst
  WHERE b.titleType = 'movie'
), scored AS (
  SELECT *, avg(numVotes) OVER () AS averageNumberOfVotes,
         CASE WHEN averageRating <> 0 THEN CAST(numVotes AS DOUBLE) / CAST(averageRating AS DOUBLE) END
           * avg(numVotes) OVER () AS score,
         CASE WHEN averageRating <> 0 THEN CAST(numVotes AS DOUBLE) * 10 / round(averageRating * 10) END AS rank_key
  FROM rated
), ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY CASE WHEN score IS NULL THEN NULL ELSE rank_key END
                                    DESC NULLS LAST, tconst) AS INTEGER) AS scoreRank
  FROM scored
)
SELECT tconst, averageRating, numVotes, averageNumberOfVotes, score, scoreRank FROM ranked WHERE scoreRank <= 20
"""

READ_WELL_FORMED_RATINGS_SQL = _RATINGS_ROWS_SQL + f"""
SELECT file_name, delivered_at, tconst, averageRating, numVotes FROM r
WHERE (file_name, delivered_at, line_no) NOT IN (SELECT (file_name, delivered_at, line_no) FROM ({QUARANTINE_MALFORMED_LINES_SQL}))
"""

# All pairs of a new title and a catalogue title with a common name.
REREGISTERED_TITLES_SQL = r"""
WITH f AS (
  SELECT DISTINCT file_name, delivered_at, line_no, list_transform(string_split(regexp_replace(line, '\r$', ''), chr(9)), lambda x: CASE WHEN x NOT IN ('\N', '') THEN x END) AS v
  FROM delivery_lines WHERE file_name LIKE 'title.basics.%' AND line_no > 1 AND regexp_replace(line, '\r$', '') <> ''
    AND (file_name, delivered_at) IN (SELECT (file_name, max(delivered_at)) FROM delivery_lines GROUP BY file_name)
), new AS (
  SELECT v[1] AS tconst, v[2] AS titleType, v[3] AS primaryTitle, v[4] AS originalTitle, v[6] AS startYear FROM f
  WHERE v[1] IS NOT NULL AND v[1] NOT IN (SELECT tconst FROM title_basics)
  QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY regexp_extract(file_name, '\.([0-9-]{10})\.', 1) DESC, line_no DESC, delivered_at DESC, file_name DESC) = 1
), names AS (
  SELECT tconst, primaryTitle AS name, false AS known FROM new UNION ALL SELECT tconst, originalTitle, false FROM new
  UNION ALL SELECT tconst, primaryTitle, true FROM title_basics UNION ALL SELECT tconst, originalTitle, true FROM title_basics
  UNION ALL SELECT titleId, title, true FROM title_akas
), clean AS (
  SELECT DISTINCT tconst, known, trim(regexp_replace(lower(name), '\s+', ' ', 'g')) AS name FROM names WHERE trim(regexp_replace(name, '\s+', ' ', 'g')) <> ''
), pairs AS (
  SELECT DISTINCT a.tconst AS new_tconst, b.tconst FROM clean a JOIN clean b ON a.name = b.name AND NOT a.known AND b.known
), ordered AS (
  SELECT new_tconst, k.tconst, row_number() OVER (PARTITION BY new_tconst ORDER BY n.titleType IS NOT DISTINCT FROM k.titleType DESC,
           abs(TRY_CAST(n.startYear AS INTEGER) - TRY_CAST(k.startYear AS INTEGER)) NULLS LAST, k.tconst) AS place
  FROM pairs p JOIN new n ON n.tconst = p.new_tconst JOIN title_basics k ON k.tconst = p.tconst
)
SELECT n.tconst AS new_tconst, count(o.tconst) AS candidates, max(o.tconst) FILTER (WHERE place = 1) AS best_tconst
FROM new n LEFT JOIN ordered o ON o.new_tconst = n.tconst GROUP BY n.tconst
"""
