"""Continuous processing of delivery files as they land.

The landing folder (``<root>/<arrival instant>/<file_name>``, see
``marquee.sources.deliveries``) is read as a file stream, oldest file first,
one row per line. Every micro-batch is applied with ``foreachBatch`` through
writes that are idempotent per batch (dynamic partition overwrite keyed by
day and file, or by batch id), so the checkpoint's exactly-once file tracking
plus a re-run of an interrupted batch never applies a file twice or skips one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.operators.dated_tables import quoted_table, replace_table, session_setting, table_exists
from marquee.operators.distribution import materialize
from marquee.plans import deliveries as batch
from marquee.plans import report
from marquee.schemas import INGEST_COLUMNS
from marquee.sources.deliveries import (
    RATINGS_PREFIX,
    business_date,
    landed_text,
    latest_only,
    line_text,
    number_lines,
)

_DYNAMIC = "spark.sql.sources.partitionOverwriteMode"
#: Text that one batch takes unless its number of files is limited.
BATCH_BYTES = 128 << 20


def landed_files(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing below ``root`` as a stream (see ``landed_text``), oldest file first.

    A batch has a fixed cost, so a backlog is cut by its bytes: many small files share a batch.
    """
    reader = spark.readStream.option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return landed_text(reader, root)


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _overwrite_partitions(spark: SparkSession, df: DataFrame, table: str, parts: list[str], fmt: str = "orc",
                          cluster: bool = False) -> None:
    if cluster:
        df = df.repartition(*parts)
    if not table_exists(spark, table):
        df.write.format(fmt).partitionBy(*parts).saveAsTable(table)
        return
    ordered = df.select(*spark.table(table).columns)
    with session_setting(spark, _DYNAMIC, "dynamic"):
        ordered.write.insertInto(table, overwrite=True)


class RatingsIngest:
    """Applies each batch of landed ratings files to a dated table, as the batch replay does."""

    def __init__(self, table: str):
        self.table = table

    def apply(self, spark: SparkSession, lines: DataFrame) -> None:
        batch.replay_ratings_deliveries(spark, materialize(lines), self.table)

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        self.apply(files.sparkSession, number_lines(files))


def start_ratings_ingest(spark, root, table, checkpoint, available_now=True, max_files_per_trigger=None):
    """Continuously load landed ratings files into ``table`` as their business day."""
    stream = landed_files(spark, root, max_files_per_trigger)
    return _start(stream, RatingsIngest(table), checkpoint, available_now, None)


class LatestRatings:
    """Keeps one row per title with its newest delivered rating as files land.

    The rows of every file's newest delivery are kept in ``rows_table``
    (partitioned by day and file); a redelivery replaces its file's rows, so
    values it withdraws stop counting. After each batch only the titles the
    batch touched are re-decided, and only the business days of
    ``latest_table`` those titles leave or enter are rewritten.
    """

    def __init__(self, rows_table: str, latest_table: str):
        self.rows_table = rows_table
        self.latest_table = latest_table

    def _rows(self, lines: DataFrame) -> DataFrame:
        parsed = batch.latest_ratings_rows(lines)
        day = F.col("business_date")
        return parsed.select(
            F.col("file_name").alias("source_file"), "delivered_at", "line_no", "tconst", "averageRating", "numVotes",
            F.date_format(day, "yyyy").alias("IngestYear"), F.date_format(day, "MM").alias("IngestMonth"),
            F.date_format(day, "dd").alias("IngestDay"),
        )

    def apply(self, spark: SparkSession, lines: DataFrame) -> None:
        lines = materialize(batch.not_superseded(spark, lines.filter(F.col("file_name").startswith(RATINGS_PREFIX)), self.rows_table))
        rows = materialize(self._rows(lines))
        files = latest_only(lines.filter(F.col("file_name").startswith(RATINGS_PREFIX))).select(
            F.col("file_name").alias("source_file")).distinct()
        touched = rows.select("tconst")
        if table_exists(spark, self.rows_table):
            before = spark.table(self.rows_table).join(files, "source_file", "left_semi").select("tconst")
            touched = touched.unionByName(before)
        touched = materialize(touched.filter(F.col("tconst").isNotNull()).distinct())
        batch.clear_withdrawn_files(spark, lines, self.rows_table)
        _overwrite_partitions(spark, rows, self.rows_table, [*INGEST_COLUMNS, "source_file"], cluster=True)
        stored = spark.table(self.rows_table).join(touched, "tconst", "left_semi")
        order = F.struct("_day", "delivered_at", "line_no", "source_file")
        winners = materialize(
            stored.withColumn("_day", F.to_date(F.concat_ws("-", *INGEST_COLUMNS)))
            .groupBy("tconst")
            .agg(F.max_by(F.struct("averageRating", "numVotes", "_day"), order).alias("_w"))
            .select("tconst", "_w.averageRating", "_w.numVotes", F.col("_w._day").alias("business_date"))
        )
        self._merge(spark, touched, winners)
        batch.record_applied(lines, self.rows_table)

    def _merge(self, spark: SparkSession, touched: DataFrame, winners: DataFrame) -> None:
        """Replace the touched titles' rows, rewriting only the business days they leave or enter.

        The maintained table is partitioned by the winning row's business day; the
        affected days are few (bounded by the calendar, not by the data), and
        every other day's files are left alone.
        """
        if not table_exists(spark, self.latest_table):
            winners.repartition("business_date").write.format("orc").partitionBy("business_date").saveAsTable(
                self.latest_table)
            return
        current = spark.table(self.latest_table)
        left = materialize(current.join(touched, "tconst", "left_semi").select("business_date").distinct())
        entered = winners.select("business_date").distinct()
        days = [r.business_date for r in left.unionByName(entered).distinct().collect()]
        if not days:
            return
        kept = current.filter(F.col("business_date").isin(days)).join(touched, "tconst", "left_anti")
        rewritten = materialize(kept.unionByName(winners.select(*current.columns)))
        filled = {r.business_date for r in rewritten.select("business_date").distinct().collect()}
        for day in days:
            if day not in filled:
                spark.sql(f"ALTER TABLE {quoted_table(self.latest_table)} "
                          f"DROP IF EXISTS PARTITION (business_date = '{day}')")
        _overwrite_partitions(spark, rewritten, self.latest_table, ["business_date"], cluster=True)

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        self.apply(files.sparkSession, number_lines(files))


def start_latest_ratings(spark, root, rows_table, latest_table, checkpoint, available_now=True,
                         max_files_per_trigger=None):
    """Continuously maintain the newest delivered rating of every title."""
    stream = landed_files(spark, root, max_files_per_trigger)
    return _start(stream, LatestRatings(rows_table, latest_table), checkpoint, available_now, None)


class TopTitles(LatestRatings):
    """Also re-ranks the top titles after every batch, over the extract ratings merged with
    the newest delivered ones."""

    def __init__(self, rows_table, latest_table, top_table, titles: DataFrame, ratings: DataFrame, k: int = 20):
        super().__init__(rows_table, latest_table)
        self.top_table = top_table
        self.titles = titles
        self.ratings = ratings
        self.k = k

    def apply(self, spark: SparkSession, lines: DataFrame) -> None:
        super().apply(spark, lines)
        merged = batch.merge_ratings(self.ratings, spark.table(self.latest_table))
        top = report.top_titles(self.titles, merged.select("tconst", "averageRating", "numVotes"), k=self.k)
        columns = ["tconst", "averageRating", "numVotes", report.MEAN, report.SCORE, report.RANK]
        replace_table(spark, top.select(*columns), self.top_table)


def start_top_titles(spark, root, titles, ratings, rows_table, latest_table, top_table, checkpoint,
                     available_now=True, max_files_per_trigger=None):
    """Continuously re-rank the top titles as delivered ratings land."""
    handler = TopTitles(rows_table, latest_table, top_table, titles, ratings)
    return _start(landed_files(spark, root, max_files_per_trigger), handler, checkpoint, available_now, None)


class Quarantine:
    """Splits each batch of ratings lines into a loaded table and a quarantine table.

    Both are partitioned by batch id and overwritten per batch, so re-running a
    batch after a restart cannot add a line twice.
    """

    def __init__(self, loaded_table: str, quarantine_table: str):
        self.loaded_table = loaded_table
        self.quarantine_table = quarantine_table

    def __call__(self, files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        classified = materialize(batch.classify_ratings_lines(number_lines(files)).withColumn(
            "batch_id", F.lit(batch_id).cast("bigint")))
        good = classified.filter(F.col("reason").isNull()).select(
            "file_name", "delivered_at", "line_no", "tconst", "averageRating", "numVotes", "batch_id")
        bad = classified.filter(F.col("reason").isNotNull()).select(
            "file_name", "delivered_at", "line_no", "line", "reason", "batch_id")
        _overwrite_partitions(spark, good, self.loaded_table, ["batch_id"])
        _overwrite_partitions(spark, bad, self.quarantine_table, ["batch_id"])


def start_quarantine(spark, root, loaded_table, quarantine_table, checkpoint, available_now=True,
                     max_files_per_trigger=None):
    """Continuously load well-formed ratings lines and divert malformed ones."""
    handler = Quarantine(loaded_table, quarantine_table)
    return _start(landed_files(spark, root, max_files_per_trigger), handler, checkpoint, available_now, None)


def file_counts(lines: DataFrame, close_after_days: int = 4) -> DataFrame:
    """Per landed file: business day, data lines and whether it landed before its day closed."""
    counted = lines.groupBy("file_name", "delivered_at").agg((F.count(F.when(line_text() != "", 1)) - 1).alias("data_lines"))
    named = counted.withColumn("business_date", business_date())
    closes = F.to_timestamp_ntz(F.col("business_date")) + F.make_dt_interval(days=F.lit(close_after_days))
    return named.withColumn("on_time", F.col("delivered_at") < closes)


class DailyCounts:
    """Counts each batch's files once and writes the totals of the days they belong to.

    The counts of every file are kept in ``files_table``, partitioned by batch and
    overwritten when a batch runs again.
    """

    def __init__(self, files_table: str, table: str, close_after_days: int):
        self.files_table = files_table
        self.table = table
        self.close_after_days = close_after_days

    def __call__(self, text: DataFrame, batch_id: int) -> None:
        spark = text.sparkSession
        counts = materialize(file_counts(number_lines(text), self.close_after_days).withColumn("batch_id", F.lit(batch_id).cast("bigint")))
        _overwrite_partitions(spark, counts, self.files_table, ["batch_id"])
        touched = spark.table(self.files_table).join(counts.select("business_date").distinct(), "business_date", "left_semi")
        totals = touched.groupBy("business_date").agg(
            F.count(F.when(F.col("on_time"), 1)).alias("files"),
            F.coalesce(F.sum(F.when(F.col("on_time"), F.col("data_lines"))), F.lit(0)).cast("bigint").alias("data_lines"),
            F.count(F.when(~F.col("on_time"), 1)).alias("late_dropped"),
        )
        _overwrite_partitions(spark, totals.select("files", "data_lines", "late_dropped", "business_date"), self.table, ["business_date"])


def start_daily_line_counts(spark, root, table, checkpoint, close_after_days=4, available_now=True,
                            max_files_per_trigger=None):
    """Per business day, delivered files and data lines, counting only deliveries that land
    before the day closes ``close_after_days`` days after it; later ones count as dropped."""
    handler = DailyCounts(f"{table}_files", table, close_after_days)
    return _start(landed_files(spark, root, max_files_per_trigger), handler, checkpoint, available_now, None)
