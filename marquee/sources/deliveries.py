"""Daily delivery files as lines, and their permissive parsing.

A delivery is one ``(file_name, delivered_at)``: a file that landed at an
instant. Its lines are numbered from 1; line 1 is a header. The same file name
can be delivered again later with corrections. Files are named
``title.ratings.YYYY-MM-DD.sNNN.tsv`` or ``title.basics.YYYY-MM-DD.sNNN.tsv``,
the date being the business day they describe.

Landing layout: every delivery lands in its own folder named by its arrival
instant, ``<root>/<yyyyMMdd'T'HHmmssSSSSSS>/<file_name>``.

Parsing rules: one trailing carriage return is not part of the line, blank lines
and the header are skipped, fields split on tabs and bind by position, ``\\N``
and empty fields are NULL, missing fields are NULL, extra fields are ignored,
quotes are plain text, and a value that is not a plain number of its column's
type is NULL while the row is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions.columns import PLAIN_DECIMAL
from marquee.operators.distribution import materialize
from marquee.schemas import TITLE_BASICS, TITLE_RATINGS

RATINGS_PREFIX = "title.ratings."
BASICS_PREFIX = "title.basics."
LINE_KEY = ("file_name", "delivered_at", "line_no")
DELIVERY_KEY = ("file_name", "delivered_at")
ARRIVAL_FORMAT = "yyyyMMdd'T'HHmmssSSSSSS"
NULL_MARKER = "\\N"

# Plain numbers: optional sign, digits, optional fraction; no exponent, grouping or unit.
_PLAIN_INTEGER = r"^[+-]?[0-9]+$"

LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("delivered_at", T.TimestampNTZType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def business_date(file_name="file_name") -> Column:
    """The business day named in a delivery file name, as a DATE (NULL if it names none)."""
    text = F.regexp_extract(F.col(file_name) if isinstance(file_name, str) else file_name,
                            r"\.([0-9]{4}-[0-9]{2}-[0-9]{2})\.", 1)
    return F.when(text != "", F.to_date(text))


def file_kind(file_name="file_name") -> Column:
    """'ratings' or 'basics' from the file name prefix, else NULL."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(c.startswith(RATINGS_PREFIX), "ratings").when(c.startswith(BASICS_PREFIX), "basics")


def line_text(line="line") -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(F.col(line) if isinstance(line, str) else line, "\r\\z", "")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line: repeated rows of the same (file_name, delivered_at, line_no) collapse.

    Such rows are whole copies, so a distinct over the four columns is enough.
    """
    return lines.select(*LINE_KEY, "line").distinct()


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``_text`` (CR removed), ``_blank`` and ``_fields`` (tab-split, empties kept)."""
    return (
        lines.withColumn("_text", line_text("line"))
        .withColumn("_blank", F.col("_text") == "")
        .withColumn("_fields", F.split("_text", "\t", -1))
    )


def _field(i: int) -> Column:
    raw = F.get(F.col("_fields"), i)
    return F.when((raw == NULL_MARKER) | (raw == ""), F.lit(None).cast("string")).otherwise(raw)


def typed_field(i: int, data_type: T.DataType) -> Column:
    """Field ``i`` as ``data_type``: NULL for the marker, a missing field or a non-plain number."""
    raw = _field(i)
    if isinstance(data_type, T.StringType):
        return raw
    pattern = PLAIN_DECIMAL if isinstance(data_type, T.DecimalType) else _PLAIN_INTEGER
    return F.when(raw.rlike(pattern), raw.try_cast(data_type))


def data_lines(lines: DataFrame, prefix: str | None = None) -> DataFrame:
    """Distinct, non-blank lines after the header, optionally of one file-name prefix."""
    if prefix is not None:
        lines = lines.filter(F.col("file_name").startswith(prefix))
    return with_fields(distinct_lines(lines)).filter((F.col("line_no") > 1) & ~F.col("_blank"))


def parse_lines(lines: DataFrame, schema: T.StructType, prefix: str, keep=("file_name", "delivered_at")) -> DataFrame:
    """Typed rows of the data lines of one kind of file, with the ``keep`` columns in front."""
    rows = data_lines(lines, prefix)
    fields = [typed_field(i, f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return rows.select(*keep, *fields)


def parse_ratings(lines: DataFrame, keep=("file_name", "delivered_at")) -> DataFrame:
    """Every ratings data line parsed under the ratings schema."""
    return parse_lines(lines, TITLE_RATINGS, RATINGS_PREFIX, keep)


def parse_basics(lines: DataFrame, keep=("file_name", "delivered_at")) -> DataFrame:
    """Every title data line parsed under the titles schema."""
    return parse_lines(lines, TITLE_BASICS, BASICS_PREFIX, keep)


def deliveries(lines: DataFrame) -> DataFrame:
    """One row per delivery: file_name, delivered_at."""
    return lines.select(*DELIVERY_KEY).distinct()


def latest_only(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery (largest delivered_at) of each file name.

    The per-file maxima form a small table (one row per file name) that the
    lines are semi-joined to, so no file's lines gather in one task.
    """
    latest = lines.groupBy("file_name").agg(F.max("delivered_at").alias("delivered_at"))
    return lines.join(latest, list(DELIVERY_KEY), "left_semi")


def arrival_folder(delivered_at) -> str:
    """The landing folder name of an arrival instant (a ``datetime``)."""
    return delivered_at.strftime("%Y%m%dT%H%M%S%f")


LINE_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}  # a carriage return stays part of its line


def landed_text(reader, root: str) -> DataFrame:
    """(value, path, block) of every line below ``root``, by a batch or a stream reader."""
    lines = reader.options(**LINE_OPTIONS).text(root)
    return lines.select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"))


def number_lines(text: DataFrame) -> DataFrame:
    """Delivery lines, numbered from 1 within their file, from ``landed_text`` rows.

    A file may be read in several blocks by different tasks. Rows of a block are numbered
    in reading order, and the lines of a file's earlier blocks are added. The arrival
    instant comes from the landing folder name; files outside that layout get NULL.
    """
    rows = materialize(text.withColumn("_order", F.monotonically_increasing_id()))
    blocks = rows.groupBy("path", "block").agg(F.min("_order").alias("_first"), F.count(F.lit(1)).alias("_count"))
    before = F.sum("_count").over(Window.partitionBy("path").orderBy("block")) - F.col("_count")
    stamp = F.regexp_extract(F.substring_index("path", "/", -2), r"^([0-9]{8}T[0-9]{12})/", 1)
    # What a path says is worked out once for each block, not for each of its lines.
    named = blocks.select(
        "path", "block", "_first", before.alias("_before"), F.substring_index("path", "/", -1).alias("file_name"),
        F.when(stamp != "", F.to_timestamp_ntz(stamp, F.lit(ARRIVAL_FORMAT))).alias("delivered_at"),
    )
    return rows.join(materialize(named), ["path", "block"]).select(
        "file_name", "delivered_at",
        (F.col("_before") + F.col("_order") - F.col("_first") + 1).cast("int").alias("line_no"),
        F.col("value").alias("line"),
    )


def read_landed_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of every delivery landed below ``root``, numbered from 1 within their file."""
    return number_lines(landed_text(spark.read, root))
