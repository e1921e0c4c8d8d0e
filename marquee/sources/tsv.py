"""Tab-separated extracts read under fixed schemas, raw lines and folder listings.

Extracts are bound by position: the header line of every file is skipped
whatever it says, ``\\N`` is NULL, quotes are plain text (an unclosed leading
quote must not swallow the following fields), an empty field is NULL and a bad
number becomes NULL while its row is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from marquee.functions.columns import PLAIN_DECIMAL, strip_suffix
from marquee.schemas import EXTRACTS

NULL_MARKER = "\\N"
_CORRUPT = "_malformed_line"


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    null_value: str | None = NULL_MARKER,
    quote: str | None = None,
    recursive: bool = False,
) -> DataFrame:
    """Read headed tab-separated files at ``path`` (a file, folder or glob) under ``schema``.

    ``quote=None`` turns quoting off; pass ``'"'`` to honour quotes instead.
    ``recursive`` reads every file below ``path``, at any depth. Decimals are read as
    text first, as Spark's reader takes the comma in ``7,4`` for a thousands separator.
    """
    decimals = [f for f in schema.fields if isinstance(f.dataType, DecimalType)]
    as_text = StructType([StructField(f.name, StringType()) if f in decimals else f for f in schema.fields])
    reader = (
        spark.read.schema(as_text)
        .option("sep", "\t")
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("quote", quote or "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    if null_value is not None:
        reader = reader.option("nullValue", null_value)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if _CORRUPT in schema.fieldNames():
        reader = reader.option("columnNameOfCorruptRecord", _CORRUPT)
    rows = reader.csv(path)
    values = {f.name: F.when(F.col(f.name).rlike(PLAIN_DECIMAL), F.col(f.name).try_cast(f.dataType)) for f in decimals}
    if _CORRUPT in schema.fieldNames():
        for name, value in values.items():
            unread = F.when(value.isNull(), F.col(name))
            rows = rows.withColumn(_CORRUPT, F.coalesce(_CORRUPT, unread))
    return rows.withColumns(values) if values else rows


def read_tsv_well_formed(spark: SparkSession, path: str, schema: StructType, **options) -> DataFrame:
    """Read headed TSV files under ``schema``, keeping only well-formed rows.

    A row is malformed when its field count differs from the schema or a value
    does not parse as its column's type. Rows are flagged in a corrupt-record
    column while parsing every field, written once to the checkpoint folder (so
    the outcome cannot depend on which columns a later query reads), and only
    unflagged rows are returned.
    """
    flagged_schema = StructType(list(schema.fields) + [StructField(_CORRUPT, StringType())])
    flagged = read_tsv(spark, path, flagged_schema, **options).checkpoint(eager=True)
    return flagged.filter(F.col(_CORRUPT).isNull()).drop(_CORRUPT)


def read_extract(spark: SparkSession, path: str, extract: str, **options) -> DataFrame:
    """Read one catalogue extract (``titles``, ``ratings``, ``credits``, ``aliases`` or ``people``)."""
    return read_tsv(spark, path, EXTRACTS[extract], **options)


def read_titles(spark: SparkSession, path: str, **options) -> DataFrame:
    """The titles extract."""
    return read_extract(spark, path, "titles", **options)


def read_ratings(spark: SparkSession, path: str, **options) -> DataFrame:
    """The ratings extract."""
    return read_extract(spark, path, "ratings", **options)


def read_credits(spark: SparkSession, path: str, **options) -> DataFrame:
    """The credits extract."""
    return read_extract(spark, path, "credits", **options)


def read_aliases(spark: SparkSession, path: str, **options) -> DataFrame:
    """The alternate-titles extract."""
    return read_extract(spark, path, "aliases", **options)


def read_people(spark: SparkSession, path: str, **options) -> DataFrame:
    """The people extract."""
    return read_extract(spark, path, "people", **options)


def read_nested(spark: SparkSession, root: str, extract: str, **options) -> DataFrame:
    """Read an extract spread over subfolders of a landing tree (every level) as one input."""
    return read_extract(spark, root, extract, recursive=True, **options)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the files at ``path`` as one ``value`` column, header and blank lines included."""
    return spark.read.text(path)


def folder_manifest(spark: SparkSession, folder: str, extension: str = ".tsv") -> DataFrame:
    """Non-empty data files directly in ``folder``: their name and their stem.

    Hidden and bookkeeping files (names starting with ``.`` or ``_``) and files
    in subfolders are left out. The stem drops ``extension`` once, only at the
    end. Only file metadata is read, never the contents.
    """
    root = folder.rstrip("/")
    if "://" in root or root.startswith("file:"):
        root = "/" + root.split(":", 1)[1].lstrip("/")
    files = (
        spark.read.format("binaryFile")
        .load(folder)
        .select("path", "length")
        .withColumn("_parent", F.regexp_replace("path", "/[^/]*$", ""))
        .withColumn("file_name", F.regexp_extract("path", "([^/]*)$", 1))
    )
    direct = files.filter(
        F.col("_parent").endswith(root)
        & (F.col("length") > 0)
        & ~F.col("file_name").startswith("_")
        & ~F.col("file_name").startswith(".")
    )
    return direct.select("file_name", strip_suffix("file_name", extension).alias("stem"))
