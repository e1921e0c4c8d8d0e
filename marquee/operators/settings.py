"""Key/value job settings: cleaning and storing them.

Settings arrive dirty: keys repeat with newer values, differ only by the spaces
or tabs around them, a key may be NULL and values may be NULL, empty or padded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.columns import trim_control
from marquee.operators.dated_tables import replace_table


def clean_settings(settings: DataFrame, order: str = "set_at") -> DataFrame:
    """One trimmed value per trimmed key; the latest ``order`` wins.

    NULL keys are dropped, letter case is kept, a NULL value becomes ''. Among
    rows set at the same latest instant the greatest value (code-point order)
    wins, so the result never depends on row order.
    """
    trimmed = settings.filter(F.col("Field").isNotNull()).select(
        trim_control("Field").alias("Field"),
        F.coalesce(trim_control("FieldValue"), F.lit("")).alias("FieldValue"),
        F.col(order).alias("_order"),
    )
    latest = trimmed.groupBy("Field").agg(F.max(F.struct("_order", "FieldValue")).alias("_latest"))
    return latest.select("Field", F.col("_latest.FieldValue").alias("FieldValue"))


def save_settings(spark: SparkSession, settings: DataFrame, table: str) -> None:
    """Replace the content of an unpartitioned key/value table with ``Field``, ``FieldValue`` rows."""
    replace_table(spark, settings.select("Field", "FieldValue"), table)


# Expected-result SQL (DuckDB dialect) over the settings table, used to test the cleanup.
CLEAN_SETTINGS_SQL = r"""
WITH t AS (
  SELECT regexp_replace(Field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS Field,
         coalesce(regexp_replace(FieldValue, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '') AS FieldValue,
         set_at
  FROM job_settings WHERE Field IS NOT NULL)
SELECT Field, arg_max(FieldValue, (set_at, FieldValue)) AS FieldValue FROM t GROUP BY Field
"""
