"""Replacing whole tables, decimals with a comma and long runtimes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marquee.operators import dated_tables, settings
from marquee.schemas import TITLE_RATINGS
from marquee.sources import tsv


def _failing(df):
    return df.withColumn(df.columns[-1], F.raise_error(F.lit("made up to fail")).cast(df.dtypes[-1][1]))


def test_failed_replacement_keeps_the_old_rows(spark):
    rows = spark.createDataFrame([("a", "1")], "Field string, FieldValue string")
    settings.save_settings(spark, rows, "kept_settings")
    dated_tables.overwrite_table(spark, rows, "kept_days", "2024-01-01")
    with pytest.raises(Exception, match="made up to fail"):
        settings.save_settings(spark, _failing(rows), "kept_settings")
    with pytest.raises(Exception, match="made up to fail"):
        dated_tables.overwrite_table(spark, _failing(rows), "kept_days", "2024-01-02")
    assert spark.table("kept_settings").count() == spark.table("kept_days").count() == 1


def test_ratings_merge_replaces_its_own_input(spark):
    schema = "tconst string, averageRating decimal(3,1), numVotes int"
    spark.createDataFrame([("tt1", None, 5), ("tt2", None, 7)], schema).write.saveAsTable("merged_ratings")
    current = spark.table("merged_ratings")
    dated_tables.replace_table(spark, current.filter("tconst = 'tt1'").union(current), "merged_ratings")
    assert spark.table("merged_ratings").count() == 3


def test_decimal_comma_is_not_a_thousands_separator(spark, tmp_path):
    path = tmp_path / "ratings.tsv"
    path.write_text("tconst\taverageRating\tnumVotes\ntt1\t7,4\t10\ntt2\t7.4\t11\ntt3\t\\N\t12\n")
    found = {r.tconst: r.averageRating for r in tsv.read_tsv(spark, str(path), TITLE_RATINGS).collect()}
    assert found["tt1"] is None and float(found["tt2"]) == 7.4 and found["tt3"] is None
    kept = tsv.read_tsv_well_formed(spark, str(path), TITLE_RATINGS).collect()
    assert {r.tconst for r in kept} == {"tt2", "tt3"}
