"""Dated tables, reconciliation, folder manifests and settings, on small made-up inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from marquee.catalog import fresh_database, read_table
from marquee.operators import dated_tables as dt
from marquee.operators.settings import CLEAN_SETTINGS_SQL, clean_settings, save_settings
from marquee.sources.tsv import folder_manifest
from tests.compare import assert_same_rows
from tests.conftest import data_root

HEADER = "tconst\taverageRating\tnumVotes\n"


def _ratings_file(folder, name, n):
    path = folder / name
    path.write_text(HEADER + "".join(f"tt{i}\t5.0\t{i}\n" for i in range(n)), encoding="utf-8")
    return str(path)


def _days(spark, table):
    return {r.IngestDay: r.rows for r in dt.day_counts(spark, table).collect()}


@pytest.fixture()
def table(spark):
    return f"{fresh_database(spark, 'tables_test')}.ratings"


def test_dropped_day_does_not_come_back(spark, table, data_dir):
    ratings = read_table(spark, data_dir, "title_ratings")
    n = ratings.count()
    dt.append_day(spark, ratings, table, "2024-01-01")
    dt.append_day(spark, ratings, table, "2024-01-02")
    dt.drop_day(spark, table, "2024-01-02")
    dt.drop_day(spark, table, "2024-01-09")
    assert _days(spark, table) == {"01": n}
    dt.append_day(spark, ratings.limit(5), table, "2024-01-02")
    assert _days(spark, table) == {"01": n, "02": 5}


def test_count_days_reports_missing_days(spark, table, data_dir):
    ratings = read_table(spark, data_dir, "title_ratings")
    dt.append_day(spark, ratings.limit(7), table, "2024-02-01")
    got = {(r.IngestMonth, r.IngestDay): r.rows for r in dt.count_days(spark, table, ["2024-02-01", "2024-01-05"]).collect()}
    assert got == {("02", "01"): 7, ("01", "05"): 0}


def test_stamp_is_zero_padded(spark, data_dir):
    stamped = dt.stamp_load_date(read_table(spark, data_dir, "title_ratings"), "2024-03-05 06:00:00.000")
    assert {tuple(r) for r in stamped.select("IngestYear", "IngestMonth", "IngestDay").distinct().collect()} == {
        ("2024", "03", "05")}


def test_folder_manifest_lists_direct_data_files(spark, tmp_path):
    # Made-up landing folder with a marker file, a hidden file, an empty file and a subfolder.
    (tmp_path / "a.tsv.tsv").write_text("x\n")
    (tmp_path / "my_tsv_x.tsv").write_text("x\n")
    (tmp_path / "notes.txt").write_text("x\n")
    (tmp_path / "_SUCCESS").write_text("")
    (tmp_path / ".hidden.tsv").write_text("x\n")
    (tmp_path / "empty.tsv").write_text("")
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "inner.tsv").write_text("x\n")
    got = {r.file_name: r.stem for r in folder_manifest(spark, str(tmp_path)).collect()}
    assert got == {"a.tsv.tsv": "a.tsv", "my_tsv_x.tsv": "my_tsv_x", "notes.txt": "notes.txt"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_settings_matches_expected_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    assert_same_rows(clean_settings(read_table(spark, path, "job_settings")), path, CLEAN_SETTINGS_SQL)


def test_save_settings_replaces_content(spark, data_dir):
    table = f"{fresh_database(spark, 'settings_test')}.settings"
    spark.createDataFrame([("old", "value")], "Field STRING, FieldValue STRING").write.saveAsTable(table)
    cleaned = clean_settings(read_table(spark, data_dir, "job_settings"))
    save_settings(spark, cleaned, table)
    assert sorted(map(tuple, spark.table(table).collect())) == sorted(map(tuple, cleaned.collect()))
    assert spark.table(table).columns == ["Field", "FieldValue"]
    assert spark.table(table).filter(F.col("Field") == "old").count() == 0


def test_report_parameters_from_dirty_settings(spark, data_dir):
    from marquee.plans.loads import ReportParameters, report_parameters

    params = report_parameters(read_table(spark, data_dir, "job_settings"))
    # The latest top_k is empty (a NULL value), so the default applies; Top_K is another key.
    assert params == ReportParameters(top_k=20, title_type="movie", run_instant="2024-02-01 06:00:00.000",
                                      join_partitions=400, reconcile_tolerance=0)
    # Made-up settings rows.
    made_up = spark.createDataFrame(
        [("top_k", " 5 ", None), ("title_type", "tvMovie", None)], "Field STRING, FieldValue STRING, set_at TIMESTAMP")
    assert report_parameters(made_up).top_k == 5 and report_parameters(made_up).title_type == "tvMovie"


def test_command_line_runs_a_job(spark, data_dir, tmp_path):
    from marquee.__main__ import job_names, main

    assert "top_titles" in job_names() and "read_table" not in job_names()
    out = tmp_path / "top"
    assert main(["top_titles", data_dir, "--out", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 20
