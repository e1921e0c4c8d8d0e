"""Physical plan shapes that keep the jobs scalable."""

from __future__ import annotations

from marquee.catalog import fresh_database, read_table
from marquee.operators import dated_tables as dt
from marquee.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def plan(df) -> str:
    df.collect()
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_top_titles_is_a_top_k_with_pushed_filter(spark, data_dir):
    text = plan(jobs.top_titles(spark, data_dir))
    assert "TakeOrderedAndProject" in text
    assert "EqualTo(titleType,movie)" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_per_group_top_k_limits_before_the_shuffle(spark, data_dir):
    for name in ("top_titles_per_genre", "top_titles_per_type"):
        text = plan(getattr(jobs, name)(spark, data_dir))
        assert text.count("WindowGroupLimit") >= 2, name


def test_report_credits_and_aliases_broadcast_the_top_titles(spark, data_dir):
    for name in ("top_title_credits", "top_title_aliases"):
        text = plan(getattr(jobs, name)(spark, data_dir))
        assert "BroadcastHashJoin" in text, name
        assert not any(node in text for node in PYTHON_NODES), name


def test_scans_read_only_needed_columns(spark, data_dir):
    text = plan(jobs.orphan_ratings(spark, data_dir))
    assert "ReadSchema: struct<tconst:string>" in text


def test_reading_a_day_prunes_partitions(spark, data_dir):
    table = f"{fresh_database(spark, 'plans_test')}.ratings"
    ratings = read_table(spark, data_dir, "title_ratings")
    dt.append_day(spark, ratings, table, "2024-01-01")
    dt.append_day(spark, ratings, table, "2024-02-01")
    text = plan(dt.read_day(spark, table, "2024-02-01"))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters:")]
    assert filters and "IngestMonth" in filters[0] and "= 02" in filters[0]


def test_no_python_evaluation_in_delivery_jobs(spark, data_dir):
    for name in ("parse_ratings_deliveries", "latest_rating_per_title", "quarantine_malformed_lines",
                 "validate_delivery_files", "title_changes_from_deliveries"):
        text = plan(getattr(jobs, name)(spark, data_dir))
        assert not any(node in text for node in PYTHON_NODES), name


def test_people_credit_counts_keeps_no_distinct_lists(spark, data_dir):
    text = plan(jobs.people_credit_counts(spark, data_dir))
    assert "Expand" not in text  # several distinct counts at once would copy every credit for each
    assert not any(node in text for node in PYTHON_NODES)
