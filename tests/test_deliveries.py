"""Delivery processing against DuckDB SQL stating the expected result, and edge cases on made-up lines."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from marquee.plans import deliveries, jobs
from marquee.sources import deliveries as landed
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    ("count_file_lines", deliveries.COUNT_FILE_LINES_SQL),
    ("parse_ratings_deliveries", deliveries.PARSE_RATINGS_DELIVERIES_SQL),
    ("quarantine_malformed_lines", deliveries.QUARANTINE_MALFORMED_LINES_SQL),
    ("latest_rating_per_title", deliveries.LATEST_RATING_PER_TITLE_SQL),
    ("upsert_current_ratings", deliveries.UPSERT_CURRENT_RATINGS_SQL),
    ("ratings_day_changes", deliveries.RATINGS_DAY_CHANGES_SQL),
    ("late_deliveries", deliveries.LATE_DELIVERIES_SQL),
    ("missing_delivery_days", deliveries.MISSING_DELIVERY_DAYS_SQL),
    ("daily_line_counts", deliveries.DAILY_LINE_COUNTS_SQL),
    ("parse_basics_deliveries", deliveries.PARSE_BASICS_DELIVERIES_SQL),
    ("validate_delivery_files", deliveries.VALIDATE_DELIVERY_FILES_SQL),
    ("top_titles_per_load_day", deliveries.TOP_TITLES_PER_LOAD_DAY_SQL),
    ("title_changes_from_deliveries", deliveries.TITLE_CHANGES_FROM_DELIVERIES_SQL),
    ("top_titles_with_deliveries", deliveries.TOP_TITLES_WITH_DELIVERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, folder, name, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, sql)


AT = dt.datetime(2024, 1, 2, 5, 0, 0, 123456)


def _lines(spark, rows):
    return spark.createDataFrame(rows, landed.LINES_SCHEMA)


def test_permissive_parse_of_odd_lines(spark):
    # Made-up delivery lines covering each parsing rule.
    name = "title.ratings.2024-01-01.s000.tsv"
    rows = [
        (name, AT, 1, "TCONST\tAverageRating\tNumVotes"),
        (name, AT, 2, "tt1\t7.4\t100\r"),
        (name, AT, 3, "tt2\t7,4\t1.2k"),
        (name, AT, 4, ""),
        (name, AT, 5, "\r"),
        (name, AT, 6, '"tt3\t\\N\t99999999999'),
        (name, AT, 7, "tt4\t6.0"),
        (name, AT, 8, "tt5\t6.0\t5\textra"),
        (name, AT, 8, "tt5\t6.0\t5\textra"),
        (name, AT, 9, "tt6\t1e3\t+7"),
    ]
    got = {r.tconst: (r.averageRating, r.numVotes) for r in deliveries.parse_ratings_deliveries(_lines(spark, rows)).collect()}
    assert set(got) == {"tt1", "tt2", '"tt3', "tt4", "tt5", "tt6"}
    assert float(got["tt1"][0]) == 7.4 and got["tt1"][1] == 100
    assert got["tt2"] == (None, None)
    assert got['"tt3'] == (None, None)
    assert got["tt4"][1] is None and float(got["tt4"][0]) == 6.0
    assert got["tt5"][1] == 5
    assert got["tt6"] == (None, 7)
    reasons = {r.line_no: r.reason for r in deliveries.quarantine_malformed_lines(_lines(spark, rows)).collect()}
    assert reasons == {3: "bad_rating", 6: "bad_votes", 7: "field_count", 8: "field_count", 9: "bad_rating"}
    loaded = {r.line_no for r in deliveries.loadable_ratings(_lines(spark, rows)).collect()}
    assert loaded == {2}
    counts = deliveries.count_file_lines(_lines(spark, rows)).collect()
    assert [(r.lines, r.data_lines) for r in counts] == [(9, 6)]
    checks = deliveries.validate_delivery_files(_lines(spark, rows)).collect()[0]
    assert checks.header_ok and checks.kind == "ratings" and checks.malformed_lines == 5


def test_redelivery_replaces_only_its_file(spark):
    # Made-up deliveries: file A delivered twice, file B once on the same day.
    a, b = "title.ratings.2024-01-01.s000.tsv", "title.ratings.2024-01-01.s001.tsv"
    later = AT + dt.timedelta(days=2)
    rows = [
        (a, AT, 1, "tconst\taverageRating\tnumVotes"), (a, AT, 2, "tt1\t5.0\t10"), (a, AT, 3, "tt2\t5.0\t10"),
        (a, later, 1, "tconst\taverageRating\tnumVotes"), (a, later, 2, "tt1\t6.0\t11"),
        (b, AT, 1, "tconst\taverageRating\tnumVotes"), (b, AT, 2, "tt3\t7.0\t12"),
    ]
    replayed = deliveries.replay_rows(_lines(spark, rows)).collect()
    assert sorted((r.source_file, r.tconst, r.numVotes) for r in replayed) == [(a, "tt1", 11), (b, "tt3", 12)]
    assert {(r.IngestYear, r.IngestMonth, r.IngestDay) for r in replayed} == {("2024", "01", "01")}
    latest = {r.tconst: r.numVotes for r in deliveries.latest_rating_per_title(_lines(spark, rows)).collect()}
    assert latest == {"tt1": 11, "tt3": 12}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replay_and_reconcile_match_expected_sql(spark, folder):
    from marquee.catalog import fresh_database, read_table

    path = os.path.join(data_root(), folder)
    lines = read_table(spark, path, "delivery_lines")
    table = f"{fresh_database(spark, 'replay_sql')}.ratings"
    replayed = deliveries.replay_ratings_deliveries(spark, lines, table)
    assert_same_rows(replayed, path, deliveries.REPLAY_RATINGS_DELIVERIES_SQL)
    assert_same_rows(deliveries.reconcile_replay(lines, replayed), path, deliveries.RECONCILE_ALL_DELIVERIES_SQL)


def test_replay_table_is_repeatable(spark, data_dir):
    from marquee.catalog import fresh_database, read_table

    lines = read_table(spark, data_dir, "delivery_lines")
    table = f"{fresh_database(spark, 'replay_test')}.ratings"
    first = sorted(map(tuple, deliveries.replay_ratings_deliveries(spark, lines, table).collect()), key=str)
    again = sorted(map(tuple, deliveries.replay_ratings_deliveries(spark, lines, table).collect()), key=str)
    assert first == again
    expected = sorted(map(tuple, deliveries.replay_rows(lines).select(*deliveries.REPLAY_COLUMNS).collect()), key=str)
    assert first == expected
    reconciled = deliveries.reconcile_replay(lines, spark.table(table)).collect()
    assert all(r.matches for r in reconciled if not r.superseded)


def test_redelivery_without_rows_withdraws_its_file(spark):
    from datetime import timedelta

    from marquee.catalog import fresh_database

    # Made-up deliveries: the first file is delivered again with its header only.
    header, table = "tconst\taverageRating\tnumVotes", f"{fresh_database(spark, 'withdrawn')}.ratings"
    a, b = "title.ratings.2024-01-01.s000.tsv", "title.ratings.2024-01-01.s001.tsv"
    first = [(a, AT, 1, header), (a, AT, 2, "tt1\t5.0\t10"), (b, AT, 1, header), (b, AT, 2, "tt2\t6.0\t20")]
    assert deliveries.replay_ratings_deliveries(spark, _lines(spark, first), table).count() == 2
    again = _lines(spark, [(a, AT + timedelta(days=1), 1, header)])
    for _ in range(2):
        assert [r.tconst for r in deliveries.replay_ratings_deliveries(spark, again, table).collect()] == ["tt2"]


def test_upsert_table_twice_is_stable(spark, data_dir):
    from marquee.catalog import fresh_database, read_table

    table = f"{fresh_database(spark, 'upsert_test')}.current"
    read_table(spark, data_dir, "title_ratings").write.saveAsTable(table)
    delivered = deliveries.latest_rating_per_title(read_table(spark, data_dir, "delivery_lines"))
    once = sorted(map(tuple, deliveries.upsert_ratings_table(spark, table, delivered).collect()), key=str)
    twice = sorted(map(tuple, deliveries.upsert_ratings_table(spark, table, delivered).collect()), key=str)
    assert once == twice


def test_landed_files_read_back_as_lines(spark, tmp_path):
    # Made-up delivery written in the landing layout.
    folder = tmp_path / landed.arrival_folder(AT)
    folder.mkdir()
    (folder / "title.ratings.2024-01-01.s000.tsv").write_text("tconst\taverageRating\tnumVotes\ntt1\t5.0\t3\r\n\n")
    got = landed.read_landed_lines(spark, str(tmp_path)).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in got] == [(1, "tconst\taverageRating\tnumVotes"), (2, "tt1\t5.0\t3\r"), (3, "")]
    assert all(r.delivered_at == AT for r in got)


def test_missing_delivery_days_follow_each_cadence(spark):
    # Made-up deliveries: ratings on Jan 1, 2 and 4; titles on Jan 1 and 15.
    rows = [
        (f"title.ratings.2024-01-0{d}.s000.tsv", AT, 1, "tconst\taverageRating\tnumVotes") for d in (1, 2, 4)
    ] + [
        (f"title.basics.2024-01-{d}.s000.tsv", AT, 1, "tconst") for d in ("01", "15")
    ]
    got = sorted((r.kind, r.business_date) for r in deliveries.missing_delivery_days(_lines(spark, rows)).collect())
    assert got == [("basics", dt.date(2024, 1, 8)), ("ratings", dt.date(2024, 1, 3))]
