"""Stream handlers applied batch by batch to made-up deliveries."""

from __future__ import annotations

import datetime as dt

from marquee.catalog import fresh_database
from marquee.sources import deliveries as landed
from marquee.operators.dated_tables import session_setting
from marquee.plans.deliveries import read_replayed
from marquee.streaming.deliveries import LatestRatings, Quarantine, RatingsIngest, start_daily_line_counts, start_ratings_ingest

T0 = dt.datetime(2024, 1, 2, 5, 0, 0)
HEADER = "tconst\taverageRating\tnumVotes"
A = "title.ratings.2024-01-01.s000.tsv"
B = "title.ratings.2024-01-02.s000.tsv"


def _lines(spark, rows):
    return spark.createDataFrame(rows, landed.LINES_SCHEMA)


def _delivery(name, at, *data):
    return [(name, at, 1, HEADER)] + [(name, at, i + 2, line) for i, line in enumerate(data)]


def test_redelivery_withdraws_values_and_empties_a_day(spark):
    # Made-up deliveries: A and B, then both redelivered with fewer titles.
    db = fresh_database(spark, "stream_test")
    handler = LatestRatings(f"{db}.rows", f"{db}.latest")
    first = _delivery(A, T0, "tt1\t5.0\t10", "tt2\t6.0\t20") + _delivery(B, T0 + dt.timedelta(days=1), "tt3\t7.0\t30")
    handler.apply(spark, _lines(spark, first))
    got = {r.tconst: r.numVotes for r in spark.table(f"{db}.latest").collect()}
    assert got == {"tt1": 10, "tt2": 20, "tt3": 30}
    second = _delivery(A, T0 + dt.timedelta(days=3), "tt1\t5.5\t11") + _delivery(B, T0 + dt.timedelta(days=3, hours=1))
    handler.apply(spark, _lines(spark, second))
    got = {(r.tconst, r.numVotes, str(r.business_date)) for r in spark.table(f"{db}.latest").collect()}
    assert got == {("tt1", 11, "2024-01-01")}
    # Applying the same batch again changes nothing.
    handler.apply(spark, _lines(spark, second))
    assert {(r.tconst, r.numVotes) for r in spark.table(f"{db}.latest").collect()} == {("tt1", 11)}


def test_ingest_and_quarantine_are_idempotent_per_batch(spark):
    # Made-up deliveries with one malformed line.
    db = fresh_database(spark, "stream_test")
    lines = _lines(spark, _delivery(A, T0, "tt1\t5.0\t10", "tt2\t5,0\t10"))
    ingest = RatingsIngest(f"{db}.ratings")
    ingest.apply(spark, lines)
    ingest.apply(spark, lines)
    assert spark.table(f"{db}.ratings").count() == 2
    path = f"file:/landing/{landed.arrival_folder(T0)}/{A}"
    text = [(line, path, 0) for _, _, _, line in _delivery(A, T0, "tt1\t5.0\t10", "tt2\t5,0\t10")]
    files = spark.createDataFrame(text, "value STRING, path STRING, block LONG").coalesce(1)
    quarantine = Quarantine(f"{db}.loaded", f"{db}.quarantine")
    quarantine(files, 0)
    quarantine(files, 0)
    assert [(r.line_no, r.reason) for r in spark.table(f"{db}.quarantine").collect()] == [(3, "bad_rating")]
    assert spark.table(f"{db}.loaded").count() == 1


def test_many_files_of_a_day_share_its_folder(spark):
    # Made-up deliveries: twenty files of one day, then one of them corrected and one withdrawn.
    table = f"{fresh_database(spark, 'stream_test')}.ratings"
    names = [A.replace("s000", f"s{k:03}") for k in range(20)]
    ingest, later = RatingsIngest(table), T0 + dt.timedelta(days=1)
    ingest.apply(spark, _lines(spark, [row for k, name in enumerate(names) for row in _delivery(name, T0, f"tt{k}\t5.0\t{k}")]))
    ingest.apply(spark, _lines(spark, _delivery(names[3], later, "tt3\t5.0\t99") + _delivery(names[4], later)))
    assert {r.source_file: r.numVotes for r in read_replayed(spark, table).collect()} == {
        name: 99 if k == 3 else k for k, name in enumerate(names) if k != 4}
    assert [r.partition for r in spark.sql(f"SHOW PARTITIONS {table}").collect()] == ["IngestYear=2024/IngestMonth=01/IngestDay=01"]


def test_older_deliveries_never_replace_newer_ones(spark):
    # Made-up deliveries of one file: the newest arrives first, then an older one; the second file's newest one is empty.
    db = fresh_database(spark, "stream_test")
    later = T0 + dt.timedelta(days=2)
    arrivals = [_delivery(A, later, "tt1\t5.0\t99") + _delivery(B, later), _delivery(A, T0, "tt1\t5.0\t1") + _delivery(B, T0, "tt2\t5.0\t1")]
    for handler in (RatingsIngest(f"{db}.ratings"), LatestRatings(f"{db}.rows", f"{db}.latest")):
        for lines in (*arrivals, arrivals[0]):
            handler.apply(spark, _lines(spark, lines))
    for table in ("ratings", "latest"):
        assert [(r.tconst, r.numVotes) for r in spark.table(f"{db}.{table}").collect()] == [("tt1", 99)]


def test_daily_counts_stream_runs(spark, tmp_path):
    # Made-up files: one on time, one redelivered in time, one too late.
    for name, at, lines in ((A, T0, 3), (A, T0 + dt.timedelta(hours=5), 4), (B, T0 + dt.timedelta(days=9), 5)):
        folder = tmp_path / "landing" / landed.arrival_folder(at)
        folder.mkdir(parents=True)
        (folder / name).write_text(HEADER + "\n" + "tt1\t5.0\t1\n" * lines + "\r\n\n")
    table = f"{fresh_database(spark, 'stream_test')}.daily"
    for _ in range(2):
        start_daily_line_counts(spark, str(tmp_path / "landing"), table, str(tmp_path / "progress"), max_files_per_trigger=1).awaitTermination()
    assert {(str(r.business_date), r.files, r.data_lines, r.late_dropped) for r in spark.table(table).collect()} == {("2024-01-01", 2, 7, 0), ("2024-01-02", 0, 0, 1)}


def test_replayed_table_is_read_again_after_a_restart(spark, tmp_path):
    # Made-up files: the second run of the stream replaces the file that the first one loaded.
    table = f"{fresh_database(spark, 'stream_test')}.ratings"
    for hours, votes in ((0, 10), (30, 11)):
        folder = tmp_path / "landing" / landed.arrival_folder(T0 + dt.timedelta(hours=hours))
        folder.mkdir(parents=True)
        (folder / A).write_text(f"{HEADER}\ntt1\t5.0\t{votes}\n")
        start_ratings_ingest(spark, str(tmp_path / "landing"), table, str(tmp_path / "progress")).awaitTermination()
        assert [r.numVotes for r in read_replayed(spark, table).collect()] == [votes]


def test_many_small_files_share_a_batch(spark, tmp_path):
    # Made-up files.
    for k in range(40):
        folder = tmp_path / "landing" / landed.arrival_folder(T0 + dt.timedelta(minutes=k))
        folder.mkdir(parents=True)
        (folder / A).write_text(f"{HEADER}\ntt1\t5.0\t{k}\n")
    table = f"{fresh_database(spark, 'stream_test')}.ratings"
    query = start_ratings_ingest(spark, str(tmp_path / "landing"), table, str(tmp_path / "progress"))
    query.awaitTermination()
    assert [p["numInputRows"] > 0 for p in query.recentProgress].count(True) == 1
    assert [r.numVotes for r in read_replayed(spark, table).collect()] == [39]


def test_lines_are_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / landed.arrival_folder(T0)
    folder.mkdir()
    lines = [f"line {k}" + "\r" * (k % 3 == 0) + "x" * (k % 50) for k in range(5000)] + ["", "last"]
    (folder / A).write_bytes("\n".join(lines).encode())
    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "9000"):
        text = landed.landed_text(spark.read, str(tmp_path))
        assert text.select("block").distinct().count() > 5
        found = landed.read_landed_lines(spark, str(tmp_path)).collect()
    assert {r.line_no: r.line for r in found} == dict(enumerate(lines, 1)) and {r.delivered_at for r in found} == {T0}
