"""Title versions, restated rankings, deletion requests, search documents and people's rating levels."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from marquee.catalog import fresh_database, read_table
from marquee.operators import effects
from marquee.operators.dated_tables import append_day
from marquee.operators.effects import rating_levels
from marquee.plans import deliveries, erasure, jobs, rankings, report, search_documents
from tests.compare import assert_same_rows, duckdb_result, normalized, spark_rows
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_restated_rankings_match_a_ranking_of_every_run_date(spark, folder):
    path = os.path.join(data_root(), folder)
    lines, titles = read_table(spark, path, "delivery_lines"), read_table(spark, path, "title_basics")
    db = fresh_database(spark, "rankings_test")
    run = lambda known: rankings.restate_rankings(spark, known, titles, f"{db}.rankings", f"{db}.changes")
    run(lines.filter("delivered_at < '2024-02-20'"))
    found = normalized(spark_rows(run(lines)))
    assert normalized(spark_rows(run(lines))) == found
    stored = spark.table(f"{db}.rankings").select("business_date", "tconst", "averageNumberOfVotes", "score", "scoreRank")
    assert_same_rows(stored, path, deliveries.TOP_TITLES_PER_LOAD_DAY_SQL)

    _, landed = duckdb_result(path, r"""SELECT DISTINCT CAST(delivered_at AS DATE), CAST(regexp_extract(file_name, '\.([0-9-]{10})\.', 1) AS DATE)
        FROM delivery_lines WHERE file_name LIKE 'title.ratings.%' ORDER BY ALL""")
    expected, shown = [], {}
    for run_date in sorted({r for r, _ in landed}):
        sql = deliveries.TOP_TITLES_PER_LOAD_DAY_SQL.replace("FROM delivery_lines", f"FROM (SELECT * FROM delivery_lines WHERE CAST(delivered_at AS DATE) <= '{run_date}')")
        ranks = defaultdict(dict)
        for day, tconst, _, _, rank in duckdb_result(path, sql)[1]:
            ranks[day][tconst] = rank
        for day in [d for r, d in landed if r == run_date]:
            new, old = ranks[day], shown.get(day)
            both = new.keys() & (old or {}).keys()
            expected.append((run_date, day, old is None, len(new), len(new) - len(both), len(old or {}) - len(both), sum(new[t] != old[t] for t in both)))
            shown[day] = new
    assert found == normalized(expected)


def test_erased_people_are_gone_and_others_stay(spark, data_dir):
    titles, ratings, people, credits = (read_table(spark, data_dir, t) for t in ("title_basics", "title_ratings", "name_basics", "title_principals"))
    db = fresh_database(spark, "erasure_test")
    tables = {name: f"{db}.{name}" for name in ("people", "credits", "top_title_credits")}
    shown = report.top_title_credits(report.top_titles(titles, ratings), credits, people).select("primaryName").distinct()
    requests = people.join(shown, "primaryName").select("nconst").limit(3).union(people.limit(50).select("nconst"))
    gone = [r.nconst for r in requests.distinct().collect()]
    requests = spark.createDataFrame([(n,) for n in [*gone, gone[0], None, "unknown"]], "nconst string")
    only = people.filter(F.col("nconst").isin(gone))
    for day, rows in (("2024-01-01", people), ("2024-01-02", people), ("2024-01-03", only)):
        append_day(spark, rows, tables["people"], day)
    append_day(spark, credits, tables["credits"], "2024-01-02")
    append_day(spark, report.top_title_credits(report.top_titles(titles, ratings), credits, people), tables["top_title_credits"], "2024-01-02")
    run = lambda with_ratings: erasure.erase_people(spark, requests, titles, with_ratings, tables, "2024-01-02")
    with pytest.raises(PySparkException):
        run(ratings.withColumn("numVotes", F.raise_error(F.lit("stopped on purpose")).cast("int")))
    counts = {(r.table_name, str(r.load_date)): r.rows_after for r in run(ratings).collect()}
    left = people.filter(~F.col("nconst").isin(gone))
    assert counts["people", "2024-01-01"] == counts["people", "2024-01-02"] == left.count()
    assert normalized(spark_rows(spark.table(tables["people"]).filter("IngestDay = '02'").select(*people.columns))) == normalized(spark_rows(left))
    assert counts["credits", "2024-01-02"] == credits.filter(~F.col("nconst").isin(gone)).count()
    expected = report.top_title_credits(report.top_titles(titles, ratings), credits, left)
    assert normalized(spark_rows(spark.table(tables["top_title_credits"]).select(*expected.columns))) == normalized(spark_rows(expected))
    assert all(r.rows_before == r.rows_after for r in run(ratings).collect())
    assert spark.table(tables["people"]).filter("IngestDay = '03'").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_search_documents_match_expected_sql(spark, folder):
    path = os.path.join(data_root(), folder)
    plain = lambda rows: sorted(
        ((*r[:3], r[3] and float(r[3]), r[4], tuple(r[5]), tuple(r[6]), tuple(tuple(p.values() if isinstance(p, dict) else p) for p in r[7])) for r in rows),
        key=lambda r: r[0])
    found = jobs.catalog_search_documents(spark, path)
    columns, expected = duckdb_result(path, search_documents.SEARCH_DOCUMENTS_SQL)
    assert columns == found.columns
    assert plain(spark_rows(found)) == plain(expected)


def test_rating_levels_match_the_exact_solution(spark, small_dir):
    films, ratings, credits = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("films", "film_ratings", "film_credits"))
    scores = {r.filmId: float(r.averageRating) for r in ratings.collect() if r.averageRating is not None}
    rows, column = [r for r in films.collect() if r.filmId in scores], {}
    crew = defaultdict(set)
    for r in credits.collect():
        crew[r.filmId].add(r.personId)
    cells = []
    for i, r in enumerate(rows):
        for names in ([("type", r.titleType)], {("genre", g) for g in (r.genres or "").split(",") if g}, {("person", p) for p in crew[r.filmId]}):
            cells += [(i, column.setdefault(n, len(column)), 1 / len(names)) for n in names]
    a = np.zeros((len(rows), len(column)))
    for i, j, weight in cells:
        a[i, j] = weight
    y = np.array([scores[r.filmId] for r in rows])
    # The same minimum from the films' side, which has fewer unknowns.
    effects = a.T @ np.linalg.solve(a @ a.T + np.eye(len(rows)), y - y.mean())
    found = {r.personId: (r.films, r.rating_level) for r in rating_levels(films, ratings, credits).collect()}
    people = {name: j for (kind, name), j in column.items() if kind == "person"}
    assert found.keys() == people.keys()
    assert all(abs(found[p][1] - y.mean() - effects[j]) < 0.002 for p, j in people.items())
    assert all(found[p][0] == np.count_nonzero(a[:, j]) for p, j in people.items())
    assert rating_levels(films.limit(0), ratings, credits).isEmpty()


def test_rating_levels_of_a_person_with_very_many_films(spark, monkeypatch):
    """Their films are listed in several rows, and each still counts once."""
    monkeypatch.setattr(effects, "LISTED_FILMS", 3)
    films = spark.createDataFrame([(k, "movie", None) for k in range(12)], "filmId long, titleType string, genres string")
    ratings = spark.createDataFrame([(k, float(k % 5)) for k in range(12)], "filmId long, averageRating double")
    credits = spark.createDataFrame([(k, p) for k in range(12) for p in (7, 7, 8)[: 2 + k % 2]], "filmId long, personId long")
    a = np.array([(1, 1 / (1 + k % 2), k % 2 / 2) for k in range(12)])
    y = np.array([float(k % 5) for k in range(12)])
    exact = y.mean() + np.linalg.solve(a.T @ a + np.eye(3), a.T @ (y - y.mean()))
    found = {r.personId: (r.films, r.rating_level) for r in rating_levels(films, ratings, credits).collect()}
    assert found == {7: (12, pytest.approx(exact[1], abs=0.002)), 8: (6, pytest.approx(exact[2], abs=0.002))}
