"""The merged catalogue, the report's history, and profiles of people and titles."""

from __future__ import annotations

import os

import pytest

from marquee.catalog import fresh_database, read_table
from marquee.operators import profiles
from marquee.plans import deliveries, jobs, loads
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    ("people_career_summary", profiles.PEOPLE_CAREER_SUMMARY_SQL),
    ("recurring_collaborators", profiles.RECURRING_COLLABORATORS_SQL),
    ("reregistered_titles", deliveries.REREGISTERED_TITLES_SQL),
    ("read_well_formed_ratings", deliveries.READ_WELL_FORMED_RATINGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, folder, name, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, sql)


def _tables(spark, folder: str) -> list:
    return [read_table(spark, folder, t) for t in ("title_basics", "title_ratings", "title_principals", "name_basics", "title_akas", "delivery_lines")]


def _names(spark, *more: str) -> dict[str, str]:
    db = fresh_database(spark, "catalogue_test")
    return {name: f"{db}.{name}" for name in (*loads.REPORTS, *more)}


def test_titles_of_common_names_are_counted_once(spark):
    # Made-up titles: 'pilot' is common, and some hold both names of the new title.
    schema = "tconst string, titleType string, primaryTitle string, originalTitle string, startYear string"
    known = [(f"tt{k:03}", "movie" if k % 2 else "short", "Pilot", " The  PILOT " if k % 5 == 0 else None, str(1990 + k)) for k in range(60)]
    new = [("n1", "movie", "pilot", "the pilot", "2000"), ("n2", None, "Pilot", "Pilot", "x"), ("n3", "movie", " ", None, None), ("n4", "movie", "Alias", "pilot", "2049")]
    akas = [("tt003", "alias"), ("tt003", "Alias"), ("tt999", "alias"), ("tt004", None)]
    found = profiles.same_names(spark.createDataFrame(new, schema), spark.createDataFrame(known, schema), spark.createDataFrame(akas, "titleId string, title string"))
    assert {r.new_tconst: (r.candidates, r.best_tconst) for r in found.collect()} == {
        "n1": (60, "tt009"), "n2": (60, "tt000"), "n3": (0, None), "n4": (60, "tt059"),
    }
