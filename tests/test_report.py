"""The film report and its audits against DuckDB SQL that states the expected result."""

from __future__ import annotations

import os

import pytest

from marquee.operators import quality
from marquee.plans import jobs, report, report_audits
from tests.compare import assert_same_rows, duckdb_rows
from tests.conftest import data_root

CASES = [
    ("top_titles", report.TOP_TITLES_SQL),
    ("rated_movie_scores", report.RATED_MOVIE_SCORES_SQL),
    ("top_titles_by_rating_variant", report.TOP_TITLES_BY_RATING_VARIANT_SQL),
    ("top_title_credits", report.TOP_TITLE_CREDITS_SQL),
    ("top_title_aliases", report.TOP_TITLE_ALIASES_SQL),
    ("top_titles_preview", report.TOP_TITLES_PREVIEW_SQL),
    ("top_title_credits_preview", report.TOP_TITLE_CREDITS_PREVIEW_SQL),
    ("top_title_aliases_preview", report.TOP_TITLE_ALIASES_PREVIEW_SQL),
    ("title_type_mean_votes", report_audits.TITLE_TYPE_MEAN_VOTES_SQL),
    ("top_titles_per_type", report_audits.TOP_TITLES_PER_TYPE_SQL),
    ("top_titles_per_genre", report_audits.TOP_TITLES_PER_GENRE_SQL),
    ("most_credited_people_top_titles", report_audits.MOST_CREDITED_PEOPLE_TOP_TITLES_SQL),
    ("dropped_top_title_credits", report_audits.DROPPED_TOP_TITLE_CREDITS_SQL),
    ("top_title_people_roles", report_audits.TOP_TITLE_PEOPLE_ROLES_SQL),
    ("orphan_ratings", quality.ORPHAN_RATINGS_SQL),
    ("orphan_credits", quality.ORPHAN_CREDITS_SQL),
    ("duplicate_row_counts", quality.DUPLICATE_ROW_COUNTS_SQL),
    ("known_for_resolution", quality.KNOWN_FOR_RESOLUTION_SQL),
    ("people_credit_counts", quality.PEOPLE_CREDIT_COUNTS_SQL),
    ("alias_counts_per_title", quality.ALIAS_COUNTS_PER_TITLE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, folder, name, sql):
    path = os.path.join(data_root(), folder)
    assert_same_rows(getattr(jobs, name)(spark, path), path, sql)


def test_previews_keep_rank_order(spark, data_dir):
    top = [r.scoreRank for r in jobs.top_titles_preview(spark, data_dir).collect()]
    assert top == list(range(1, len(top) + 1)) and len(top) == 20
    credits = [(r.scoreRank, r.ordering) for r in jobs.top_title_credits_preview(spark, data_dir).collect()]
    assert credits == sorted(credits) and len(credits) <= 200
    aliases = [(r.scoreRank, r.AKAordering) for r in jobs.top_title_aliases_preview(spark, data_dir).collect()]
    assert aliases == sorted(aliases) and len(aliases) <= 1000


def test_credit_preview_cuts_at_limit(spark, data_dir):
    full = jobs.top_title_credits(spark, data_dir)
    cut = report.preview_credits(full, rows=7).collect()
    assert len(cut) == 7
    ordered = sorted((r.scoreRank, r.ordering) for r in full.collect())[:7]
    assert [(r.scoreRank, r.ordering) for r in cut] == ordered


def test_rank_all_agrees_with_top_titles(spark, data_dir):
    everything = {r.tconst: r.scoreRank for r in jobs.rated_movie_scores(spark, data_dir).collect()}
    top = {r.tconst: r.scoreRank for r in jobs.top_titles(spark, data_dir).collect()}
    assert {t: k for t, k in everything.items() if k <= 20} == top
    assert sorted(everything.values()) == list(range(1, len(everything) + 1))


def test_dropped_and_reported_credits_cover_top_titles(spark, data_dir):
    sql = """
    WITH top AS ({top})
    SELECT count(*) FROM (SELECT DISTINCT p.tconst, p.ordering FROM title_principals p
                          JOIN top t ON p.tconst = t.tconst)
    """.format(top=report.TOP_TITLES_SQL)
    total = int(duckdb_rows(data_dir, sql).iloc[0, 0])
    dropped = jobs.dropped_top_title_credits(spark, data_dir).count()
    reported = jobs.top_title_credits(spark, data_dir).select("tconst", "ordering").distinct().count()
    assert dropped + reported == total
