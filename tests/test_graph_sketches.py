"""Sketches and graph walks against exact or brute-force answers."""

from __future__ import annotations

from collections import Counter, defaultdict, deque

import numpy as np
import pyarrow as pa
import pytest

from marquee.operators import graph, link_blocks, sketches
from marquee.plans import jobs
from tests.compare import duckdb_result


@pytest.fixture(scope="module")
def edges(data_dir):
    _, rows = duckdb_result(data_dir, "SELECT DISTINCT nconst, tconst FROM title_principals")
    return rows


def _adjacency(edges):
    by_title, by_person = defaultdict(set), defaultdict(set)
    for person, title in edges:
        by_title[title].add(person)
        by_person[person].add(title)
    return by_title, by_person


def test_components_match_union_find(spark, data_dir, edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_title, _ = _adjacency(edges)
    for person, _title in edges:
        find(person)
    for people in by_title.values():
        people = sorted(people)
        for other in people[1:]:
            a, b = find(people[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = defaultdict(list)
    for person in parent:
        groups[find(person)].append(person)
    expected = {p: min(members) for members in groups.values() for p in members}
    got = {r.nconst: r.component for r in jobs.co_credit_components(spark, data_dir).collect()}
    assert got == expected


def test_distance_matches_breadth_first_search(spark, data_dir, edges):
    by_title, by_person = _adjacency(edges)
    source = "nm0000001"
    expected = {source: 0} if source in by_person else {}
    queue = deque(expected)
    while queue:
        person = queue.popleft()
        for title in by_person[person]:
            for other in by_title[title]:
                if other not in expected:
                    expected[other] = expected[person] + 1
                    queue.append(other)
    got = {r.nconst: r.distance for r in jobs.collaboration_distance(spark, data_dir).collect()}
    assert got == expected


def test_distance_from_unknown_person_is_empty(spark, data_dir):
    assert jobs.collaboration_distance(spark, data_dir, source="nm-nobody").count() == 0


def test_people_rank_matches_power_iteration(spark, data_dir, edges):
    by_title, by_person = _adjacency(edges)
    people = sorted(by_person)
    index = {p: i for i, p in enumerate(people)}
    n = len(people)
    rank = np.full(n, 1.0 / n)
    for _ in range(20):
        nxt = np.zeros(n)
        for person, titles in by_person.items():
            share = rank[index[person]] / len(titles)
            for title in titles:
                members = by_title[title]
                for other in members:
                    nxt[index[other]] += share / len(members)
        rank = (1 - 0.85) / n + 0.85 * nxt
    got = {r.nconst: r.people_rank for r in jobs.people_rank(spark, data_dir).collect()}
    assert set(got) == set(people)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    assert max(abs(got[p] - rank[index[p]]) for p in people) < 1e-12


def test_people_rank_with_missing_ids_and_many_blocks(spark, monkeypatch):
    # Made-up credits: repeated rows, a person without an id and a title without one.
    links = {("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("c", None), (None, "t1"), ("d", None)} | {("b", f"u{k}") for k in range(40)}
    monkeypatch.setattr(graph, "BLOCK_LINKS", 1)
    got = graph.people_rank(spark.createDataFrame([*links, ("a", "t1")], "nconst string, tconst string"), iterations=7)
    degree, size = Counter(p for p, _ in links), Counter(t for _, t in links)
    rank = dict.fromkeys(degree, 1 / 5)
    for _ in range(7):
        held, new = Counter(), dict.fromkeys(degree, 0.15 / 5)
        whole = [(p, t) for p, t in links if p and t]
        for person, title in whole:
            held[title] += rank[person] / degree[person]
        for person, title in whole:
            new[person] += 0.85 * held[title] / size[title]
        rank = new
    assert {r.nconst: r.rank for r in got.collect()} == pytest.approx(rank, rel=1e-12)


def test_rank_walk_exchanges_one_number_for_a_person_of_a_block():
    # Two people on the same 1,000 titles.
    rows = {"block": [0] * 2000, "tconst": [f"t{k // 2}" for k in range(2000)], "person": [k % 2 for k in range(2000)]}
    (block,) = link_blocks.link_block(iter([pa.RecordBatch.from_pydict(rows)]))
    (route,) = link_blocks.routes(iter([block]))
    handed = link_blocks.first_handed(pa.Table.from_batches([route]), 0.5)
    shares = link_blocks.share(pa.Table.from_batches([block]), handed)
    assert np.frombuffer(handed["value"][0].as_py()).tolist() == [0.0005, 0.0005]
    assert np.frombuffer(shares["value"][0].as_py()).tolist() == pytest.approx([0.5, 0.5])


def test_heavy_hitters_meet_their_bounds(spark, data_dir):
    _, rows = duckdb_result(data_dir, sketches.EXACT_CREDIT_HOLDERS_SQL)
    exact = {r[0]: r[1] for r in rows}
    total = rows[0][2]
    got = {r.nconst: r.approx_credits for r in jobs.approx_heavy_credit_holders(spark, data_dir).collect()}
    assert "nm0000007" in got
    for person, count in exact.items():
        if count >= 0.01 * total:
            assert person in got
        if count < 0.008 * total:
            assert person not in got
    for person, approx in got.items():
        assert abs(approx - exact[person]) <= 0.002 * total


def test_vote_quantiles_are_within_rank_error(spark, data_dir):
    _, rows = duckdb_result(data_dir, """
        SELECT b.titleType, list(r.numVotes) FROM title_ratings r JOIN title_basics b ON r.tconst = b.tconst
        WHERE r.numVotes IS NOT NULL GROUP BY b.titleType""")
    values = {t: sorted(v) for t, v in rows}
    for row in jobs.approx_vote_quantiles(spark, data_dir).collect():
        vs = values[row.titleType]
        n = len(vs)
        assert row.rated_titles == n
        for q, v in ((0.5, row.q50), (0.9, row.q90), (0.99, row.q99)):
            assert v in vs
            assert sum(x <= v for x in vs) >= (q - 0.01) * n
            assert sum(x >= v for x in vs) >= (1 - q - 0.01) * n


def test_distinct_people_within_error(spark, data_dir):
    _, rows = duckdb_result(data_dir, sketches.EXACT_DISTINCT_PEOPLE_SQL)
    exact = {r[0]: (r[1], r[2]) for r in rows}
    got = jobs.approx_distinct_people_per_type(spark, data_dir).collect()
    assert {r.titleType for r in got} == set(exact)
    for r in got:
        credits, people = exact[r.titleType]
        assert r.credits == credits
        if people < 100:
            assert r.approx_people == people
        else:
            assert abs(r.approx_people - people) <= 0.1 * people


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_walks_match_recursive_sql(spark, folder):
    import os

    from marquee.operators.graph import COLLABORATION_DISTANCE_SQL, CO_CREDIT_COMPONENTS_SQL, PEOPLE_RANK_SQL
    from tests.compare import assert_same_rows
    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    assert_same_rows(jobs.co_credit_components(spark, path), path, CO_CREDIT_COMPONENTS_SQL)
    assert_same_rows(jobs.collaboration_distance(spark, path), path, COLLABORATION_DISTANCE_SQL)
    assert_same_rows(jobs.people_rank(spark, path), path, PEOPLE_RANK_SQL)
