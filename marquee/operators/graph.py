"""Walks over the co-credit graph: people linked when credited on a common title.

The graph is never expanded into person pairs (a title with n people would give
n^2 pairs). Every algorithm works on the bipartite person-title edges instead:
a step from people to people is a step to their titles and back. Each round
(but for the rank, see ``people_rank``) is a pair of joins and map-side-combined aggregations; rounds are written to
the checkpoint folder so lineage stays short and a lost executor costs one
round. Adaptive execution splits the partitions of heavily credited people.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.dated_tables import session_setting
from marquee.operators.distribution import distinct_rows, materialize

#: Blocks of titles and groups of people in the rank's walk. There are as many for small inputs as for large
#: ones, up to ``BLOCK_LINKS`` links in a block, so that what a round exchanges grows with the links and no faster.
RANK_BLOCKS = 24
BLOCK_LINKS = 8_000_000
#: Rounds that run as one job before their result is written to the checkpoint folder.
ROUNDS_AT_ONCE = 5


def person_title_edges(credits: DataFrame) -> DataFrame:
    """Distinct (nconst, tconst) pairs: repeated rows and several roles on one title collapse."""
    return materialize(distinct_rows(credits.select("nconst", "tconst")))


def connected_components(credits: DataFrame) -> DataFrame:
    """Each person with the smallest person id of their co-credit component.

    Labels spread person -> title -> person by minimum (a person's own title
    carries its own label, so labels only shrink), and each round also jumps
    every label to its own label's label, which roughly halves the remaining
    distance; rounds continue until no label changes.
    """
    edges = person_title_edges(credits)
    # First round without labels: every person takes the smallest person of
    # any of their titles (their own id included).
    first = edges.groupBy("tconst").agg(F.min("nconst").alias("_c"))
    labels = materialize(
        edges.join(first, "tconst").groupBy("nconst").agg(F.min("_c").alias("component"))
    )
    while True:
        labelled = edges.join(labels, "nconst")
        per_title = labelled.groupBy("tconst").agg(F.min("component").alias("_c"))
        # Written out so that both sides of the jump below are plain scans: most
        # people of a large component share one label, and adaptive execution
        # can only split that hot label's partition between two shuffled scans.
        spread = materialize(labelled.join(per_title, "tconst").groupBy("nconst").agg(
            F.min("component").alias("_old"), F.min("_c").alias("component")
        ))
        parent = spread.select(F.col("nconst").alias("_p"), F.col("component").alias("_pc"))
        jumped = materialize(spread.join(parent, spread["component"] == parent["_p"], "left").select(
            "nconst", "_old", F.least("component", F.coalesce("_pc", "component")).alias("component")
        ))
        changed = jumped.filter(F.col("component") != F.col("_old")).limit(1).count()
        labels = jumped.select("nconst", "component")
        if changed == 0:
            return labels


def collaboration_distance(credits: DataFrame, source: str) -> DataFrame:
    """Fewest shared-title hops from ``source`` to every reachable person (0 for the source).

    A breadth-first search: each round expands only the newest people through
    titles not expanded before, so every edge is followed at most once.
    """
    edges = person_title_edges(credits)
    frontier = materialize(
        edges.filter(F.col("nconst") == F.lit(source)).select("nconst").distinct().withColumn("distance", F.lit(0))
    )
    reached = frontier
    seen_titles = None
    step = 0
    while not frontier.isEmpty():
        step += 1
        titles = edges.join(frontier.select("nconst"), "nconst", "left_semi").select("tconst").distinct()
        if seen_titles is not None:
            titles = titles.join(seen_titles, "tconst", "left_anti")
        titles = materialize(titles)
        seen_titles = titles if seen_titles is None else seen_titles.unionByName(titles)
        people = edges.join(titles, "tconst", "left_semi").select("nconst").distinct()
        frontier = materialize(
            people.join(reached.select("nconst"), "nconst", "left_anti").withColumn("distance", F.lit(step))
        )
        reached = reached.unionByName(frontier)
    return reached.select("nconst", F.col("distance").cast("int"))


def people_rank(credits: DataFrame, iterations: int = 20, damping: float = 0.85) -> DataFrame:
    """Influence of each person from a random walk person -> title -> person (PageRank).

    A walker on a person moves to one of their titles, then to one of the
    people credited on it, or restarts at a random person with probability
    1 - ``damping``. Ranks sum to 1. The links stay in blocks of titles; a round
    only exchanges ranks with them (see ``link_blocks``).
    """
    from marquee.operators import link_blocks as walk

    spark = credits.sparkSession
    edges = person_title_edges(credits)
    parts = max(RANK_BLOCKS, math.ceil(edges.count() / BLOCK_LINKS))
    people = materialize(
        edges.select("nconst").repartition(parts, "nconst").distinct().withColumn("person", F.monotonically_increasing_id())
    )
    count = people.count()
    if not count or not iterations:
        return people.select("nconst", F.lit(1.0 / max(count, 1)).alias("rank"))
    links = edges.join(people, "nconst", "left").select("tconst", "person").repartition(parts, "tconst")
    blocks = materialize(
        links.select(F.spark_partition_id().alias("block"), "tconst", "person").mapInArrow(walk.link_block, walk.BLOCK_SCHEMA)
    )
    restart = (1.0 - damping) / count
    # Kept by block and by group, so that a round moves neither.
    with session_setting(spark, "spark.sql.shuffle.partitions", str(parts)):
        routes = blocks.select("block", "people", "links").mapInArrow(walk.routes, walk.ROUTE_SCHEMA)
        routes = routes.repartition(parts, "group").persist()
        blocks = blocks.select("block", "title", "person", "weight").repartition(parts, "block").persist()
        try:
            by_group, by_block = routes.groupBy("group"), blocks.groupBy("block")
            handed = by_group.applyInArrow(lambda known: walk.first_handed(known, 1.0 / count), walk.SHARE_SCHEMA)
            for done in range(1, iterations + 1):
                shares = by_block.cogroup(handed.groupBy("block")).applyInArrow(walk.share, walk.SHARE_SCHEMA)
                by_people = by_group.cogroup(shares.groupBy("group"))
                if done < iterations:
                    handed = by_people.applyInArrow(
                        lambda known, got: walk.hand_on(known, walk.gather(known, got, restart, damping)), walk.SHARE_SCHEMA)
                if done % ROUNDS_AT_ONCE == 0 and done < iterations:
                    handed = materialize(handed)
            ranks = materialize(by_people.applyInArrow(
                lambda known, got: walk.group_ranks(known, walk.gather(known, got, restart, damping)), walk.RANK_SCHEMA))
        finally:
            routes.unpersist()
            blocks.unpersist()
    # Who has no links that lead anywhere only gets restarts.
    ranked = ranks.mapInArrow(walk.person_ranks, "person long, rank double")
    return materialize(people.join(ranked, "person", "left").select("nconst", F.coalesce("rank", F.lit(restart)).alias("rank")))


# Expected-result SQL (DuckDB dialect, recursive CTEs keyed by person) used to test the walks.
CO_CREDIT_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT nconst, tconst FROM title_principals),
lab(nconst, component) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, nconst AS component FROM e
  UNION
  SELECT e2.nconst, min(l.component) AS component
  FROM lab l JOIN e e1 ON e1.nconst = l.nconst JOIN e e2 ON e2.tconst = e1.tconst
  JOIN recurring.lab cur ON cur.nconst = e2.nconst
  GROUP BY e2.nconst, cur.component
  HAVING min(l.component) < cur.component
)
SELECT nconst, component FROM lab
"""

COLLABORATION_DISTANCE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT nconst, tconst FROM title_principals),
dist(nconst, distance) USING KEY (nconst) AS (
  SELECT DISTINCT nconst, 0 AS distance FROM e WHERE nconst = 'nm0000001'
  UNION
  SELECT e2.nconst, min(d.distance) + 1 AS distance
  FROM dist d JOIN e e1 ON e1.nconst = d.nconst JOIN e e2 ON e2.tconst = e1.tconst
  LEFT JOIN recurring.dist cur ON cur.nconst = e2.nconst
  GROUP BY e2.nconst, cur.distance
  HAVING cur.distance IS NULL OR min(d.distance) + 1 < cur.distance
)
SELECT nconst, CAST(distance AS INTEGER) AS distance FROM dist
"""

# Twenty rounds of the person -> title -> person walk with damping 0.85, from equal ranks.
PEOPLE_RANK_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT nconst, tconst FROM title_principals),
pd AS (SELECT nconst, count(*) AS c FROM e GROUP BY nconst),
td AS (SELECT tconst, count(*) AS c FROM e GROUP BY tconst),
people AS (SELECT count(*) AS n FROM pd),
r(it, nconst, rank) AS (
  SELECT 0, nconst, 1.0 / (SELECT n FROM people) FROM pd
  UNION ALL
  SELECT it + 1, nconst, (1 - 0.85) / (SELECT n FROM people) + 0.85 * m FROM (
    SELECT r.it, e2.nconst, sum(r.rank / pd.c / td.c) AS m
    FROM r JOIN pd ON pd.nconst = r.nconst JOIN e e1 ON e1.nconst = r.nconst
         JOIN td ON td.tconst = e1.tconst JOIN e e2 ON e2.tconst = e1.tconst
    WHERE r.it < 20 GROUP BY r.it, e2.nconst)
)
SELECT r.nconst, n.primaryName, r.rank AS people_rank
FROM r LEFT JOIN name_basics n ON n.nconst = r.nconst WHERE r.it = 20
"""
