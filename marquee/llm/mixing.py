"""Mixing sources to target weights by balanced sampling with the cube method.

The mix takes every document of a source the same number of times on average:
target words over the source's words. The whole part is taken outright; the
fractional part is an inclusion probability. The flight phase of the cube method
moves these probabilities, a few documents at a time, along directions that leave
the source's expected number of words and of documents unchanged, until each has
reached 0 or 1. A block of documents ends with at most two fractions; the fractions
of all blocks form the blocks of the next round. What remains of a source at last, two
fractions and a few documents set aside, is a landing problem small enough to try
every choice.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hashing import runs, slices
from marquee.llm.rows import ROW, free_name, numbered
from marquee.operators.distribution import materialize

#: Weights of the sources in the order of their names, repeated.
WEIGHTS = (5, 2, 1)
#: Words in the mix over words in the documents.
SHARE = 1.5
#: Times that a source may be taken at most.
MOST_TIMES = 2
BLOCK_ROWS = 4_000
#: Documents of a source that are set aside for landing.
LANDING_ROWS = 14

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        size = np.zeros(batch.num_rows, np.int64)
        for start, data, offsets in slices(batch.column("text")):
            starts, _ = runs(~_SPACE[data], offsets)
            size[start : start + len(offsets) - 1] = np.diff(np.searchsorted(starts, offsets))
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in (ROW, "doc_id", "source", "order")] + [pa.array(size)], [ROW, "doc_id", "source", "order", "size"])


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_times: float = MOST_TIMES) -> DataFrame:
    """(source, source_size, rows, target): the words that the mix should take from each source.

    ``share`` of all words is divided by weight; what a source cannot give, because it
    would be taken more than ``most_times``, is divided among the others.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    place = (F.row_number().over(order) - 1) % len(weights)
    sources = materialize(sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))))
    most = F.col("source_size") * float(most_times)
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    full, level = F.lit(False), 0.0
    while True:
        given, weight, capped = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight"))), F.count(F.when(full, 1))).first()
        level = max(0.0, share * total - (given or 0)) / weight if weight else 0.0
        over = full | (F.col("weight") * level > most)
        if sources.filter(over).count() == capped:
            return sources.select("source", "source_size", "rows", F.when(full, most).otherwise(F.col("weight") * level).alias("target"))
        full = F.col("weight") * level >= most


def flight(size: np.ndarray, chance: np.ndarray, seed: int, land: bool) -> np.ndarray:
    """Move the inclusion probabilities ``chance`` to 0 or 1, all but two at most, keeping both totals.

    With ``land`` all reach 0 or 1: a few documents wait until the end, and of all
    choices for them and the last two fractions, the one nearest to both totals is taken.
    """
    chance, draws = chance.astype(float).copy(), np.random.default_rng(seed).random(2 * len(chance) + 2)
    pool: list[int] = []
    undecided = np.flatnonzero((chance > 0) & (chance < 1))
    aside = undecided[np.linspace(0, len(undecided) - 1, min(LANDING_ROWS, len(undecided))).astype(int)] if land else undecided[:0]
    waiting, turn = iter(np.setdiff1d(undecided, aside).tolist()), 0
    while True:
        while len(pool) < 3 and (unit := next(waiting, None)) is not None:
            pool.append(unit)
        if len(pool) < 3:
            break
        s, p = [float(size[i]) for i in pool], [float(chance[i]) for i in pool]
        way = [s[1] - s[2], s[2] - s[0], s[0] - s[1]] if not s[0] == s[1] == s[2] else [1.0, -1.0, 0.0]
        ahead = min((1 - q) / w if w > 0 else -q / w for q, w in zip(p, way, strict=True) if w)
        back = min(q / w if w > 0 else (q - 1) / w for q, w in zip(p, way, strict=True) if w)
        step = ahead if draws[turn] * (ahead + back) < back else -back
        turn += 1
        for i, q, w in zip(pool, p, way, strict=True):
            moved = q + step * w
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        pool = [i for i in pool if 0 < chance[i] < 1]
    if land and len(undecided):
        last = np.array([*pool, *aside])
        choices = np.arange(1 << len(last))[:, None] >> np.arange(len(last)) & 1
        words, rows = choices @ size[last] - size[last] @ chance[last], choices.sum(axis=1) - chance[last].sum()
        chance[last] = choices[np.argmin(np.abs(words) + np.abs(rows))]
    return chance


def _fly(block: pd.DataFrame) -> pd.DataFrame:
    block = block.sort_values(["size", "order", ROW], ascending=[False, True, True], kind="stable")
    block["chance"] = flight(block["size"].to_numpy(), block["chance"].to_numpy(), int(block["order"].iloc[0]) & 0xFFFFFFFF, bool(block["last"].iloc[0]))
    return block[[ROW, "source", "size", "order", "chance"]]


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_times: float = MOST_TIMES) -> DataFrame:
    """One row per row of ``docs``: how often the mix takes it.

    Columns: the row number, doc_id, size (words), source_size, target (words wanted
    from the source), taken (words the mix takes, repeats counted) and copies. A NULL
    text has no words, a NULL source is a source of its own, last in order; a source
    without words has the target 0 and nothing of it is taken.
    """
    # Documents are put in order and dealt to blocks by what they hold, so the mix does not depend on how files are split.
    texts = numbered(docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("order")))
    sizes = materialize(texts.mapInArrow(_sizes, f"{ROW} long, doc_id long, source string, order long, size long"))
    targets = materialize(source_targets(sizes, weights, share, most_times))
    times = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    joined = sizes.alias("s").join(targets, F.col("s.source").eqNullSafe(targets["source"]))
    rows = joined.select(ROW, "doc_id", "s.source", "order", "size", "source_size", "target", F.floor(times).alias("whole"), (times - F.floor(times)).alias("chance"))
    open_rows = rows.filter("chance > 0").select(ROW, "source", "size", "order", "chance")
    decided = []
    while True:
        counts = open_rows.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks")).toDF("of", "blocks")
        counts = materialize(counts)
        blocks = open_rows.join(counts, F.col("source").eqNullSafe(F.col("of"))).withColumn("last", F.col("blocks") == 1)
        blocks = blocks.withColumn("block", F.pmod(F.xxhash64("order"), F.col("blocks"))).drop("of", "blocks")
        flown = materialize(blocks.groupBy("source", "block").applyInPandas(_fly, f"{ROW} long, source string, size long, order long, chance double"))
        decided.append(flown.filter("chance = 1").select(ROW))
        open_rows = flown.filter("chance > 0 AND chance < 1")
        if open_rows.isEmpty():
            break
    extra = decided[0]
    for more in decided[1:]:
        extra = extra.union(more)
    copies = F.col("whole") + F.coalesce(F.col("extra"), F.lit(0))
    return rows.join(extra.withColumn("extra", F.lit(1)), ROW, "left").select(
        ROW, "doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.cast("int").alias("copies")
    )


def mixed_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents that the mix takes, with ``copies`` (1 or more): how often each is to be read."""
    docs = docs.drop("copies")
    row = free_name(docs)
    copies = mix(docs, weights, share).filter("copies > 0").select(F.col(ROW).alias(row), "copies")
    return docs.withColumn(row, F.monotonically_increasing_id()).join(copies.hint("merge"), row).drop(row)
