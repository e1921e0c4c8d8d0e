"""Long byte strings that occur more than once in a corpus, found by prefix doubling.

A string of ``LENGTH`` bytes is ranked by the ranks of its two halves, and only strings
whose halves are repeated can be repeated. To keep the positions few, halves are first
ranked at sampled positions: every string names the half inside it with the lowest hash,
so equal strings name the same one, and neighbours mostly share it. Neighbouring strings
that share a half form a stretch. Stretches whose half is unique are done. Stretches that
are repeated as a whole are done, too, but for one of each kind. The other stretches are cut
into groups of strings that begin at nearly the same distance from the half, and ranked by
the core that all strings of the group hold. The strings around repeated cores are few; they
are ranked one by one, as pairs of half ranks.

Ranks are 64-bit hashes, so a string is compared by 128 bits. Texts may have up to 2**28 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.hashing import RangeHasher, mix, slices
from marquee.llm.rows import ROW, numbered
from marquee.operators.distribution import materialize, working_tables

LENGTH = 200
HALF = LENGTH // 2
#: Neighbouring string starts that are ranked together by their common core.
GROUP = 26
_PLACE = np.uint64((1 << 28) - 1)


def lowest_halves(ranks: np.ndarray) -> np.ndarray:
    """For every string the position of the half inside it that ranks lowest (the first one of equals)."""
    low = (ranks & ~_PLACE) | np.arange(len(ranks), dtype=np.uint64)
    reach, width = HALF + 1, 1
    while 2 * width <= reach:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    rest = reach - width
    return ((np.minimum(low[:-rest], low[rest:]) if rest else low) & _PLACE).astype(np.int64)


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, begin, end, middle, half, whole, count) of the stretches of strings.

    Begin and end are string starts, the middle is where the half starts.
    Stretches that a piece of text holds more than once are listed once with their count;
    the others of the kind are known to be repeated and have no half.
    """
    for batch in batches:
        for row, data, offsets in slices(batch.column("text")):
            starts, stops, text = [], [], []
            if len(data) >= LENGTH:
                hasher, every = RangeHasher(data), np.arange(len(data) - HALF + 1)
                half = lowest_halves(hasher(every, every + HALF))
                of = np.searchsorted(offsets, np.arange(len(half)), "right") - 1
                inside = np.arange(len(half)) + LENGTH <= offsets[of + 1]
                new = inside.copy()
                new[1:] &= ~inside[:-1] | (half[1:] != half[:-1]) | (of[1:] != of[:-1])
                starts = np.flatnonzero(new)
                last = inside.copy()
                last[:-1] &= ~inside[1:] | (half[1:] != half[:-1]) | (of[1:] != of[:-1])
                stops, text = np.flatnonzero(last) + 1, of[starts]
            if not len(starts):
                continue
            rank = hasher(half[starts], half[starts] + HALF)
            whole = hasher(starts, stops + LENGTH - 1) ^ mix((half[starts] - starts).astype(np.uint64))
            _, first, kind, count = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
            again = first[kind] != np.arange(len(whole))
            # Known repeats that follow one another form one row.
            joined = np.zeros(len(starts), bool)
            joined[1:] = again[1:] & again[:-1] & (starts[1:] == stops[:-1]) & (text[1:] == text[:-1])
            heads = np.flatnonzero(~joined)
            ends = stops[np.append(heads[1:], len(starts)) - 1]
            begin, base = starts[heads], offsets[text[heads]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW).take(pa.array(text[heads] + row)), pa.array(begin - base), pa.array(ends - base), pa.array(half[begin] - base)]
                + [pa.array(v[heads].view(np.int64), mask=again[heads]) for v in (rank, whole)] + [pa.array(count[kind][heads])],
                [ROW, "begin", "end", "middle", "half", "whole", "count"],
            )


def _cores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, begin, core, bytes) of the groups of strings in the asked stretches.

    The core is the rank of the bytes that every string of the group holds; ``bytes``
    runs from the first string's start to the last one's end.
    """
    for batch in batches:
        asked = batch.column("asked")
        for row, data, offsets in slices(batch.column("text")):
            own = [(i, s["begin"], s["end"], s["middle"]) for i in range(len(offsets) - 1) for s in asked[row + i].as_py()]
            if not own:
                continue
            text, begin, end, middle = np.array(own, np.int64).T
            hasher, base = RangeHasher(data), offsets[text]
            for near in range(0, LENGTH - HALF + 1, GROUP):
                far = min(near + GROUP - 1, LENGTH - HALF)
                first, last = np.maximum(begin, middle - far), np.minimum(end - 1, middle - near)
                some = np.flatnonzero(first <= last)
                core = hasher((base + middle - near)[some], (base + middle - far)[some] + LENGTH)
                held = [data[i:j].tobytes() for i, j in zip((base + first)[some], (base + last)[some] + LENGTH, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(ROW).take(pa.array(text[some] + row)), pa.array(first[some]), pa.array(core.view(np.int64)), pa.array(held, pa.binary())],
                    [ROW, "begin", "core", "bytes"],
                )


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, at, first, second) of every string of the groups: the ranks of its halves."""
    for batch in batches:
        held = batch.column("bytes").to_pylist()
        size = np.array([len(h) for h in held], np.int64)
        hasher, many = RangeHasher(np.frombuffer(b"".join(held), np.uint8)), size - LENGTH + 1
        of = np.repeat(np.arange(len(held)), many)
        step = np.arange(len(of)) - np.repeat(np.cumsum(many) - many, many)
        place = (np.cumsum(size) - size)[of] + step
        ranks = [pa.array(hasher(place + o, place + o + HALF).view(np.int64)) for o in (0, HALF)]
        at = batch.column("begin").to_numpy(zero_copy_only=False)[of] + step
        yield pa.RecordBatch.from_arrays([batch.column(ROW).take(pa.array(of)), pa.array(at), *ranks], [ROW, "at", "first", "second"])


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(row, begin, end): the starts of strings in ``docs`` that also start elsewhere, as ranges."""
    texts = numbered(docs.select("text"))
    found = materialize(texts.mapInArrow(_stretches, f"{ROW} long, begin long, end long, middle long, half long, whole long, count long"))
    # Dealt out by half, the kinds of a half meet without another shuffle; a piece of text brings one row of each.
    same_half = Window.partitionBy("half")
    kinds = (
        found.filter("half IS NOT NULL").repartition("half").groupBy("half", "whole")
        .agg(F.sum("count").alias("count"), F.min(F.struct(ROW, "begin", "end", "middle")).alias("one"))
        .withColumn("all", F.sum("count").over(same_half))
        .withColumn("single", F.count(F.when(F.col("count") == 1, 1)).over(same_half))
    )
    kinds = materialize(kinds.filter("all > 1").select("half", "whole", "count", "single", "one"))
    known = found.filter("half IS NULL").select(ROW, "begin", "end")
    whole = found.join(kinds.filter("count > 1").select("half", "whole"), ["half", "whole"]).select(ROW, "begin", "end")
    with working_tables(docs.sparkSession):
        strings = _repeated_strings(texts, kinds)
    single = strings.select(ROW, F.col("at").alias("begin"), (F.col("at") + 1).alias("end"))
    return known.union(whole).union(single)


def _repeated_strings(texts: DataFrame, kinds: DataFrame) -> DataFrame:
    """(row, at) of the repeated strings in those stretches that are not repeated as a whole."""
    with working_tables(texts.sparkSession):  # the groups hold bytes, so they go first
        asked = kinds.filter("single > 0").select("one.*").groupBy(ROW).agg(F.collect_list(F.struct("begin", "end", "middle")).alias("asked"))
        groups = texts.join(materialize(asked).hint("merge"), ROW).select(ROW, "text", "asked")
        groups = materialize(groups.mapInArrow(_cores, f"{ROW} long, begin long, core long, bytes binary"))
        shared = materialize(groups.groupBy("core").count().filter("count > 1").select("core"))
        strings = groups.join(shared, "core").select(ROW, "begin", "bytes").mapInArrow(_strings, f"{ROW} long, at long, first long, second long")
        strings = materialize(strings, keep=True)
    again = materialize(strings.groupBy("first", "second").count().filter("count > 1").drop("count"))
    return materialize(strings.join(again, ["first", "second"]).select(ROW, "at"), keep=True)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text"), batch.column("ranges"), strict=True):
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if ranges.is_valid:
                values = ranges.values
                np.add.at(edges, values.field("begin").to_numpy(), 1)
                np.add.at(edges, values.field("end").to_numpy() + LENGTH - 1, -1)
            gone = np.cumsum(edges)[:-1] > 0
            spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].any())
            rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
        size, removed, spans, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *[pa.array(v, pa.int64()) for v in (size, removed, spans)], pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
        )


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` without the bytes covered by a string that also starts elsewhere.

    Columns: doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256, kept
    (the remaining bytes; a cut may fall inside a character). Strings never cross texts,
    both occurrences are removed, and a NULL text is empty. Other columns are ignored.
    """
    with working_tables(docs.sparkSession):
        ranges = repeated_ranges(docs).groupBy(ROW).agg(F.collect_list(F.struct("begin", "end")).alias("ranges"))
        ranges = materialize(ranges, keep=True)
    joined = numbered(docs.select("doc_id", "text")).join(ranges.hint("merge"), ROW, "left").select("doc_id", "text", "ranges")
    return joined.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
