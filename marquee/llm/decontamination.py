"""Benchmark passages inside documents, by the q-gram lemma.

An item of m characters that occurs with at most k edits shares at least
m - q + 1 - k * q of its character q-grams with the document, all on neighbouring
diagonals (position in the document less position in the item). Shared q-grams are
counted in overlapping bands of diagonals; the regions that reach the bound are
verified by an alignment limited to the band. Short items are found by the hashes of
whole words, without edits.

Texts are compared in lower case, with every run of other characters than letters
and digits as one space. The items are searched in blocks of bounded size, each
against every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import WORD_BYTES, mix, powers, slices
from marquee.llm.rows import ROW, numbered, without

GRAM = 8
#: Edits allowed for each character of an item.
EDIT_SHARE = 0.08
#: Items with fewer characters come close to ordinary prose and must occur unchanged, as whole words.
LEAST_CHARS = 40
BLOCK_CHARS = 1_000_000
_FILTER_BITS = 22


def plain(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(characters, their places in the text, offsets) of lower-case UTF-8 texts in the compared form."""
    first = (data & 0xC0) != 0x80
    before = np.concatenate([[0], np.cumsum(first)])[offsets]
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    word = np.ones(len(codes), bool)
    ascii_only = codes < 128
    word[ascii_only] = WORD_BYTES[codes[ascii_only]]
    keep = word.copy()
    keep[1:] |= word[:-1]
    begins = before[:-1][before[1:] > before[:-1]]
    keep[begins] = word[begins]
    places = np.flatnonzero(keep)
    codes = np.where(word[places], codes[places], 32)
    cuts = np.searchsorted(places, before)
    return codes, places - np.repeat(before[:-1], np.diff(cuts)), cuts


def _sums(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums before each character, and factors, that give the hash of any range."""
    power, inverse = powers(len(codes) + 1)
    return np.concatenate([[np.uint64(0)], np.cumsum(mix(codes.astype(np.uint64) + np.uint64(1)) * power[:-1])]), inverse


def grams(codes: np.ndarray) -> np.ndarray:
    """A hash for the q-gram that starts at each character."""
    sums, inverse = _sums(codes)
    return mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: max(0, len(sums) - GRAM)])


def align(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, end) of the best occurrence of ``item`` in ``text``, which may start and end anywhere."""
    steps = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    for i, code in enumerate(item, 1):
        below = np.empty_like(row)
        below[0] = i
        np.minimum(row[:-1] + (text != code), row[1:] + 1, out=below[1:])
        row = np.minimum.accumulate(below - steps) + steps
    end = int(np.argmin(row))
    return int(row[end]), end


class Items:
    """A block of benchmark items with an index of their q-grams."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids, self.codes = [], []
        for _, data, offsets in slices(pa.array(texts, pa.string()), lower=True):
            codes, _, cuts = plain(data, offsets)
            self.codes += [codes[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        known = [(i, c[:-1] if len(c) and c[-1] == 32 else c) for i, c in zip(ids, self.codes, strict=True)]
        self.short: dict[int, dict[int, list[int]]] = {}
        for i, c in known:
            if 0 < len(c) < LEAST_CHARS:
                self.short.setdefault(len(c), {}).setdefault(int(_sums(c)[0][-1]), []).append(i)
        known = [(i, c) for i, c in known if len(c) >= LEAST_CHARS]
        self.ids, self.codes = [i for i, _ in known], [c for _, c in known]
        self.sizes = np.array([len(c) for c in self.codes], np.int64)
        self.edits = (self.sizes * EDIT_SHARE).astype(np.int64)
        self.bound = np.maximum(1, self.sizes - GRAM + 1 - self.edits * GRAM)
        if self.codes:
            found = [grams(c) for c in self.codes]
            hashes, item = np.concatenate(found), np.repeat(np.arange(len(found)), [len(g) for g in found])
            place = np.concatenate([np.arange(len(g)) for g in found])
            order = np.argsort(hashes, kind="stable")
            self.hashes, self.item, self.place = hashes[order], item[order], place[order]
            self.seen = np.zeros(1 << _FILTER_BITS, bool)
            self.seen[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True

    def regions(self, codes: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text index, item, first diagonal, last diagonal) of the bands that reach an item's bound."""
        hashes = grams(codes)
        at = np.flatnonzero(self.seen[hashes >> np.uint64(64 - _FILTER_BITS)])
        low, high = (np.searchsorted(self.hashes, hashes[at], side) for side in ("left", "right"))
        known = high > low
        at, low, count = at[known], low[known], (high - low)[known]
        hit = np.repeat(low - np.concatenate([[0], np.cumsum(count)[:-1]]), count) + np.arange(count.sum())
        at = np.repeat(at, count)
        text = np.searchsorted(cuts, at, "right") - 1
        item, place = self.item[hit], self.place[hit]
        pair, of, shared = np.unique(text * len(self.ids) + item, return_inverse=True, return_counts=True)
        inside = (shared >= self.bound[pair % len(self.ids)])[of] & (at + GRAM <= cuts[text + 1])
        text, item, place, at = text[inside], item[inside], place[inside], at[inside]
        width = self.edits[item] + 1
        band = (at - cuts[text] - place + self.sizes[item]) // width
        text, item, place = np.tile(text, 2), np.tile(item, 2), np.tile(place, 2)
        band = np.concatenate([band, band - 1])
        order = np.lexsort((place, band, item, text))
        text, item, place, band = (x[order] for x in (text, item, place, band))
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (band[1:] != band[:-1])
        other = new.copy()
        other[1:] |= place[1:] != place[:-1]
        starts = np.flatnonzero(new)
        shared = np.add.reduceat(other.astype(np.int64), starts) if len(starts) else starts
        for k in starts[shared >= self.bound[item[starts]]]:
            low = band[k] * (self.edits[item[k]] + 1) - self.sizes[item[k]]
            yield int(text[k]), int(item[k]), int(low), int(low + 2 * self.edits[item[k]] + 1)

    def whole_words(self, codes: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """(text index, item id, first character, character after the last) of the short items' occurrences."""
        if not self.short or not len(codes):
            return
        sums, inverse = _sums(codes)
        begins = np.append(True, codes[:-1] == 32)
        begins[cuts[cuts < len(codes)]] = True
        starts = np.flatnonzero(begins & (codes != 32))
        text = np.searchsorted(cuts, starts, "right") - 1
        for size, known in self.short.items():
            stops, ends = starts + size, cuts[text + 1]
            whole = (stops == ends) | ((stops < ends) & (codes[np.minimum(stops, len(codes) - 1)] == 32))
            first, of = starts[whole], text[whole]
            hashes = (sums[first + size] - sums[first]) * inverse[first]
            for k in np.flatnonzero(np.isin(hashes, np.array(list(known), np.uint64))):
                for item_id in known[int(hashes[k])]:
                    yield int(of[k]), item_id, int(first[k]), int(first[k] + size)

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Arrow function from (row number, doc_id, text) to the verified occurrences."""
        for batch in batches:
            found = []
            for start, data, offsets in slices(batch.column("text"), lower=True):
                codes, places, cuts = plain(data, offsets)
                for text, item_id, first, stop in self.whole_words(codes, cuts):
                    found.append((start + text, item_id, int(places[first]), int(places[stop - 1]) + 1, 0))
                last = (-1, -1, -1)
                for text, item, low, high in self.regions(codes, cuts) if self.ids else ():
                    edits, size = int(self.edits[item]), int(self.sizes[item])
                    begin, stop = cuts[text] + max(0, low - edits), min(cuts[text + 1], cuts[text] + high + size + edits)
                    distance, end = align(self.codes[item], codes[begin:stop])
                    if (text, item) == last[:2] and begin + end - cuts[text] <= last[2] + edits:
                        continue  # the same occurrence in the overlapping band
                    if distance <= edits:
                        if distance:
                            distance, size = align(self.codes[item][::-1], codes[begin : begin + end][::-1])
                        last = (text, item, begin + end - cuts[text])
                        span = places[begin + end - size], places[begin + end - 1] + 1
                        found.append((start + text, self.ids[item], int(span[0]), int(span[1]), distance))
            rows = pa.array([f[0] for f in found], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(ROW).take(rows), batch.column("doc_id").take(rows)] + [pa.array([f[k] for f in found], pa.int64()) for k in range(1, 5)],
                [ROW, "doc_id", "item_id", "start", "stop", "edits"],
            )


def _blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The items in blocks of at most ``BLOCK_CHARS`` characters (one item at least); equal texts are searched once."""
    items = benchmark.filter("item_id IS NOT NULL AND text IS NOT NULL").groupBy("text").agg(F.min("item_id").alias("item_id"))
    ids, texts, size = [], [], 0
    for row in items.orderBy("item_id").toLocalIterator():
        if ids and size + len(row.text) > BLOCK_CHARS:
            yield Items(ids, texts)
            ids, texts, size = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        size += len(row.text)
    yield Items(ids, texts)


def _occurrences(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    schema = f"{ROW} long, doc_id long, item_id long, start long, stop long, edits long"
    rows, found = numbered(docs.select("doc_id", "text")), None
    for items in _blocks(benchmark):
        if items.ids or items.short:
            more = rows.mapInArrow(items.search, schema)
            found = more if found is None else found.union(more)
    return docs.sparkSession.createDataFrame([], schema) if found is None else found


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each occurrence of a benchmark item in a document.

    Columns: doc_id, item_id, start and stop (characters of the text) and edits.
    Items of fewer than ``LEAST_CHARS`` characters count where they occur as whole words.
    Documents without a passage, NULL and empty texts give no row; an empty benchmark
    gives none at all. Of items with equal texts the smallest id is named.
    """
    return _occurrences(docs, benchmark).drop(ROW)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage, all columns kept."""
    return without(docs, _occurrences(docs, benchmark).select(ROW).distinct())
