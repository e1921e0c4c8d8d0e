"""Passages that repeat across documents, removed by sliding spans of sentences.

Every sentence starts a span and ends one: the shortest run of consecutive sentences
from there, or up to there, that has at least ``SPAN_SENTENCES`` sentences and
``SPAN_WORDS`` words. Together they cover a repeated passage to its last sentence. A
sentence of ``LONG_SENTENCE`` words is a span by itself. Spans are hashed, and equal
hashes meet in one global aggregation that keeps where the span occurs first. The
sentences of all its other occurrences are removed. Case, punctuation and white space
between words don't count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import mix, powers, slices, words
from marquee.llm.rows import ROW, numbered
from marquee.operators.distribution import materialize

SPAN_SENTENCES = 2
#: Shorter spans of words recur by chance.
SPAN_WORDS = 20
#: A sentence with so many words doesn't recur by chance, even alone.
LONG_SENTENCE = 50

_CLOSE, _SPACE = np.zeros(256, bool), np.zeros(256, bool)
_CLOSE[list(b".!?")] = True
_SPACE[[32, *range(9, 14)]] = True


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(word hashes, first word, text index, first byte) of the sentences with words.

    A sentence ends at a line break, or at a full stop, exclamation or question mark
    before white space.
    """
    word, owner, starts, _ = words(data, offsets)
    if not len(word):
        return word, *[np.zeros(0, np.int64)] * 3
    stop = data == 10
    stop[:-1] |= _CLOSE[data[:-1]] & _SPACE[data[1:]]
    part = np.concatenate([[0], np.cumsum(stop)])[starts]
    new = np.ones(len(word), bool)
    new[1:] = (part[1:] != part[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return word, first, owner[first], starts[first]


def spans(word: np.ndarray, first: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first sentence, sentence after the last) of every span."""
    ends = np.append(first[1:], len(word))
    each = np.arange(len(first))
    last = np.maximum(np.searchsorted(ends, first + SPAN_WORDS), each + SPAN_SENTENCES - 1)
    begin = np.minimum(np.searchsorted(first, ends - SPAN_WORDS, "right") - 1, each - SPAN_SENTENCES + 1)
    long = each[ends - first >= LONG_SENTENCE]
    begin, last = np.concatenate([each, begin, long]), np.concatenate([last, each, long])
    whole = (begin >= 0) & (last < len(first))
    whole[whole] = owner[begin[whole]] == owner[last[whole]]
    begin, last = np.divmod(np.unique(begin[whole] * len(first) + last[whole]), max(1, len(first)))
    power, inverse = powers(len(word) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(word * power[:-1])])
    start, stop = first[begin], ends[last]
    return mix((sums[stop] - sums[start]) * inverse[start] + (stop - start).astype(np.uint64)), begin, last + 1


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in slices(batch.column("text"), lower=True):
            word, first, owner, _ = sentences(data, offsets)
            key, begin, end = spans(word, first, owner)
            base, text = np.searchsorted(owner, owner[begin]), pa.array(owner[begin] + row)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id").take(text), batch.column(ROW).take(text), pa.array((begin - base).astype(np.int32)), pa.array((end - base).astype(np.int32))],
                ["span", "doc_id", ROW, "begin", "end"],
            )


def _without_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, total, gone = [], [], []
        for row, data, offsets in slices(batch.column("text")):
            _, _, owner, starts = sentences(data, offsets)
            cuts = np.searchsorted(owner, np.arange(len(offsets)))
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
                text = data[offsets[i] : offsets[i + 1]]
                drop = np.zeros(b - a + 1, np.int64)
                for span in batch.column("repeats")[row + i].as_py() or []:
                    drop[span["begin"]] += 1
                    drop[span["end"]] -= 1
                covered = np.cumsum(drop)[:-1] > 0
                if covered.any():
                    edges = np.append(starts[a:b] - offsets[i], len(text))
                    edges[0] = 0
                    text = text[np.repeat(~covered, np.diff(edges))]
                texts.append(text.tobytes().decode("utf-8", "replace"))
                total.append(b - a)
                gone.append(int(covered.sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(texts, pa.string())],
            ["doc_id", "n_sentences", "n_removed", "text"],
        )


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` with its text less the passages that occurred before.

    Columns: doc_id, n_sentences, n_removed, text. Of a repeated span the occurrence in
    the smallest doc_id stays (in one document, the earliest). NULL texts become empty;
    texts too short for a span are unchanged; other columns are ignored.
    """
    texts = numbered(docs.select("doc_id", "text"))
    found = materialize(texts.mapInArrow(_spans, f"span long, doc_id long, {ROW} long, begin int, end int"))
    place = F.struct(F.col("doc_id").isNull(), "doc_id", ROW, "begin")
    repeated = found.groupBy("span").agg(F.count(F.lit(1)).alias("count"), F.min(place).alias("first")).filter("count > 1")
    repeats = found.join(materialize(repeated.select("span", "first")), "span").filter(place != F.col("first"))
    removed = repeats.groupBy(ROW).agg(F.collect_list(F.struct("begin", "end")).alias("repeats"))
    joined = texts.join(materialize(removed).hint("merge"), ROW, "left").select("doc_id", "text", "repeats")
    return joined.mapInArrow(_without_sentences, "doc_id long, n_sentences long, n_removed long, text string")
