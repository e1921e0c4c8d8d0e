"""Quality classifier: naive Bayes support vectors over n-gram indicators.

A document is the set of its word n-grams: the words themselves, and runs of one to
three word shapes (letter case, digits, closing punctuation, length, repetition of
the word before). Each indicator is scaled by the log-count ratio of its feature
between the two classes, and a linear hinge-loss model is fitted to the scaled
indicators by dual coordinate descent.

Fitting reads a bounded sample of the labelled rows; scoring reads every document
as a whole. The model is one array of ``SLOTS`` numbers whatever the input size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import RangeHasher, mix, runs, slices
from marquee.llm.labelled import labelled_sample

#: Labelled documents of each class that the model is fitted to, at most.
SAMPLE_ROWS = 4000
SLOTS = 1 << 18

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[48:58] = True


def indicators(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text index, slot) of every distinct n-gram of each text."""
    starts, stops = runs(data > 32, offsets)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = np.searchsorted(offsets, starts, "right") - 1
    word = RangeHasher(data)(starts, stops)
    count = lambda of: (lambda sums: sums[stops] - sums[starts])(np.concatenate([[0], np.cumsum(of[data])]))
    upper, letters, digits, size = count(_UPPER), count(_LETTER), count(_DIGIT), stops - starts
    last = data[stops - 1]
    close = np.where(_LETTER[last] | _DIGIT[last], 0, last)
    doubled = (size > 1) & (data[np.maximum(stops - 2, 0)] == last) & (close > 0)
    same = np.zeros(len(word), bool)
    same[1:] = (word[1:] == word[:-1]) & (owner[1:] == owner[:-1])
    case = np.where(upper == 0, 0, np.where(upper == 1, 1, np.where(2 * upper >= letters, 2, 3)))
    shape = close.astype(np.uint64)
    for value, kinds in ((case, 4), (doubled, 2), (same, 2), (digits > 0, 2), (letters == 0, 2), (np.minimum(size // 8, 3), 4)):
        shape = shape * np.uint64(kinds) + value.astype(np.uint64)
    grams, of, run = [word], [owner], np.zeros(len(shape), np.uint64)
    for n in range(1, 4):
        run = mix(run[: len(shape) - n + 1] * np.uint64(31) + shape[n - 1 :] + np.uint64(n)) if len(shape) >= n else run[:0]
        whole = owner[: len(run)] == owner[n - 1 :] if len(run) else np.zeros(0, bool)
        grams.append(run[whole])
        of.append(owner[: len(run)][whole])
    found = np.unique(np.concatenate(of) * SLOTS + (np.concatenate(grams) & np.uint64(SLOTS - 1)).astype(np.int64))
    return found // SLOTS, found % SLOTS


def _sample_indicators(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in slices(batch.column(0)):
            owner, slot = indicators(data, offsets)
            cuts = np.searchsorted(owner, np.arange(len(offsets)))
            rows = [slot[a:b].astype(np.int32).tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows, pa.binary()), batch.column(1).slice(start, len(rows)).cast(pa.int32())], ["slots", "label"]
            )


def fit_weights(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, rounds: int = 12) -> np.ndarray:
    """One weight per slot and, last, the bias; positive sums speak for label 1.

    Rows hold the slots of each document. With one class only, or none, all
    weights are zero but for a bias towards that class.
    """
    weights = np.zeros(SLOTS + 1)
    if len(set(labels)) < 2:
        weights[-1] = 0 if not len(labels) else 2 * labels[0] - 1
        return weights
    counts = [np.bincount(np.concatenate([r for r, y in zip(rows, labels, strict=True) if y == c]), minlength=SLOTS) + 1.0 for c in (0, 1)]
    shares = [(c - 0.0) / (np.sum(labels == k) + 2) for k, c in enumerate(counts)]
    ratio = np.log(shares[1] / shares[0])
    ratio[(counts[0] + counts[1]) < 4] = 0  # one document says nothing about others
    scaled = np.append(ratio, 1.0)
    sign = 2.0 * labels - 1
    limit = cost * len(labels) / (2 * np.where(labels == 1, np.sum(labels == 1), np.sum(labels == 0)))
    rows = [np.append(r, SLOTS) for r in rows]
    norms = np.array([np.dot(scaled[r], scaled[r]) for r in rows])
    dual, order = np.zeros(len(rows)), np.random.default_rng(1)
    for _ in range(rounds):
        for i in order.permutation(len(rows)):
            x = scaled[rows[i]]
            step = np.clip(dual[i] - (sign[i] * np.dot(weights[rows[i]], x) - 1) / norms[i], 0, limit[i]) - dual[i]
            if step:
                dual[i] += step
                weights[rows[i]] += step * sign[i] * x
    return weights * scaled


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = SAMPLE_ROWS) -> np.ndarray:
    """Fit the model to at most ``sample_rows`` documents of each class.

    ``labels`` must hold only rows that may be learnt from. Only hashed indicators of
    the sample reach the driver, as the descent visits them one by one.
    """
    sample = labelled_sample(docs, labels, label, sample_rows).select("text", "label")
    rows = sample.mapInArrow(_sample_indicators, "slots binary, label int").collect()
    rows.sort(key=lambda r: (r.label, bytes(r.slots)))
    return fit_weights([np.frombuffer(r.slots, np.int32) for r in rows], np.array([r.label for r in rows], int))


def score(docs: DataFrame, weights: np.ndarray, sharpness: float = 2.0, name: str = "score") -> DataFrame:
    """Add the column ``name``, a score (0 to 1, higher: label 1 likelier), to every row of ``docs``.

    A NULL or empty text has no indicators and gets the score of the bias. Columns of
    ``docs`` named like the result are replaced.
    """
    docs = docs.drop(name)
    weights = weights.astype(np.float32)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            margins = np.zeros(batch.num_rows)
            for start, data, offsets in slices(batch.column("text")):
                owner, slot = indicators(data, offsets)
                margins[start : start + len(offsets) - 1] = np.bincount(owner, weights[slot], len(offsets) - 1)
            values = 1 / (1 + np.exp(-np.clip(sharpness * (margins + weights[-1]), -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, name])

    return docs.mapInArrow(scores, docs.withColumn(name, F.lit(0.0)).schema)
