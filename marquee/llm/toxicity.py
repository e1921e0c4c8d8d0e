"""Toxicity scores from class-conditional Kneser-Ney language models.

Abusive words come in many forms, so the models read a word in pieces: its first three
letters, the next two, and the rest. One model is fitted to toxic and one to ordinary
documents. Each predicts a piece from the pieces before it; as in Kneser-Ney smoothing,
what counts is in how many places a word was seen (documents), not how often, and a
fixed discount on every count is handed to the shared backoff: the counts of the whole
corpus. A rare expression therefore costs both classes the same, unless one of them
has met it, or its first letters, more often than the corpus explains.

An insult may also consist of ordinary words. So each model predicts a word from the one
before it too, where labelled documents repeat the pair. Such a pair backs off to its
counts over both classes, and these to the word models.

A text is compared under the two models by log-likelihood ratios, normalised by length:
over the whole text, and over the few different words and pairs with the highest ratios,
as a few abusive words make a long text toxic. A logistic fit on labelled documents that the
models have not seen turns these figures into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import WORD_BYTES, RangeHasher, mix, runs, slices
from marquee.llm.labelled import labelled_sample
from marquee.operators.distribution import materialize

#: Labelled documents of each class that the models are fitted to, at most.
SAMPLE_ROWS = 4000
#: Parts in which the sample reaches the driver, one at a time.
SAMPLE_PARTS = 16
DISCOUNT = 0.75
#: The least share of its probability that a model takes from the corpus.
LEAST_SHARED = 0.03
#: Letters after which a word is cut into pieces.
CUTS = (3, 5)
#: Numbers of words with the highest ratios whose mean counts.
HIGHEST = (1, 2, 4)
#: The same for pairs of words.
HIGHEST_PAIRS = (1, 2)
#: Labelled documents that must hold a pair of words before it counts.
PAIR_PLACES = 2
FIGURES = 2 + len(HIGHEST) + len(HIGHEST_PAIRS)
FOLDS = 3
_FLUSH = 2_000_000


def word_paths(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(paths, text index) of every word; a path holds a hash for each of the word's
    growing beginnings. All digits are alike."""
    starts, stops = runs(WORD_BYTES[data], offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    data = np.where((data >= 48) & (data < 58), np.uint8(48), data)
    begins = (data & 0xC0) != 0x80
    letters, first = np.append(np.flatnonzero(begins), len(data)), (np.cumsum(begins) - 1)[starts]
    ends = [np.minimum(letters[np.minimum(first + cut, len(letters) - 1)], stops) for cut in CUTS]
    hasher = RangeHasher(data)
    return np.column_stack([hasher(starts, end) ^ np.uint64(k) for k, end in enumerate([*ends, stops])]), owner


def _pair(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    return mix(before + np.uint64(1)) ^ word


def word_pairs(paths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """A hash of every word together with the word before it; 0 for the first word of a text."""
    pairs = np.zeros(len(paths), np.uint64)
    pairs[1:] = np.where(owner[1:] == owner[:-1], _pair(paths[:-1, -1], paths[1:, -1]), np.uint64(0))
    return pairs


def _distinct(paths: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """One path for every different word of each text."""
    _, first = np.unique(paths[:, -1] ^ mix(owner.astype(np.uint64)), return_index=True)
    return paths[first]


def _corpus_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, places) of a partition, summed before Spark shuffles them."""
    keys, counts, held = [], [], 0

    def merged() -> tuple[np.ndarray, np.ndarray]:
        found, where = np.unique(np.concatenate(keys), return_inverse=True)
        return found, np.bincount(where, np.concatenate(counts)).astype(np.int64)

    def row(found: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(count)], ["node", "places"])

    for batch in batches:
        for _, data, offsets in slices(batch.column(0), lower=True):
            found, count = np.unique(_distinct(*word_paths(data, offsets)), return_counts=True)
            keys.append(found)
            counts.append(count)
            held += len(found)
            if held > _FLUSH:
                found, count = merged()
                keys, counts, held = [found], [count], len(found)
                if held > _FLUSH // 2:
                    yield row(found, count)
                    keys, counts, held = [], [], 0
    if keys:
        yield row(*merged())


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(node, places): for every beginning of a word, how many pairs of a word and a document have it."""
    found = docs.select("text").mapInArrow(_corpus_counts, "node long, places long")
    return found.groupBy("node").agg(F.sum("places").alias("places"))


def _sample_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, data, offsets in slices(batch.column("text"), lower=True):
            paths, owner = word_paths(data, offsets)
            cuts = np.searchsorted(owner, np.arange(len(offsets)))
            rows = [paths[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
            label = batch.column("label").slice(start, len(rows)).cast(pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), label], ["paths", "label"])


def _collected(sample: DataFrame) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """(paths of the different words, the words of each text as rows of these, labels) of a bounded sample.

    A part of the sample is fetched at a time, and only its words' numbers are kept.
    """
    rows, recent, words = [], [], np.zeros((0, len(CUTS) + 1), np.uint64)

    def different() -> np.ndarray:
        found = np.concatenate([words, *recent])
        recent.clear()
        return _distinct(found, np.zeros(len(found), np.int64))

    found = sample.select("text", "label").coalesce(SAMPLE_PARTS).mapInArrow(_sample_paths, "paths binary, label int")
    for row in found.toLocalIterator():
        paths = np.frombuffer(row.paths, np.uint64).reshape(-1, len(CUTS) + 1)
        rows.append((row.label, md5(row.paths, usedforsecurity=False).digest(), paths[:, -1].copy()))
        recent.append(_distinct(paths, np.zeros(len(paths), np.int64)))
        if len(recent) == 200:
            words = different()
    words = different()
    words = words[np.argsort(words[:, -1])]
    rows.sort(key=lambda r: r[:2])
    texts = []
    for k, (label, order, text) in enumerate(rows):
        texts.append(np.searchsorted(words[:, -1], text).astype(np.int32))
        rows[k] = (label, order)
    return words, texts, np.array([r[0] for r in rows], int)


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys and how often each occurs. ``keys`` is sorted in place."""
    keys.sort()
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    first = np.flatnonzero(new)
    return keys[first], np.diff(np.append(first, len(keys))).astype(np.int32)


class KeyTable:
    """A sorted array of hashes that finds the places of others by their first 20 bits."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.starts = np.searchsorted(keys, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44)).astype(np.int32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key in the array, or -1."""
        place, open_keys = np.full(len(keys), -1), np.arange(len(keys))
        at = self.starts[keys >> np.uint64(44)]
        while len(open_keys):
            inside = at < len(self.keys)
            open_keys, at = open_keys[inside], at[inside]
            node, key = self.keys[at], keys[open_keys]
            place[open_keys[node == key]] = at[node == key]
            open_keys, at = open_keys[node < key], at[node < key] + 1
        return place


class ClassModels:
    """Log-likelihood ratios, toxic to ordinary, of the pieces that the sample holds."""

    def __init__(self, words: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, nodes: np.ndarray, places: np.ndarray, total: int):
        """``texts`` number their words by the rows of ``words``, which holds paths; ``nodes`` (sorted) and
        ``places`` are the corpus counts of the sample's word beginnings."""
        root = np.uint64(0)
        chances, rests = [], []
        texts_with = np.zeros((2, len(words)))
        for text, label in zip(texts, labels, strict=True):
            texts_with[label, np.unique(text)] += 1
        used = texts_with.any(axis=0)
        own = np.column_stack([np.full(np.count_nonzero(used), root), words[used]])
        child, first = np.unique(own[:, 1:], return_index=True)
        parent = own[:, :-1].reshape(-1)[first]
        self.nodes = np.unique(np.append(child, root))
        corpus = np.full(len(self.nodes), 0.5)
        corpus[self.nodes == root] = max(total, 1)
        inside = np.isin(nodes, self.nodes)
        corpus[np.searchsorted(self.nodes, nodes[inside])] = places[inside]
        at, above = np.searchsorted(self.nodes, child), np.searchsorted(self.nodes, parent)
        shared = np.ones(len(self.nodes))
        shared[at] = np.minimum(corpus[at] / corpus[above], 1)
        for label in (0, 1):
            count = np.zeros(len(self.nodes))
            for column in own.T:
                count += np.bincount(np.searchsorted(self.nodes, column), texts_with[label, used], len(self.nodes))
            kinds = np.bincount(above, count[at] > 0, len(self.nodes))
            rest = np.where(kinds > 0, np.maximum(DISCOUNT * kinds / np.maximum(count, 1), LEAST_SHARED), 1)
            own_mass = np.maximum(count - DISCOUNT * kinds, 1e-9)
            chance = np.ones(len(self.nodes))
            chance[at] = (1 - rest[above]) * np.maximum(count[at] - DISCOUNT, 0) / own_mass[above] + rest[above] * shared[at]
            chances.append(chance)
            rests.append(rest)
        # The ratio of a whole beginning, and that of a beginning followed by an unknown piece.
        self.seen, self.last = np.zeros(len(self.nodes), np.float32), np.log(rests[1] / rests[0]).astype(np.float32)
        step = np.log(chances[1] / chances[0])
        for depth in range(1, own.shape[1]):
            at, above = np.searchsorted(self.nodes, own[:, depth]), np.searchsorted(self.nodes, own[:, depth - 1])
            self.seen[at] = self.seen[above] + step[at]
        self.last += self.seen
        self.words = KeyTable(self.nodes)
        logs = np.zeros((2, len(self.nodes)))
        for depth in range(1, own.shape[1]):
            at, above = np.searchsorted(self.nodes, own[:, depth]), np.searchsorted(self.nodes, own[:, depth - 1])
            logs[:, at] = logs[:, above] + np.log(np.array(chances)[:, at])
        node = np.zeros(len(words), np.int64)
        node[used] = np.searchsorted(self.nodes, own[:, -1])
        self._fit_pairs(node, texts, labels, np.exp(logs))

    def _fit_pairs(self, node: np.ndarray, texts: list[np.ndarray], labels: np.ndarray, word_chances: np.ndarray) -> None:
        """Ratios of the pairs of words that at least ``PAIR_PLACES`` texts hold; ``node`` is that of each word."""
        nodes, counted = len(self.nodes), []
        for label in (0, 1):
            own = [text for text, y in zip(texts, labels, strict=True) if y == label]
            found, size = np.zeros(sum(map(len, own)), np.int64), 0
            for text in own:
                word = node[text]
                pairs = np.unique(word[:-1] * nodes + word[1:])
                found[size : size + len(pairs)] = pairs
                size += len(pairs)
            counted.append(_counted(found[:size]))
        keys, places = _counted(np.concatenate([found for found, _ in counted]))
        contexts = [(np.bincount(found // nodes, count, nodes), np.bincount(found // nodes, minlength=nodes)) for found, count in counted]
        for found, count in counted:
            places[np.searchsorted(keys, found)] += count - 1
        contexts.append((contexts[0][0] + contexts[1][0], np.bincount(keys // nodes, minlength=nodes)))
        # Pairs in a single text count for their first word's totals only.
        keys, places = keys[places >= PAIR_PLACES], places[places >= PAIR_PLACES]
        before, word = np.divmod(keys, nodes)

        def smoothed(count: np.ndarray, context: tuple[np.ndarray, np.ndarray], backoff: np.ndarray) -> np.ndarray:
            """The chance of each pair's second word after its first."""
            total, kinds = (x[before] for x in context)
            return np.where(total > 0, (np.maximum(count - DISCOUNT, 0) + DISCOUNT * kinds * backoff) / np.maximum(total, 1), backoff)

        chances = []
        for (found, count), context, words in zip(counted, contexts, word_chances, strict=False):
            at = np.minimum(np.searchsorted(found, keys), max(0, len(found) - 1))
            own = np.where(found[at] == keys, count[at], 0) if len(found) else np.zeros(len(keys))
            chances.append(smoothed(own, context, smoothed(places, contexts[2], words[word])))
        pairs = _pair(self.nodes[before], self.nodes[word])
        order = np.argsort(pairs)
        self.pairs = KeyTable(pairs[order])
        self.pair_ratios = np.log(chances[1] / chances[0])[order].astype(np.float32)

    def ratios(self, paths: np.ndarray) -> np.ndarray:
        """The log-likelihood ratio of every word: of the word if it is known, else of its longest known beginning."""
        at = self.words.find(paths[:, -1])
        total, rest = self.seen[at], np.flatnonzero(at < 0)
        for column in range(paths.shape[1] - 2, -1, -1):
            at = self.words.find(paths[rest, column])
            total[rest] = self.last[at]
            rest = rest[at < 0]
        total[rest] = self.last[0]
        return total

    def figures(self, paths: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
        """For each text the mean ratio of its words, and of its one, two, ... different words with
        the highest; then what pairs add to the mean, and the same for the highest pairs."""
        result = np.zeros((texts, FIGURES))
        if len(paths):
            size = np.maximum(np.bincount(owner, minlength=texts), 1)
            ratio, pairs = self.ratios(paths), word_pairs(paths, owner)
            result[:, 0] = np.bincount(owner, ratio, texts) / size
            result[:, 1 : 1 + len(HIGHEST)] = _highest(ratio, paths[:, -1], owner, texts, HIGHEST)
            at = self.pairs.find(pairs)
            known = np.flatnonzero(at >= 0)
            together = self.pair_ratios[at[known]]
            result[:, 1 + len(HIGHEST)] = np.bincount(owner[known], together - ratio[known], texts) / size
            result[:, 2 + len(HIGHEST) :] = _highest(together, pairs[known], owner[known], texts, HIGHEST_PAIRS)
        return result


def _highest(ratio: np.ndarray, key: np.ndarray, owner: np.ndarray, texts: int, numbers: tuple[int, ...]) -> np.ndarray:
    """For each text the mean of its highest ratios, one for each different key, for each of ``numbers``."""
    high = np.flatnonzero(ratio > 0.5)
    _, first = np.unique(key[high] ^ mix(owner[high].astype(np.uint64)), return_index=True)
    high = high[first]
    high = high[np.lexsort((-ratio[high], owner[high]))]
    place = np.arange(len(high)) - np.searchsorted(owner[high], owner[high])
    tops = [high[place < number] for number in numbers]
    return np.column_stack([np.bincount(owner[top], ratio[top], texts) / number for top, number in zip(tops, numbers, strict=True)])


def logistic(figures: np.ndarray, labels: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Coefficients (last: constant) of a logistic fit by Newton steps."""
    x = np.column_stack([figures, np.ones(len(figures))])
    coefficients, keep = np.zeros(x.shape[1]), np.diag([ridge] * x.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
        slope = x.T @ (labels - chance) - keep @ coefficients
        coefficients += np.clip(np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + keep, slope), -5, 5)
    return coefficients


def fit(docs: DataFrame, labels: DataFrame, label: str = "toxic", sample_rows: int = SAMPLE_ROWS) -> tuple[ClassModels, np.ndarray]:
    """Fit the models and the logistic step to at most ``sample_rows`` documents of each class.

    ``labels`` must hold only rows that may be learnt from. The shared counts cover all
    of ``docs``; only those of the sample's words reach the driver.
    """
    words, texts, known = _collected(labelled_sample(docs, labels, label, sample_rows))
    counts = materialize(corpus_counts(docs))
    asked = np.unique(words)
    shared = counts.join(docs.sparkSession.createDataFrame(pa.table({"node": asked.view(np.int64)})), "node").toArrow()
    nodes, places = shared["node"].to_numpy().view(np.uint64), shared["places"].to_numpy()
    total = counts.agg(F.sum("places")).first()[0] or 0

    def models(use: np.ndarray) -> ClassModels:
        return ClassModels(words, [t for t, u in zip(texts, use, strict=True) if u], known[use], nodes, places, total // (len(CUTS) + 1))

    # Each part is scored by models fitted to the others; the final models see all.
    figures, part = np.zeros((len(texts), FIGURES)), np.arange(len(texts)) % FOLDS
    for fold in range(FOLDS):
        fitted = models(part != fold)
        for i in np.flatnonzero(part == fold):
            figures[i] = fitted.figures(words[texts[i]], np.zeros(len(texts[i]), int), 1)[0]
    return models(part >= 0), logistic(figures, known)


def score(docs: DataFrame, fitted: tuple[ClassModels, np.ndarray]) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) to every row of ``docs``.

    A text without words, or NULL, has the figures 0. A column of that name is replaced.
    """
    docs, shared = docs.drop("score"), docs.sparkSession.sparkContext.broadcast(fitted)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models, coefficients = shared.value
        for batch in batches:
            values = np.zeros(batch.num_rows)
            for start, data, offsets in slices(batch.column("text"), lower=True):
                figures = models.figures(*word_paths(data, offsets), len(offsets) - 1)
                values[start : start + len(figures)] = figures @ coefficients[:-1] + coefficients[-1]
            values = 1 / (1 + np.exp(-np.clip(values, -500, 500)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], [*batch.schema.names, "score"])

    return docs.mapInArrow(scores, docs.withColumn("score", F.lit(0.0)).schema)
