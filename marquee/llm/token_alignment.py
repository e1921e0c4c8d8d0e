"""Alignment of two tokenizers over a corpus: which tokens of one stand for which of the other.

Documents are shuffled by their full text, so that each distinct text is tokenised and
aligned once; its pair counts are weighted by its number of copies, and its measures are
joined back to all documents that hold it.

Both token sequences of a text spell the same bytes. Places where tokens of both end cut
it into groups; between two neighbouring token ends of either kind exactly one token of
each overlaps, which makes one link. The corpus-wide count of an id pair is the number of
links that hold it. Pairs that make up at least one in ``FREQUENT`` links are at most that
many, and go to every task; counts of rarer pairs are joined by a shuffle.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import slices
from marquee.operators.distribution import materialize

FREQUENT = 1 << 20
#: Texts that make up more than one in HOT documents are joined without a shuffle.
HOT = 1000

_MEASURES = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


#: How A splits text before it merges bytes: contractions, letters, numbers, the rest, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class Tokenizers:
    """A byte-level BPE tokenizer (A) and a SentencePiece model (B), shipped to tasks by their files' contents.

    A's file is the JSON form of its vocabulary, whose ids must follow the order of its
    merges. Strings of special tokens are ordinary text.
    """

    def __init__(self, byte_level_file: str, piece_file: str):
        with open(byte_level_file, encoding="utf-8") as a, open(piece_file, "rb") as b:
            content = json.load(a)
            self._vocabulary, self._model = content["model"]["vocab"], b.read()
        for special in content["added_tokens"]:
            self._vocabulary.pop(special["content"], None)

    def __getstate__(self) -> dict:
        return {"_vocabulary": self._vocabulary, "_model": self._model}

    @cached_property
    def a(self) -> tiktoken.Encoding:
        ranks = {token: number for number, token in enumerate(self.bytes_a) if token}
        return tiktoken.Encoding("A", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def b(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def bytes_a(self) -> list[bytes]:
        """The bytes of every id of A: printable ones stand for themselves, the rest for code points from 256 on."""
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        values = {chr(b): b for b in printable}
        values |= {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
        found = [b""] * (max(self._vocabulary.values()) + 1)
        for token, number in self._vocabulary.items():
            found[number] = bytes(values[c] for c in token)
        return found

    @cached_property
    def bytes_b(self) -> list[bytes]:
        """The bytes of every id of B, with the mark for a space decoded."""
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        return [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]

    @cached_property
    def sizes(self) -> tuple[np.ndarray, np.ndarray]:
        return tuple(np.array([len(b) for b in of], np.int64) for of in (self.bytes_a, self.bytes_b))

    @cached_property
    def written(self) -> np.ndarray:
        """Decimal ids with what follows them: A's before ``,`` and ``|``, then B's before ``,`` and ``;``."""
        ids = (range(len(self.bytes_a)), ","), (range(len(self.bytes_a)), "|"), (range(len(self.bytes_b)), ","), (range(len(self.bytes_b)), ";")
        return np.array([f"{i}{end}" for numbers, end in ids for i in numbers], object)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of A and B for every text; none where the tokens do not spell a space and the text."""
        found, bytes_a, bytes_b = [], self.bytes_a, self.bytes_b
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            a, spelt = self.a.encode_ordinary(" " + text), b" " + text.encode()
            same = text and spelt == b"".join([bytes_a[i] for i in a]) and spelt == b"".join([bytes_b[i] for i in b])
            found.append((a, b) if same else ([], []))
        return found


def align(models: Tokenizers, texts: list[str]) -> list[tuple[int, int, int, int, str, bytes, bytes]]:
    """For every text its measures, the codes of its id pairs and how many links hold each.

    The code of a pair is A's id times the size of B's vocabulary, plus B's id.
    """
    encoded = models.encode(texts)
    many = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
    ids = [np.concatenate([np.array(e[side], np.int64) for e in encoded]) for side in (0, 1)]
    ends = [np.cumsum(size[i]) for size, i in zip(models.sizes, ids, strict=True)]
    of_a = np.repeat(np.arange(len(texts)), many[0])

    # Where tokens end, by byte; the running counts tell how many ended before.
    ended = np.zeros((2, (ends[0][-1] if len(ends[0]) else 0) + 1), bool)
    ended[0, ends[0]] = ended[1, ends[1]] = True
    before = np.cumsum(ended, axis=1, dtype=np.int32) - ended
    shared = ended[0] & ended[1]
    last = [shared[e] for e in ends]

    # A group lists its tokens of A, then those of B.
    group_ends = np.flatnonzero(shared)
    group = [np.cumsum(at_end) - at_end for at_end in last]
    before_b = np.append(0, before[1, group_ends] + 1)[group[0]]
    before_a = (before[0, group_ends] + 1)[group[1]]
    listed = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
    size_a, size_b = map(len, models.sizes)
    listed[np.arange(len(ids[0])) + before_b] = ids[0] + last[0] * size_a
    listed[np.arange(len(ids[1])) + before_a] = ids[1] + 2 * size_a + last[1] * size_b
    cuts = np.concatenate([[0], np.cumsum(many[0] + many[1])])
    groups = np.bincount(of_a[last[0]], minlength=len(texts))

    at = before[:, np.flatnonzero(ended[0] | ended[1])]
    of, pair = of_a[at[0]], ids[0][at[0]] * size_b + ids[1][at[1]]
    links, edges = np.bincount(of, minlength=len(texts)), np.searchsorted(of, np.arange(len(texts) + 1))

    found = []
    for k in range(len(texts)):
        text = "".join(models.written[listed[cuts[k] : cuts[k + 1]]].tolist())[:-1]
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        own = np.sort(pair[edges[k] : edges[k + 1]])
        first = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
        counts = np.diff(np.append(first, len(own))).astype(np.int32)
        found.append((int(many[0][k]), int(many[1][k]), int(groups[k]), int(links[k]), digest, own[first].tobytes(), counts.tobytes()))
    return found


def _aligned(models: Tokenizers):
    """Arrow function from (text, copies) to a row of measures and pairs for every text, with its hash as key."""

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, _, offsets in slices(batch.column("text")):
                texts = batch.column("text").slice(start, len(offsets) - 1).to_pylist()
                keys = [hashlib.sha256(t.encode()).digest() for t in texts]
                columns = [pa.array(v) for v in zip(*align(models, texts), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.binary()), batch.column("copies").slice(start, len(texts)), *columns],
                    ["text_key", "copies", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs", "links"],
                )

    return aligned


def _lists(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, pair, links) of all pairs in a batch."""
    pairs, links = (np.frombuffer(b"".join(batch.column(c).to_pylist()), t) for c, t in (("pairs", np.int64), ("links", np.int32)))
    return np.repeat(np.arange(batch.num_rows), pc.binary_length(batch.column("links")).to_numpy() // 4), pairs, links


def _pair_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, pairs, links = _lists(batch)
        order = np.argsort(pairs)
        pairs, weighted = pairs[order], (links * batch.column("copies").to_numpy()[row])[order]
        first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
        yield pa.RecordBatch.from_arrays([pa.array(pairs[first]), pa.array(np.add.reduceat(weighted, first) if len(first) else first)], ["pair", "n"])


def pair_counts(texts: DataFrame, size_b: int) -> DataFrame:
    """(pair, total, best): links of each pair over all documents, and whether no pair of its B id has more."""
    counts = materialize(texts.select("copies", "pairs", "links").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("total")))
    most = counts.groupBy((F.col("pair") % size_b).alias("id_b")).agg(F.max("total").alias("most"))  # a row per id of B at most
    joined = counts.join(F.broadcast(most), F.col("pair") % size_b == F.col("id_b"))
    return materialize(joined.select("pair", "total", (F.col("total") == F.col("most")).alias("best")))


def _known_sums(pairs: np.ndarray, totals: np.ndarray, best: np.ndarray):
    """Arrow function from texts to their sums over the given pairs (a row without pair) and to their other pairs."""

    def known_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, own, links = _lists(batch)
            at = np.minimum(np.searchsorted(pairs, own), max(0, len(pairs) - 1))
            known = pairs[at] == own if len(pairs) else np.zeros(len(own), bool)
            sums, texts = np.zeros((2, batch.num_rows), np.int64), batch.column("text_no")
            np.add.at(sums[0], row[known], (links * best[at])[known] if len(pairs) else 0)
            np.add.at(sums[1], row[known], (links * totals[at])[known] if len(pairs) else 0)
            none = pa.nulls(batch.num_rows, pa.int64())
            yield pa.RecordBatch.from_arrays([texts, none, none, *map(pa.array, sums)], ["text_no", "pair", "n", "n_best", "count_sum"])
            none = pa.nulls(int((~known).sum()), pa.int64())
            rest = [texts.take(pa.array(row[~known])), pa.array(own[~known]), pa.array(links[~known].astype(np.int64)), none, none]
            yield pa.RecordBatch.from_arrays(rest, ["text_no", "pair", "n", "n_best", "count_sum"])

    return known_sums


def aligned_texts(docs: DataFrame, models: Tokenizers) -> DataFrame:
    """(text_key, copies, n_a, n_b, n_groups, n_links, groups_sha256, n_best, count_sum) of every distinct text."""
    distinct = docs.filter("text <> ''").groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    texts = distinct.mapInArrow(_aligned(models), f"text_key binary, copies long, {_MEASURES}, pairs binary, links binary")
    texts = materialize(texts.withColumn("text_no", F.monotonically_increasing_id()))
    counts = pair_counts(texts, models.b.vocab_size())
    all_links = counts.agg(F.sum("total")).first()[0] or 0
    common = F.col("total") * FREQUENT >= F.lit(all_links)
    known = counts.filter(common).orderBy("pair").toArrow()  # FREQUENT rows at most
    known = [known.column(c).to_numpy() for c in ("pair", "total", "best")]
    sums = materialize(texts.select("text_no", "pairs", "links").mapInArrow(_known_sums(*known), "text_no long, pair long, n long, n_best long, count_sum long"))
    rare = sums.filter("pair IS NOT NULL").select("text_no", "pair", "n").join(counts.filter(~common), "pair")
    rare = rare.select("text_no", F.when(F.col("best"), F.col("n")).otherwise(0).alias("n_best"), (F.col("n") * F.col("total")).alias("count_sum"))
    sums = sums.filter("pair IS NULL").select("text_no", "n_best", "count_sum").unionByName(rare)
    sums = sums.groupBy("text_no").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return materialize(texts.drop("pairs", "links").join(sums, "text_no").drop("text_no"))


def aligned_documents(docs: DataFrame, models: Tokenizers) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text) with the measures of its text.

    Columns: doc_id, n_a and n_b (tokens), n_groups, n_links, n_best (links whose pair is
    the most frequent of its B id in the corpus, ties included), count_sum (the counts of
    all links' pairs) and groups_sha256 (of the groups' ids). NULL and empty texts have no
    tokens, and neither do texts that a tokenizer changes; their counts are 0 and the hash
    is empty. Equal texts get equal rows. Other columns are ignored.
    """
    measured, rows = aligned_texts(docs, models), docs.select("doc_id", F.unhex(F.sha2(F.col("text").cast("binary"), 256)).alias("text_key"))
    hot = F.col("copies") * HOT > F.lit(docs.count())
    frequent, rest = F.broadcast(measured.filter(hot)), measured.filter(~hot)  # fewer than HOT texts are frequent
    found = rows.join(frequent, "text_key").unionByName(rows.join(frequent, "text_key", "left_anti").join(rest, "text_key", "left"), allowMissingColumns=True)
    numbers = [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")]
    return found.select("doc_id", *numbers, F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))
