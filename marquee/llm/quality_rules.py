"""Quality rules under weak supervision: rules vote or abstain, and their votes are weighed.

Each rule is a pair of conditions on a document's statistics, one to reject and one to
keep; where neither holds the rule abstains. No labels are used. Expectation-maximisation
over the counts of vote patterns estimates how often each rule rejects good and poor
documents. The posterior probability of good quality then decides, so one weak rule
doesn't drop a document that all others speak for, while a reliable one does.

Statistics are counted over whole texts. Only the counts of vote patterns reach the
driver, at most three to the power of the number of rules.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.hashing import RangeHasher, mix, runs, slices
from marquee.operators.distribution import materialize

WINDOW_WORDS = 5
#: Documents that fail these two limits are dropped whatever the votes say.
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20

#: Name of a rule: (SQL condition to reject, SQL condition to keep).
RULES = {
    "length": ("n_words < 20", "n_words >= 40"),
    "word length": ("word_chars < 2.5 * n_words OR word_chars > 12 * n_words", "word_chars BETWEEN 3 * n_words AND 10 * n_words"),
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "repeated lines": ("n_dup_lines > 0.3 * n_lines", "n_lines > 1 AND n_dup_lines <= 0.1 * n_lines"),
    "repeated words": ("n_repeat_words > 0.1 * n_words", "n_repeat_words <= 0.02 * n_words"),
    "capitals": ("n_capital_words > 0.4 * n_words", "n_capital_words <= 0.15 * n_words"),
    "letters": ("n_letter_words < 0.7 * n_words", "n_letter_words >= 0.9 * n_words"),
    "sentences": ("n_words > 200 * n_stops", "n_words <= 60 * n_stops"),
}

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capital_words", "n_letter_words", "n_stops")


def _bytes(characters: bytes) -> np.ndarray:
    marked = np.zeros(256, bool)
    marked[list(characters)] = True
    return marked


_SPACE = _bytes(b" \t\n\x0b\x0c\r")
_SYMBOL = _bytes(b"#*$%&|<>")
_UPPER = _bytes(bytes(range(65, 91)))
_LETTER = _UPPER | _bytes(bytes(range(97, 123))) | (np.arange(256) >= 128)
_STOP = _bytes(b".!?")
_CHARACTER = (np.arange(256) & 0xC0) != 0x80  # first bytes of characters


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(later, any): whether each key occurred before, and whether it occurs elsewhere at all."""
    later, anywhere = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    later[order[1:]] = same
    anywhere[order[1:]] = same
    anywhere[order[:-1]] |= same
    return later, anywhere


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``STATISTICS`` of every text."""
    texts = len(offsets) - 1
    starts, stops = runs(~_SPACE[data], offsets)
    owner = np.searchsorted(offsets, starts, "right") - 1
    per_text = lambda of, weights=None: np.bincount(of, weights, texts).astype(np.int64)
    inside = lambda marked: (lambda sums: sums[stops] - sums[starts])(np.concatenate([[0], np.cumsum(marked[data])]))
    hasher = RangeHasher(data)

    # Lines: cut at every \n and at the ends of texts; only those with a word count.
    edges = np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))
    first = np.searchsorted(starts, edges)
    line = np.flatnonzero(first[1:] > first[:-1])
    begin, end = edges[line], edges[line + 1]
    end = end - ((end > begin) & (data[end - 1] == 10))
    line_owner = np.searchsorted(offsets, begin, "right") - 1
    again, _ = repeated(hasher(begin, end) ^ mix(line_owner.astype(np.uint64)))

    windows = max(0, len(starts) - WINDOW_WORDS + 1)
    word, keys = hasher(starts, stops), np.zeros(windows, np.uint64)
    for k in range(WINDOW_WORDS):
        keys = mix(keys + word[k : k + windows])
    whole = np.flatnonzero(owner[:windows] == owner[len(owner) - windows :])
    _, twice = repeated(keys[whole] ^ mix(owner[whole].astype(np.uint64)))
    cover = np.zeros(len(starts) + 1, np.int64)
    cover[whole[twice]] += 1
    cover[whole[twice] + WINDOW_WORDS] -= 1

    upper, letters = inside(_UPPER), inside(_LETTER)
    return [
        per_text(owner),
        per_text(owner, inside(_CHARACTER)),
        per_text(owner, inside(_SYMBOL)),
        per_text(line_owner[again]),
        per_text(owner[np.cumsum(cover)[:-1] > 0]),
        per_text(line_owner),
        per_text(owner[(upper > 1) & (2 * upper > letters)]),
        per_text(owner[2 * letters > stops - starts]),
        per_text(owner[_STOP[data[stops - 1]]] if len(stops) else owner),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with the ``STATISTICS`` of the text; columns named like them are replaced."""
    kept = [c for c in docs.columns if c != "text" and c not in STATISTICS]
    docs = docs.select(*[F.col(f"`{c}`") for c in kept], "text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in slices(batch.column(len(kept))):
                rest = [c.slice(start, len(offsets) - 1) for c in batch.columns[:-1]]
                yield pa.RecordBatch.from_arrays([*rest, *map(pa.array, text_statistics(data, offsets))], [*kept, *STATISTICS])

    schema = docs.drop("text")
    for name in STATISTICS:
        schema = schema.withColumn(name, F.lit(0).cast("long"))
    return docs.mapInArrow(count, schema.schema)


def votes(rules: dict[str, tuple[str, str]] = RULES) -> list[Column]:
    """One vote per rule: -1 to reject, 1 to keep, 0 to abstain."""
    return [F.when(F.expr(reject), -1).when(F.expr(keep), 1).otherwise(0) for reject, keep in rules.values()]


def fit_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> tuple[float, np.ndarray]:
    """(prior, rejects): the share of good documents and each rule's rejection rate, by expectation-maximisation.

    ``patterns`` holds one row of votes per distinct pattern. ``rejects[0]`` are the rates
    among the votes on poor documents, ``rejects[1]`` those on good ones. Rates start from
    rules that rarely reject a good document, and a few imagined votes of that kind keep
    them apart when there is little evidence.
    """
    start = np.array([0.4, 0.02])[:, None]
    prior, rejects, weight = 0.9, np.repeat(start, patterns.shape[1], axis=1), 10.0
    rejected, voted = patterns == -1, patterns != 0
    for _ in range(rounds):
        good = posterior(patterns, prior, rejects)
        last = prior
        prior = (weight * 0.9 + (good * counts).sum()) / (weight + counts.sum())
        for k, share in enumerate((1 - good, good)):
            rejects[k] = (weight * start[k] + (share * counts) @ rejected) / (weight + (share * counts) @ voted)
        rejects[1] = np.minimum(rejects[1], rejects[0])  # a rejection never speaks for a document
        if abs(prior - last) < 1e-12:
            break
    return prior, rejects


def vote_weights(prior: float, rejects: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """(start, rejecting, keeping): what each vote adds to the log odds of good quality."""
    return np.log(prior / (1 - prior)), np.log(rejects[1] / rejects[0]), np.log((1 - rejects[1]) / (1 - rejects[0]))


def posterior(patterns: np.ndarray, prior: float, rejects: np.ndarray) -> np.ndarray:
    """The probability of good quality for each pattern of votes."""
    start, rejecting, keeping = vote_weights(prior, rejects)
    return 1 / (1 + np.exp(-(start + (patterns == -1) @ rejecting + (patterns == 1) @ keeping)))


def judge(docs: DataFrame, rules: dict[str, tuple[str, str]] = RULES) -> DataFrame:
    """``docs`` without its text, with ``STATISTICS``, base_failed, quality (0 to 1) and kept.

    A document fails the base limits with fewer than ``MIN_WORDS`` words or with more than
    ``MAX_REPEATED_PERCENT`` of them in repeated runs; this includes NULL and empty texts.
    Others are kept if their quality is 0.5 or more. Rules see only documents that pass the
    limits. Columns of ``docs`` named like a result are replaced. Equal texts get equal
    results, and an empty table an empty one.
    """
    counted = materialize(with_statistics(docs.drop("base_failed", "quality", "kept")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    seen = counted.filter(~failed).select(F.array(*votes(rules)).alias("votes")).groupBy("votes").count().orderBy("votes").collect()
    patterns = np.array([r.votes for r in seen], int).reshape(-1, len(rules))
    start, rejecting, keeping = vote_weights(*fit_votes(patterns, np.array([r["count"] for r in seen], float)))
    odds = F.lit(float(start))
    for vote, no, yes in zip(votes(rules), rejecting, keeping, strict=True):
        odds = odds + F.when(vote == -1, float(no)).when(vote == 1, float(yes)).otherwise(0.0)
    return counted.withColumn("base_failed", failed).withColumn("quality", 1 / (1 + F.exp(-odds))).withColumn("kept", ~failed & (F.col("quality") >= 0.5))
