"""Quality rules: statistics against plain Python, learned weights, and verdicts on labelled documents."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from marquee.llm import quality_rules


def _base(text: str | None) -> tuple[int, ...]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of one text."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def _rows() -> list[tuple]:
    pick = random.Random(7)
    texts = ["\n".join(" ".join(pick.choice(["a", "bé", "c#", "東京", "d|"]) for _ in range(pick.randint(0, 6))) for _ in range(pick.randint(1, 9))) for _ in range(200)]
    texts += [None, "", "\n", " \n\x0b", "a\x85b\u2028c\xa0d", "one\r\none\ntwo\none\r\n", "w " * 30_000, "x y z\nx y z", " x\nx"]
    return [(k, t, None) for k, t in enumerate(texts)] + [(3, "twice", "s"), (3, "twice", "s"), (None, "twice", "s")]


def test_statistics_match_plain_python(stored):
    rows = _rows()
    found = quality_rules.judge(stored(rows, "doc_id long, text string, n_lines string")).collect()
    expected = Counter((k, *_base(t)) for k, t, _ in rows)
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in found) == expected
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in found)
    assert not any(r.kept and r.base_failed for r in found) and all(0 <= r.quality <= 1 for r in found)
    assert quality_rules.judge(stored([])).count() == 0


def test_rejection_rates_are_recovered():
    """Votes drawn from known rates: three telling rules and one that rejects at random."""
    draw = np.random.default_rng(3)
    good = draw.random(50_000) < 0.8
    rates = np.array([[0.9, 0.7, 0.6, 0.1], [0.02, 0.05, 0.01, 0.1]])
    votes = np.where(draw.random((50_000, 4)) < rates[good.astype(int)], -1, 1) * (draw.random((50_000, 4)) < 0.9)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    prior, rejects = quality_rules.fit_votes(patterns, counts)
    assert abs(prior - 0.8) < 0.02 and np.abs(rejects - rates).max() < 0.03
    verdict = quality_rules.posterior(votes, prior, rejects) >= 0.5
    assert np.mean(verdict == good) > np.mean((votes >= 0).all(axis=1) == good)  # better than a veto by any rule


def test_verdicts_agree_with_labels(spark, data_dir):
    folder = data_dir.replace("sf0.01", "sf0.1")
    judged = quality_rules.judge(spark.read.parquet(f"{folder}/documents.parquet")).filter("NOT base_failed")
    found = judged.join(spark.read.parquet(f"{folder}/labels.parquet").selectExpr("doc_id", "quality AS label"), "doc_id").collect()
    for label in (0, 1):
        assert np.mean([r.kept == label for r in found if r.label == label]) >= 0.97

