"""Tokenizer alignment against a walk over both token sequences of every text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from marquee.llm import token_alignment

FILES = [os.path.join(os.environ.get("TOKENIZER_DIR", ""), f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]

pytestmark = pytest.mark.skipif(not os.path.exists(FILES[0]), reason="no tokenizer files")


def _expected(rows: list[tuple]) -> Counter:
    """The result by moving one token at a time, with ids from the files' own libraries."""
    models, own = token_alignment.Tokenizers(*FILES), tokenizers.Tokenizer.from_file(FILES[0])
    own.encode_special_tokens = True
    pieces, aligned, count = sentencepiece.SentencePieceProcessor(model_file=FILES[1]), [], Counter()
    for doc_id, text in rows:
        a, b = own.encode(" " + (text or ""), add_special_tokens=False).ids, pieces.encode(text or "")
        spelt = [b"".join(of[i] for i in ids) for of, ids in ((models.bytes_a, a), (models.bytes_b, b))]
        groups, links = [], []
        if text and spelt == [(" " + text).encode()] * 2:
            i = j = end_a = end_b = 0
            while i < len(a):
                if end_a == end_b:
                    groups.append(([], []))
                next_a, next_b = end_a <= end_b, end_b <= end_a
                if next_a:
                    groups[-1][0].append(a[i])
                    end_a += len(models.bytes_a[a[i]])
                if next_b:
                    groups[-1][1].append(b[j])
                    end_b += len(models.bytes_b[b[j]])
                links.append((a[i], b[j]))
                i, j = i + (end_a <= end_b), j + (end_b <= end_a)
        aligned.append((doc_id, groups, links))
        count.update(links)
    most = Counter()
    for (_, b), n in count.items():
        most[b] = max(most[b], n)
    found = Counter()
    for doc_id, groups, links in aligned:
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        digest = hashlib.sha256(text.encode()).hexdigest() if text else ""
        sums = sum(count[p] == most[p[1]] for p in links), sum(count[p] for p in links)
        found[(doc_id, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links), *sums, digest)] += 1
    return found


@pytest.mark.parametrize("frequent", [4, token_alignment.FREQUENT])
def test_alignment_matches_a_walk_over_the_tokens(stored, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)  # with 4, most pairs take the joined path
    texts = ["Hello world, unbelievable tokenisation!", "Naïve café: déjà vu — 東京 🙂", "a  b\n\n\tc ", "▁ mark", "<|endoftext|> and </s>", "", None, "word " * 20_000, "ﬁne", " ", "x" * 5_000]
    rows = [(k, t) for k, t in enumerate(texts)] + [(k, texts[0]) for k in range(100, 130)] + [(None, texts[1]), (1, texts[1])]
    found = token_alignment.aligned_documents(stored([(k, t, 1) for k, t in rows], "doc_id long, text string, pair long"), token_alignment.Tokenizers(*FILES))
    assert Counter(tuple(r) for r in found.collect()) == _expected(rows)


def test_tables_without_tokens(stored):
    models = token_alignment.Tokenizers(*FILES)
    assert token_alignment.aligned_documents(stored([]), models).count() == 0
    assert [tuple(r) for r in token_alignment.aligned_documents(stored([(1, None, None)]), models).collect()] == [(1, 0, 0, 0, 0, 0, 0, "")]
