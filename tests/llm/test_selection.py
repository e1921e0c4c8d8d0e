"""Classifiers, benchmark passages, page texts, source mix and the pipeline."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import decontamination, jobs, mixing, page_text, quality, toxicity

ITEM = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion of green tea at dawn"


@pytest.mark.parametrize(("job", "label", "least"), [(jobs.score_quality, "quality", 0.97), (jobs.score_toxicity, "toxic", 0.9)])
def test_classifiers_on_held_out_labels(spark, data_dir, job, label, least):
    labels = spark.read.parquet(f"{data_dir.replace('sf0.01', 'sf0.1')}/labels.parquet")
    found = job(spark, data_dir.replace("sf0.01", "sf0.1")).join(labels, "doc_id").filter("held_out").collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    # The mean over the classes, so a constant answer reaches one half.
    shares = [np.mean([r.predicted == c for r in found if r[label] == c]) for c in (0, 1)]
    assert np.mean(shares) >= least


def test_classifiers_on_odd_rows(stored):
    docs = stored([(1, None, None), (2, "", None), (3, "fine words", None), (3, "again", None), (None, "x " * 50_000, None)])
    for labels in ([], [(3, 1)], [(3, 1), (1, 0), (3, None), (None, 1)]):
        known = stored(labels, "doc_id long, quality int").withColumn("toxic", F.col("quality"))
        assert quality.score(docs, quality.fit(docs, known)).filter("score BETWEEN 0 AND 1").count() == 5
        assert toxicity.score(docs, toxicity.fit(docs, known)).filter("score BETWEEN 0 AND 1").count() == 5
    assert quality.score(docs.limit(0), quality.fit(docs, known)).count() == 0


def test_toxic_pairs_of_ordinary_words(stored):
    """Made-up texts: both classes use the same words, only toxic ones put two of them together."""
    pick, words = random.Random(4), [a + b + c for a in "bdfgklmnpr" for b in ("ar", "ole", "ist", "ung") for c in "aeioumnrst"]

    def text(toxic: int) -> str:
        parts = [*pick.choices(words, k=30), *(["green door"] if toxic else ["green", "or", "door"])]
        pick.shuffle(parts)
        return " ".join(parts) if toxic else " ".join(parts).replace("green door", "door green")

    docs = stored([(k, text(k % 2), None) for k in range(600)])
    known = stored([(k, k % 2) for k in range(400)], "doc_id long, toxic int")
    found = toxicity.score(docs, toxicity.fit(docs, known)).filter("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.5) == r.doc_id % 2 for r in found]) >= 0.95


def test_toxicity_sample_takes_few_bytes_a_word(stored):
    words = 20_000
    docs = stored([(k, f"word{k} and some more " * (words // 4), None) for k in range(320)])
    known = stored([(k, k % 2) for k in range(320)], "doc_id long, toxic int")
    tracemalloc.start()
    try:
        toxicity.fit(docs, known)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 20 * 320 * words


def test_benchmark_passages_with_edits(stored):
    edited = ITEM.replace("quick", "quack").replace("seven", "sevn").upper()
    rows = [(1, f"Before it. {ITEM}, and after.", None), (2, f"x {edited}!", None), (3, ITEM[: len(ITEM) // 2], None), (4, None, None), (5, "", None), (6, f"é\n{ITEM}", "s")]
    benchmark = stored([(7, ITEM), (8, None), (9, "yes"), (10, ITEM)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.benchmark_passages(stored(rows), benchmark).collect()}
    assert {k: (r.item_id, r.edits) for k, r in found.items()} == {1: (7, 0), 2: (7, 2), 6: (7, 0)}
    assert rows[0][1][found[1].start : found[1].stop] == ITEM
    assert {r.doc_id for r in decontamination.drop_contaminated(stored(rows), benchmark).collect()} == {3, 4, 5}
    assert decontamination.benchmark_passages(stored(rows), benchmark.limit(0)).count() == 0


def test_short_and_adjoining_benchmark_passages(stored):
    rows = [(1, "So: who  wrote Hamlet?", None), (2, "Who wrote Hamlets", None), (3, "x who wrote", None), (4, "Hamlet", None), (5, f"{ITEM} {ITEM}. {ITEM}", None)]
    benchmark = stored([(7, ITEM), (8, "Who wrote Hamlet?"), (9, "?")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.start, r.stop, r.edits) for r in decontamination.benchmark_passages(stored(rows), benchmark).collect())
    size = len(ITEM)
    assert found == [(1, 8, 4, 21, 0), (5, 7, 0, size, 0), (5, 7, size + 1, 2 * size + 1, 0), (5, 7, 2 * size + 3, 3 * size + 3, 0)]
    short = benchmark.filter("item_id = 8")
    assert {r.doc_id for r in decontamination.drop_contaminated(stored(rows), short).collect()} == {2, 3, 4, 5}


def test_page_text_leaves_out_what_is_not_the_article():
    page = page_text.Page(
        "<head><title>t</title></head><header>Site</header><nav>menu</nav><div class='ad'>buy</div><article><h1>A &amp; b</h1><p><b>One\n two<br>three"
        "<p>Fo<i>ur</i></p><script>'</p>'</script><div class='comments'><p>hey</p></div><form>mail</form></article><footer>f</footer>"
    )
    assert page.text() == "A & b\n\nOne two three\n\nFour"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<article class="post no-sidebar"><p>Kept</p></article>', "Kept"),
        ('<div class="layout with-sidebar"><p>Kept</p><div class="sidebar-left">Left out</div></div>', "Kept"),
        ("<p title=don't>First</p><p title='a > b'>Second</p>", "First\n\nSecond"),
        ("<main><h1>Head</h1><article><p>Some longer text</p></article></main>", "Head\n\nSome longer text"),
        ("<div><p>All of the text of this page</p></div><article><p>Teaser</p></article>", "All of the text of this page\n\nTeaser"),
        ('<article class="comment"><p>Left out</p></article><article><p>Kept</p></article>', "Kept"),
        ("<article><p>" + "long " * 50_000 + "<!-- open", ("long " * 50_000).strip()),
    ],
)
def test_page_text_on_ordinary_markup(html, text):
    assert page_text.Page(html).text() == text


def test_site_template_is_found_by_repetition(stored):
    # Made-up pages without any telling names.
    pages = [(k, f"http://h.org/{k}", f"<div><div>Part of every page</div><div>Own text {k}</div></div>") for k in range(8)]
    pages += [(8, None, "<p>lone</p>"), (9, "http://other.org", None), (10, "http://other.org/x", "<div>Part of every page</div>")]
    found = {r.page_id: (r.text, r.n_chars) for r in page_text.page_texts(stored(pages, "page_id long, url string, html string")).collect()}
    assert found == {k: (f"Own text {k}", 10) for k in range(8)} | {8: ("lone", 4), 9: ("", 0), 10: ("Part of every page", 18)}


def test_mix_reaches_the_targets(stored):
    pick = random.Random(5)
    rows = [(k, "w " * pick.choice([0, 3, 40, 90, 400]), pick.choice(["a", "b", "c", "d", None])) for k in range(600)] + [(None, None, "a"), (3, "w w", "a")]
    found = mixing.mix(stored(rows)).collect()
    total, by_source = sum(r.size for r in found), {}
    for r in found:
        assert r.taken in (0, r.size, 2 * r.size)
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert abs(sum(t for _, t in by_source) - 1.5 * total) < 1e-6 * total
    assert all(t <= 2 * s and abs(sum(taken) - t) <= 40 for (s, t), taken in by_source.items()), by_source.keys()

    assert mixing.mix(stored([])).count() == 0


def test_mix_does_not_depend_on_how_files_are_split(spark, tmp_path):
    pick = random.Random(6)
    rows = [(k, "w " * pick.randint(1, 30), "big" if k % 9 else "small", k) for k in range(25_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _row_number long")
    taken = []
    for parts in (3, 17):
        docs.repartition(parts).write.parquet(str(tmp_path / str(parts)))
        stored = spark.read.parquet(str(tmp_path / str(parts)))
        taken.append({r.doc_id: r.taken for r in mixing.mix(stored).collect()})
    assert taken[0] == taken[1] and len(taken[0]) == len(rows)
    mixed = mixing.mixed_documents(stored)
    assert mixed.columns == [*docs.columns, "copies"] and mixed.filter("doc_id <> _row_number").isEmpty()


def test_flight_keeps_both_totals():
    size, chance = np.random.default_rng(3).integers(1, 500, 4000), np.full(4000, 0.3)
    flown = mixing.flight(size, chance, 1, land=False)
    assert np.sum((flown > 0) & (flown < 1)) <= 2
    assert abs(flown @ size - chance @ size) < 1e-3 and abs(flown.sum() - chance.sum()) < 1e-6


def test_pipeline_keeps_columns_and_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = corpus_pipeline.keep_good_quality(spark, docs, data_dir)
    assert good.columns == docs.columns
    lost = labels.filter("quality = 1").join(docs, "doc_id").join(good, "doc_id", "left_anti").count()
    assert lost <= 0.01 * labels.count()
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns == [*docs.columns, "copies"]
    assert 0 < result.count() < good.count() and result.filter("copies NOT IN (1, 2)").count() == 0


def test_pipeline_run_continues_after_a_stop(stored, tmp_path, monkeypatch):
    stored([(1, "a", None), (2, "b", None)]).write.parquet(str(tmp_path / "in" / "documents.parquet"))
    calls = []

    def drop_first(spark, docs, folder):
        calls.append("first")
        return docs.filter("doc_id > 1")

    def may_stop(spark, docs, folder):
        calls.append("second")
        if calls.count("second") == 1:
            raise RuntimeError("stopped on purpose")
        return docs

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("first", drop_first), ("second", may_stop)])
    spark, name = stored([]).sparkSession, f"test-{tmp_path.name}-{random.Random().getrandbits(64):x}"
    with pytest.raises(RuntimeError):
        corpus_pipeline.run(spark, str(tmp_path / "in"), name)
    for _ in range(2):
        assert [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path / "in"), name).collect()] == [2]
    assert calls == ["first", "second", "second"]


def _fewest_edits(item: str, text: str) -> int:
    """The smallest edit distance between ``item`` and any part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        below = [i]
        for j, b in enumerate(text, 1):
            below.append(min(row[j - 1] + (a != b), row[j] + 1, below[j - 1] + 1))
        row = below
    return min(row)


def test_benchmark_passages_match_brute_force(stored):
    """Made-up texts that hold items with up to nine random edits."""
    pick = random.Random(11)
    prose = lambda size: "".join(pick.choice("abcdefg hijk") for _ in range(size)).replace("  ", "ab").strip("abc ") + "x"
    items = [prose(70) for _ in range(6)]
    rows = []
    for doc_id in range(60):
        item = list(items[doc_id % 6])
        for _ in range(doc_id % 10):
            at = pick.randrange(len(item))
            item[at] = pick.choice(["", "q", item[at] + "r"])
        rows.append((doc_id, f"{prose(50)} {''.join(item)} {prose(60)}", None))
    benchmark = stored(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.benchmark_passages(stored(rows), benchmark).collect()}
    expected = {
        (doc_id, k) for doc_id, text, _ in rows for k, item in enumerate(items)
        if _fewest_edits(item, text) <= int(len(item) * decontamination.EDIT_SHARE)
    }
    assert 20 < len(expected) < 60 and found == expected
