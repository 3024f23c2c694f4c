"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwatch.llm import exact_dedup, near_dedup, repeats
from pitwatch.llm.graph import connected_components

from made_texts import words


def test_exact_copies(docs, no_docs, odd_texts):
    groups = defaultdict(list)
    for doc, text in odd_texts:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc is None, doc or 0))
    expected = Counter()
    for rows in groups.values():
        best = min(rows)
        for k, row in enumerate(sorted(rows)):
            expected[None if row[1] else row[2], None if best[1] else best[2], len(rows), k == 0] += 1
    got = exact_dedup.mark_exact_copies(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert Counter(map(tuple, got)) == expected
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert exact_dedup.mark_exact_copies(no_docs).count() == exact_dedup.drop_exact_copies(no_docs).count() == 0


def test_texts_with_the_same_id_and_prefix_stay(spark):
    start = "x" * 300
    rows = [(1, start + "a"), (1, start + "bc"), (None, start + "def"), (None, start + "ghij")]
    got = exact_dedup.mark_exact_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.group_size, r.kept) for r in got] == [(1, True)] * 4


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_near_copies(docs, no_docs, odd_texts, words, percent):
    texts = [(i, t) for i, t in odd_texts if i is not None]
    sets = []
    for _, text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set())
    component = {i: i for i, _ in texts}
    for _ in texts:
        for (i, _), a in zip(texts, sets):
            for (j, _), b in zip(texts, sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    got = near_dedup.link_near_copies(docs.filter("doc_id is not null"), words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(
        (i, len(s), component[i]) for (i, _), s in zip(texts, sets))
    assert near_dedup.drop_near_copies(docs, words, percent).filter("doc_id = 3").count() == 0
    assert near_dedup.link_near_copies(no_docs, words, percent).count() == 0


def test_large_blocks_are_cut(spark, monkeypatch):
    """A chain of documents, each like the next only, stays whole across blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK_DOCUMENTS", 7)
    base = [f"w{k}" for k in range(220)]
    rows = [(n, " ".join(base[3 * n:3 * n + 100])) for n in range(30)]
    got = near_dedup.link_near_copies(spark.createDataFrame(rows, "doc_id long, text string"), 1, 90).collect()
    assert {r.component_id for r in got} == {0}
    assert Counter(r.n_links for r in got) == {1: 2, 2: 28}


def test_equal_sets_take_part_once(spark, monkeypatch):
    """Copies bring no edges to the component search, and still count as links."""
    edges = []

    def search(found):
        edges.append(found.distinct().count())
        return connected_components(found)

    monkeypatch.setattr(near_dedup, "connected_components", search)
    base = [f"w{k}" for k in range(100)]
    rows = [(n, " ".join(base)) for n in range(40)] + [(40, " ".join(base[1:]))]
    got = near_dedup.link_near_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(1), 1, 90).collect()
    assert [(r.component_id, r.n_links) for r in got] == [(0, 40)] * 41
    assert edges[0] == 1


def test_unsafe_similarity_is_refused(docs):
    with pytest.raises(ValueError):
        near_dedup.link_near_copies(docs, 5, 50)


def test_components(spark):
    chain = [(k, k + 1) for k in range(20)] + [(30, 31), (33, 31), (40, 40)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == [(k, 0) for k in range(21)] + [(30, 30), (31, 30), (33, 30)]


def without_repeats(texts: list[str], length: int) -> list[tuple[int, bytes]]:
    """Each text's number and what is left of it, by counting every passage."""
    raw, left = [t.encode() for t in texts], []
    seen = Counter(t[k:k + length] for t in raw for k in range(len(t) - length + 1))
    for n, text in enumerate(raw):
        gone = {k + j for k in range(len(text) - length + 1) if seen[text[k:k + length]] > 1 for j in range(length)}
        left.append((n, bytes(b for k, b in enumerate(text) if k not in gone)))
    return left


def test_repeated_passages(docs, no_docs, odd_texts):
    length, seen = 400, Counter()
    texts = [(t or "").encode() for _, t in odd_texts]
    for text in texts:
        seen.update(text[k:k + length] for k in range(len(text) - length + 1))
    expected = []
    for (doc, _), text in zip(odd_texts, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - length + 1):
            if seen[text[k:k + length]] > 1:
                gone[k:k + length] = b"\1" * length
        expected.append((doc or 0, bytes(b for b, g in zip(text, gone) if not g), len(re.findall(b"\1+", bytes(gone)))))
    got = repeats.remove_repeats(docs, length).collect()
    assert sorted((r.doc_id or 0, bytes(r.kept_bytes), len(r.removed)) for r in got) == sorted(expected)
    assert repeats.remove_repeats(no_docs, length).count() == 0


def test_crowded_anchors_are_spread(spark, monkeypatch):
    """A passage that meets other text in every document is found without indexing all of it in one task."""
    length, most = 400, 5
    monkeypatch.setattr(repeats, "INDEX_SPANS", most, raising=False)

    def index(batches, length):
        held = list(batches)
        crowd = Counter(anchor for batch in held for anchor in batch.column("anchor").to_pylist())
        assert max(crowd.values(), default=0) <= most
        yield from repeats._index_batches(iter(held), length)

    monkeypatch.setattr(repeats, "_index_batches", index)
    draw = random.Random(1)
    letters = lambda count: "".join(draw.choices("abcdefghij ", k=count))
    passage = letters(900)
    texts = [letters(500) + passage[n % 3:] + letters(500) for n in range(20)]
    texts += [letters(500) + passage[:450], texts[0][:480], texts[1][300:]]
    got = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), length).collect()
    assert sorted((r.doc_id, bytes(r.kept_bytes)) for r in got) == without_repeats(texts, length)


def test_full_hashes_are_rare(docs):
    """Only texts that agree in length and prefix are read to the end."""
    refined = exact_dedup.refine_candidates(docs)
    assert refined.filter(F.col("__full_hash").isNotNull()).count() == 9


def test_many_equal_rows_without_an_id(spark):
    """Each row loses its whole text, in time that grows with the rows."""
    rows = [(None, words(40, 250))] * 10_000 + [(1, words(41, 250))]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter((r.doc_id, r.left > 0, r.removed) for r in got.select("doc_id", F.length("kept_bytes").alias("left"), F.size("removed").alias("removed")).collect()) == {
        (None, False, 1): 10_000, (1, True, 0): 1}
