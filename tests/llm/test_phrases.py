"""Collocations against counting every phrase, and the trie that counts them."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from pitwatch.llm import collocations, phrase_trie


def expected_phrases(texts: list[tuple], top: int, least: int) -> list[tuple]:
    words, phrases = defaultdict(Counter), defaultdict(Counter)
    for text, lang in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"].update(found)
            for size in (2, 3):
                phrases[lang or "und"].update(" ".join(found[k:k + size]) for k in range(len(found) - size + 1))
    rows = []
    for lang, counter in phrases.items():
        often = {phrase: a for phrase, a in counter.items() if a >= least}
        scored = []
        for phrase, a in often.items():
            if any(100 * b >= 50 * a for longer, b in often.items() if longer != phrase and f" {phrase} " in f" {longer} "):
                continue
            parts, cuts = phrase.split(" "), []
            for k in range(1, len(parts)):
                left, right = " ".join(parts[:k]), " ".join(parts[k:])
                l, r = [(counter if " " in part else words[lang])[part] for part in (left, right)]
                cuts.append((1_000_000 * a * a // (l * r), k, l, r))
            score, _, l, r = min(cuts)
            scored.append((-score, -a, phrase.encode(), l, r))
        rows += [(lang, rank, phrase.decode(), -a, l, r, words[lang].total(), -score)
                 for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1)]
    return sorted(rows)


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    draw = random.Random(5)
    lexicon = ["the", "of", "New", "york", "city", "é", "漢字", "don't", "a", "a", "b", "c\x00"]
    made = [("".join(draw.choice(lexicon) + draw.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(draw.randint(0, 60))),
             draw.choice(["en", "en", "de", None])) for _ in range(150)]
    return [*made, (None, "en"), ("", None), (" ,.\n", "fr"), ("new york city " * 3000, "en"), ("x y", "it"), made[0], made[0]]


@pytest.mark.parametrize("table_words", [collocations.TABLE_WORDS, 5])
def test_collocations(spark, monkeypatch, texts, table_words):
    """Words without an id change nothing."""
    monkeypatch.setattr(collocations, "TABLE_WORDS", table_words)
    docs = spark.createDataFrame([(t, lang, 0) for t, lang in texts], "text string, lang string, rank int")
    got = collocations.find_collocations(docs, top=20, least=10)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == expected_phrases(texts, 20, 10)


def test_no_documents(no_docs):
    assert collocations.find_collocations(no_docs).count() == 0


def test_words_are_taken_apart_block_by_block(monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK", 10)
    text = b" ".join(b"w%d" % k for k in range(50))
    assert [word for block in collocations._word_blocks(text) for word in block] == text.split()


def test_trie_bursts_and_spills_whole_leaves(monkeypatch):
    monkeypatch.setattr(phrase_trie, "BURST", 8)
    draw, trie, counted = np.random.default_rng(1), phrase_trie.PhraseTrie(), Counter()
    runs = []
    for _ in range(40):
        ids = np.minimum(draw.zipf(1.3, 50), 60).astype(np.int64) - 2  # some words are in no phrase
        keys = phrase_trie.phrase_keys(ids)
        counted.update(keys.tolist())
        trie.add(keys)
        assert trie.starts == sorted(set(trie.starts)) and len(trie.starts) == len(trie.containers)
        if len(trie) > 100:
            runs += trie.spill(50)
            assert len(trie) <= 50
    assert len(trie.containers) > 10
    runs += trie.spill()
    assert all((np.diff(keys) > 0).all() for keys, _ in runs) and len(trie) == 0
    keys, counts = phrase_trie.sum_equal(*map(np.concatenate, zip(*runs)))
    assert dict(zip(keys.tolist(), counts.tolist())) == counted
    assert (phrase_trie.unpack(phrase_trie.pack(keys)) == keys).all()


def test_phrases_across_blocks_count_once():
    ids = np.arange(20)
    whole = np.sort(phrase_trie.phrase_keys(ids))
    parts = [phrase_trie.phrase_keys(ids[:8]), phrase_trie.phrase_keys(ids[6:9], 2), phrase_trie.phrase_keys(ids[7:], 2)]
    assert (np.sort(np.concatenate(parts)) == whole).all()
