"""Encoding against the vocabulary's library, and packing by a round trip."""

from __future__ import annotations

import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pitwatch.llm import bpe, packing, token_counts


@pytest.mark.parametrize("chunk_words", [bpe.CHUNK_WORDS, 50])
def test_encode_and_decode(docs, no_docs, odd_texts, monkeypatch, chunk_words):
    """Ids and texts are the library's, whether documents share a chunk or stand alone."""
    monkeypatch.setattr(bpe, "CHUNK_WORDS", chunk_words)
    library = Tokenizer.from_file(bpe.default_vocabulary())
    expected = []
    for (doc_id, text), row in zip(odd_texts, docs.collect(), strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, row.lang, row.source, ids, library.decode(ids, skip_special_tokens=False)))
    encoded = bpe.encode_texts(docs)
    assert encoded.columns == [name for name in docs.columns if name not in ("text", "ids")] + ["ids"]
    got = bpe.decode_ids(encoded).select("doc_id", "lang", "source", "ids", "decoded").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(expected, key=repr)
    assert bpe.encode_texts(no_docs).count() == 0


def test_packed_numbers():
    for numbers in ([], [0], [7, 2 ** 32 - 1, 0, 65_536]):
        assert bpe.unpack(bpe.pack(np.array(numbers, np.uint32))).tolist() == numbers


def test_packed_rows_hold_every_id_once(docs, no_docs, odd_texts):
    encoding, found = packing.byte_encoding(packing.default_ranks()), {}
    for row in packing.pack_documents(docs.filter("doc_id is not null"), row_length=256).collect():
        ids, places = np.frombuffer(row.input_ids, np.int32), np.frombuffer(row.position_ids, np.int32)
        assert len(ids) == len(places) == 256 and (ids[row.cu_seqlens[-1]:] == packing.PAD_ID).all()
        for doc, start, a, b in zip(row.doc_ids, row.doc_starts, row.cu_seqlens, row.cu_seqlens[1:]):
            assert places[a:b].tolist() == list(range(b - a))
            found.setdefault(doc, {})[start] = ids[a:b].tolist()
    for doc, text in odd_texts:
        if doc is not None:
            pieces = found.get(doc, {})
            assert [i for start in sorted(pieces) for i in pieces[start]] == encoding.encode(text or "", disallowed_special=())
    assert packing.pack_documents(no_docs).count() == 0


def test_best_fit_takes_the_fullest_row():
    assert packing.best_fit_decreasing([6, 3, 5, 4, 2], 10) == [[0, 3], [2, 1, 4]]


@pytest.mark.parametrize("frequent", [token_counts.FREQUENT_PARTS, 20])
def test_token_counts(docs, no_docs, odd_texts, monkeypatch, frequent):
    """Parts give the library's numbers, whether their own are sent around or joined."""
    monkeypatch.setattr(token_counts, "FREQUENT_PARTS", frequent)
    library = SentencePieceProcessor(model_file=token_counts.default_model())
    got = token_counts.count_tokens(docs)
    assert got.columns == [name for name in docs.columns if name != "text"] + ["n_bytes", "n_tokens"]
    expected = [(i, len((t or "").encode()), len(library.encode(t or ""))) for i, t in odd_texts]
    order = lambda row: tuple(-1 if v is None else v for v in row)
    assert sorted(map(tuple, got.select("doc_id", "n_bytes", "n_tokens").collect()), key=order) == sorted(expected, key=order)
    assert token_counts.count_tokens(no_docs).count() == 0


def test_parts_are_encoded_alike_everywhere(monkeypatch):
    monkeypatch.setattr(token_counts, "BLOCK", 20)
    counter, draw = token_counts.part_counter(token_counts.default_model()), random.Random(3)
    pieces = ["a", "th", "ing", " ", "  ", "     ", "\n", "\t", "\r\x00", "\u2581", "\u00a0", "é", "漢字", "<s>", "don't", ".", "12"]
    for _ in range(3000):
        text = "".join(draw.choice(pieces) for _ in range(draw.randint(0, 30)))
        parts = [part for block in token_counts.text_parts(text) for part in block]
        assert sum(counter.count(parts)) == len(counter.model.encode(text))
