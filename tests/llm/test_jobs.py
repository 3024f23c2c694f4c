"""Every job over a folder of odd tables against plain Python, and the stages of the corpus pipeline."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from pitwatch.llm import bpe, jobs, token_counts
from pitwatch.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def rows(spark, odd_dir) -> list:
    """Rows with missing values, repeated rows and repeated ids."""
    return read_table(spark, odd_dir, "documents").collect()


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def same(got: list, expected: list) -> None:
    assert Counter(map(tuple, got)) == Counter(expected)


def test_url_verdicts(spark, odd_dir):
    rules = {("org", "/"): "allow", ("example.org", "/es/"): "block", ("example.org", "/en/1"): "block", ("com", "/fr/"): "allow", ("com", "/de/"): "block"}
    pages = read_table(spark, odd_dir, "pages").select("page_id", "url").collect()
    expected = Counter()
    for page, url in pages:
        rest = (url or "").partition("://")[2] if "://" in (url or "") else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(h + p, verdict) for (h, p), verdict in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule, verdict = max(fits, key=lambda fit: len(fit[0]), default=(None, None))
        expected[page, host, path, rule, verdict] += 1
    got = jobs.url_verdicts(spark, odd_dir).collect()
    assert Counter((r.page_id, r.host, r.path, r.rule, r.verdict if r.rule else None) for r in got) == expected
    assert {r.verdict for r in got} <= {"allow", "block"}


def test_token_digests_and_totals(spark, odd_dir, rows):
    library, pieces = Tokenizer.from_file(bpe.default_vocabulary()), SentencePieceProcessor(model_file=token_counts.default_model())
    library.no_truncation()
    ids = [library.encode(r.text or "", add_special_tokens=False).ids for r in rows]
    same(jobs.token_digests(spark, odd_dir).collect(), [
        (r.doc_id, len(i), sha(" ".join(map(str, i))), sha(library.decode(i, skip_special_tokens=False))) for r, i in zip(rows, ids)])
    counts = [len(pieces.encode(r.text or "")) for r in rows]
    same(jobs.token_totals(spark, odd_dir).collect(), [(r.doc_id, len((r.text or "").encode()), n, n > 4096) for r, n in zip(rows, counts)])


def test_repeated_passages(spark, odd_dir, rows):
    texts = [(r.text or "").encode() for r in rows]
    passages = [[xxhash.xxh3_128_intdigest(text[k:k + 400]) for k in range(len(text) - 399)] for text in texts]
    seen, expected = Counter(p for found in passages for p in found), []
    for row, text, found in zip(rows, texts, passages):
        gone = bytearray(len(text))
        for k, passage in enumerate(found):
            if seen[passage] > 1:
                gone[k:k + 400] = b"\1" * 400
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((row.doc_id, len(text), len(text) - len(kept), len(re.findall(b"\1+", bytes(gone))), sha(kept)))
    same(jobs.repeated_passages(spark, odd_dir).collect(), expected)


def test_quality_statistics(spark, odd_dir, rows):
    expected = []
    for row in rows:
        words, text = WORD.findall(row.text or ""), row.text or ""
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        seen = Counter(windows)
        covered = len({k + j for k, window in enumerate(windows) if seen[window] > 1 for j in range(5)})
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 10 or 100 * covered > 20 * len(words)
        expected.append((row.doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), covered, failed))
    got = jobs.quality_verdicts(spark, odd_dir).collect()
    same([tuple(r)[:7] for r in got], expected)
    assert not any(r.kept and r.base_failed for r in got) and any(r.kept for r in got)


def test_source_mix(spark, odd_dir, rows):
    size = lambda row: len(WORD.findall(row.text or ""))
    totals = Counter()
    for row in rows:
        totals[row.source] += size(row)
    names = sorted(totals, key=lambda name: (name is None, name or ""))
    weights = {name: (5, 2, 1)[k % 3] for k, name in enumerate(names)}
    targets, open_names, left = {}, set(names), float(sum(totals.values()))
    while open_names:
        share = left / sum(weights[n] for n in open_names)
        full = {n for n in open_names if share * weights[n] > 3 * totals[n]}
        for name in full or set(open_names):
            targets[name] = 3.0 * totals[name] if full else share * weights[name]
            open_names.discard(name)
            left -= targets[name]
    got = jobs.source_mix(spark, odd_dir).collect()
    same([(r.doc_id, r["size"], r.source_size, round(r.target, 3)) for r in got],
         [(r.doc_id, size(r), totals[r.source], round(targets[r.source], 3)) for r in rows])
    taken = Counter()
    for row in got:
        assert row.taken <= 3 * row["size"]
        taken[row.source_size, round(row.target, 3)] += row.taken
    for name in names:
        assert abs(taken[totals[name], round(targets[name], 3)] - targets[name]) <= max(0.02 * targets[name], 50)
    same(jobs.source_mix(spark, odd_dir).collect(), [tuple(r) for r in got])


def test_exact_copies(spark, odd_dir, rows):
    groups = defaultdict(list)
    for row in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", row.text or "")].append((-len(row.text or ""), row.doc_id is None, row.doc_id))
    expected = [(member[2], min(found)[2], len(found), k == 0, sha(plain)) for plain, found in groups.items() for k, member in enumerate(sorted(found))]
    same(jobs.exact_copies(spark, odd_dir).collect(), expected)


def test_secret_spans(spark, odd_dir, rows):
    kinds = {"assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
             "access": (r"(AKIA[A-Z0-9]+)", 1, 16), "hex": (r"([0-9a-f]+)", 1, 32)}
    expected = []
    for row in rows:
        found = [(m.start(), k, m.end(), kind) for k, (kind, (pattern, group, least)) in enumerate(kinds.items())
                 for m in re.finditer(pattern, row.text or "") if len(m[group]) >= least]
        count = Counter(kind for *_, kind in found)
        spans = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found))
        expected.append((row.doc_id, *[count[kind] for kind in kinds], sha(spans)))
    same([tuple(r)[:5] for r in jobs.secret_spans(spark, odd_dir).collect()], expected)


def test_languages(spark, odd_dir, rows):
    known = {r.doc_id: r.lang for r in rows if r.lang and r.text and re.search(r"[^\W\d_]", r.text)}
    got = jobs.languages(spark, odd_dir).collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    held = [r.lang_pred == known[r.doc_id] for r in got if r.held_out and r.doc_id in known]
    assert held and sum(held) >= 0.9 * len(held)


def components(rows: list, words: int, percent: int) -> dict:
    sets = {}
    for row in rows:
        found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), row.text or ""))
        sets[row.doc_id] = {tuple(found[k:k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    parent = {doc: doc for doc in sets}

    def root(doc: int) -> int:
        while parent[doc] != doc:
            doc = parent[doc]
        return doc

    for a, b in combinations(sets, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {doc: (len(found), root(doc)) for doc, found in sets.items()}


def test_near_copies(spark, odd_dir, rows):
    if len({r.doc_id for r in rows}) < len({(r.doc_id, r.text) for r in rows}):
        pytest.skip("ids name several texts")
    expected = components([r for r in rows if r.doc_id is not None], 3, 90)
    got = [r for r in jobs.near_copies(spark, odd_dir).collect() if r.doc_id is not None]
    same([(r.doc_id, r.n_shingles, r.component_id) for r in got], [(r.doc_id, *expected[r.doc_id]) for r in rows if r.doc_id is not None])
