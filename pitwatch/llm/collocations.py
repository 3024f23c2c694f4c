"""Phrases whose words occur together more often than apart, per language.

1. All words are counted.  The most frequent ones get an id, by which phrases of two and three words
   become single numbers.
2. Each task counts phrases in a trie with hash containers.  When it holds too many, whole leaves go
   out as sorted runs, cut at borders that are the same in all tasks.
3. The runs between two borders are merged, and frequent phrases are left.

A phrase can't be more frequent than its words, so words below the least count end it.  Other words
without an id are spelled out: they are rare, but their phrases are counted all the same.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwatch.llm import phrase_trie
from pitwatch.llm.phrase_trie import ID_BITS, PhraseTrie, pack, phrase_keys, sum_equal, unpack
from pitwatch.session import new_run_dir

#: Words with an id; their table, about 80 MB, goes to every task.
TABLE_WORDS = 500_000
#: Words, or phrases that are spelled out, that a task gathers before it sends them on.
HELD_WORDS = 400_000
#: Bytes of text that are taken apart at once.
BLOCK = 1 << 22
#: Phrases of runs that are merged at once.
MERGED_PHRASES = 1 << 21

#: Ends a piece; no UTF-8 text has this byte.
PIECE_END = b"\xff"
#: Lower case for A-Z, and one mark for all characters that end a piece.
_PLAIN = bytes(0xFF if b in b".,;:!?\n\x0b\x0c\r" else b + 32 if 65 <= b <= 90 else b for b in range(256))
UNKNOWN, END = -1, -2

RUNS = "block int, lang string, phrases array<binary>, keys binary, counts binary"


def _by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    """The texts of each language in one, ready to be split at white space."""
    texts = defaultdict(list)
    for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
        if text.is_valid:
            texts[lang].append(text.as_py().translate(_PLAIN).replace(PIECE_END, b" " + PIECE_END + b" "))
    for lang, found in texts.items():
        yield lang, (b" " + PIECE_END + b" ").join(found)


def _word_blocks(text: bytes) -> Iterator[list[bytes]]:
    start = 0
    while start < len(text):
        end = text.find(b" ", start + BLOCK)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter[bytes]] = defaultdict(Counter)

    def flush() -> Iterator[pa.RecordBatch]:
        for lang, counter in held.items():
            counter.pop(PIECE_END, None)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counter), pa.string()), pa.array(counter.keys(), pa.binary()),
                                              pa.array(counter.values(), pa.int64())], ["lang", "word", "times"])
        held.clear()

    for batch in batches:
        for lang, text in _by_language(batch):
            for words in _word_blocks(text):
                held[lang].update(words)
                if sum(map(len, held.values())) >= HELD_WORDS:
                    yield from flush()
    yield from flush()


class WordTable:
    """Ids of frequent words per language, and borders that cut all their phrases into even parts."""

    def __init__(self, top: pa.Table, blocks: int, complete: bool):
        self.words, self.langs = top["word"].to_pylist(), top["lang"].to_pylist()
        self.complete = complete  # all words that a frequent phrase can have
        self.ids: dict[str, dict[bytes, int]] = defaultdict(lambda: {PIECE_END: END})
        for number, (lang, word) in enumerate(zip(self.langs, self.words)):
            self.ids[lang][word] = number
        self.ids = dict(self.ids)
        # Phrases start with a word as often as it occurs, and go on likewise.
        share = np.cumsum(top["times"].to_numpy().astype(float))
        share /= share[-1] if len(share) else 1.0
        marks = np.arange(1, blocks) / blocks if len(share) else np.zeros(0)
        first = np.searchsorted(share, marks, side="right")
        below = np.append(0.0, share)[first]
        second = np.searchsorted(share, (marks - below) / (np.append(share, 1.0)[first] - below), side="right")
        self.borders = (first + 1) << 2 * ID_BITS | (second + 1) << ID_BITS

    def phrase(self, key: int) -> tuple[str, bytes]:
        """Language and words; a word has an id of its own in each language."""
        ids = (key >> 2 * ID_BITS, key >> ID_BITS & (1 << ID_BITS) - 1, key & (1 << ID_BITS) - 1)
        return self.langs[ids[0] - 1], b" ".join([self.words[k - 1] for k in ids if k])


def _spelled_phrases(words: list[bytes], ids: np.ndarray, counted: int) -> Iterator[bytes]:
    """Phrases with a word that has no id, except those within the first ``counted`` words."""
    for size in (2, 3):
        windows = np.lib.stride_tricks.sliding_window_view(ids, size) if len(ids) >= size else np.zeros((0, size))
        wanted = (windows == UNKNOWN).any(1) & (windows != END).all(1)
        wanted[:max(0, counted - size + 1)] = False
        for k in np.flatnonzero(wanted).tolist():
            yield b" ".join(words[k:k + size])


def _run_batches(batches: Iterator[pa.RecordBatch], table: Broadcast) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrase counts, by blocks of phrases."""
    known: WordTable = table.value
    trie, spelled = PhraseTrie(), defaultdict(Counter)
    schema = pa.schema([("block", pa.int32()), ("lang", pa.string()), ("phrases", pa.list_(pa.binary())), ("keys", pa.binary()), ("counts", pa.binary())])

    def spill(keep: int) -> Iterator[pa.RecordBatch]:
        for keys, counts in trie.spill(keep):
            edges = [0, *np.searchsorted(keys, known.borders).tolist(), len(keys)]
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "keys": pack(np.diff(keys[i:j], prepend=0)), "counts": pack(counts[i:j])}
                 for block, (i, j) in enumerate(zip(edges, edges[1:])) if i < j], schema)

    def send_spelled() -> Iterator[pa.RecordBatch]:
        for lang, counter in spelled.items():
            blocks = defaultdict(list)
            for phrase in counter:
                # Negative blocks are those of spelled phrases.
                blocks[~(xxhash.xxh3_64_intdigest(phrase) % (len(known.borders) + 1))].append(phrase)
            yield pa.RecordBatch.from_pylist(
                [{"block": block, "lang": lang, "phrases": found, "counts": pack(np.array([counter[p] for p in found]))}
                 for block, found in blocks.items()], schema)
        spelled.clear()

    for batch in batches:
        for lang, text in _by_language(batch):
            ids_of, before = known.ids.get(lang, {PIECE_END: END}).get, []
            for fresh in _word_blocks(text):
                words = before + fresh
                ids = np.fromiter(map(ids_of, words, repeat(UNKNOWN)), np.int64, len(words))
                if len(ids) > 1:
                    trie.add(phrase_keys(ids, len(before)))
                if not known.complete:
                    spelled[lang].update(_spelled_phrases(words, ids, len(before)))
                if len(trie) > phrase_trie.HELD_PHRASES:
                    yield from spill(phrase_trie.HELD_PHRASES // 2)
                if sum(map(len, spelled.values())) > HELD_WORDS:
                    yield from send_spelled()
                before = words[-2:]
    yield from spill(0)
    yield from send_spelled()


def _merge_batches(batches: Iterator[pa.RecordBatch], table: Broadcast, least: int) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of each block, whose runs follow each other."""
    known: WordTable = table.value

    def often(runs: list[tuple[np.ndarray, np.ndarray]], spelled: Counter[tuple[str, bytes]]) -> pa.RecordBatch:
        found = {phrase: count for phrase, count in spelled.items() if count >= least}
        for keys, counts in runs:
            found |= zip(map(known.phrase, keys[counts >= least].tolist()), counts[counts >= least].tolist())
        langs, phrases = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                                           pa.array(found.values(), pa.int64())], ["lang", "phrase", "times"])

    merge = lambda runs: [sum_equal(*map(np.concatenate, zip(*runs)))] if runs else []
    block, runs, size, spelled = None, [], 0, Counter()
    for batch in batches:
        for row in range(batch.num_rows):
            number, lang, phrases, keys, counts = [column[row].as_py() for column in batch.columns]
            if number != block:
                yield often(merge(runs), spelled)
                block, runs, size, spelled = number, [], 0, Counter()
            if phrases is None:
                runs.append((np.cumsum(unpack(keys)), unpack(counts)))
                size += len(runs[-1][0])
                if size > MERGED_PHRASES:
                    runs = merge(runs)
                    size = len(runs[0][0]) // 2  # leaves room, so that merges stay few when most phrases differ
            else:
                for phrase, count in zip(phrases, unpack(counts).tolist()):
                    spelled[lang, phrase] += count
    yield often(merge(runs), spelled)


def count_phrases(texts: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``times`` of phrases of two and three words that occur ``least`` times.

    ``words`` has lang, word and times of all words of ``texts`` (``lang``, ``text``).
    """
    spark = texts.sparkSession
    top = words.filter(F.col("times") >= least).orderBy(F.desc("times"), "lang", "word").limit(TABLE_WORDS + 1).toArrow()
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    table = spark.sparkContext.broadcast(WordTable(top.slice(0, TABLE_WORDS), blocks, top.num_rows <= TABLE_WORDS))
    return (texts.mapInArrow(partial(_run_batches, table=table), RUNS)
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(partial(_merge_batches, table=table, least=least), "lang string, phrase string, times long"))


def _part(phrase: Column, start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), start, size), " ")


def score_phrases(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` (lang, phrase, times) with the frequencies ``l`` and ``r`` of their parts and a ``score``.

    A phrase is cut where the score, its squared frequency in millionths of the product of its
    parts' frequencies, is lowest; the first such cut counts.  Decimals keep all digits.
    """
    whole = lambda name: F.col(name).cast("decimal(38,0)")
    counts = words.select("lang", F.col("word").alias("part"), "times").unionAll(phrases.select("lang", "phrase", "times"))
    size = F.size(F.split("phrase", " "))
    cuts = phrases.select("lang", "phrase", F.col("times").alias("a"), size.alias("size"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("lang", "phrase", "a", "cut", _part(F.col("phrase"), 1, F.col("cut")).alias("left"),
                        _part(F.col("phrase"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("right"))
    scored = (
        parts.join(counts.select("lang", F.col("part").alias("left"), F.col("times").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("part").alias("right"), F.col("times").alias("r")), ["lang", "right"])
        .withColumns({"top": whole("a") * whole("a") * F.lit(1_000_000).cast("decimal(38,0)"), "below": whole("l") * whole("r")})
        .withColumn("score", F.expr("top div below"))
    )
    return (scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("best"))
            .select("lang", "phrase", "best.a", "best.l", "best.r", "best.score"))


def find_collocations(docs: DataFrame, top: int = 2000, least: int = 10, contained_percent: int = 50) -> DataFrame:
    """The ``top`` phrases of two and three words of each language: lang, rank, phrase, a, l, r, n, score.

    A-Z count as lower case, and no phrase crosses a line or one of ``.,;:!?``.  ``a`` is the phrase's
    frequency, ``least`` or more; ``l`` and ``r`` are those of its parts and ``n`` is the language's number
    of words.  A phrase of two words goes if a frequent one of three holds it and has
    ``contained_percent`` of its occurrences.  Equal scores go by frequency, then by the phrase's bytes.
    A missing language is ``und``, a missing text has no words, and repeated rows count each.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    words = stored(texts.mapInArrow(_word_batches, "lang string, word binary, times long").groupBy("lang", "word").agg(F.sum("times").alias("times")), "words")
    phrases = stored(count_phrases(texts, words, least), "phrases")
    spelled = words.filter(F.col("times") >= least).select("lang", F.col("word").cast("string").alias("word"), "times")

    pairs = F.explode(F.array(_part(F.col("phrase"), 1, 2), _part(F.col("phrase"), 2, 2)))
    longer = phrases.filter(F.size(F.split("phrase", " ")) == 3).select("lang", pairs.alias("phrase"), F.col("times").alias("within"))
    longest = longer.groupBy("lang", "phrase").agg(F.max("within").alias("within"))
    apart = score_phrases(phrases, spelled).join(longest, ["lang", "phrase"], "left").filter(
        F.col("within").isNull() | (100 * F.col("within") < contained_percent * F.col("a")))
    best = apart.withColumn("rank", F.expr("row_number() over (partition by lang order by score desc, a desc, phrase)")).filter(F.col("rank") <= top)
    totals = words.groupBy("lang").agg(F.sum("times").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
