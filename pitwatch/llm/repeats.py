"""Remove long passages that occur anywhere else, with a positional Burrows-Wheeler sort.

A passage of 400 bytes can only recur where its anchor recurs: the 32 bytes in it with the
least hash.  That splits the corpus into small collections, one per anchor, which are indexed
apart:

1. every text is cut into spans, each with the starts of the passages that share an anchor;
2. spans whose anchor occurs once are dropped, equal spans are merged and counted;
3. the spans of an anchor are aligned at it, so their suffixes are sorted once, by what follows
   the anchor, and then extended to the left a byte at a time.  Each step is one column of the
   Burrows-Wheeler transform.  Within a run of equal bytes neighbours stay neighbours and their
   match grows by one; only at run ends a match is looked up from the ranges between;
4. a start whose longest match reaches 400 bytes is marked, and texts lose what marks cover.

A passage in very many texts gives its anchor a span for each text that it meets.  Such an anchor
is not indexed: the digests of its passages are counted instead, which spreads it over the tasks.
Digests travel in blocks of many, as arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwatch.llm.text import text_key, whole_text
from pitwatch.session import new_run_dir

ANCHOR = 32
#: Long texts are cut into spans by blocks of so many bytes.
BLOCK = 1 << 20
#: Bytes of spans indexed at once, besides what a single anchor needs.
INDEX_BYTES = 16 << 20
#: Anchors with more distinct spans are not indexed; their passages are counted.
INDEX_SPANS = 1_000
#: Passages whose digests a task gathers before it sends them on, about 50 MB.
HELD_PASSAGES = 1_000_000
#: A passage: its digest, the span that it stands in, how often that occurs, and its place there.
PASSAGE = np.dtype([("high", "<u8"), ("low", "<u8"), ("anchor", "<i8"), ("span", "<i8"), ("times", "<i8"), ("first", "<i8")])
#: Stands for a missing id in joins.
NO_ID = -(1 << 63)


@cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value; powers of an odd base and of its inverse, modulo 2 ** 64."""
    base = 0x9E3779B97F4A7C15
    values = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
    bases = [np.full(BLOCK + (1 << 12), b, np.uint64) for b in (base, pow(base, -1, 1 << 64))]
    return values, np.cumprod(bases[0]), np.cumprod(bases[1])


def _anchors(block: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of spans, the anchor of each, and the hashes of all anchors, for passages of ``length`` bytes."""
    values, powers, inverses = _powers()
    n = len(block)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values[block] * powers[:n], out=sums[1:])
    hashes = (sums[ANCHOR:] - sums[:-ANCHOR]) * inverses[:n - ANCHOR + 1]
    hashes ^= hashes >> np.uint64(29)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(32)
    # The least of each window by doubling; the place in the low bits makes the leftmost win.
    least = hashes & np.uint64(0xFFFFFFFF00000000) | np.arange(len(hashes), dtype=np.uint64)
    window, step = length - ANCHOR + 1, 1
    while 2 * step <= window:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    passages = n - length + 1
    least = np.minimum(least[:passages], least[window - step:window - step + passages])
    anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1]))
    return starts, anchors[starts], hashes


def find_spans(text: bytes, length: int) -> Iterator[tuple[int, int, int, int, int, int]]:
    """(anchor hash, span hash, start, width, repeats, lead) for all passages of ``text``.

    A span has ``width`` passages from ``start`` on and its anchor ``lead`` bytes after it.
    Equal spans in a row, as in periodic text, are one with that many ``repeats``.
    """
    for base in range(0, len(text) - length + 1, BLOCK):
        block = text[base:base + BLOCK + length - 1]
        starts, anchors, hashes = _anchors(np.frombuffer(block, np.uint8), length)
        ends = np.append(starts[1:], len(block) - length + 1)
        last = None
        for key, start, end, anchor in zip(hashes[anchors].view(np.int64).tolist(), starts.tolist(), ends.tolist(), anchors.tolist()):
            span = xxhash.xxh3_64_intdigest(block[start:end + length - 1]) - (1 << 63)
            if last and last[:2] == (key, span) and last[3] == end - start:
                last = (*last[:4], last[4] + 1, last[5])
                continue
            if last:
                yield last
            last = (key, span, base + start, end - start, 1, anchor - start)
        if last:
            yield last


def _span_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    names = ["anchor", "span", "start", "width", "repeats", "lead"]
    for batch in batches:
        for doc, key, text in zip(*[batch.column(n).to_pylist() for n in ("doc_key", "text_key")],
                                  batch.column("text").cast(pa.binary()).to_pylist()):
            if rows := list(find_spans(text, length)):
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays([pa.array([doc] * len(rows), pa.int64()), pa.array([key] * len(rows), pa.int64()), *columns],
                                                 ["doc_key", "text_key", *names])


def _padded(parts: list[bytes], width: int) -> np.ndarray:
    return np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width)


def repeated_starts(groups: np.ndarray, leads: np.ndarray, spans: list[bytes], length: int) -> np.ndarray:
    """Which passages recur in another span of the same group: a flag per span and start."""
    rights = [span[lead:] for span, lead in zip(spans, leads.tolist())]
    order = np.array(sorted(range(len(spans)), key=lambda i: (groups[i], rights[i])))
    # match[k]: bytes that the suffixes at k - 1 and k share; 0 across groups.
    text, sizes = _padded([rights[i] for i in order], length), np.array([len(rights[i]) for i in order])
    differ = text[1:] != text[:-1]
    match = np.where(differ.any(1), differ.argmax(1), length)
    match = np.append(0, np.minimum(match, np.minimum(sizes[1:], sizes[:-1])) * (groups[order[1:]] == groups[order[:-1]]))
    before = np.ascontiguousarray(_padded([span[:lead][::-1] for span, lead in zip(spans, leads.tolist())], length).T)
    group_keys = np.unique(groups, return_inverse=True)[1] << 8
    marks = np.zeros((len(spans), length), bool)
    for step in range(length):
        long = np.flatnonzero(match >= length)
        found = order[np.union1d(long, long - 1)]
        marks[found, leads[found] - step] = True
        # One byte to the left: a stable sort by that byte keeps the order of what follows it.
        alive = np.flatnonzero(leads[order] > step)
        if not len(alive):
            break
        keys = group_keys[order[alive]] | before[step][order[alive]]
        by_byte = np.argsort(keys, kind="stable")
        places, keys = alive[by_byte], keys[by_byte]
        grown = np.zeros(len(places), match.dtype)
        same = np.flatnonzero(keys[1:] == keys[:-1]) + 1
        within = places[same] == places[same - 1] + 1
        inner, edge = same[within], same[~within]
        grown[inner] = match[places[inner]] + 1
        if len(edge):
            ranges = np.stack([places[edge - 1] + 1, places[edge] + 1], 1).ravel()
            grown[edge] = np.minimum.reduceat(np.append(match, 0), ranges)[::2] + 1
        order, match = order[places], grown
    return marks


def _marked_runs(anchors: pa.Array, spans: pa.Array, marks: np.ndarray) -> pa.RecordBatch:
    """First and last start of each run of marks, a row of ``marks`` per span."""
    edges = np.diff(np.pad(marks, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (row, first), last = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
    return pa.RecordBatch.from_arrays([anchors.take(pa.array(row)), spans.take(pa.array(row)), pa.array(first, pa.int64()), pa.array(last, pa.int64())],
                                      ["anchor", "span", "first", "last"])


def _index_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Marked starts of spans that arrive sorted by anchor, indexed in groups of whole anchors."""
    def index(table: pa.Table) -> pa.RecordBatch:
        spans, widths = table["bytes"].to_pylist(), table["width"].to_numpy()
        marks = repeated_starts(table["anchor"].to_numpy(), table["lead"].to_numpy(), spans, length)
        marks |= (table["times"].to_numpy() > 1)[:, None]  # a merged span recurs whole
        marks &= np.arange(length) < widths[:, None]
        return _marked_runs(table["anchor"].combine_chunks(), table["span"].combine_chunks(), marks)

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) < INDEX_BYTES:
            continue
        table = pa.Table.from_batches(held)
        anchors = table["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1]))  # the last anchor may go on
        if whole:
            yield index(table.slice(0, whole))
        held = table.slice(whole).combine_chunks().to_batches()
    if held:
        yield index(pa.Table.from_batches(held))


def _in_blocks(passages: np.ndarray, keys: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Passages as one row per block, dealt out by ``keys``."""
    block = keys.astype(np.uint64) % np.uint64(blocks)
    order = np.argsort(block, kind="stable")
    numbers, starts = np.unique(block[order], return_index=True)
    parts = [passages[rows].tobytes() for rows in np.split(order, starts[1:])] if len(passages) else []
    return pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), pa.array(parts, pa.binary())], ["block", "passages"])


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """All passages of each block, whose rows follow each other."""
    block, held = None, []
    for batch in batches:
        for number, part in zip(batch.column("block").to_pylist(), batch.column("passages")):
            if number != block and held:
                yield np.frombuffer(b"".join(held), PASSAGE)
                held = []
            block = number
            held.append(part.as_py())
    if held:
        yield np.frombuffer(b"".join(held), PASSAGE)


def _passage_batches(batches: Iterator[pa.RecordBatch], length: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """Every passage of the spans, in blocks by digest."""
    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            span, found = row["bytes"], np.zeros(row["width"], PASSAGE)
            digests = b"".join([xxhash.xxh3_128_digest(span[k:k + length]) for k in range(row["width"])])
            found["high"], found["low"] = np.frombuffer(digests, "<u8").reshape(-1, 2).T
            found["anchor"], found["span"], found["times"], found["first"] = row["anchor"], row["span"], row["times"], np.arange(row["width"])
            held.append(found)
            size += len(found)
            if size >= HELD_PASSAGES:
                passages = np.concatenate(held)
                yield _in_blocks(passages, passages["high"], blocks)
                held, size = [], 0
    if held:
        passages = np.concatenate(held)
        yield _in_blocks(passages, passages["high"], blocks)


def _repeated_batches(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """The passages that occur twice or more, in blocks by span."""
    for passages in _whole_blocks(batches):
        passages = passages[np.lexsort((passages["low"], passages["high"]))]
        digests = passages[["high", "low"]]
        starts = np.flatnonzero(np.append(True, digests[1:] != digests[:-1]))
        often = np.add.reduceat(passages["times"], starts) > 1
        found = passages[np.repeat(often, np.diff(np.append(starts, len(passages))))]
        yield _in_blocks(found, found["span"].view(np.uint64) if len(found) else np.zeros(0), blocks)


def _run_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Runs of repeated passages in each span."""
    for passages in _whole_blocks(batches):
        passages = passages[np.lexsort((passages["span"], passages["anchor"]))]
        spans = passages[["anchor", "span"]]
        starts = np.flatnonzero(np.append(True, spans[1:] != spans[:-1]))
        row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        for at in range(0, len(starts), 10_000):
            i, j = np.searchsorted(row, [at, at + 10_000])
            marks = np.zeros((min(10_000, len(starts) - at), length), bool)
            marks[row[i:j] - at, passages["first"][i:j]] = True
            own = passages[starts[at:at + 10_000]]
            yield _marked_runs(pa.array(own["anchor"]), pa.array(own["span"]), marks)


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed = [], []
        for text, marks in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("marks").to_pylist()):
            runs: list[list[int]] = []
            for first, last in sorted((m["first"], m["last"] + length - 1) for m in marks or []):
                if runs and first <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], last)
                else:
                    runs.append([first, last])
            cuts = [0, *[at for run in runs for at in run], len(text)]
            kept.append(b"".join(text[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
            removed.append([{"first": a, "last": b} for a, b in runs])
        spans = pa.array(removed, pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(kept, pa.binary()), spans], ["doc_id", "kept_bytes", "removed"])


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every document without the bytes of any ``length``-byte passage that also starts elsewhere.

    Returns ``doc_id``, ``kept_bytes`` (UTF-8; a cut may fall inside a character) and ``removed``
    (runs of removed bytes, ends exclusive).  Passages are compared as they stand in the input,
    within a document too; all their occurrences go.  A missing text is an empty one, a repeated
    row repeats its whole text, and an empty table gives an empty result.
    """
    spark = docs.sparkSession
    text = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc_key"),
                       text_key("text").alias("text_key"), whole_text("text").alias("text"))
    folder = new_run_dir(spark, "repeats")
    columns = "doc_key long, text_key long, anchor long, span long, start long, width long, repeats long, lead long"
    (text.filter(F.octet_length("text") >= length)
     .mapInArrow(partial(_span_batches, length=length), columns).write.parquet(folder))
    spans = spark.read.schema(columns).parquet(folder)

    distinct = spans.groupBy("anchor", "span").agg(
        F.sum("repeats").alias("times"), F.min(F.struct("doc_key", "text_key", "start", "width", "lead")).alias("at"))
    recurring = (distinct.groupBy("anchor").agg(F.sum("times").alias("all"), F.count("*").alias("spans"))
                 .filter("all > 1").select("anchor", (F.col("spans") > INDEX_SPANS).alias("crowded")))
    wanted = distinct.join(recurring, "anchor").select("anchor", "span", "times", "at.*", "crowded")

    # All joins with the texts read the same columns, so they share one shuffle of them.
    keyed = text.repartition("doc_key", "text_key")
    cut = F.expr(f"substring(cast(text as binary), cast(start + 1 as int), cast(width + {length - 1} as int))")

    def with_bytes(chosen: DataFrame, *keys: str) -> DataFrame:
        """Text of the spans, dealt out by ``keys``.  Rows that agree in id and text give each span once."""
        found = chosen.join(keyed, ["doc_key", "text_key"]).select("anchor", "span", "times", "width", "lead", cut.alias("bytes"))
        return found.repartition(*keys).dropDuplicates(["anchor", "span"])

    runs = "anchor long, span long, first long, last long"
    indexed = (with_bytes(wanted.filter("not crowded"), "anchor").sortWithinPartitions("anchor")
               .mapInArrow(partial(_index_batches, length=length), runs))
    packed, blocks = "block int, passages binary", 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    by_block = lambda rows: rows.repartition("block").sortWithinPartitions("block")
    passages = with_bytes(wanted.filter("crowded"), "anchor", "span").mapInArrow(partial(_passage_batches, length=length, blocks=blocks), packed)
    repeated = by_block(passages).mapInArrow(partial(_repeated_batches, blocks=blocks), packed)
    counted = by_block(repeated).mapInArrow(partial(_run_batches, length=length), runs)
    marked = indexed.unionAll(counted)

    end = F.when(F.col("repeats") > 1, F.col("start") + F.col("width") * F.col("repeats")).otherwise(F.col("start") + F.col("last"))
    marks = (spans.join(marked, ["anchor", "span"])
             .select("doc_key", "text_key", F.struct((F.col("start") + F.col("first")).alias("first"), end.alias("last")).alias("mark"))
             .groupBy("doc_key", "text_key").agg(F.collect_set("mark").alias("marks")))
    return (keyed.join(marks, ["doc_key", "text_key"], "left")
            .select(F.nullif("doc_key", F.lit(NO_ID)).alias("doc_id"), "text", "marks")
            .mapInArrow(partial(_cut_batches, length=length),
                        "doc_id long, kept_bytes binary, removed array<struct<first: long, last: long>>"))
