"""Near duplicates: a Jaccard join of word shingles as a blocked sparse matrix product.

The overlaps of all documents are the product of the document-by-shingle matrix with its
transpose.  Nearly all of it is zero, so only blocks that can hold a link are computed:

1. Sets that are alike differ in few shingles.  Their size bounds how many, ``d``; when the
   hash range is cut into more than ``d`` parts, two such sets agree in a whole part.  Documents
   that agree in a part are candidates, and their components are the blocks.
2. In a block, overlaps are summed over slices of columns, and pairs below the overlap that
   their sizes demand are discarded.  Large blocks are cut into pairs of smaller ones.

No step drops a pair that is alike enough.  Equal sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwatch.llm.graph import connected_components
from pitwatch.llm.shingles import mix, shingle_set
from pitwatch.session import new_run_dir

#: A shingle is common if it is in so many documents, or in this share of them; results do not depend on it.
COMMON = 3
COMMON_SHARE = 3 / 16_000
#: Shingles that a task counts at once, about 32 MB.
COUNTED_SHINGLES = 4_000_000
#: Sets less alike than this may fall on both sides of the shares of common shingles in :func:`signatures`.
LEAST_PERCENT = 67
#: Signatures that a task gathers before it sends them on, about 32 MB.
HELD_SIGNATURES = 2_000_000
#: Documents in a block of the product, and columns multiplied at once.
BLOCK_DOCUMENTS = 1_000
BLOCK_COLUMNS = 4_096


def size_classes(percent: int) -> list[int]:
    """Least size of each class; sets that are alike fall in the same or in neighbouring classes."""
    bounds = [1]
    while bounds[-1] < 1 << 40:
        bounds.append(bounds[-1] * 100 // percent + 1)
    return bounds


def parts_of_class(bounds: list[int], level: int, percent: int) -> tuple[int, int]:
    """Parts for a level, which holds a class and the one below it, and the spare ones among them.

    Without spares, alike sets agree in one part or more; with ``s`` spares in ``s + 1``.
    """
    largest = bounds[level + 1] - 1
    differ = (100 - percent) * 2 * largest // (100 + percent)
    if not differ:
        return 1, 0
    empty = (differ + 1) * np.exp(-bounds[max(level - 1, 0)] / (differ + 1))
    spare = int(np.ceil(empty + 3 * np.sqrt(empty)))
    return differ + 1 + spare, spare


def _part_signatures(shingles: np.ndarray, parts: int, spare: int, salt: int) -> np.ndarray:
    """One hash for the content of each part.

    Empty parts say little.  Up to ``spare`` of them are left out: alike sets then still agree
    in a part that is not empty, or both have more empty ones and keep them.
    """
    place = (shingles >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    edges = np.searchsorted(place, np.arange(parts + 1, dtype=np.uint64))
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    filled = np.flatnonzero(edges[1:] > edges[:-1])
    chosen = filled if parts - len(filled) <= spare else np.arange(parts)
    content = sums[edges[chosen + 1]] - sums[edges[chosen]]
    return mix(content + chosen.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt << 40))


def signatures(shingles: np.ndarray, percent: int, bounds: list[int], common: np.ndarray) -> np.ndarray:
    """Hashes of which two sets share one or more if they are alike.

    Shingles of passages that many documents share would tie unlike texts together, so parts
    are made without the ``common`` ones, which can't make alike sets differ more.  Sets made
    mostly of them keep them; those in between get both kinds, as a partner may be on either side.
    """
    found = []
    level = int(np.searchsorted(bounds, len(shingles), side="right")) - 1
    rare = shingles[common[np.searchsorted(common, shingles)] != shingles]
    for at in (level, level + 1):
        parts = parts_of_class(bounds, at, percent)
        if 2 * len(rare) >= len(shingles):
            found.append(_part_signatures(rare, *parts, 2 * at))
        if 4 * len(rare) < 3 * len(shingles):
            found.append(_part_signatures(shingles, *parts, 2 * at + 1))
    return np.concatenate(found)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.binary()).to_pylist()


def _set_key(shingles: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None


def _set_id(key: bytes | None) -> int | None:
    """Half of a set's key.  Two sets that share it by chance are compared together, so no link is lost."""
    return None if key is None else int.from_bytes(key[:8], "big", signed=True)


def _profile_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, words) for text in _texts(batch)]
        keys = [_set_key(s) for s in sets]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.binary()),
                                          pa.array(map(_set_id, keys), pa.int64())], ["doc_id", "n_shingles", "set_key", "set_id"])


def _count_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several of the documents counted at once have, with the number of these."""
    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        shingles, documents = np.unique(np.concatenate(held), return_counts=True)
        again = documents > 1
        return pa.RecordBatch.from_arrays([pa.array(shingles[again].view(np.int64)), pa.array(documents[again])], ["shingle", "documents"])

    held, size = [], 0
    for batch in batches:
        for text in _texts(batch):
            held.append(shingle_set(text, words))
            size += len(held[-1])
            if size >= COUNTED_SHINGLES:
                yield count(held)
                held, size = [], 0
    if held:
        yield count(held)


def _signature_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int, common: np.ndarray, blocks: int) -> Iterator[pa.RecordBatch]:
    """Signatures with the sets that own them, by blocks; of equal sets that are held together one is signed."""
    bounds, held, owned, size = size_classes(percent), [], {}, 0

    def flush() -> pa.RecordBatch:
        marks, owners = np.concatenate(held), np.repeat(list(owned), list(owned.values()))
        block = (marks >> np.uint64(32)) % np.uint64(blocks)
        order = np.argsort(block, kind="stable")
        edges = np.searchsorted(block[order], np.arange(blocks + 1, dtype=np.uint64))
        slices = [(b, order[i:j]) for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
        return pa.RecordBatch.from_arrays(
            [pa.array([b for b, _ in slices], pa.int32()), pa.array([marks[s].tobytes() for _, s in slices], pa.binary()),
             pa.array([owners[s].astype(np.int64).tobytes() for _, s in slices], pa.binary())], ["block", "marks", "owners"])

    for batch in batches:
        for text in _texts(batch):
            shingles = shingle_set(text, words)
            owner = _set_id(_set_key(shingles))
            if owner is not None and owner not in owned:
                held.append(signatures(shingles, percent, bounds, common))
                owned[owner] = len(held[-1])
                size += len(held[-1])
            if size >= HELD_SIGNATURES:
                yield flush()
                held, owned, size = [], {}, 0
    if size:
        yield flush()


def _candidate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links every set to the least one with the same signature, block by block."""
    def link(marks: list[bytes], owners: list[bytes]) -> pa.RecordBatch:
        mark, owner = np.frombuffer(b"".join(marks), np.uint64), np.frombuffer(b"".join(owners), np.int64)
        order = np.lexsort((owner, mark))
        mark, owner = mark[order], owner[order]
        first = np.maximum.accumulate(np.where(np.append(True, mark[1:] != mark[:-1]), np.arange(len(mark)), 0))
        pairs = np.stack([owner, owner[first]], 1)[owner != owner[first]]
        pairs = np.unique(pairs, axis=0) if len(pairs) else pairs
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    block, marks, owners = None, [], []
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != block and marks:
                yield link(marks, owners)
                marks, owners = [], []
            block = row["block"]
            marks.append(row["marks"])
            owners.append(row["owners"])
    if marks:
        yield link(marks, owners)


def overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Shared shingles of all pairs: the incidence matrix times its transpose, by slices of columns."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, columns, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen > 1
    keep = shared[columns]
    rows, columns = rows[keep], (np.cumsum(shared) - 1)[columns[keep]]
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    total = np.zeros((len(sets), len(sets)), np.float32)  # exact up to 2 ** 24 shared shingles
    width = int(shared.sum())
    for start in range(0, width, BLOCK_COLUMNS):
        i, j = np.searchsorted(columns, [start, start + BLOCK_COLUMNS])
        part = np.zeros((len(sets), min(BLOCK_COLUMNS, width - start)), np.float32)
        part[rows[i:j], columns[i:j] - start] = 1
        total += part @ part.T
    return total


def _link_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Exact links of each block: its documents with a fellow of their component and their links."""
    def link(rows: list[dict]) -> pa.RecordBatch:
        sets = [shingle_set(row["text"], words) for row in rows]
        docs, sizes = np.array([r["doc_id"] for r in rows]), np.array([len(s) for s in sets], np.float64)
        side, copies = np.array([r["side"] for r in rows]), np.array([r["copies"] for r in rows])
        shared = overlaps(sets).astype(np.float64)
        alike = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
        np.fill_diagonal(alike, False)
        # Pairs on one side of a pair of blocks are counted where that block meets itself.
        counted = alike & (side[:, None] != side) if side.any() else alike
        links, root = counted @ copies, np.arange(len(rows))
        for start in range(len(rows)):
            if root[start] == start:
                front = np.array([start])
                reached = np.zeros(len(rows), bool)
                reached[start] = True
                while len(front):
                    front = np.flatnonzero(alike[front].any(0) & ~reached)
                    reached[front] = True
                root[reached] = start
        return pa.RecordBatch.from_arrays([pa.array(docs), pa.array(docs[root]), pa.array(links.astype(np.int64))], ["a", "b", "links"])

    key, rows = None, []
    for batch in batches:
        for row in batch.set_column(batch.schema.get_field_index("text"), "text", batch.column("text").cast(pa.binary())).to_pylist():
            if row["block"] != key and rows:
                yield link(rows)
                rows = []
            key = row["block"]
            rows.append(row)
    if rows:
        yield link(rows)


def common_shingles(texts: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of shingles that many of all documents have.

    Tasks count blocks of documents and leave out what a block has once, which is most; a common
    shingle is in many blocks several times.  As documents are bounded in length, so is the
    number of shingles that a fixed share of them can have.  The greatest possible hash ends
    them, so a search never runs past the end.
    """
    least = max(COMMON, int(COMMON_SHARE * texts.count()))
    counted = texts.mapInArrow(partial(_count_batches, words=words), "shingle long, documents long")
    found = counted.groupBy("shingle").agg(F.sum("documents").alias("documents")).filter(F.col("documents") >= least).select("shingle")
    return np.append(np.sort(found.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64)), np.uint64(0xFFFFFFFFFFFFFFFF))


def link_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` of every document.

    Documents link when their sets of ``words``-word shingles overlap by ``percent`` of their
    union or more; ``component_id`` is the least id that links lead to.  A-Z count as lower case.
    A text shorter than a shingle is one shingle; one without words, or missing, links with
    nothing.  Rows without an id get the component of a row with the same set, else none.
    Below ``LEAST_PERCENT`` links could be lost, so such a ``percent`` is refused.
    """
    if not LEAST_PERCENT <= percent <= 100:
        raise ValueError(f"percent must lie between {LEAST_PERCENT} and 100, not {percent}")
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "near-copies")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    columns = "doc_id long, n_shingles long, set_key binary, set_id long"
    texts.mapInArrow(partial(_profile_batches, words=words), columns).write.parquet(f"{folder}/profiles")
    profiles = spark.read.schema(columns).parquet(f"{folder}/profiles")
    texts = texts.filter("doc_id is not null and text is not null")

    # Four blocks of signatures a task even out their sizes.
    blocks = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    sign = partial(_signature_batches, words=words, percent=percent, common=common_shingles(texts, words), blocks=blocks)
    candidates = connected_components(
        texts.mapInArrow(sign, "block int, marks binary, owners binary")
        .repartition("block").sortWithinPartitions("block").mapInArrow(_candidate_batches, "a long, b long"))

    sets = (profiles.filter("set_key is not null and doc_id is not null").groupBy("set_key")
            .agg(F.min("doc_id").alias("first_id"), F.first("set_id").alias("set_id"), F.count("*").alias("copies")))
    members = sets.join(candidates, sets["set_id"] == candidates["node"]).select("first_id", "copies", "component")
    cuts = (members.groupBy("component").count().filter("count > 1")
            .select("component", F.ceil(F.col("count") / BLOCK_DOCUMENTS).cast("int").alias("cuts")))
    own = F.pmod(F.xxhash64("first_id"), F.col("cuts")).cast("int")
    tasks = (members.join(cuts, "component").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
             .select("first_id", "copies", (F.col("own") > F.col("other")).cast("int").alias("side"),
                     F.struct("component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")).alias("block")))
    links = (texts.join(tasks, texts["doc_id"] == tasks["first_id"]).select("doc_id", "text", "copies", "side", "block")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(partial(_link_batches, words=words, percent=percent), "a long, b long, links long"))
    links.write.parquet(f"{folder}/links")
    links = spark.read.schema("a long, b long, links long").parquet(f"{folder}/links")

    components = connected_components(links.select("a", "b"))
    counts = links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("links"))
    classes = (sets.join(components, sets["first_id"] == components["node"], "left").join(counts, "first_id", "left")
               .select("set_key", F.coalesce("component", "first_id").alias("class_id"),
                       (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("set_links")))
    # Documents without words have no set; their ids spread them over the tasks.
    spread = profiles.withColumn("set_key", F.coalesce("set_key", F.col("doc_id").cast("string").cast("binary")))
    return spread.join(classes, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("component_id"),
        F.coalesce("set_links", F.lit(0)).cast("long").alias("n_links"))


def drop_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, that with the least id; rows without an id stay."""
    linked = link_near_copies(docs, words, percent)
    dropped = linked.filter("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
