"""Pack token ids into rows of fixed length by best-fit decreasing.

A task packs the documents it reads in groups of bounded size, longest first, each into the
fullest row that still has room.  A segment tree over the free space of the open rows finds
that row in logarithmic time.  Documents longer than a row are split, so no id is lost.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator, Sequence
from functools import cache, partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pitwatch.llm.bpe import as_lists

#: How texts are split before merging, as the byte-level vocabularies expect it.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The id after those of the vocabulary, for what documents leave of a row.
PAD_ID = 50256

#: Ids gathered before they are packed, about 16 MB.
GROUP_IDS = 4_000_000

PACKED = T.StructType([
    T.StructField("input_ids", T.BinaryType()),
    T.StructField("position_ids", T.BinaryType()),
    T.StructField("cu_seqlens", T.ArrayType(T.IntegerType())),
    T.StructField("doc_ids", T.ArrayType(T.LongType())),
    T.StructField("doc_starts", T.ArrayType(T.IntegerType())),
])


def default_ranks() -> str:
    """The byte-level vocabulary for many languages in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@cache
def byte_encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a file with a piece in base 64 and its id on each line."""
    with open(ranks, "rb") as lines:
        pieces = {base64.b64decode(piece): int(number) for piece, number in map(bytes.split, lines)}
    return tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=pieces, special_tokens={})


class FreeSpace:
    """Open rows by their free space, with a segment tree to find the least that suffices."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(most + 1)]

    def _add(self, space: int, change: int) -> None:
        node = space + self.leaves
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, row: int, space: int) -> None:
        self.rows[space].append(row)
        self._add(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """A row with the least free space of ``needed`` or more, and that space."""
        count, node = self.count, needed + self.leaves
        while not count[node]:
            while node & 1:  # a right child: what follows lies beyond its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.rows[space].pop(), space


def best_fit_decreasing(lengths: Sequence[int], row_length: int) -> list[list[int]]:
    """Indices of ``lengths`` (each 1 to ``row_length``) by row."""
    free, rows = FreeSpace(row_length), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        row, space = free.take(lengths[i]) or (len(rows), row_length)
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        free.put(row, space - lengths[i])
    return rows


def _pack(docs: list[tuple[int | None, np.ndarray]], row_length: int, pad_id: int) -> pa.RecordBatch:
    pieces = [(doc, start, ids[start:start + row_length]) for doc, ids in docs for start in range(0, len(ids), row_length)]
    rows = best_fit_decreasing([len(ids) for _, _, ids in pieces], row_length)
    matrix = np.full((len(rows), row_length), pad_id, np.int32)
    places = np.zeros((len(rows), row_length), np.int32)
    ends, doc_ids, starts = [], [], []
    for r, row in enumerate(rows):
        at = [0]
        for i in row:
            ids = pieces[i][2]
            matrix[r, at[-1]:at[-1] + len(ids)] = ids
            places[r, at[-1]:at[-1] + len(ids)] = np.arange(len(ids))
            at.append(at[-1] + len(ids))
        ends.append(np.array(at, np.int32))
        doc_ids.append([pieces[i][0] for i in row])
        starts.append(np.array([pieces[i][1] for i in row], np.int32))
    return pa.RecordBatch.from_arrays(
        [pa.array([x.tobytes() for x in matrix], pa.binary()), pa.array([x.tobytes() for x in places], pa.binary()),
         as_lists(ends, pa.int32()), pa.array(doc_ids, pa.list_(pa.int64())), as_lists(starts, pa.int32())], PACKED.names)


def _pack_batches(batches: Iterator[pa.RecordBatch], ranks: str, row_length: int, pad_id: int) -> Iterator[pa.RecordBatch]:
    encoding, group, size = byte_encoding(ranks), [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = encoding.encode_to_numpy(text or "", disallowed_special=())
                group.append((doc, ids))
                size += len(ids)
                if size >= GROUP_IDS:
                    yield _pack(group, row_length, pad_id)
                    group, size = [], 0
    if size:
        yield _pack(group, row_length, pad_id)


def pack_documents(docs: DataFrame, row_length: int = 2048, pad_id: int = PAD_ID, ranks: str | None = None) -> DataFrame:
    """Rows of ``row_length`` int32 ids, ready to be stacked into matrices.

    * ``input_ids``, ``position_ids``: little-endian int32; positions start anew with each
      segment; what is left of a row holds ``pad_id`` at position 0;
    * ``cu_seqlens``: where the segments start, then where the last one ends;
    * ``doc_ids``, ``doc_starts``: the document of each segment and the place in its ids where
      the segment starts, which puts split documents together again.

    Texts that are missing or have no ids take no room; an empty table gives no rows.
    """
    pack = partial(_pack_batches, ranks=ranks or default_ranks(), row_length=row_length, pad_id=pad_id)
    return docs.select("doc_id", "text").mapInArrow(pack, PACKED)
