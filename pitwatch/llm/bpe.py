"""Encode texts with a BPE vocabulary through a table of distinct words, and decode them.

BPE merges never cross white space, so a text's ids are its words' ids in order.  Encoding a
word costs far more than looking it up, and words repeat, so each is encoded once:

1. Documents are taken in chunks of bounded size.  Within a chunk each distinct word gets a number,
   and a text becomes the numbers of its words, position by position.
2. The distinct words of all chunks meet in blocks by their hash.  There each is encoded once, and
   its ids go back to every chunk that has it.
3. A chunk's documents join their words' ids by number.

A chunk names a word once, however frequent it is, so no word, text or source makes a large task.
Numbers and words travel packed, which takes less room than the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, partial
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pitwatch.session import new_run_dir

#: A chunk ends with the document that brings it to so many distinct words (some 50 MB) or bytes of text.
CHUNK_WORDS = 300_000
CHUNK_BYTES = 32 << 20
#: Blocks of words for each task, which even out what the tasks get.
BLOCKS_PER_TASK = 4
#: Documents encoded or decoded at once, which bounds what a worker holds of them.
ROWS = 1000


def default_vocabulary() -> str:
    """The lower-casing word vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordNumbers(dict):
    """A number for each word, in order of their first use."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number

    def of_text(self, text: bytes | None) -> np.ndarray:
        # bytes.split() parts at ASCII white space only, which every vocabulary drops or splits at.
        words = (text or b"").split()
        return np.fromiter(map(self.__getitem__, words), np.uint32, len(words))


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2 ** 32 in few bytes: their low bytes first, then the higher ones."""
    planes = np.ascontiguousarray(numbers, np.uint32).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view(np.uint32).ravel()


def as_lists(arrays: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One Arrow list per array, without making Python numbers."""
    ends = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays) if arrays else [], kind))


def _rows(columns: dict[str, pa.Array | list], schema: pa.Schema) -> pa.RecordBatch:
    """A batch of ``schema``; columns that are not given are null."""
    size = len(next(iter(columns.values())))
    arrays = [columns.get(field.name, pa.nulls(size, field.type)) for field in schema]
    return pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a, f.type) for a, f in zip(arrays, schema)], schema=schema)


def _words_by_block(chunk: int, numbers: WordNumbers, blocks: int) -> dict[str, list]:
    """One row for each block that a chunk has words of."""
    words = list(numbers)
    block = np.fromiter(map(crc32, words), np.uint32, len(words)) % np.uint32(blocks)
    order = np.argsort(block, kind="stable")
    edges = np.searchsorted(block[order], np.arange(blocks + 1))
    found = [(b, order[i:j]) for b, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]
    return {"chunk": [chunk] * len(found), "block": [b for b, _ in found],
            "numbers": [pack(np.diff(own, prepend=0)) for _, own in found],
            "words": [zstandard.compress(b" ".join([words[i] for i in own]), 1) for _, own in found]}


def _number_batches(batches: Iterator[pa.RecordBatch], blocks: int) -> Iterator[pa.RecordBatch]:
    """Documents as the numbers of their words, and the words of each chunk."""
    chunk, table, size, schema = None, WordNumbers(), 0, None
    for whole in batches:
        schema = schema or pa.schema([("chunk", pa.int64()), whole.schema.field("doc"), ("block", pa.int32()),
                                      ("numbers", pa.binary()), ("words", pa.binary())])
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            chunks, numbers = [], []
            for place, text in zip(batch.column("place").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                chunk = place if chunk is None else chunk
                chunks.append(chunk)
                numbers.append(pack(table.of_text(text)))
                size += len(text or b"")
                if len(table) >= CHUNK_WORDS or size >= CHUNK_BYTES:
                    yield _rows(_words_by_block(chunk, table, blocks), schema)
                    chunk, table, size = None, WordNumbers(), 0
            yield _rows({"chunk": chunks, "doc": batch.column("doc"), "numbers": numbers}, schema)
    if table:
        yield _rows(_words_by_block(chunk, table, blocks), schema)


def _word_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    """The ids of every chunk's words; rows come sorted by block, and a word has one block."""
    tokenizer, block, ids_of = _tokenizer(vocabulary), None, {}
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != block:
                block, ids_of = row["block"], {}
            words = zstandard.decompress(row["words"]).split(b" ")
            new = [word for word in words if word not in ids_of]
            for word, encoded in zip(new, tokenizer.encode_batch_fast([w.decode("utf-8", "replace") for w in new], add_special_tokens=False)):
                ids_of[word] = np.array(encoded.ids, np.uint32).tobytes()
            found = [ids_of[word] for word in words]
            lengths = np.fromiter(map(len, found), np.uint32, len(found)) // 4
            yield pa.RecordBatch.from_pydict({
                "chunk": [row["chunk"]], "numbers": [row["numbers"]], "lengths": [pack(lengths)],
                "ids": [pack(np.frombuffer(b"".join(found), np.uint32))]})


def _gather(numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The ids of each number in turn; number ``n`` has ``lengths[n]`` ids from ``starts[n]``."""
    long = lengths[numbers]
    ends = np.cumsum(long)
    return ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[numbers] - ends + long, long)]


def _join_chunk(docs: pa.Table, words: pa.Table) -> pa.Table:
    """The documents of a chunk with their ids, from the ids of its words."""
    starts = lengths = ids = np.zeros(0, np.int64)
    if words.num_rows:
        rows = words.to_pylist()
        numbers = np.concatenate([np.cumsum(unpack(row["numbers"]), dtype=np.int64) for row in rows])
        own = np.concatenate([unpack(row["lengths"]) for row in rows]).astype(np.int64)
        starts, lengths = np.empty_like(own), np.empty_like(own)
        starts[numbers], lengths[numbers] = np.cumsum(own) - own, own
        ids = np.concatenate([unpack(row["ids"]) for row in rows]).astype(np.int32)
    found = [_gather(unpack(packed), starts, lengths, ids) for packed in docs.column("numbers").to_pylist()]
    return pa.table({"doc": docs.column("doc"), "ids": as_lists(found, pa.int32())})


def encode_texts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """The rows of ``docs`` with ``ids`` in place of ``text``, in any order.

    A missing or empty text has no ids.  Text that spells a special token is read as that
    token, as the vocabulary's library does.  Repeated rows and other columns stay; a column
    ``ids`` of ``docs`` is replaced.  An empty table gives an empty result.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "encoded")
    kept = [name for name in docs.columns if name not in ("text", "ids")]
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.struct(F.lit(0).alias("__row"), *kept).alias("doc"), "text")
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema = (T.StructType().add("chunk", "long").add("doc", rows.schema["doc"].dataType).add("block", "integer")
              .add("numbers", "binary").add("words", "binary"))
    # Written once, as both the words and the documents must come from the same chunks; and in
    # buckets, so that the documents stay where they are when their words' ids come back.
    table = f"encoded_{uuid4().hex}"
    (rows.mapInArrow(partial(_number_batches, blocks=BLOCKS_PER_TASK * tasks), schema)
     .write.bucketBy(tasks, "chunk").option("path", folder).format("parquet").saveAsTable(table))
    numbered = spark.table(table)

    words = (numbered.filter("block is not null").select("block", "chunk", "numbers", "words")
             .repartition("block").sortWithinPartitions("block")
             .mapInArrow(partial(_word_batches, vocabulary=vocabulary or default_vocabulary()),
                         "chunk long, numbers binary, lengths binary, ids binary"))
    texts = numbered.filter("block is null").select("chunk", "numbers", "doc")
    joined = texts.groupBy("chunk").cogroup(words.groupBy("chunk")).applyInArrow(
        _join_chunk, T.StructType([texts.schema["doc"]]).add("ids", T.ArrayType(T.IntegerType())))
    # The name has served its purpose; the files stay for the result to be read from.
    spark.sql(f"DROP TABLE {table}")
    return joined.select(*[F.col("doc")[name].alias(name) for name in kept], "ids")


@cache
def _pieces(vocabulary: str) -> np.ndarray:
    """The table of pieces by id, whose size the vocabulary bounds."""
    tokenizer = _tokenizer(vocabulary)
    return np.array([tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())], object)


def _decode_batches(batches: Iterator[pa.RecordBatch], vocabulary: str) -> Iterator[pa.RecordBatch]:
    pieces = _pieces(vocabulary)
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            ids = batch.column("ids")
            flat, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy()
            texts = pa.array([" ".join(pieces[flat[a:b]]) for a, b in zip(ends, ends[1:])], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "decoded"])


def decode_ids(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` with ``decoded``: the piece of each id, joined by blanks, special tokens too.

    Missing or empty ids decode to an empty text.
    """
    schema = T.StructType(encoded.drop("decoded").schema.fields).add("decoded", T.StringType())
    return encoded.drop("decoded").mapInArrow(partial(_decode_batches, vocabulary=vocabulary or default_vocabulary()), schema)
