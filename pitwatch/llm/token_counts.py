"""Count the tokens of whole texts without making their ids.

A merge never joins what no piece of the vocabulary holds together, so a text falls into parts that
are encoded alike wherever they stand: a run of blanks with the characters after it.  Such parts
repeat, so

1. every distinct part of the corpus is encoded once, and only its number of tokens is kept;
2. a text becomes the frequencies of its parts, which are joined with those numbers and summed.

The most frequent parts make up nearly all frequencies.  Their numbers, a table of bounded size, are
sent to the tasks, so that only rare parts are shuffled and no frequent one gathers in a task.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from functools import cache, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from pitwatch.session import new_run_dir

#: Most frequent parts, whose numbers of tokens go to every task; about 10 MB.
FREQUENT_PARTS = 200_000
#: Distinct parts that a task gathers before it sends them on, about 60 MB.
HELD_PARTS = 400_000
#: Characters of a text that are taken apart at once.
BLOCK = 1 << 20

#: The vocabularies write a blank as this character, and read it as one.
BLANK = "▁"
#: A line break is in no piece, so it parts what stands around it.
BREAK = "\n"
PART = re.compile(f"[ {BLANK}]+[^ {BLANK}{BREAK}]*|{BREAK}[^ {BLANK}{BREAK}]*")
#: Where a part begins behind something else.
PART_START = re.compile(f"(?<=[^ {BLANK}])[ {BLANK}]|{BREAK}")


def default_model() -> str:
    """The model of 32,000 pieces in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def text_parts(text: str) -> Iterator[list[str]]:
    """The parts of a text, by blocks of it; the library puts a blank before every text."""
    text, start = f" {text}" if text else "", 0
    while start < len(text):
        cut = PART_START.search(text, start + BLOCK)
        end = cut.start() if cut else len(text)
        yield PART.findall(text, start, end)
        start = end


class PartCounter:
    """Numbers of tokens of parts, as the model's library encodes them within a text."""

    def __init__(self, model: str):
        self.model = SentencePieceProcessor(model_file=model)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        joined = [p for p in pieces if BREAK in p or BLANK in p.lstrip(BLANK)]
        if joined or not self.model.is_byte(self.model.encode(BREAK)[-1]):
            raise ValueError(f"{model}: its pieces join words or lines, or it has none for single bytes")
        self.before = len(self.model.encode(BREAK))

    def count(self, parts: list[str]) -> list[int]:
        # Behind a line break a part stands as it does in a text.
        return [len(ids) - self.before for ids in self.model.encode([BREAK + p for p in parts], num_threads=1)]


@cache
def part_counter(model: str) -> PartCounter:
    return PartCounter(model)


def _texts(batch: pa.RecordBatch) -> Iterator[str]:
    for text in batch.column("text").cast(pa.binary()):
        yield (text.as_py() or b"").decode("utf-8", "replace")


def _part_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct parts with their frequencies in what the task has read since the last batch."""
    def flush() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["part", "times"])

    held: Counter[str] = Counter()
    for batch in batches:
        for text in _texts(batch):
            for parts in text_parts(text):
                held.update(parts)
                if len(held) >= HELD_PARTS:
                    yield flush()
                    held = Counter()
    if held:
        yield flush()


def _encode_batches(batches: Iterator[pa.RecordBatch], model: str) -> Iterator[pa.RecordBatch]:
    counter = part_counter(model)
    for batch in batches:
        numbers = pa.array(counter.count(batch.column("part").to_pylist()), pa.int32())
        yield pa.RecordBatch.from_arrays([*batch.columns, numbers], [*batch.schema.names, "tokens"])


def _document_batches(batches: Iterator[pa.RecordBatch], frequent: Broadcast) -> Iterator[pa.RecordBatch]:
    """In place of each text: its bytes, the tokens of its frequent parts, and its other parts."""
    tokens_of = frequent.value
    for batch in batches:
        known, ends, parts, times = [], [0], [], []
        for text in _texts(batch):
            held: Counter[str] = Counter()
            for found in text_parts(text):
                held.update(found)
            total = 0
            for part, count in held.items():
                tokens = tokens_of.get(part)
                if tokens is None:
                    parts.append(part)
                    times.append(count)
                else:
                    total += tokens * count
            known.append(total)
            ends.append(len(parts))
        rest = pa.StructArray.from_arrays([pa.array(parts, pa.string()), pa.array(times, pa.int64())], ["part", "times"])
        sizes = pc.fill_null(pc.binary_length(batch.column("text").cast(pa.binary())), 0).cast(pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("place"), batch.column("doc"), sizes, pa.array(known, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rest)], ["place", "doc", "n_bytes", "known", "rest"])


def count_parts(docs: DataFrame, model: str) -> DataFrame:
    """Every distinct ``part`` of the texts with its ``times`` in the corpus and its ``tokens``."""
    distinct = docs.select("text").mapInArrow(_part_batches, "part string, times long").groupBy("part").agg(F.sum("times").alias("times"))
    return distinct.mapInArrow(partial(_encode_batches, model=model), "part string, times long, tokens int")


def count_tokens(docs: DataFrame, model: str | None = None) -> DataFrame:
    """The rows of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of ``text``.

    The number is what the model's library returns ids for, without special tokens; text that
    spells one is ordinary text.  A missing text is an empty one and has no tokens.  Repeated rows
    are counted each, an empty table gives an empty result, and columns of ``docs`` with the names
    of the results are replaced.
    """
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "token-counts")
    count_parts(docs, model or default_model()).write.parquet(f"{folder}/parts")
    parts = spark.read.schema("part string, times long, tokens int").parquet(f"{folder}/parts")
    top = parts.orderBy(F.desc("times"), "part").limit(FREQUENT_PARTS).select("part", "tokens").toArrow()
    frequent = spark.sparkContext.broadcast(dict(zip(top["part"].to_pylist(), top["tokens"].to_pylist())))

    kept = [name for name in docs.columns if name not in ("text", "n_bytes", "n_tokens")]
    rows = docs.select(F.monotonically_increasing_id().alias("place"), F.struct(F.lit(0).alias("__row"), *kept).alias("doc"), "text")
    rest = T.ArrayType(T.StructType().add("part", "string").add("times", "long"))
    schema = T.StructType([rows.schema["place"], rows.schema["doc"]]).add("n_bytes", "long").add("known", "long").add("rest", rest)
    # Written once: both the sums and the rows read it, and its places stay the same.
    rows.mapInArrow(partial(_document_batches, frequent=frequent), schema).write.parquet(f"{folder}/documents")
    measured = spark.read.schema(schema).parquet(f"{folder}/documents")
    rare = (measured.select("place", F.explode("rest").alias("of")).select("place", "of.*").join(parts.select("part", "tokens"), "part")
            .groupBy("place").agg(F.sum(F.col("times") * F.col("tokens")).alias("more")))
    return measured.join(rare, "place", "left").select(
        *[F.col("doc")[name].alias(name) for name in kept], "n_bytes", (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_tokens"))
