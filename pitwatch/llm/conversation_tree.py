"""The tree of shared beginnings of conversations, from whole sequences that are collapsed first.

Conversations that agree from the first turn to the last are one weighted sequence with the list of
those that end there.  Only one of them is followed turn by turn:

1. every turn gets the key of the beginning that it ends, an exclusive or of hashes of place and turn;
2. conversations are grouped by their last key, and each group keeps its least id and its size;
3. sequences that are the beginning of another one are no leaves and drop out by an anti-join;
4. the beginnings of the remaining turns are grouped, and weights, leaves and bytes are summed.

Every group is summed before it is shuffled, so neither the root nor a beginning that most
conversations share gathers in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.session import new_run_dir

#: Columns that name a beginning: its number of turns and 128 bits for what they say.
KEY = ["depth", "key_a", "key_b"]
NO_ENDS = hashlib.sha256().hexdigest()


def turn_keys(turns: DataFrame) -> DataFrame:
    """Per turn of each conversation: ``KEY`` of the beginning that it ends, the key before it, and bytes.

    ``bytes`` are those of the turn's text, ``bytes_so_far`` those from the first turn on.
    """
    said = [F.coalesce(name, F.lit("")) for name in ("role", "text")]
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "said_a", "said_b")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        turns.filter("conv_id is not null")
        .select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.octet_length(said[1]).cast("long").alias("bytes"),
                F.xxhash64(F.lit(1), *said).alias("said_a"), F.xxhash64(F.lit(2), *said).alias("said_b"))
        .withColumn("depth", F.row_number().over(order).cast("long"))
        .withColumns({"at_a": F.xxhash64("depth", "said_a"), "at_b": F.xxhash64("depth", "said_b")})
        .withColumns({"key_a": F.bit_xor("at_a").over(so_far), "key_b": F.bit_xor("at_b").over(so_far),
                      "bytes_so_far": F.sum("bytes").over(so_far)})
        .select("conv_id", *KEY, F.col("key_a").bitwiseXOR(F.col("at_a")).alias("before_a"),
                F.col("key_b").bitwiseXOR(F.col("at_b")).alias("before_b"), "bytes", "bytes_so_far")
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per key, from the pieces of its list in their order; no list is held whole."""
    key, digest = None, hashlib.sha256()

    def row() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*[pa.array([k], pa.int64()) for k in key], pa.array([digest.hexdigest()])], [*KEY, "ends_sha256"])

    for batch in batches:
        for found, ids in zip(zip(*[batch.column(name).to_pylist() for name in KEY]), batch.column("ids")):
            if found == key:
                digest.update(b",")
            else:
                if key:
                    yield row()
                key, digest = found, hashlib.sha256()
            digest.update(ids.as_py().encode())
    if key:
        yield row()


def hash_end_lists(ends: DataFrame) -> DataFrame:
    """``KEY`` and the digest of its conversations' ids, ascending and joined by commas.

    Ids are sorted over all tasks and joined piece by piece, so a list may hold most conversations.
    """
    pieces = (
        ends.repartitionByRange(*KEY, "conv_id").withColumn("piece", F.spark_partition_id())
        .groupBy(*KEY, "piece").agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    )
    return (pieces.repartition(*KEY).sortWithinPartitions(*KEY, "piece")
            .mapInArrow(_hash_lists, "depth long, key_a long, key_b long, ends_sha256 string"))


def build_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one at the root included.

    ``turns`` has conv_id, turn, role and text.  Turns go by their number, missing numbers first, equal
    ones in an order that depends on what they say alone; a missing role or text is an empty one and
    rows without a conv_id belong to nothing.  ``conversations`` may list the ids (``conv_id``) of all
    conversations, for those without a turn.  Without any conversation there is no row.  Returns

    * ``conv_id``, the least id that begins so, ``depth`` in turns and the ``parent_conv_id``;
    * ``n_convs`` that begin so, ``n_children``, and ``n_leaves`` at or below the row;
    * ``saved_bytes``: text that need not be read again when each beginning is read once, at or below;
    * ``ends_sha256`` of the ascending ids of the conversations that end here.
    """
    spark, folder = turns.sparkSession, new_run_dir(turns.sparkSession, "conversation-tree")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    keys = stored(turn_keys(turns), "turns")
    last = keys.groupBy("conv_id").agg(F.max(F.struct(*KEY, "bytes_so_far")).alias("last"))
    if conversations is not None:
        listed = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long"), F.lit(None).cast(last.schema["last"].dataType).alias("last"))
        last = last.unionAll(listed).groupBy("conv_id").agg(F.max("last").alias("last"))
    at_end = lambda name: F.coalesce(F.col("last")[name], F.lit(0).cast("long")).alias(name)
    ends = stored(last.select("conv_id", *map(at_end, KEY), at_end("bytes_so_far").alias("all_bytes")), "ends")

    # Whole sequences: one conversation stands for all that are equal to it.
    sequences = ends.groupBy(*KEY).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"), F.min("all_bytes").alias("all_bytes"))
    followed = keys.join(sequences.select("conv_id", "weight", "all_bytes"), "conv_id")
    begun = followed.select((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("key_a"), F.col("before_b").alias("key_b")).distinct()
    leaves = sequences.join(begun, KEY, "left_anti").select("conv_id", F.lit(1).cast("long").alias("leaf"))
    zero = F.lit(0).cast("long")
    roots = sequences.select("conv_id", *[zero.alias(name) for name in (*KEY, "before_a", "before_b", "bytes", "bytes_so_far")], "weight", "all_bytes")
    steps = stored(
        followed.unionAll(roots).join(leaves, "conv_id", "left")
        .select("conv_id", *KEY, "before_a", "before_b", "weight", F.coalesce("leaf", zero).alias("leaf"),
                (F.col("all_bytes") - F.col("bytes_so_far") + F.col("bytes")).alias("onward")), "steps")

    nodes = stored(
        steps.groupBy(*KEY).agg(
            F.min(F.struct("conv_id", "onward")).alias("first"), F.min("before_a").alias("before_a"), F.min("before_b").alias("before_b"),
            F.sum("weight").alias("n_convs"), F.sum("leaf").alias("n_leaves"), F.sum(F.col("weight") * F.col("onward")).alias("all_onward")), "nodes")
    # A row's text counts once, for the sequence with its least id.  Such a sequence has all rows from
    # some depth on to its end, so above that depth it adds the bytes from there on.
    owned = nodes.groupBy("first.conv_id").agg(F.min(F.struct("depth", "first.onward")).alias("own"))
    once = (steps.join(owned, "conv_id")
            .groupBy(*KEY).agg(F.sum(F.least("onward", "own.onward")).alias("once")))
    children = nodes.filter("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("before_a").alias("key_a"), F.col("before_b").alias("key_b")).agg(
        F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("before_a"), F.col("key_b").alias("before_b"),
                           F.col("first.conv_id").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["depth", "before_a", "before_b"], "left").join(once, KEY).join(children, KEY, "left").join(hash_end_lists(ends), KEY, "left")
        .select(F.col("first.conv_id").alias("conv_id"), "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", zero).alias("n_children"),
                "n_leaves", (F.col("all_onward") - F.col("once")).alias("saved_bytes"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
    )
