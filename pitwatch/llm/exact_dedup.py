"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Column names that start with two underscores are reserved for intermediate columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.llm.text import whole_text, without_blanks


def refine_candidates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Add ``__full_hash``, filled only where length and prefix agree with another row.

    Texts are compared without their blanks.  Rows leave the race as soon as a cheap
    property sets them apart: first the length, then a hash of the first
    ``prefix_chars`` characters.  Only rows still tied are hashed whole; for the others
    ``__full_hash`` is null.  ``text`` must be a column of ``docs``.
    """
    plain = without_blanks("text")
    sized = docs.withColumn("__plain_bytes", F.octet_length(plain))
    lengths = sized.groupBy("__plain_bytes").count().filter("count > 1").select("__plain_bytes")
    hashed = sized.withColumn("__prefix_hash", F.xxhash64(F.substring(plain, 1, prefix_chars)))
    prefixes = (
        hashed.select("__plain_bytes", "__prefix_hash")
        .join(lengths, "__plain_bytes", "left_semi")
        .groupBy("__plain_bytes", "__prefix_hash")
        .count()
        .filter("count > 1")
        .select("__plain_bytes", "__prefix_hash", F.lit(True).alias("__tied"))
    )
    return (
        hashed.join(prefixes, ["__plain_bytes", "__prefix_hash"], "left")
        .withColumn("__full_hash", F.when(F.col("__tied"), F.sha2(plain, 256)))
        .drop("__tied")
    )


def _order() -> F.Column:
    """Smallest for the row that stays: most code points, then the smallest id, missing ids last."""
    return F.struct(-F.length(whole_text("text")), F.col("doc_id").isNull(), F.col("doc_id"))


def mark_exact_copies(docs: DataFrame) -> DataFrame:
    """Every row with ``keep_id``, ``group_size`` and ``kept``.

    Rows are copies when their texts agree without blanks; a missing text is an empty
    one.  Of a group the row with the most code points stays, then the smallest
    ``doc_id``.  Of rows that agree in id and text one stays.  An empty table gives an
    empty result.  Columns of ``docs`` with the names of result columns are replaced.
    """
    refined = refine_candidates(docs.drop("keep_id", "group_size", "kept")).withColumn("__keep_order", _order())
    groups = (
        refined.filter(F.col("__full_hash").isNotNull())
        .groupBy("__full_hash")
        .agg(F.count("*").alias("group_size"), F.min("__keep_order").alias("__best"))
        .withColumnRenamed("__full_hash", "__group_key")
    )
    # Rows without a full hash meet no group; their prefix hash spreads them over the tasks.
    spread = F.coalesce("__full_hash", F.hex("__prefix_hash"))
    joined = refined.withColumn("__group_key", spread).join(groups, "__group_key", "left")
    repeat = F.row_number().over(Window.partitionBy("doc_id", "__group_key").orderBy("__keep_order"))
    # Without a full hash a text has no copy, even if its id and prefix agree with another row.
    first = (F.col("__keep_order") == F.col("__best")) & (repeat == 1)
    return (
        joined.withColumn("kept", F.col("__full_hash").isNull() | first)
        .withColumn("keep_id", F.when(F.col("__best").isNull(), F.col("doc_id")).otherwise(F.col("__best.doc_id")))
        .withColumn("group_size", F.coalesce("group_size", F.lit(1)).cast("long"))
        .drop("__group_key", "__best", "__keep_order", "__plain_bytes", "__prefix_hash", "__full_hash")
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, one of each group of copies, with their own columns."""
    names = docs.columns
    refined = refine_candidates(docs)
    alone = refined.filter(F.col("__full_hash").isNull()).select(names)
    tied = refined.filter(F.col("__full_hash").isNotNull())
    first = tied.groupBy("__full_hash").agg(F.min_by(F.struct(*names), _order()).alias("row"))
    return alone.unionByName(first.select("row.*"))
