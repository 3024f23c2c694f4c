"""What the text jobs count and move when there are many documents."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from pitwatch.llm import mixing, near_dedup


def test_common_shingles_are_counted_over_all_documents(spark):
    """Of 40,000 documents, seven or more must share a shingle that is common."""
    shared = F.when(F.col("id") < 1600, F.floor(F.col("id") / 8)).when(F.col("id") < 2800, 1000 + F.floor(F.col("id") / 6)).otherwise(F.col("id") + 10_000)
    texts = spark.range(0, 40_000, 1, 4).select(F.col("id").alias("doc_id"), F.concat(F.lit("pit wall "), shared.cast("string")).alias("text"))
    assert len(near_dedup.common_shingles(texts, 3)) == 200 + 1


def test_mix_leaves_documents_in_place(spark, capsys):
    docs = spark.createDataFrame([(n, "dig " * (n % 7 + 1), f"site-{n % 3}") for n in range(60)], "doc_id long, text string, source string")
    mixed = mixing.repeat_documents(docs)
    capsys.readouterr()
    mixed.explain("formatted")
    moved = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any(re.search(r"\brow#", columns) for columns in moved)
