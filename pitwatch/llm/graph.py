"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwatch.session import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and the least node of its ``component``, for all nodes of ``edges`` (``a``, ``b``).

    Each round points every neighbour of a node at the least of them, first for larger, then
    for smaller neighbours, until every component is a star.  Rounds are written to the shared
    folder, so a lost executor costs no more than the current one.
    """
    spark, folder = edges.sparkSession, new_run_dir(edges.sparkSession, "components")
    stars = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    before, turn = None, 0
    while True:
        stars.write.parquet(f"{folder}/{turn}")
        stars = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, turn = state, turn + 1
        both = stars.unionAll(stars.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        stars = (smaller.filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionAll(least.select("a", F.col("least").alias("b"))).distinct())
    return (stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionAll(stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
