"""Mix sources to target weights by entropy balancing.

Each source gets a target number of words.  The rates at which its documents are taken
stay as close as possible, in relative entropy, to taking each once, while they meet the
target and no document is taken more than a given number of times.  The optimum is an
exponential tilt ``exp(tilt * length)`` up to that number: a source that must grow repeats its
long documents first, one that must shrink loses them first.  ``tilt`` solves a convex dual,
found by Newton's method for all sources at once.  Rates then become whole copies.

Documents enter the dual as a histogram of geometric length classes, so its size depends on
the number of sources, not of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwatch.llm.text import count_words
from pitwatch.session import new_run_dir

#: Length classes per doubling of the length.
CLASSES_PER_OCTAVE = 8
NEWTON_STEPS = 40
#: Blocks of the hash range by which the documents of a length class are ranked.
RANK_BLOCKS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[float], max_copies: int) -> DataFrame:
    """Target words per source from ``source`` and ``size``.

    Sources in order of their names, missing last, take the weights in turn and share all
    words by them.  A target stops at ``max_copies`` times its source's words; what is
    above goes to the others by weight.  Returns source, source_size and target.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    # The windows without a key run over one row per source.
    everyone = Window.partitionBy(F.lit(0))
    place = F.row_number().over(everyone.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), F.pmod(place, F.lit(len(weights))))
    weighted = totals.withColumn("weight", weight).withColumn("room", F.col("source_size") * float(max_copies))
    # Filled in order of room per weight: each source offers the level (words per weight) that
    # results if those before it are full and the rest share what is left; the highest holds.
    onward = (everyone.orderBy(F.col("room") / F.col("weight"), F.col("source").asc_nulls_last())
              .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    full = F.sum("room").over(everyone) - F.sum("room").over(onward)
    level = (F.sum("source_size").over(everyone) - full) / F.sum("weight").over(onward)
    return weighted.withColumn("level", level).select(
        "source", "source_size",
        F.least("room", F.max("level").over(everyone) * F.col("weight")).alias("target"))


def _rate(tilt: Column, x: Column, max_copies: int) -> Column:
    # Beyond the most copies the exponent doesn't matter, and must not overflow.
    return F.least(F.exp(F.least(tilt * x, F.lit(50.0))), F.lit(float(max_copies)))


def _newton_step(state: Column, classes: Column, tokens: Column, max_copies: int) -> Column:
    """One Newton step on the dual of a source; ``state`` holds the tilt and bounds around the best one.

    ``x`` is a class's mean length over the source's, so the tilt is of the same scale everywhere.
    Classes at the most copies don't change with the tilt and bend the dual, so a step that leaves
    the bounds goes halfway between them instead.
    """
    tilt = state["tilt"]

    def add(acc: Column, c: Column) -> Column:
        rate = _rate(tilt, c["x"], max_copies)
        bends = F.when(rate < max_copies, c["n"] * rate * c["x"] * c["x"]).otherwise(F.lit(0.0))
        return F.struct((acc["sum"] + c["n"] * rate * c["x"]).alias("sum"), (acc["slope"] + bends).alias("slope"))

    def step(acc: Column) -> Column:
        gap = tokens - acc["sum"]
        low, high = F.when(gap > 0, tilt).otherwise(state["low"]), F.when(gap < 0, tilt).otherwise(state["high"])
        ahead = tilt + gap / (acc["slope"] + 1e-12)
        return F.struct(F.when((ahead >= low) & (ahead <= high), ahead).otherwise((low + high) / 2).alias("tilt"), low.alias("low"), high.alias("high"))

    return F.aggregate(classes, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope")), add, step)


def _whole_copies(classes: Column, tilt: Column, max_copies: int) -> Column:
    """Copies of each length class, longest first; what rounding leaves goes to the next class."""
    def take(acc: Column, c: Column) -> Column:
        wanted = _rate(tilt, c["x"], max_copies) * c["n"] + acc["rest"] / c["mean"]
        copies = F.greatest(F.lit(0.0), F.least(F.round(wanted), c["n"] * float(max_copies)))
        taken = F.struct(c["length_class"].alias("length_class"), c["n"].alias("n"), copies.cast("long").alias("copies"))
        return F.struct(((wanted - copies) * c["mean"]).alias("rest"),
                        F.concat(acc["taken"], F.array(taken)).alias("taken"))

    start = F.struct(F.lit(0.0).alias("rest"),
                     F.expr("cast(array() as array<struct<length_class:int,n:double,copies:bigint>>)").alias("taken"))
    return F.aggregate(classes, start, take, lambda acc: acc["taken"])


def copies_by_class(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """Per source and length class: documents ``n`` and the whole ``copies`` to take of them all."""
    histogram = (
        sizes.filter("size > 0").groupBy("source", "length_class")
        .agg(F.count("*").cast("double").alias("n"), F.avg("size").alias("mean"))
    )
    per_source = histogram.groupBy("source").agg(
        F.sum("n").alias("documents"),
        F.reverse(F.array_sort(F.collect_list(F.struct("length_class", "n", "mean")))).alias("classes"))
    source_mean = F.col("source_size") / F.col("documents")
    scaled = F.transform("classes", lambda c: F.struct(
        c["length_class"].alias("length_class"), c["n"].alias("n"), c["mean"].alias("mean"),
        (c["mean"] / F.col("source_mean")).alias("x")))
    tokens = F.col("target") / F.col("source_mean")
    solved = (
        per_source.join(targets, per_source["source"].eqNullSafe(targets["source"])).drop(targets["source"])
        .withColumn("source_mean", source_mean).withColumn("classes", scaled)
        .withColumn("dual", F.aggregate(
            F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.struct(*[F.lit(x).alias(name) for x, name in ((0.0, "tilt"), (-50.0, "low"), (50.0, "high"))]),
            lambda state, _: _newton_step(state, F.col("classes"), tokens, max_copies)))
    )
    return (
        solved.select("source", F.explode(_whole_copies(F.col("classes"), F.col("dual.tilt"), max_copies)).alias("c"))
        .select("source", "c.*")
    )


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3,
                keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Each document with the ``copies`` that the mix takes, and the sizes behind them.

    Returns the columns ``keep``, then source, size (words), source_size, target and copies.
    Which documents of a length class get the extra copy depends on a hash of their id and
    text, so reruns agree.  A missing source is a source of its own; documents without words
    are neither needed nor harmful to a target and get one copy.  An empty table gives an
    empty result.
    """
    size = F.when(F.col("text").isNull(), F.lit(0).cast("long")).otherwise(count_words("text"))
    draw = F.xxhash64("doc_id", "text")
    spark, folder = docs.sparkSession, new_run_dir(docs.sparkSession, "mix")
    measured = (
        docs.select(*dict.fromkeys([*keep, "source"]), size.alias("size"), draw.alias("draw"))
        .withColumn("length_class", F.floor(F.log2("size") * CLASSES_PER_OCTAVE).cast("int"))
        .withColumn("block", F.pmod("draw", F.lit(RANK_BLOCKS)))
    )
    # Words are counted once; the steps below read only the columns that they need.
    measured.write.parquet(folder)
    order = F.struct("block", "draw", "size", F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("row"))
    sizes = spark.read.schema(measured.schema).parquet(folder).withColumn("order", order)
    targets = source_targets(sizes, weights, max_copies)
    plan = copies_by_class(sizes, targets, max_copies)

    # A document's rank in its class: those in earlier blocks, then its place in its own block.
    cell = ["source", "length_class"]
    blocks = sizes.filter("size > 0").groupBy(*cell, "block").count()
    earlier = F.sum("count").over(Window.partitionBy(*cell).orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(*cell, "block", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    each = F.floor(F.col("copies") / F.col("n"))
    wanted = plan.select(*[F.col(name).alias(f"of_{name}") for name in cell], each.alias("each"), (F.col("copies") - each * F.col("n")).alias("extra"))
    offsets = offsets.join(wanted, F.expr("source <=> of_source and length_class = of_length_class"))
    offsets = offsets.select("of_source", "of_length_class", F.col("block").alias("of_block"), "earlier", "extra")
    place = F.row_number().over(Window.partitionBy(*cell, "block").orderBy("order"))
    ranked = sizes.filter("size > 0").select(*cell, "block", "order").withColumn("place", place)
    last = (ranked.join(offsets, F.expr("source <=> of_source and length_class = of_length_class and block = of_block"))
            .filter("earlier + place = extra").select(*cell, F.col("order").alias("last")))

    # One row per class says how often its documents are taken and which is the last with one
    # copy more, so the documents themselves stay where they are.
    of_class = wanted.join(last, F.expr("source <=> of_source and length_class = of_length_class"), "left").select(
        "of_source", "of_length_class", "each", "last")
    extra = F.coalesce(F.col("order") <= F.col("last"), F.lit(False)).cast("int")
    copies = F.when(F.col("each").isNull(), F.lit(1)).otherwise(F.col("each") + extra).cast("long")
    taken = sizes.join(F.broadcast(of_class), F.expr("source <=> of_source and length_class = of_length_class"), "left").select(
        *dict.fromkeys([*keep, "source"]), "size", copies.alias("copies"))
    of = targets.select(F.col("source").alias("target_source"), "source_size", "target")
    return taken.join(F.broadcast(of), F.expr("source <=> target_source"), "left").drop("target_source")


def repeat_documents(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_copies: int = 3) -> DataFrame:
    """The mix itself: each row of ``docs`` as often as it is taken, with its own columns."""
    rows = docs.select("doc_id", "text", "source", F.struct(*docs.columns).alias("row"))
    mixed = mix_sources(rows, weights, max_copies, keep=["row"])
    return (mixed.filter("copies > 0")
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select("row.*"))
