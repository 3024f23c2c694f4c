"""Find credentials in texts: certain ones by their form, weak ones by what stands near them.

A user name, a random-looking string or a service address means little alone.  Within a short
scope they complete each other: a weak secret is reported when an identifier or an endpoint
lies near it, and a weak identifier when a secret does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwatch.llm.text import let, text_key, whole_text

#: Kinds that are reported wherever they occur: (pattern, group that must be long, its least length).
CERTAIN = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    # The same as runs of any length of which the short ones are dropped.
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}

#: Parts that count only beside a complementary one.
WEAK = {
    "identifier": (r"""(?i:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}""", 0, 0),
    "endpoint": (r"""(?i:https?|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|ftp)://[^\x20\x09-\x0D"'<>]+""", 0, 0),
    # Twenty characters or more with a small letter, a capital and a digit.
    "key": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])[A-Za-z0-9+/_-]{20,}", 0, 0),
}
#: Which parts complete a weak one.
COMPLEMENTS = {"key": ("identifier", "endpoint", "access"), "identifier": ("key", "assign", "hex")}
KINDS = [*CERTAIN, *WEAK]
#: Code points between parts that still belong together.
SCOPE = 200
#: Matches whose spans are gathered in one array before it joins the others, as appending copies.
BLOCK_MATCHES = 256

_SPANS = "array<struct<start: int, kind: int, end: int>>"


def find_spans(text: Column, kind: str) -> Column:
    """Spans of a kind in order, in code points with exclusive ends; matches never overlap.

    Splitting at the matches gives the texts between them, and so where each match starts.
    """
    pattern, group, least = (CERTAIN | WEAK)[kind]
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    long = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else matches
    steps = F.arrays_zip(matches.alias("match"), long.alias("long"), F.split(text, pattern, -1).alias("gap"))

    def add(acc: Column, step: Column) -> Column:
        start = acc["at"] + F.length(step["gap"])
        end = start + F.coalesce(F.length(step["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(F.length(step["long"]) >= max(least, 1), F.concat(acc["spans"], F.array(span)))
        return F.struct(end.alias("at"), found.otherwise(acc["spans"]).alias("spans"))

    empty = F.from_json(F.lit("[]"), _SPANS)
    blocks = let(steps, lambda all_steps: F.transform(F.sequence(F.lit(1), F.size(all_steps), F.lit(BLOCK_MATCHES)),
                                                      lambda first: F.slice(all_steps, first, F.lit(BLOCK_MATCHES))))

    def add_block(acc: Column, block: Column) -> Column:
        walked = F.aggregate(block, F.struct(acc["at"].alias("at"), empty.alias("spans")), add)
        return let(walked, lambda w: F.struct(w["at"].alias("at"), F.concat(acc["spans"], F.array(w["spans"])).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), F.from_json(F.lit("[]"), f"array<{_SPANS}>").alias("spans"))
    spans = F.aggregate(blocks, start, add_block, lambda acc: F.flatten(acc["spans"]))
    return F.when(text.rlike(pattern), spans).otherwise(empty)


def linked_weak_spans(texts: DataFrame) -> DataFrame:
    """Weak spans with a complementary part in their scope, as ``weak`` per document key.

    ``texts`` has doc_key, text_key and text.  An interval join finds the partners: parts meet in
    stretches of the text as long as a scope, and a weak part is kept at its first partner, so
    no pairs are made.
    """
    complete = F.flatten(F.array(*[find_spans(F.col("text"), kind) for kind in KINDS]))
    parts = texts.select("doc_key", "text_key", F.explode(complete).alias("p")).select("doc_key", "text_key", "p.*")
    name = F.get(F.array(*map(F.lit, KINDS)), F.col("kind"))
    parts = parts.withColumn("name", name).withColumn("stretch", F.floor(F.col("start") / SCOPE))
    needed = [F.lit(w) for w, kinds in COMPLEMENTS.items() for _ in kinds], [F.lit(k) for kinds in COMPLEMENTS.values() for k in kinds]
    completes = F.filter(F.arrays_zip(F.array(*needed[0]).alias("weak"), F.array(*needed[1]).alias("by")), lambda n: n["by"] == F.col("name"))
    partners = (parts.select("doc_key", "text_key", F.col("start").alias("other_start"), F.col("end").alias("other_end"),
                             F.explode(completes).alias("c"), F.sequence(F.floor((F.col("start") - SCOPE) / SCOPE) - 1, F.floor((F.col("end") + SCOPE) / SCOPE)).alias("near"))
                .select("doc_key", "text_key", "other_start", "other_end", F.col("c.weak").alias("name"), F.explode("near").alias("stretch")))
    near = (F.col("start") <= F.col("other_end") + SCOPE) & (F.col("other_start") <= F.col("end") + SCOPE)
    apart = (F.col("start") >= F.col("other_end")) | (F.col("other_start") >= F.col("end"))
    keys = ["doc_key", "text_key", "name", "stretch"]
    weak, other = parts.filter(F.col("name").isin(*COMPLEMENTS)).alias("w"), partners.alias("o")
    same = [F.col(f"w.{k}") == F.col(f"o.{k}") for k in keys]
    linked = weak.join(other, [*same, near & apart], "left_semi")
    return linked.groupBy("doc_key", "text_key").agg(F.collect_set(F.struct("start", "kind", "end")).alias("weak"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``certain`` and ``spans``: certain spans alone, and with linked weak ones.

    Both are sorted by start, then by kind, an index into ``KINDS``.  A missing text has none; a
    repeated row gets the same spans.
    """
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).cast("long").alias("doc_key"),
                        text_key("text").alias("text_key"), whole_text("text").alias("text"))
    certain = F.array_sort(F.flatten(F.array(*[find_spans(F.col("text"), kind) for kind in CERTAIN])))
    found = texts.select("doc_id", "doc_key", "text_key", certain.alias("certain"))
    spans = F.when(F.col("weak").isNull(), F.col("certain")).otherwise(F.array_sort(F.concat("certain", "weak")))
    return (found.join(linked_weak_spans(texts), ["doc_key", "text_key"], "left")
            .select("doc_id", "certain", spans.alias("spans")))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    name = lambda span: F.get(F.array(*map(F.lit, KINDS)), span["kind"])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")
