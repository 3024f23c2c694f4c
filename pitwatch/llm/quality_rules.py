"""Filter documents by rules on text statistics, partly given and partly learned.

Sequential covering learns an ordered list of rules from labelled documents.  A rule is a
conjunction of thresholds that finds poor texts: it grows by the condition with the most
information gain on one part of the labels, then loses conditions that do not pay on the other.
Documents that it covers are set aside and the next rule starts.  The list becomes a Spark
conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwatch.llm.text import BLANKS, WORDS, let, whole_text
from pitwatch.session import new_run_dir

#: Words in a window that counts as repeated when the text has it again.
WINDOW = 5
#: Labelled documents that rules are learned from, at most; chosen by a hash of their ids.
MAX_LABELLED = 20_000
#: A good document lost weighs as much as so many poor ones found, on the labels for pruning.
GOOD_COST = 30
MIN_COVERED = 5
MAX_RULES = 8
MAX_CONDITIONS = 4
QUANTILES = [k / 40 for k in range(1, 40)]


def _repeated_words(hashes: Column) -> Column:
    """Words inside windows that occur twice or more, from the hashes of all windows in order."""
    def covered(places: Column) -> Column:
        # A window adds the words that the one before it left out.
        step = lambda acc, at: F.struct(at.alias("last"), (acc["n"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("n"))
        return F.aggregate(places, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")), step, lambda acc: acc["n"])

    def repeated(ordered: Column) -> Column:
        def place(k: Column) -> Column:
            here = F.get(ordered, k)
            same = lambda other: F.coalesce(F.get(ordered, other)["h"] == here["h"], F.lit(False))
            return F.when(same(k - 1) | same(k + 1), here["at"])

        places = F.transform(F.sequence(F.lit(0), F.size(ordered) - 1), place)
        return covered(F.array_sort(F.array_compact(places)))

    ordered = F.array_sort(F.transform(hashes, lambda h, at: F.struct(h.alias("h"), at.alias("at"))))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(let(ordered, repeated))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the counts that rules use, from the whole ``text``; all 0 for a missing one.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``, ``n_digits``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words`` (words in
    five-word windows that the text has twice or more).
    """
    text = whole_text("text")

    def of_words(words: Column) -> Column:
        def windows(hashes: Column) -> Column:
            ends = F.sequence(F.lit(WINDOW - 1), F.size(hashes) - 1)
            return F.transform(ends, lambda end: F.xxhash64(*[F.get(hashes, end - k) for k in range(WINDOW)]))

        hashes = F.transform(words, lambda word: F.xxhash64(word))
        repeats = F.when(F.size(words) <= WINDOW, F.lit(0)).otherwise(let(let(hashes, windows), _repeated_words))
        return F.struct(F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                        repeats.cast("long").alias("n_repeat_words"))

    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(WORDS))
    repeated_lines = let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))
    words = F.filter(F.split(text, f"{BLANKS}+", -1), lambda word: word != "")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern)).cast("long")
    counts = {"n_symbols": count(r"[#*$%&|<>]"), "n_capitals": count("[A-Z]"), "n_digits": count("[0-9]"),
              "n_dup_lines": repeated_lines.cast("long")}
    return docs.withColumns({**counts, "word_counts__": let(words, of_words)}).select(
        *[c for c in docs.columns if c not in {*counts, "n_words", "word_chars", "n_repeat_words"}], *counts, "word_counts__.*")


def rates() -> dict[str, Column]:
    """What thresholds are set on: the statistics in relation to the text's length."""
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "words": F.col("n_words").cast("double"),
        "word_length": share("word_chars", "n_words"),
        "symbol_share": share("n_symbols", "word_chars"),
        "capital_share": share("n_capitals", "word_chars"),
        "digit_share": share("n_digits", "word_chars"),
        "duplicate_lines": F.col("n_dup_lines").cast("double"),
        "repeat_share": share("n_repeat_words", "n_words"),
    }


@dataclass(frozen=True)
class Condition:
    """A rate on one side of a threshold."""

    rate: str
    above: bool
    threshold: float

    def holds(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def _covers(rule: Rule, values: dict[str, Column]) -> Column:
    return reduce(and_, [c.holds(values[c.rate]) for c in rule], F.lit(True))


def _best_condition(rows: DataFrame, thresholds: dict[str, list[float]]) -> tuple[Condition, float] | None:
    """The condition with the most information gain on poor texts; one pass over ``rows``."""
    def bin_of(name: str) -> Column:
        passed = F.filter(F.lit(thresholds[name]), lambda threshold: threshold < F.col(name))
        return F.struct(F.lit(name).alias("rate"), F.size(passed).alias("bin"))

    bins = F.array(*[bin_of(name) for name, at in thresholds.items() if at])
    counted = (rows.select("poor", F.explode(bins).alias("b")).groupBy("b.rate", "b.bin")
               .agg(F.count_if("poor").alias("poor"), F.count("*").alias("all")).collect())
    total = {name: [sum(r[k] for r in counted if r["rate"] == name) for k in ("poor", "all")] for name in thresholds}
    best = None
    for name, at in thresholds.items():
        for k, threshold in enumerate(at):
            above = [sum(r[c] for r in counted if r["rate"] == name and r["bin"] > k) for c in ("poor", "all")]
            for side in (True, False):
                poor, covered = above if side else [t - a for t, a in zip(total[name], above)]
                if poor:
                    gain = poor * (math.log2(poor / covered) - math.log2(total[name][0] / total[name][1]))
                    if gain > 1e-9 and (best is None or gain > best[1]):
                        best = Condition(name, side, threshold), gain
    return best


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Ordered rules for poor texts from ``text`` and ``quality`` (1 good, 0 poor) of each row.

    Rows without a label are left out; without poor or good texts there is no rule.  Only counts
    per rate and bin reach the driver.
    """
    folder = new_run_dir(labelled.sparkSession, "quality-rules")
    fold = F.pmod(F.xxhash64(whole_text("text")), F.lit(3)) == 0
    (text_statistics(labelled.filter("quality is not null"))
     .select((F.col("quality") == 0).alias("poor"), fold.alias("pruning"), *[v.alias(n) for n, v in rates().items()])
     .coalesce(8).write.parquet(folder))
    rows = labelled.sparkSession.read.parquet(folder)
    names = list(rates())
    values = {name: F.col(name) for name in names}
    quantiles = [rows.filter(side).approxQuantile(names, QUANTILES, 0.005) for side in ("poor", "not poor")]
    # Half-way between values that texts have, so that a rule leaves room on either side.
    thresholds = {name: [(a + b) / 2 for a, b in pairwise(sorted({*poor, *good}))] for name, poor, good in zip(names, *quantiles)}
    rules: list[Rule] = []
    while any(thresholds.values()) and len(rules) < MAX_RULES:
        left = rows.filter(~reduce(lambda a, b: a | b, [_covers(r, values) for r in rules], F.lit(False)))
        rule: Rule = ()
        while len(rule) < MAX_CONDITIONS and (found := _best_condition(left.filter("not pruning").filter(_covers(rule, values)), thresholds)):
            rule = (*rule, found[0])
        if not rule:
            break
        # Each shorter form of the rule is judged on labels that it did not grow on.
        forms = [rule[:k] for k in range(1, len(rule) + 1)]
        judged = left.filter("pruning").agg(*[F.count_if(_covers(f, values) & (F.col("poor") if poor else F.lit(True)))
                                             for f in forms for poor in (True, False)]).first()
        worth = [(judged[2 * k] - GOOD_COST * (judged[2 * k + 1] - judged[2 * k]), -k) for k in range(len(forms))]
        best, k = max(worth)
        if best < MIN_COVERED:
            break
        rules.append(forms[-k])
    return rules


def verdict(rules: list[Rule]) -> Column:
    """False from the first rule that covers a document, true when none does."""
    kept = F.when(F.lit(False), F.lit(True))
    for rule in rules:
        kept = kept.when(_covers(rule, rates()), F.lit(False))
    return kept.otherwise(F.lit(True))


def sample_labelled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """At most ``MAX_LABELLED`` documents with their ``quality``; the labels' size bounds the broadcast."""
    chosen = labels.select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(MAX_LABELLED)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """``docs`` with its statistics, ``base_failed`` and ``kept``.

    Texts of under 10 words, or with over a fifth of their words in repeated windows, fail the
    given rules; the others are kept unless a learned rule covers them.  ``text`` is left out.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (text_statistics(docs).drop("text").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & verdict(rules)))
