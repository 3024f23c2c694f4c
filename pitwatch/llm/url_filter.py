"""Filter web addresses by rules and, where no rule fits, by a character language model.

Two smoothed Markov models are counted from the addresses that the rules accept and reject.
Each mixes orders 3 to 0, trusting a long context as far as it was seen.  An address is judged
by its mean log-likelihood ratio per character against a threshold calibrated on addresses
that the counts leave out.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: (rule, verdict): a host with its subdomains, then the start of a path.
RULES = (
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
)

#: Longest context of the models.
ORDER = 3
#: Addresses are read in 32 symbols: letters, one for all digits, four marks and one for the rest.
#: A model so has 32 ** 4 grams at most, about a million short rows, which bounds its broadcast.
OTHER = "~"
SYMBOLS = 32
#: How many sightings of a context weigh as much as the next shorter context.
BACKOFF = 2.0
#: Share of the judged addresses kept for the threshold: one in this many.
CALIBRATION_FOLD = 5


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path; both empty without ``://`` or address."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = [F.coalesce(F.regexp_extract(url, pattern, k), F.lit("")) for k in (1, 2)]
    return F.translate(part[0], string.ascii_uppercase, string.ascii_lowercase), part[1]


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]] = RULES) -> tuple[Column, Column]:
    """The longest rule that fits and its verdict; null where none does."""
    fits = []
    for rule, verdict in sorted(rules, key=lambda r: -len(r[0])):
        site, slash, start = rule.partition("/")
        on_site = (host == site) | host.endswith("." + site)
        fits.append((on_site & path.startswith(slash + start), rule, verdict))
    return (F.coalesce(*[F.when(fit, F.lit(rule)) for fit, rule, _ in fits]),
            F.coalesce(*[F.when(fit, F.lit(verdict)) for fit, _, verdict in fits]))


def _grams(host: Column, path: Column) -> Column:
    """Every symbol of the address with the three before it; ``^`` stands before the start."""
    lower = F.lower(F.concat(host, path))
    symbols = F.regexp_replace(F.regexp_replace(lower, "[0-9]", "0"), "[^a-z0/.-]", OTHER)
    padded = F.concat(F.lit("^" * ORDER), symbols)
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(symbols), F.lit(1))),
                       lambda i: F.substring(padded, i, F.lit(ORDER + 1)))


def _likelihood(count: str) -> Column:
    """Smoothed probability of a gram's last symbol after its context, from the gram counts."""
    def seen(start: int, length: int) -> Column:
        part = F.substring("gram", start, length) if length else F.lit("")
        return F.sum(count).over(Window.partitionBy(part))

    def longer(shorter: Column, order: int) -> Column:
        start = ORDER + 1 - order
        return (seen(start, order + 1) + BACKOFF * shorter) / (seen(start, order) + BACKOFF)

    return reduce(longer, range(ORDER + 1), F.lit(1.0 / SYMBOLS))


def score_urls(judged: DataFrame) -> DataFrame:
    """Mean log-likelihood ratio of each distinct ``url``; above 0 it looks accepted.

    ``judged`` has url, host, path and ``rule_verdict`` (allow, block or null).
    """
    urls = judged.filter("url is not null").select("url", "host", "path", "rule_verdict").distinct()
    learned = F.pmod(F.xxhash64("url"), F.lit(CALIBRATION_FOLD)) != 0
    grams = urls.select("url", "rule_verdict", learned.alias("learned"), F.explode(_grams(F.col("host"), F.col("path"))).alias("gram"))
    counted = grams.groupBy("gram").agg(*[
        F.count(F.when(F.col("learned") & (F.col("rule_verdict") == verdict), 1)).alias(verdict)
        for verdict in ("allow", "block")])
    ratios = counted.select("gram", (F.log(_likelihood("allow")) - F.log(_likelihood("block"))).alias("ratio"))
    return (grams.join(F.broadcast(ratios), "gram").groupBy("url")
            .agg(F.avg("ratio").alias("score"), F.first("rule_verdict").alias("rule_verdict"),
                 F.first("learned").alias("learned")))


def calibrated_threshold(scored: DataFrame) -> DataFrame:
    """One row: the score that best parts held-out accepted from rejected addresses, else 0."""
    step = 0.02  # scores lie within the logarithms of the smoothed odds, so the bins are few
    bins = (scored.filter("not learned and rule_verdict is not null")
            .groupBy(F.floor(F.col("score") / step).alias("bin"))
            .agg(*[F.count(F.when(F.col("rule_verdict") == v, 1)).alias(v) for v in ("allow", "block")]))
    every = Window.partitionBy(F.lit(0))
    upward = every.orderBy("bin").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    downward = every.orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    right = (F.try_divide(F.sum("allow").over(upward), F.sum("allow").over(every))
             + F.try_divide(F.coalesce(F.sum("block").over(downward), F.lit(0)), F.sum("block").over(every)))
    # Among equally good scores the one nearest to even odds.
    return (bins.withColumn("right", right).filter("right is not null")
            .agg(F.coalesce(F.max_by(F.col("bin") * step, F.struct("right", -F.abs("bin"))), F.lit(0.0)).alias("threshold")))


def judge_urls(pages: DataFrame) -> DataFrame:
    """``page_id``, host, path, rule, verdict and score of every page's ``url``.

    The verdict is that of the longest fitting rule, else that of the language models.  An
    address that is missing has no score and is blocked; one without a host is scored on what
    an empty address looks like.  Repeated rows get equal results; an empty table gives none.
    """
    host, path = split_url(F.col("url"))
    parts = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    rule, verdict = fitting_rule(F.col("host"), F.col("path"))
    judged = parts.withColumns({"rule": rule, "rule_verdict": verdict})
    scored = score_urls(judged)
    threshold = calibrated_threshold(scored).scalar()
    learned = F.when(F.col("score") >= threshold, F.lit("allow")).otherwise(F.lit("block"))
    return (judged.join(scored.select("url", "score"), "url", "left")
            .select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "score"))
