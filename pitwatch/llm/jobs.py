"""Jobs over a folder of landed tables: each reads its table and returns one row per document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwatch.llm import bpe, collocations, exact_dedup, language_id, mixing, near_dedup, packing, quality_rules, repeats, secrets, token_counts, url_filter
from pitwatch.llm.text import without_blanks
from pitwatch.sources.tables import read_table


def exact_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies among all documents, with the row that stays and a digest of the text."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    digest = F.sha2(without_blanks("text"), 256)
    return exact_dedup.mark_exact_copies(docs.withColumn("text_sha256", digest)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that each document gives to a mix of the sources by their target weights."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mix_sources(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every web page."""
    return url_filter.judge_urls(read_table(spark, base_dir, "pages"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of what they decode to."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    decoded = bpe.decode_ids(bpe.encode_texts(docs))
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as packed rows of token ids."""
    return packing.pack_documents(read_table(spark, base_dir, "documents"))


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, base_dir, "documents").withColumn("held_out", language_id.held_out())
    model = language_id.train(docs.filter("doc_id is not null and not held_out"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), model).drop("text")


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every document loses when passages of 400 bytes that occur elsewhere go."""
    docs = read_table(spark, base_dir, "documents")
    runs = F.col("removed")
    removed = F.aggregate(runs, F.lit(0).cast("long"), lambda total, run: total + run["last"] - run["first"])
    return repeats.remove_repeats(docs).select(
        "doc_id", (F.octet_length("kept_bytes") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size(runs).cast("long").alias("n_spans"), F.sha2("kept_bytes", 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by nine tenths."""
    return near_dedup.link_near_copies(read_table(spark, base_dir, "documents"), words=3, percent=90)


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text statistics of every document and whether given and learned rules keep it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labelled = quality_rules.sample_labelled(docs, read_table(spark, base_dir, "labels"))
    return quality_rules.judge_quality(docs, quality_rules.learn_rules(labelled)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document shows credentials, with a digest of the certain ones."""
    found = secrets.scan_secrets(read_table(spark, base_dir, "documents"))
    count = lambda kind: F.size(F.filter("certain", lambda s: s["kind"] == secrets.KINDS.index(kind))).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in secrets.CERTAIN],
                        F.sha2(secrets.spans_text(F.col("certain")), 256).alias("base_sha256"), secrets.spans_text(F.col("spans")).alias("spans"))


def token_totals(spark: SparkSession, base_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it passes a context of ``limit`` tokens."""
    counted = token_counts.count_tokens(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest collocations of each language."""
    return collocations.find_collocations(read_table(spark, base_dir, "documents"))
