"""Language identification with error-correcting output codes.

Each language gets a codeword.  One binary classifier per bit, a naive Bayes model over hashed
byte trigrams, tells the languages with that bit set from the others.  A text goes to the
codeword with the least loss, where a bit counts by how well it separates that language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Buckets that trigrams are hashed to.
BUCKETS = 1 << 14
#: A best guess with a lower score is flagged as ambiguous.
CLEAR_SCORE = 0.6
UNKNOWN = "und"

# ASCII letters in lower case; other ASCII characters count as a blank; other bytes stay.
_FOLD = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint32)
_BLANK = 32 << 16 | 32 << 8 | 32


def trigram_counts(text: bytes | None) -> np.ndarray:
    """How often each bucket's trigrams occur in the whole text."""
    counts = np.zeros(BUCKETS)
    text = b" " + (text or b"") + b" "
    for start in range(0, len(text) - 2, 1 << 20):
        b = _FOLD[np.frombuffer(text[start:start + (1 << 20) + 2], np.uint8)]
        grams = b[:-2] << 16 | b[1:-1] << 8 | b[2:]
        grams = grams[grams != _BLANK] * np.uint32(0x9E3779B1)
        counts += np.bincount(grams >> 18, minlength=BUCKETS)
    return counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
            sums[lang] = sums.get(lang, 0) + trigram_counts(text)
    for lang, counts in sums.items():
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int32()), pa.array(counts[seen], pa.float64())],
            ["lang", "bucket", "n"])


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language; any two rows differ in about half of the bits."""
    size = 1 << languages.bit_length()
    bits = np.array([[(i & j).bit_count() % 2 for j in range(1, size)] for i in range(1, languages + 1)])
    return 1 - 2 * bits[:, bits.min(0) != bits.max(0)]


@dataclass(frozen=True)
class LanguageModel:
    """Bit classifiers (bucket x bit), codewords and expected margins (language x bit)."""

    languages: list[str]
    weights: np.ndarray
    codes: np.ndarray
    expected: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """The best language and its share of the belief, 0 to 1."""
        if len(self.languages) < 2:
            return (self.languages[0], 1.0) if self.languages else (UNKNOWN, 0.0)
        counts = trigram_counts(text)
        margins = counts.astype(np.float32) @ self.weights / max(counts.sum(), 1)
        # Margins count in units of what the language's own texts show on that bit.
        loss = np.logaddexp(0, -3 * self.codes * margins / self.expected)
        loss = (loss * self.expected).sum(1) / self.expected.sum(1)
        belief = np.exp(-8 * (loss - loss.min()))
        best = int(belief.argmax())
        return self.languages[best], float(belief[best] / belief.sum())


def train(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Learn from every row of ``labelled`` (``text`` and ``lang``); rows without a language are left out.

    What reaches the driver is one count per language and bucket.
    """
    counted = (labelled.filter("lang is not null").select("lang", "text")
               .mapInArrow(_count_batches, "lang string, bucket int, n double").groupBy("lang", "bucket").agg(F.sum("n").alias("n")))
    rows = counted.toPandas()
    languages = sorted(rows["lang"].unique())
    if len(languages) < 2:
        return LanguageModel(languages, *[np.zeros((0, 0))] * 3)
    counts = np.zeros((len(languages), BUCKETS))
    counts[np.searchsorted(languages, rows["lang"].to_numpy(str)), rows["bucket"]] = rows["n"]
    shares = (counts + smoothing) / (counts + smoothing).sum(1, keepdims=True)
    codes = codewords(len(languages))
    # Each language weighs the same in a bit's classifier, however many texts it has.
    one, other = (((codes == sign).T @ shares) / (codes == sign).sum(0)[:, None] for sign in (1, -1))
    weights = np.log(one / other).T
    expected = np.maximum(codes * (shares @ weights), 1e-3)
    return LanguageModel(languages, weights.astype(np.float32), codes, expected)


def _predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        letters = batch.column("has_letter__").to_pylist()
        found = [model.predict(text) if letter else (UNKNOWN, 0.0) for text, letter in zip(texts, letters)]
        kept = [(name, batch.column(name)) for name in batch.schema.names if name != "has_letter__"]
        yield pa.RecordBatch.from_arrays(
            [*[c for _, c in kept], pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64()),
             pa.array([f[1] < CLEAR_SCORE for f in found], pa.bool_())],
            [*[n for n, _ in kept], "lang_pred", "score", "ambiguous"])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``ambiguous``, from the whole ``text`` alone.

    A text that is missing or has no letter is ``und`` with score 0.  Columns of ``docs`` with
    the names of result columns are replaced.
    """
    docs = docs.drop("lang_pred", "score", "ambiguous")
    schema = T.StructType(docs.schema.fields).add("lang_pred", "string").add("score", "double").add("ambiguous", "boolean")
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("has_letter__", letter).mapInArrow(partial(_predict_batches, model=model), schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """One document in five, by its id, is kept to measure accuracy; one without an id is not."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))
