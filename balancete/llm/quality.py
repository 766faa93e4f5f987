"""Text quality by regularised quadratic discriminant analysis.

Every document becomes a few statistics of its whole text, each a rate per
word or per letter, drawn towards a usual value when the text is short, and
square-rooted so that rare things are told apart. Good and bad texts each get
a normal distribution over these statistics: the means and the covariance of
all labelled rows of the class, shrunk towards the diagonal of both classes.
The score is the probability of the good class, from the difference of the
two log densities; Mahalanobis distances use the Cholesky factor of each
covariance, inverted once.

Class moments are sums over all labelled rows, computed on the cluster; only
the sums reach the driver. Null and empty texts are texts without words and
get a score like any other. A null ``doc_id`` is never a training row. Rows
that repeat are scored each. If a class has no training rows, every score is
the share of good labels (0.5 without labels). Extra columns are ignored by
``scored_documents``, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from balancete.llm.shared import documents
from balancete.llm.shingles import blocks, word_hashes
from balancete.session import stored
from balancete.sources.tables import read_table

THRESHOLD = 0.3
SHRINKAGE = 0.1
# Words and letters that a text counts for at the usual rate, besides its own.
PRIOR_WORDS = 8.0
PRIOR_LETTERS = 40.0

STATISTICS = [
    "words",
    "letters_per_word",
    "repeats_per_word",
    "symbols_per_word",
    "exclamations_per_word",
    "bars_per_word",
    "stops_per_word",
    "breaks_per_word",
    "digits_per_letter",
    "capitals_per_letter",
]


def _members(characters: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(characters)] = True
    return table


_DIGITS = _members(b"0123456789")
_CAPITALS = _members(bytes(range(65, 91)))
_LETTERS = _CAPITALS | _members(bytes(range(97, 123))) | _members(bytes(range(0xC2, 0xF5)))
_SYMBOLS = _members(b"#$%&*+/<=>@[\\]^_`{}~")


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row per text with the values of ``STATISTICS``."""
    out = np.zeros((len(texts), len(STATISTICS)))
    for first, data, offsets in blocks(texts):

        def count(mask: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
            return np.diff(np.concatenate(([0], np.cumsum(mask)))[offsets]).astype(np.float64)

        hashes, before = word_hashes(data, offsets)
        words = np.diff(before).astype(np.float64)
        same = np.zeros(len(hashes), bool)
        same[1:] = hashes[1:] == hashes[:-1]
        same[before[:-1][before[:-1] < len(same)]] = False
        repeats = np.diff(np.concatenate(([0], np.cumsum(same)))[before])
        # Accented capitals of Latin-1 are the byte C3 and one of 80 to 9E.
        accented = np.zeros(len(data), bool)
        accented[1:] = (data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)
        letters = count(_LETTERS[data])

        def rate(n: np.ndarray, usual: float, per: np.ndarray = words, prior: float = PRIOR_WORDS) -> np.ndarray:
            return np.sqrt((n + usual * prior) / (per + prior))

        out[first : first + len(words)] = np.stack(
            [
                np.log1p(words),
                rate(letters, 5.0),
                rate(repeats, 0.01),
                rate(count(_SYMBOLS[data]), 0.01),
                rate(count(data == ord("!")), 0.01),
                rate(count(data == ord("|")), 0.01),
                rate(count((data == ord(".")) | (data == ord(","))), 0.15),
                rate(count(data == ord("\n")), 0.02),
                rate(count(_DIGITS[data]), 0.01, letters, PRIOR_LETTERS),
                rate(count(_CAPITALS[data] | accented), 0.03, letters, PRIOR_LETTERS),
            ],
            axis=1,
        )
    return out


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``x``, the statistics of the whole text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = text_statistics(batch.column("text"))
            ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.ListArray.from_arrays(ends, values.ravel())], ["doc_id", "x"]
            )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(measure, "doc_id long, x array<double>")


@dataclass
class Discriminant:
    """Means, inverted Cholesky factors and log weights of class 0 and 1."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets, strict=True):
            density.append(offset - 0.5 * np.square((x - mean) @ factor.T).sum(axis=1))
        return 1.0 / (1.0 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit_discriminant(training: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on rows (``x``, ``label`` 0 or 1) from sums per class."""
    size = len(STATISTICS)
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    x = [F.get("x", F.lit(i)) for i in range(size)]
    sums = training.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*[F.sum(v) for v in x]).alias("first"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("second"),
    )
    found = {int(row.label): row for row in sums.where("label IN (0, 1)").collect()}
    rows = sum(row.n for row in found.values())
    if len(found) < 2:
        good = 0.5 if not found else float(1 in found)
        odds = np.log(np.clip([1 - good, good], 1e-6, 1))
        return Discriminant(np.zeros((2, size)), np.zeros((2, size, size)), odds)
    means, covariances = [], []
    for label in (0, 1):
        mean = np.array(found[label].first) / found[label].n
        second = np.zeros((size, size))
        second[tuple(np.array(pairs).T)] = np.array(found[label].second) / found[label].n
        second = np.triu(second) + np.triu(second, 1).T
        means.append(mean)
        covariances.append(second - np.outer(mean, mean))
    common = sum(found[label].n * np.diag(covariances[label]) for label in (0, 1)) / rows
    factors, offsets = [], []
    for label in (0, 1):
        shrunk = (1 - shrinkage) * covariances[label] + np.diag(shrinkage * common + 1e-6)
        factor = np.linalg.inv(np.linalg.cholesky(shrunk))
        factors.append(factor)
        offsets.append(np.log(found[label].n / rows) + np.log(np.diag(factor)).sum())
    return Discriminant(np.array(means), np.array(factors), np.array(offsets))


def good_documents(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold`` under a model
    fitted on all of them that have a label. Texts are scored where they
    are read, without a shuffle."""
    marks = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    model = fit_discriminant(with_statistics(docs).join(marks, "doc_id"))

    @F.pandas_udf(DoubleType())
    def score(text: pd.Series) -> pd.Series:
        return pd.Series(model.score(text_statistics(pa.array(text, pa.large_binary()))))

    return docs.where(score(F.col("text").cast("binary")) >= threshold)


def scored_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``held_out`` (kept out of the
    training rows: CRC-32 of the id as text is a multiple of 5), ``score``
    and ``predicted`` (1 from ``THRESHOLD`` on)."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    measured = stored(with_statistics(docs), "statistics").withColumn("held_out", held_out)
    marks = labels.select("doc_id", F.col("quality").alias("label")).distinct()
    model = fit_discriminant(measured.where(~F.col("held_out")).join(marks, "doc_id"))

    @F.pandas_udf(DoubleType())
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

    scored = measured.select("doc_id", "held_out", score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every stored document."""
    return scored_documents(documents(spark, source_dir), read_table(spark, source_dir, "labels"))
