"""Pack tokenised documents into training sequences of a fixed window.

Every document is its token ids followed by the separator id. Stretches of a
whole window are sequences of their own. The remaining tails are packed by
length alone:

1. Count the tails of each length: at most ``window - 1`` numbers, whatever
   the size of the corpus.
2. List the combinations of two or three lengths that fill a window exactly,
   and solve for how often to repeat each, by non-negative least squares
   against the counts.
3. Round the repeats down to what the counts allow, the most used first.
4. Lay the tails that are left end to end and cut them at window borders.

So only the very last sequence needs padding. Tails are ranked within their
length across the cluster, and a rank tells a tail its sequence and offset,
so no task ever holds all documents of one length.

Null and empty texts are the separator alone. Texts of any length are read whole,
also those that hold long runs of white space. Rows that repeat a ``doc_id``
are packed separately. Extra columns are ignored, and an empty table gives an
empty result.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.shared import bucket_count, documents, hash_bucket, running_total
from balancete.session import stored

WINDOW = 1024
SEPARATOR = 0
# Pre-tokenisation of the byte-level vocabulary: contractions, words, numbers,
# other symbols, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# The fast tokeniser's expression engine gives up on much longer runs.
LONG_SPACE = re.compile(r"\s{10000}")


@lru_cache(maxsize=1)
def tokenizer(folder: str):
    """The 50k byte-level vocabulary in ``folder``. It gives the same ids as
    ``byte_bpe_50k.json`` beside it and is about five times faster to apply."""
    import tiktoken

    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


@lru_cache(maxsize=1)
def patient_tokenizer(folder: str):
    """The same vocabulary from ``byte_bpe_50k.json``: slower, for any text."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))


def token_ids(text: str, folder: str) -> list[int]:
    if LONG_SPACE.search(text):
        return patient_tokenizer(folder).encode(text, add_special_tokens=False).ids
    return tokenizer(folder).encode(text, allowed_special="all")


def tokenised(docs: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """Per row: ``doc_tokens``, the checksums of its whole windows, and the
    ids of its tail as little-endian 32-bit numbers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, checksums, tails = [], [], []
            for text in batch.column("text"):
                ids = token_ids(text.as_py() or "", folder)
                data = np.array([*ids, SEPARATOR], "<u4").tobytes()
                whole = len(data) // (4 * window) * 4 * window
                sizes.append(len(data) // 4)
                checksums.append([zlib.crc32(data[i : i + 4 * window]) for i in range(0, whole, 4 * window)])
                tails.append(data[whole:])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row"),
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(checksums, pa.list_(pa.int64())),
                    pa.array(tails, pa.binary()),
                ],
                ["row", "doc_id", "doc_tokens", "checksums", "tail"],
            )

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(encode, "row long, doc_id long, doc_tokens long, checksums array<long>, tail binary")


def window_fillings(window: int = WINDOW) -> np.ndarray:
    """Every two or three tail lengths, in ascending order, that add up to
    the window; a pair has 0 as its first length."""
    first, second = np.meshgrid(np.arange(window // 3 + 1), np.arange(1, window), indexing="ij")
    third = window - first - second
    fits = (first <= second) & (second <= third)
    return np.stack([first[fits], second[fits], third[fits]], axis=1)


def repeat_counts(counts: np.ndarray, fillings: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative least squares: how often to use each filling so that the
    used lengths come nearest to ``counts`` (indexed by length). Solved by
    multiplicative updates, which keep every value non-negative."""
    size = len(counts)
    target = counts.astype(np.float64)
    target[0] = 0.0

    def per_filling(x: np.ndarray) -> np.ndarray:
        return x[fillings].sum(axis=1)

    repeats = np.full(len(fillings), max(target.sum(), 1.0) / len(fillings))
    wanted = per_filling(target)
    for _ in range(steps):
        used = np.bincount(fillings.ravel(), np.repeat(repeats, 3), size)
        used[0] = 0.0
        repeats *= wanted / np.maximum(per_filling(used), 1e-12)
    return repeats


def packing_plan(counts: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Whole repeats of each filling within ``counts``: rows (length, first
    rank, last rank + 1, first sequence, offset), sorted by length and rank."""
    fillings = window_fillings(window)
    repeats = repeat_counts(counts, fillings)
    used = np.zeros(window, np.int64)
    rows, sequence = [], 0
    # Fillings with less than one repeat still get one while tails are left.
    for i in np.argsort(-repeats, kind="stable"):
        lengths = [int(n) for n in fillings[i] if n]
        fits = min((counts[n] - used[n]) // lengths.count(n) for n in lengths)
        times = int(min(fits, max(1, np.floor(repeats[i]))))
        if times <= 0:
            continue
        offset = 0
        for n in lengths:
            rows.append((n, used[n], used[n] + times, sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, folder: str | None = None, window: int = WINDOW) -> DataFrame:
    """One row per piece of a document: ``doc_id``, ``start`` (its document's
    ids before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. ``folder`` holds the
    vocabulary and defaults to the environment variable TOKENIZER_DIR."""
    tokens = stored(tokenised(docs, folder or os.environ["TOKENIZER_DIR"], window), "tokens")
    order = F.xxhash64("row")
    sizes = tokens.select(
        "row",
        (F.col("doc_tokens") % window).alias("length"),
        F.floor(F.col("doc_tokens") / window).alias("whole"),
        F.lit(1).alias("one"),
        F.lit(0).alias("all"),
        order.alias("order"),
    )
    histogram = sizes.groupBy("length").agg(F.count(F.lit(1)).alias("n"), F.sum("whole").alias("whole")).collect()
    counts = np.zeros(window, np.int64)
    for entry in histogram:
        counts[entry.length] = entry.n
    windows = sum(entry.whole for entry in histogram)
    plan = packing_plan(counts, window)
    packed = int((plan[plan[:, 4] == 0, 2] - plan[plan[:, 4] == 0, 1]).sum())
    used = np.zeros(window, np.int64)
    np.maximum.at(used, plan[:, 0], plan[:, 2])

    sizes = sizes.withColumn("bucket", hash_bucket(F.col("order"), bucket_count(int(counts.sum()))))
    numbered = running_total(sizes, ["all"], "bucket", ["order", "row"], "whole", "window")
    ranked = running_total(numbered, ["length"], "bucket", ["order", "row"], "one", "rank")
    placed_by_plan = F.get(F.lit(used.tolist()), F.col("length").cast("int"))
    left = F.when(F.col("rank") >= placed_by_plan, F.col("length")).otherwise(0)
    ranked = stored(ranked.withColumn("left", left), "ranks")
    laid = running_total(ranked, ["all"], "bucket", ["order", "row"], "left", "laid")

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lengths and ranks as one ascending number, to look up plan rows.
        edge = plan[:, 0] * (1 << 40) + plan[:, 1]
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
        for batch in batches:
            rows = []
            columns = [c.to_pylist() for c in batch.columns]
            for doc_id, size, checksums, tail, number, rank, left, laid in zip(*columns, strict=True):
                for i, checksum in enumerate(checksums):
                    rows.append((doc_id, i * window, window, checksum, size, number + i, 0))
                start, length = len(checksums) * window, len(tail) // 4
                if length and not left:
                    entry = plan[np.searchsorted(edge, length * (1 << 40) + rank, "right") - 1]
                    sequence = windows + int(entry[3]) + rank - int(entry[1])
                    rows.append((doc_id, start, length, zlib.crc32(tail), size, sequence, int(entry[4])))
                done = 0
                while left and done < length:
                    sequence, offset = divmod(laid + done, window)
                    part = min(length - done, window - offset)
                    checksum = zlib.crc32(tail[4 * done : 4 * (done + part)])
                    rows.append((doc_id, start + done, part, checksum, size, windows + packed + sequence, offset))
                    done += part
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    joined = tokens.join(laid.select("row", "window", "rank", "left", "laid"), "row")
    return joined.select("doc_id", "doc_tokens", "checksums", "tail", "window", "rank", "left", "laid").mapInArrow(
        pieces,
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long",
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored document packed into windows of 1024 tokens."""
    return pack_documents(documents(spark, source_dir))
