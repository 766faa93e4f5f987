"""Near-duplicate documents by SimHash fingerprints.

A text becomes the multiset of its shingles of three words. Bit ``i`` of its
64-bit fingerprint is set when it is set in more than half of the shingles'
hashes, so texts with much in common get fingerprints that differ in few bits.
Documents are linked when at most ``DIFFERENT_BITS`` bits differ, and linked
chains form a component.

Two differing bits touch at most two of the eight bytes, so linked fingerprints
share at least six bytes at equal positions. An inverted index holds the
fingerprints by positional bytes, and it counts shared bytes six at a time: there
is one list for every choice of six positions and the bytes there. A pair meets in
a list exactly when it reaches the count, and pairs below it are never formed. In
each list the pairs are tallied and verified bit by bit.

Members of one list differ in two bytes alone, so no list holds more than 65,536
fingerprints, whatever the size of the table. Equal fingerprints are one entry.
A list passes on a spanning tree of its links, not every pair.

Only the letters A to Z are lower-cased, and only ASCII white space parts words. A
null text counts as empty. A text of fewer than three words is one shingle, and
texts without words have the fingerprint zero and are alike. Each row gives one
row, also when ids repeat. A null id is returned, but names a component only where
no other id is in it (as null). Long texts are read in stretches of
``STRETCH_BYTES``. Extra columns are ignored, and an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.shared import documents
from balancete.operators.graph import components_of_links
from balancete.session import stored

WIDTH = 3
SEED = 42
DIFFERENT_BITS = 2
BYTES = 8
STRETCH_BYTES = 1 << 20
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_SPACE = b" \t\n\v\f\r"


def word_stretches(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words of a text, a stretch at a time. Each stretch but
    the first begins with the last ``WIDTH - 1`` words before it."""
    last: list[bytes] = []
    begin = 0
    while begin < len(text):
        end = min(begin + STRETCH_BYTES, len(text))
        while end < len(text) and text[end] not in _SPACE:
            end += 1
        words = last + text[begin:end].lower().split()
        begin = end
        if len(words) >= WIDTH or begin == len(text):
            yield words
            last = words[1 - WIDTH :]
        else:
            last = words


def fingerprint(text: bytes) -> int:
    """The unsigned 64-bit fingerprint of a text."""
    ones, total = np.zeros((BYTES, 8), np.int64), 0
    for words in word_stretches(text):
        if not words or (total and len(words) < WIDTH):
            continue
        shingles = zip(*(words[i:] for i in range(WIDTH))) if len(words) >= WIDTH else [words]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles]
        bytes_of = np.array(hashes, "<u8").view(np.uint8).reshape(-1, BYTES)
        for place in range(BYTES):
            ones[place] += np.bincount(bytes_of[:, place], minlength=256) @ _BITS
        total += len(hashes)
    return int(np.packbits(2 * ones.ravel() > total, bitorder="little").view("<u8")[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(t.as_buffer().to_pybytes()) for t in batch.column("text")], np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])


def linked_members(bits: np.ndarray, ends: np.ndarray, different: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the members of each list as all its links do. Lists
    stand one after another; ``ends`` holds for each member the end of its list."""
    left, right = [], []
    at, step = np.arange(len(bits)), 1
    while len(at := at[at + step < ends[at]]):
        change = bits[at] ^ bits[at + step]
        shared = (change.view(np.uint8).reshape(-1, BYTES) == 0).sum(axis=1)
        near = at[(shared >= BYTES - different) & (np.bitwise_count(change) <= different)]
        left.append(near)
        right.append(near + step)
        step += 1
    a, b = (np.concatenate(side) if side else np.zeros(0, np.int64) for side in (left, right))
    # Every member takes the first member that it reaches.
    first = np.arange(len(bits))
    while True:
        least = np.minimum(first[a], first[b])
        lower = first.copy()
        np.minimum.at(lower, a, least)
        np.minimum.at(lower, b, least)
        lower = lower[lower]
        if (lower == first).all():
            break
        first = lower
    joined = np.flatnonzero(first != np.arange(len(bits)))
    return bits[first[joined]], bits[joined]


def _list_links(different: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            ends = np.cumsum(members.value_lengths().to_numpy(zero_copy_only=False))
            bits = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
            sides = linked_members(bits, np.repeat(ends, np.diff(ends, prepend=0)), different)
            yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64)) for s in sides], ["a", "b"])

    return link


def positional_lists(prints: DataFrame, different: int = DIFFERENT_BITS) -> DataFrame:
    """The lists of the inverted index that hold two fingerprints or more."""
    masks = [
        reduce(int.__or__, (0xFF << 8 * place for place in kept)) for kept in combinations(range(BYTES), BYTES - different)
    ]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*[F.struct(F.lit(i).alias("places"), F.col("bits").bitwiseAND(m).alias("key")) for i, m in enumerate(signed)])
    posted = prints.select("bits", F.inline(keys))
    lists = posted.groupBy("places", "key").agg(F.collect_list("bits").alias("members"))
    return lists.where(F.size("members") > 1).select("members")


def similar_fingerprints(docs: DataFrame, different: int = DIFFERENT_BITS) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` (the fingerprint as a signed
    number) and ``component_id``, the smallest id linked to it, itself included."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    signed = stored(rows.mapInArrow(_fingerprints, "doc_id long, bits long"), "fingerprints")
    prints = stored(signed.groupBy("bits").agg(F.min("doc_id").alias("least")), "prints")
    links = positional_lists(prints, different).mapInArrow(_list_links(different), "a long, b long")
    found = components_of_links(docs.sparkSession, links)
    found = found.withColumnRenamed("node", "bits")
    classes = prints.join(found, "bits", "left").select("bits", "least", F.coalesce("component", "bits").alias("class"))
    smallest = classes.groupBy("class").agg(F.min("least").alias("component_id"))
    named = classes.join(smallest, "class").select("bits", "component_id")
    return signed.join(named, "bits").select("doc_id", "bits", "component_id")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and component of every stored document."""
    found = similar_fingerprints(documents(spark, source_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
