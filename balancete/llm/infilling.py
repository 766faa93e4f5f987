"""Fill-in-the-middle training texts.

A text is cut into units, runs of ASCII letters or single other characters.
Two of its unit borders, drawn from a hash of its id, part it into a prefix, a
middle and a suffix. The middle moves to the end, behind markers, so that a
model that reads from left to right learns to fill a gap:

=====  ==================================
psm    ``<P>`` prefix ``<S>`` suffix ``<M>`` middle
spm    ``<S>`` suffix ``<P>`` prefix ``<M>`` middle
plain  the text as it is
=====  ==================================

All texts of a batch are cut at once with Arrow's compute functions: the units
become lists, the lists are flattened beside the number of their text, each unit
gets its place in the text and with it a role, and the units of one role are
joined again. Work is cut into stretches of about ``STRETCH_BYTES``; a longer
text is a stretch of its own.

A null text counts as empty. Empty texts, texts that hold a marker already and a
set share of the others stay plain. The draw depends on the id alone, so equal
ids (null ones too) draw alike, reruns agree, and each row gives one row. Extra
columns are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.shared import documents

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKER = "<[PSM]>"
STRETCH_BYTES = 1 << 20
# A run of letters, or the first byte of another character and the bytes that
# continue it.
UNIT = rb"[A-Za-z]+|[^A-Za-z\x80-\xbf][\x80-\xbf]*"
# Ends each unit; this byte stands in no UTF-8 text.
END = b"\xff"
NOTHING = pa.scalar(b"", pa.large_binary())


def joined_units(units: pa.Array, places: pa.Array, counts: pa.Array) -> pa.Array:
    """Join the units whose place is set, ``counts`` of them for each text."""
    ends = pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, pc.filter(units, places)), NOTHING)


def cut_texts(texts: pa.Array, first_draw: pa.Array, second_draw: pa.Array) -> tuple[pa.Array, ...]:
    """(number of units, prefix, middle, suffix) of each text."""
    lists = pc.split_pattern(pc.replace_substring_regex(texts, pattern=UNIT, replacement=b"\\0" + END), END)
    # Each list ends with an empty unit, so its length is the number of borders.
    borders = pc.list_value_length(lists).cast(pa.int64())
    one, other = (pa.array(draw.to_numpy() % borders.to_numpy()) for draw in (first_draw, second_draw))
    begin, end = pc.min_element_wise(one, other), pc.max_element_wise(one, other)
    units, text = pc.list_flatten(lists), pc.list_parent_indices(lists)
    before = pc.subtract(pc.cumulative_sum(borders), borders)
    place = pc.subtract(pa.array(np.arange(len(units))), pc.take(before, text))
    in_prefix = pc.less(place, pc.take(begin, text))
    in_suffix = pc.greater_equal(place, pc.take(end, text))
    in_middle = pc.invert(pc.or_(in_prefix, in_suffix))
    return (
        pc.subtract(borders, 1),
        joined_units(units, in_prefix, begin),
        joined_units(units, in_middle, pc.subtract(end, begin)),
        joined_units(units, in_suffix, pc.subtract(borders, end)),
    )


def stretches(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Successive slices of a batch, each of about ``STRETCH_BYTES`` of text."""
    ends = np.cumsum(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(ends):
        read = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, read + STRETCH_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def _rearranged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def characters(piece: pa.Array) -> pa.Array:
        return pc.utf8_length(piece.cast(pa.large_string())).cast(pa.int64())

    def mark(text: str) -> pa.Scalar:
        return pa.scalar(text.encode(), pa.large_binary())

    for batch in batches:
        for part in stretches(batch, "text"):
            texts, form = part.column("text").cast(pa.large_binary()), part.column("form")
            n, prefix, middle, suffix = cut_texts(texts, part.column("first_draw"), part.column("second_draw"))
            before, after = [mark(PREFIX), prefix], [mark(SUFFIX), suffix]
            psm = pc.binary_join_element_wise(*before, *after, mark(MIDDLE), middle, NOTHING)
            spm = pc.binary_join_element_wise(*after, *before, mark(MIDDLE), middle, NOTHING)
            plain = pc.equal(form, "plain")
            output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, "psm"), psm, spm))
            none = pa.scalar(None, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    n,
                    form,
                    pc.if_else(plain, none, characters(prefix)),
                    pc.if_else(plain, none, characters(middle)),
                    output.cast(pa.large_string()).cast(pa.string()),
                ],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )


def fill_in_middle(docs: DataFrame, seed: int = 1, percent: int = 90, suffix_first: int = 20) -> DataFrame:
    """Rearrange ``percent`` of the texts, and of those ``suffix_first`` percent
    as ``spm``. One row per document: ``doc_id``, ``n`` (units), ``form``,
    ``prefix_chars`` and ``middle_chars`` (null if plain) and ``output``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(i: int) -> Column:
        return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")

    text = F.coalesce("text", F.lit(""))
    plain = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE) | (draw(2) % 100 >= percent)
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        draw(0).alias("first_draw"),
        draw(1).alias("second_draw"),
        F.when(plain, "plain").when(draw(3) % 100 < suffix_first, "spm").otherwise("psm").alias("form"),
    )
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"
    return rows.mapInArrow(_rearranged, schema)


def restored_text(output: str = "output", form: str = "form") -> Column:
    """The original text of a rearranged one. Markers stand in it once each."""
    parts = F.split(output, MARKER)
    return (
        F.when(F.col(form) == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(F.col(form) == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(F.col(output))
    )


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Arrangement of every stored document, with digests of the rearranged
    text and of the text restored from it."""
    made = fill_in_middle(documents(spark, source_dir))
    return made.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored_text().cast("binary"), 256).alias("restored_sha256"),
    )
