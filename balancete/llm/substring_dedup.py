"""Remove every long byte string that occurs more than once in the corpus.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts
anywhere else, in another document or at another place of the same one.

Long strings are compared column by column over many documents at once. The
column-wise construction of a collection's Burrows-Wheeler transform inserts
one symbol per document each round and keeps the documents in the order of
what was read so far, with the length that neighbours have in common. Over
whole documents it takes as many rounds as the longest has bytes, each over the
whole collection. Here it runs over short stretches that can repeat at all, and
that are already aligned:

1. Every window of ``LENGTH`` bytes names the least hash among its
   ``GRAM``-byte strings. Equal windows name the same string at the same
   place, so a repeated window shows as a repeated name. Names that occur once
   are done.
2. The surroundings of a name hold all windows that can contain it. Equal
   surroundings repeat as a whole and count as one. Different surroundings of
   one name are laid side by side at that name.
3. The rounds go through these columns and keep order and common lengths. A
   common length of ``LENGTH`` or more marks a repeated window.

The rows of one name are sorted next to each other by Spark's external sort
and read in sequence, a bounded number at a time. Where a name has more
different surroundings than ``GROUP_ROWS``, its windows are counted one by one
across the cluster instead.

Null texts count as empty. Texts shorter than ``LENGTH`` bytes lose nothing.
Rows that repeat id and text repeat each other's strings. Extra columns are
ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.shared import documents
from balancete.llm.shingles import blocks, mixed, prefix_sums
from balancete.session import stored

LENGTH = 400
GRAM = 64
GROUP_ROWS = 1 << 16
# Rows whose columns are read together.
BATCH_ROWS = 1 << 14
# Rows whose symbols are put into columns at a time.
PLACED_ROWS = 1 << 9


def sliding(values: np.ndarray, width: int, pick: np.ufunc, fill: int) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``width`` successive values."""
    n = len(values)
    padded = np.full(-(-n // width) * width, fill, values.dtype)
    padded[:n] = values
    parts = padded.reshape(-1, width)
    ahead = pick.accumulate(parts, axis=1).ravel()
    behind = pick.accumulate(parts[:, ::-1], axis=1)[:, ::-1].ravel()
    return pick(behind[: n - width + 1], ahead[width - 1 : n])


def named_places(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """(text, place, name, surroundings, left, right) of every name in every
    text: its hash, the hash of its surroundings, and how far they reach."""
    most = np.iinfo(np.uint64).max
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none.astype(np.uint64), none.astype(np.uint64), none, none
    sums, back = prefix_sums(data)

    def hashed(begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mixed((sums[end] - sums[begin]) * back[begin])

    grams = hashed(slice(0, len(data) - gram + 1), slice(gram, None))
    size = np.diff(offsets)
    inside = np.zeros(len(data) + 1, np.int32)
    long = size >= length
    np.add.at(inside, offsets[:-1][long], 1)
    np.add.at(inside, offsets[1:][long] - length + 1, -1)
    windows = np.cumsum(inside[: len(data) - length + 1]) > 0
    width = length - gram + 1
    least = np.where(windows, sliding(grams, width, np.minimum, most), np.uint64(0))
    # A string is named when a window around it has it as its least.
    room = np.zeros(len(grams) + width - 1, np.uint64)
    room[width - 1 : width - 1 + len(least)] = least
    place = np.flatnonzero((sliding(room, width, np.maximum, 0) == grams) & (grams > 0))
    text = np.searchsorted(offsets, place, "right") - 1
    left = np.minimum(place - offsets[text], length - gram)
    right = np.minimum(offsets[text + 1] - place, length)
    around = mixed(hashed(place - left, place + right) + (left * (length + 1) + right).astype(np.uint64))
    return text, place - offsets[text], grams[place], around, left, right


def _named(length: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in blocks(batch.column("text")):
                text, place, grams, around, left, right = named_places(data, offsets, length, gram)
                ids = batch.column("id").take(pa.array(text + first))
                content = batch.column("content").take(pa.array(text + first))
                columns = [ids, content, pa.array(place), pa.array(grams.view(np.int64)), pa.array(around.view(np.int64))]
                names = ["id", "content", "place", "name", "around", "left", "right"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(left), pa.array(right)], names)

    return name


def side_by_side(data: np.ndarray, offsets: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Symbols by column and row; row ``i`` starts at column ``begin[i]``. The places
    of a few rows at a time are listed, as they take many times the room of the text."""
    size = np.diff(offsets)
    columns = np.zeros((int((begin + size).max()), len(begin)), np.uint8)
    for first in range(0, len(begin), PLACED_ROWS):
        last = min(first + PLACED_ROWS, len(begin))
        row = np.repeat(np.arange(first, last), size[first:last])
        at = np.arange(offsets[first], offsets[last])
        columns[at - offsets[row] + begin[row], row] = data[at]
    return columns


def repeated_columns(group: np.ndarray, columns: np.ndarray, begin: np.ndarray, end: np.ndarray, length: int) -> tuple:
    """First and last column + 1 of the repeated windows of each row.

    ``columns[k]`` holds the symbol of every row in column ``k``; a row has
    symbols from ``begin`` to ``end``. Rows of one group stand together.
    ``order`` lists the rows by group and by their reversed text so far, and
    ``since[i]`` is the column from which rows ``order[i - 1]`` and
    ``order[i]`` agree."""
    rows = len(group)
    low, high = np.full(rows, len(columns)), np.zeros(rows, np.int64)
    order, since = np.arange(rows), np.zeros(rows + 1, np.int64)
    for k, column in enumerate(columns):
        present = (begin[order] <= k) & (k < end[order])
        key = group[order] * 257 + np.where(present, column[order].astype(np.int64), 256)
        if (key[1:] < key[:-1]).any():
            move = np.argsort(key, kind="stable")
            before, after = move[:-1], move[1:]
            # Common since the latest start between the two old places.
            spans = np.stack([np.minimum(before, after) + 1, np.maximum(before, after) + 1], axis=1).ravel()
            since[1:rows] = np.maximum.reduceat(since, spans)[::2]
            order, key = order[move], key[move]
        apart = key[1:] != key[:-1]
        since[1:rows][apart | (key[1:] % 257 == 256)] = k + 1
        since[0] = since[rows] = k + 1
        found = order[k + 1 - np.minimum(since[:-1], since[1:]) >= length]
        low[found] = np.minimum(low[found], k + 1 - length)
        high[found] = k + 1
    return low, high


def _compared(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the surroundings of each name; rows come sorted by name."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        group = np.unique(rows["name"].to_numpy(), return_inverse=True)[1]
        body = pa.concat_arrays(rows["body"].chunks).cast(pa.large_binary())
        offsets = np.frombuffer(body.buffers()[1], np.int64)[body.offset : body.offset + len(body) + 1]
        data = np.frombuffer(body.buffers()[2], np.uint8)
        begin = rows["begin"].to_numpy()
        columns = side_by_side(data, offsets, begin)
        low, high = repeated_columns(group, columns, begin, begin + np.diff(offsets), length)
        found = high > 0
        values = [rows["name"].to_numpy(), rows["around"].to_numpy(), low, high]
        return pa.RecordBatch.from_arrays([pa.array(v[found]) for v in values], ["name", "around", "low", "high"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            if not len(batch):
                continue
            waiting.append(pa.Table.from_batches([batch]))
            if sum(map(len, waiting)) >= BATCH_ROWS:
                rows = pa.concat_tables(waiting)
                names = rows["name"].to_numpy()
                # The last name may go on in the next batch.
                cut = int(np.flatnonzero(names != names[-1])[-1]) + 1 if names[0] != names[-1] else 0
                if cut:
                    yield compare(rows.slice(0, cut))
                waiting = [rows.slice(cut)]
        if waiting:
            yield compare(pa.concat_tables(waiting))

    return read


def compared_windows(bodies: DataFrame, length: int) -> DataFrame:
    """The same for names with any number of surroundings: every window is a
    row of its own, counted by place and content."""
    starts = F.sequence("begin", F.col("begin") + F.octet_length("body") - length)
    windows = bodies.select("name", "around", "begin", "body", F.explode(starts).alias("low"))
    content = F.sha2(F.substring("body", F.col("low") - F.col("begin") + 1, F.lit(length)), 256)
    windows = windows.select("name", "around", "low", content.alias("window"))
    repeated = windows.groupBy("name", "low", "window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    found = windows.join(repeated, ["name", "low", "window"], "left_semi").groupBy("name", "around")
    return found.agg(F.min("low").alias("low"), (F.max("low") + length).alias("high"))


def _removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans of each text: removed bytes, runs, digest of the rest, the rest."""
    for batch in batches:
        results = []
        for text, spans in zip(batch.column("text"), batch.column("spans"), strict=True):
            data, rest, removed, runs, stop = memoryview(text.as_py()), bytearray(), 0, 0, 0
            for begin, end in sorted((span["begin"], span["end"]) for span in spans.as_py() or ()):
                if begin > stop or not runs:
                    rest += data[stop:begin]
                    runs, stop = runs + 1, begin
                removed += max(end - stop, 0)
                stop = max(stop, end)
            rest += data[stop:]
            results.append((len(data), removed, runs, hashlib.sha256(rest).hexdigest(), rest.decode(errors="replace")))
        types = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = zip(*results, strict=True) if results else [()] * len(types)
        arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays], names)


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH, group_rows: int = GROUP_ROWS) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (runs of removed bytes), and what is left: ``kept_sha256`` of its
    bytes, and ``text``, in which a character that lost some of its bytes is shown as
    U+FFFD."""
    gram = min(GRAM, length)
    text = F.coalesce("text", F.lit("")).cast("binary")
    key = [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63))).alias("id"), F.xxhash64(text).alias("content")]
    texts = docs.select(*key, text.alias("text"))
    named = stored(
        texts.mapInArrow(
            _named(length, gram),
            "id long, content long, place long, name long, around long, left long, right long",
        ),
        "names",
    )
    # Stored first, so that the join has a shuffle of its own, in which Spark
    # splits a name that fills many rows.
    again = named.groupBy("name").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("name")
    again = stored(again, "frequent-names")
    repeated = stored(named.join(again, "name", "left_semi"), "repeated-names")
    documents_met = repeated.select("id", "content").distinct()
    met = texts.join(documents_met, ["id", "content"], "left_semi").groupBy("id", "content").agg(F.first("text").alias("text"))
    met = stored(met, "texts")

    # One row per name and surroundings, and one place to read them.
    place = F.struct("id", "content", "place", "left", "right")
    kinds = repeated.groupBy("name", "around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("at"))
    kinds = stored(kinds, "surroundings")
    sizes = kinds.groupBy("name").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    sizes = stored(sizes, "group-sizes")
    wanted = kinds.join(sizes, "name").select("name", "around", "kinds", "at.*")
    wanted = wanted.groupBy("id", "content").agg(
        F.collect_list(F.struct("name", "around", "kinds", "place", "left", "right")).alias("wanted")
    )
    bodies = met.join(wanted, ["id", "content"]).select(
        F.explode(
            F.transform(
                "wanted",
                lambda w: F.struct(
                    w["name"].alias("name"),
                    w["around"].alias("around"),
                    w["kinds"].alias("kinds"),
                    (F.lit(length - gram) - w["left"]).alias("begin"),
                    F.substring("text", w["place"] - w["left"] + 1, w["left"] + w["right"]).alias("body"),
                ),
            )
        ).alias("b")
    )
    bodies = stored(bodies.select("b.*"), "bodies")
    few = bodies.where(F.col("kinds") <= group_rows).repartition("name").sortWithinPartitions("name")
    partly = few.select("name", "around", "begin", "body").mapInArrow(
        _compared(length), "name long, around long, low long, high long"
    )
    partly = partly.unionByName(compared_windows(bodies.where(F.col("kinds") > group_rows), length))

    # Surroundings that occur twice repeat as a whole.
    start = F.lit(length - gram)
    whole = kinds.where("n > 1").select(
        "name", "around", (start - F.col("at.left")).alias("low"), (start + F.col("at.right")).alias("high")
    )
    ranges = whole.unionByName(partly.join(whole, ["name", "around"], "left_anti"))
    spans = repeated.join(ranges, ["name", "around"]).groupBy("id", "content").agg(
        F.collect_set(
            F.struct(
                (F.col("place") - start + F.col("low")).alias("begin"), (F.col("place") - start + F.col("high")).alias("end")
            )
        ).alias("spans")
    )
    # Whole texts move once here, to the few numbers that cut them.
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), *key, text.alias("text"))
    return rows.join(spans, ["id", "content"], "left").select("doc_id", "text", "spans").mapInArrow(
        _removed, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    )


def substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What every stored document loses when strings of 400 bytes that occur
    twice are removed."""
    return remove_repeated_strings(documents(spark, source_dir))
