"""Exact deduplication by sorting the texts themselves.

Spark samples splitters and range-partitions the rows, each partition is
sorted externally, and equal texts end up side by side, where neighbours are
compared byte by byte. The sort key is the text's first bytes, then its
SHA-256 digest, then the id: splitters stay small however long the texts
are, and a group of copies larger than a partition is cut between ids, so no
task gets a whole large group.

A group that crosses a partition border is put together again from the first
and last run of each partition: a few rows per partition, whose texts are
compared in the same way.

Null text counts as empty. ``keep`` says whether the ``smallest`` or
``largest`` id of equal texts stays; a null id loses to any other. Of rows
that repeat both id and text one stays. Extra columns are ignored and an empty table
gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.shared import documents
from balancete.session import stored

PREFIX_BYTES = 16
RUN_COLUMNS = {
    "doc_id": pa.int64(),
    "text_sha256": pa.string(),
    "partition": pa.int32(),
    "run": pa.int64(),
    "leads": pa.bool_(),
    "head": pa.int64(),
    "size": pa.int64(),
    "edge": pa.binary(),
}
RUN_SCHEMA = (
    "doc_id long, text_sha256 string, partition int, run long, leads boolean, head long, size long, edge binary"
)
BATCH_ROWS = 10_000


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts of one sorted partition.

    Holds the ids of one run at a time, never its texts. The first row of
    the partition's first and last run carries the text for the border
    check."""
    rows: list[tuple] = []
    ids: list = []
    run, text, sha, partition = -1, None, None, 0

    def close(last: bool) -> None:
        edge = text if run == 0 or last else None
        for i, doc_id in enumerate(ids):
            rows.append((doc_id, sha, partition, run, i == 0, ids[0], len(ids), None if i else edge))

    def flush() -> pa.RecordBatch:
        arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), RUN_COLUMNS.values(), strict=True)]
        rows.clear()
        return pa.RecordBatch.from_arrays(arrays, list(RUN_COLUMNS))

    for batch in batches:
        for doc_id, other, digest, part in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if run < 0 or other != text:
                if ids:
                    close(last=False)
                    if len(rows) >= BATCH_ROWS:
                        yield flush()
                run, text, sha, partition, ids = run + 1, other, digest, part, []
            ids.append(doc_id)
    if ids:
        close(last=True)
        yield flush()


def duplicate_groups(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id`` (the row of its group
    that stays), ``group_size``, ``kept`` and ``text_sha256``."""
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    id_order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    text = F.coalesce("text", F.lit("")).cast("binary")
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    keyed = keyed.select(
        "doc_id",
        "text",
        F.substring("text", 1, PREFIX_BYTES).alias("head"),
        F.sha2("text", 256).alias("sha"),
    )
    key = ["head", "sha", id_order]
    ordered = keyed.repartitionByRange(*key).sortWithinPartitions(*key)
    ordered = ordered.select("doc_id", "text", "sha", F.spark_partition_id().alias("part"))
    runs = stored(ordered.mapInArrow(_runs, RUN_SCHEMA), "runs")

    # A few rows per partition: join the runs that meet at a border.
    edges = runs.where("edge IS NOT NULL")
    in_order = Window.orderBy("partition", "run")
    same = F.coalesce(F.lag("edge").over(in_order) == F.col("edge"), F.lit(False))
    begins = F.sum(F.when(same, 0).otherwise(1)).over(in_order)
    chain = Window.partitionBy("chain")
    joined = (
        edges.select("partition", "run", "head", "size", begins.alias("chain"))
        .select(
            "partition",
            "run",
            F.first("head").over(chain.orderBy("partition", "run")).alias("whole_head"),
            (F.row_number().over(chain.orderBy("partition", "run")) == 1).alias("begins"),
            F.sum("size").over(chain).alias("whole_size"),
            F.count(F.lit(1)).over(chain).alias("parts"),
        )
        .where("parts > 1")
        .drop("parts")
    )
    whole = runs.drop("edge").join(joined, ["partition", "run"], "left")
    # The head may be a null id, so the size tells whether the run was joined.
    alone = F.col("whole_size").isNull()
    return whole.select(
        "doc_id",
        F.when(alone, F.col("head")).otherwise(F.col("whole_head")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("leads") & F.coalesce("begins", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of identical documents; the largest id of each stays."""
    return duplicate_groups(documents(spark, source_dir), keep="largest")
