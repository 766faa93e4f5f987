"""Structured Streaming versions of the ledger load and the reports.

Statement rows arrive as files in a landing folder. Each micro-batch is
cleaned and checked exactly as the batch load does it, and then compared with what
earlier batches left beside the query's checkpoint or in the ledger: a line that
lands twice is dropped, and a passing row whose cleaned values are stored already
goes to the quarantine as ``duplicate``. This memory is Parquet on shared storage, so
it survives restarts and needs no executor's memory. A batch reads only the part of
it that has the batch's dates or its range of file names.

Sinks are written with ``foreachBatch`` into folders named by batch id and
overwritten when a batch is replayed, so after any number of stops and
restarts each row is stored once. Totals and the report are versioned
snapshots: version ``n`` is version ``n-1`` merged with batch ``n``'s
changes, and readers take the latest committed version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.operators import ledger as ledger_ops
from balancete.operators import reports
from balancete.plans.warehouse import list_names, path_exists
from balancete.session import stored

STATEMENT_SCHEMA = (
    "file_path string, line_no bigint, data string, reg_ans string, cd_conta_contabil string, "
    "descricao string, vl_saldo_inicial string, vl_saldo_final string"
)


def statement_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = 1) -> DataFrame:
    """Statement rows landed as Parquet files under ``landing_dir``; without
    ``max_files_per_trigger`` one batch takes all that are there."""
    reader = spark.readStream.schema(STATEMENT_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def _write_batch(rows: DataFrame, root: str, batch_id: int, *by: str) -> None:
    """Replace the folder of a batch, in few files: rebalancing gathers small
    partitions and splits large ones."""
    rows.hint("rebalance", *by).write.mode("overwrite").partitionBy(*by).parquet(_batch_path(root, batch_id))


def _earlier_batches(spark: SparkSession, root: str, batch_id: int) -> list[str]:
    """Folders of the batches before this one, so that a replay gives the same."""
    return [n for n in list_names(spark, root) if n.startswith("batch=") and int(n.split("=")[1]) < batch_id]


def unseen_lines(raw: DataFrame, lines_dir: str, batch_id: int) -> DataFrame:
    """The raw rows whose line no earlier batch has brought. Only lines of files that
    an earlier batch has brought too are compared."""
    spark = raw.sparkSession
    earlier = _earlier_batches(spark, lines_dir, batch_id)
    if not earlier:
        return raw
    seen = spark.read.schema("file_path string, line_no bigint").parquet(*[f"{lines_dir}/{n}" for n in earlier])
    files = seen.select("file_path").distinct().join(raw.select("file_path").distinct(), "file_path")
    again = F.coalesce(F.col("file_path").isin([r.file_path for r in files.collect()]), F.lit(False))
    left = raw.where(again).join(seen.where(again), ["file_path", "line_no"], "left_anti")
    return raw.where(~again).unionByName(left)


def split_by_stored(rows: DataFrame, ledger_dir: str, batch_id: int) -> tuple[DataFrame, DataFrame]:
    """Rows whose values earlier batches have not stored, and those they have.

    Hashes are compared first, so that of the stored rows only those with an equal hash
    move as a whole. ``rows`` is read several times."""
    spark = rows.sparkSession
    earlier = _earlier_batches(spark, ledger_dir, batch_id)
    if not earlier:
        return rows, rows.limit(0)
    # Named dates, as many as the calendar has at most, prune the partitions.
    dates = [r.DATA for r in rows.select("DATA").distinct().collect()]
    near = F.col("DATA").isin([d for d in dates if d]) | (F.col("DATA").isNull() & F.lit(None in dates))
    content = F.xxhash64(*ledger_ops.LEDGER_COLUMNS)
    before = read_ledger_batches(spark, ledger_dir, earlier).where(near).withColumn("_hash", content)
    shared = before.select("_hash").join(rows.select(content.alias("_hash")), "_hash", "left_semi").distinct()
    # Stored, their true size tells Spark how to join them. Stored rows are distinct.
    known = stored(before.join(stored(shared, "shared"), "_hash", "left_semi"), "known")
    known = known.select("_hash", *[F.col(c).alias(f"_{c}") for c in ledger_ops.LEDGER_COLUMNS])
    equal = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ledger_ops.LEDGER_COLUMNS]
    same = reduce(lambda a, b: a & b, equal, content == F.col("_hash"))
    return rows.join(known, same, "left_anti"), rows.join(known, same, "left_semi")


def start_batches(
    stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool
) -> StreamingQuery:
    """Start a query that hands each micro-batch to ``write``.

    Spark turns adaptive plans off in the session of a stream, because stateful
    operators need a fixed number of partitions. There are none here, so each batch is
    planned as the caller's session plans: a small one does not fill hundreds of tasks
    and files."""
    adaptive = stream.sparkSession.conf.get("spark.sql.adaptive.enabled")

    def write_planned(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.conf.set("spark.sql.adaptive.enabled", adaptive)
        write(batch, batch_id)

    writer = stream.writeStream.foreachBatch(write_planned).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_ledger_stream(
    stream: DataFrame,
    registry: DataFrame,
    ledger_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep a typed ledger (and a quarantine of rejected lines) current
    from a stream of statement rows."""
    side = ledger_ops.registered_ids(registry)
    lines_dir = f"{checkpoint}/lines"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        """Store the first row of each content; later ones are duplicates."""
        classified = ledger_ops.classify_statements(unseen_lines(batch, lines_dir, batch_id), side)
        # On shared storage, because a batch may hold more rows than memory.
        fresh = stored(classified, "fresh")
        new, repeated = split_by_stored(fresh.where("REASON IS NULL"), ledger_dir, batch_id)
        _write_batch(ledger_ops.stored_rows(new), ledger_dir, batch_id, "DATA")
        rejected = fresh.where("REASON IS NOT NULL").unionByName(repeated.withColumn("REASON", F.lit("duplicate")))
        _write_batch(ledger_ops.rejected_rows(rejected), quarantine_dir, batch_id)
        _write_batch(fresh.select("file_path", "line_no"), lines_dir, batch_id)

    return start_batches(stream, write_batch, checkpoint, available_now)


def read_ledger_batches(spark: SparkSession, ledger_dir: str, batches: list[str]) -> DataFrame:
    reader = spark.read.schema(ledger_ops.LEDGER_SCHEMA).option("basePath", ledger_dir)
    return reader.parquet(*[f"{ledger_dir}/{name}" for name in batches]).select(*ledger_ops.LEDGER_COLUMNS)


def read_stream_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger written by ``start_ledger_stream``."""
    if not path_exists(spark, ledger_dir):
        return spark.createDataFrame([], ledger_ops.LEDGER_SCHEMA)
    return spark.read.schema(ledger_ops.LEDGER_SCHEMA).parquet(ledger_dir).select(*ledger_ops.LEDGER_COLUMNS)


def category_totals(rows: DataFrame, names: DataFrame) -> DataFrame:
    """Rows and total per (canonical name, date) of ledger rows."""
    joined = rows.join(names, rows["REG_ANS"] == names["REGISTRO_ANS"])
    return joined.groupBy("CANONICAL_NAME", "DATA").agg(
        F.count(F.lit(1)).alias("ROWS"), F.sum("VL_SALDO_FINAL").alias("TOTAL")
    )


def latest_snapshot(spark: SparkSession, snapshot_dir: str) -> DataFrame | None:
    """The newest committed version under ``snapshot_dir``, or None."""
    versions = committed_versions(spark, snapshot_dir)
    return spark.read.parquet(f"{snapshot_dir}/version={versions[-1]}") if versions else None


def committed_versions(spark: SparkSession, snapshot_dir: str) -> list[int]:
    """Numbers of the snapshots that were written to the end, ascending."""
    numbers = sorted(int(n.split("=")[1]) for n in list_names(spark, snapshot_dir) if n.startswith("version="))
    return [n for n in numbers if path_exists(spark, f"{snapshot_dir}/version={n}/_SUCCESS")]


def start_category_totals(
    stream: DataFrame,
    registry: DataFrame,
    totals_dir: str,
    checkpoint: str,
    category: str = reports.DEFAULT_CATEGORY,
    report_dir: str | None = None,
    as_of: dt.date | str | None = None,
    months: int = 12,
    k: int = 10,
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain per-(canonical name, date) totals of one category; with
    ``report_dir``, also republish the top-``k`` report over ``months``
    up to ``as_of`` after every batch."""
    side, names = ledger_ops.registered_ids(registry), reports.registry_names(registry)
    rows_dir = f"{checkpoint}/rows"

    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = ledger_ops.accepted_rows(batch, side).where(F.col("DESCRICAO") == reports.category_value(category))
        new, _ = split_by_stored(stored(rows, "accepted"), rows_dir, batch_id)
        _write_batch(new, rows_dir, batch_id, "DATA")
        merged = category_totals(read_ledger_batches(spark, rows_dir, [f"batch={batch_id}"]), names)
        done = [v for v in committed_versions(spark, totals_dir) if v < batch_id]
        if done:
            both = spark.read.parquet(f"{totals_dir}/version={done[-1]}").unionByName(merged)
            merged = both.groupBy("CANONICAL_NAME", "DATA").agg(F.sum("ROWS").alias("ROWS"), F.sum("TOTAL").alias("TOTAL"))
        merged.write.mode("overwrite").parquet(f"{totals_dir}/version={batch_id}")
        if report_dir is not None:
            current = spark.read.parquet(f"{totals_dir}/version={batch_id}")
            top_from_totals(current, category, as_of, months, k).write.mode("overwrite").parquet(
                f"{report_dir}/version={batch_id}"
            )

    return start_batches(stream, merge, checkpoint, available_now)


def top_from_totals(
    totals: DataFrame,
    category: str = reports.DEFAULT_CATEGORY,
    as_of: dt.date | str | None = None,
    months: int = 12,
    k: int = 10,
) -> DataFrame:
    """The top-``k`` (name, date) report from maintained totals, with the
    same columns and order as ``reports.top_spenders``."""
    from balancete.functions import format_money_br, months_back
    from balancete.functions.dates import as_date

    cutoff = months_back(as_date(as_of), months)
    window = totals.where(F.col("DATA") >= cutoff).withColumnRenamed("CANONICAL_NAME", "OPERADORA")
    order = [F.col("TOTAL").desc(), F.col("OPERADORA").asc_nulls_last(), F.col("DATA").asc_nulls_last()]
    ranked = reports.ranked_top(window, order, k)
    return ranked.select(
        F.col("RANK").cast("int").alias("RANK"),
        "OPERADORA",
        format_money_br("TOTAL").alias("DESPESAS"),
        reports.category_value(category).alias("DESCRICAO"),
        "DATA",
    )
