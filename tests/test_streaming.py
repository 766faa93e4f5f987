"""Streaming ledger load and totals survive a stop and restart and end equal
to the batch results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from balancete.operators import reports
from balancete.plans import loads
from balancete.plans.warehouse import Warehouse
from balancete.sources import tables
from balancete.streaming import ledger_stream


@pytest.fixture(scope="module")
def setup(spark, scratch, data_root):
    source = f"{data_root}/sf0.001"
    wh = Warehouse(spark, f"{scratch}/stream")
    loads.load_registry(tables.operator_registry(spark, source), wh)
    loads.load_ledger(tables.statement_rows(spark, source), wh)
    rows = tables.statement_rows(spark, source)
    files = [r.file_path for r in rows.select("file_path").distinct().orderBy("file_path").collect()]
    return wh, rows, files


def _land(rows, files, landing):
    for i, f in enumerate(files):
        rows.where(F.col("file_path") == f).write.mode("overwrite").parquet(f"{landing}/part={i}")


def test_stream_ledger_restart(spark, setup):
    wh, rows, files = setup
    run = wh.path("run-ledger")
    half = len(files) // 2
    landing = f"{run}/landing"
    _land(rows, files[:half], landing)
    args = (wh.read("registry"), f"{run}/ledger", f"{run}/quarantine", f"{run}/checkpoint")
    ledger_stream.start_ledger_stream(ledger_stream.statement_stream(spark, landing), *args).awaitTermination()
    # The other files land, one file lands a second time, and the query
    # restarts from its checkpoint.
    for i, f in enumerate(files[half:], start=half):
        rows.where(F.col("file_path") == f).write.mode("overwrite").parquet(f"{landing}/part={i}")
    rows.where(F.col("file_path") == files[0]).write.mode("overwrite").parquet(f"{landing}/again")
    ledger_stream.start_ledger_stream(ledger_stream.statement_stream(spark, landing), *args).awaitTermination()
    got = ledger_stream.read_stream_ledger(spark, f"{run}/ledger")
    expected = wh.read("ledger")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    quarantined = spark.read.parquet(f"{run}/quarantine").select("FILE_PATH", "LINE_NO", "REASON")
    rejected = wh.read("rejected_rows").select("FILE_PATH", "LINE_NO", "REASON")
    other = "REASON != 'duplicate'"
    assert quarantined.where(other).exceptAll(rejected.where(other)).count() == 0
    assert rejected.where(other).exceptAll(quarantined.where(other)).count() == 0
    # Which copy comes first depends on arrival, their number does not.
    assert quarantined.count() == rejected.count()


def test_stream_ledger_and_totals_equal_batch(spark, setup):
    wh, rows, files = setup
    run = wh.path("run-totals")
    _land(rows, files, f"{run}/landing")
    stream = ledger_stream.statement_stream(spark, f"{run}/landing", max_files_per_trigger=2)
    q = ledger_stream.start_ledger_stream(
        stream, wh.read("registry"), f"{run}/ledger", f"{run}/quarantine", f"{run}/checkpoint"
    )
    q.awaitTermination()
    # Restarting with nothing new changes nothing.
    ledger_stream.start_ledger_stream(
        ledger_stream.statement_stream(spark, f"{run}/landing"),
        wh.read("registry"), f"{run}/ledger", f"{run}/quarantine", f"{run}/checkpoint",
    ).awaitTermination()
    got = ledger_stream.read_stream_ledger(spark, f"{run}/ledger")
    expected = wh.read("ledger")
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0

    ledger_stream.start_category_totals(
        ledger_stream.statement_stream(spark, f"{run}/landing"),
        wh.read("registry"), f"{run}/totals", f"{run}/tcheckpoint",
        report_dir=f"{run}/report", as_of="2025-01-01",
    ).awaitTermination()
    totals = ledger_stream.latest_snapshot(spark, f"{run}/totals").select("CANONICAL_NAME", "DATA", "ROWS", "TOTAL")
    names = reports.registry_names(wh.read("registry"))
    batch = reports.sum_by_name_date(wh.read("ledger"), names)
    assert totals.exceptAll(batch).count() == 0 and batch.exceptAll(totals).count() == 0
    report = ledger_stream.latest_snapshot(spark, f"{run}/report").drop("version").orderBy("RANK")
    top = reports.top_spenders(wh.read("ledger"), names, as_of="2025-01-01", months=12)
    assert [tuple(r) for r in report.collect()] == [tuple(r) for r in top.collect()]


def test_small_batches_fill_few_files(spark, setup):
    wh, rows, files = setup
    run = wh.path("run-files")
    _land(rows, files[:2], f"{run}/landing")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        ledger_stream.start_ledger_stream(
            ledger_stream.statement_stream(spark, f"{run}/landing"),
            wh.read("registry"), f"{run}/ledger", f"{run}/quarantine", f"{run}/checkpoint",
        ).awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    for name in ("ledger", "quarantine"):
        written = spark.read.option("recursiveFileLookup", "true").format("binaryFile").load(f"{run}/{name}/batch=*/")
        folders = F.regexp_extract("path", "^(.*)/", 1)
        assert written.where("path LIKE '%.parquet'").groupBy(folders).count().agg(F.max("count")).first()[0] <= 2


def test_only_files_that_came_before_are_compared(spark, scratch):
    lines_dir = f"{scratch}/seen-lines"
    schema = "file_path string, line_no bigint"
    spark.createDataFrame([("a.csv", 2), ("a.csv", 3)], schema).write.parquet(f"{lines_dir}/batch=0")
    new = spark.createDataFrame([("b.csv", 2)], schema)
    left = ledger_stream.unseen_lines(new, lines_dir, 1)
    assert "Join" not in left._jdf.queryExecution().optimizedPlan().toString()
    both = new.union(spark.createDataFrame([("a.csv", 3), ("a.csv", 4)], schema))
    assert {tuple(r) for r in ledger_stream.unseen_lines(both, lines_dir, 1).collect()} == {("b.csv", 2), ("a.csv", 4)}
