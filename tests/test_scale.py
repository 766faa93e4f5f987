"""Plans hold where one value, operator or chain covers many rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from balancete.operators import graph, ledger


def test_long_chains_form_one_component(spark):
    links = spark.createDataFrame([(i * 7919 % 301, (i + 1) * 7919 % 301) for i in range(300)], "a long, b long")
    found = graph.components_of_links(spark, links).collect()
    assert len(found) == 301 and {r.component for r in found} == {0}


def test_ledger_load_spreads_equal_balances(spark):
    """Zero balances of one operator and date, in many categories, and
    rejected lines with equal values reach many tasks."""
    rows = [("f/1T2024.csv", i, "2024-01-01", "1" if i % 2 else "x", f"CONTA {i}", "0,00", "0,00") for i in range(4000)]
    raw = spark.createDataFrame(
        rows, "file_path string, line_no long, data string, reg_ans string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    )
    registered = spark.createDataFrame([(1,)], "_registered_id int")
    classified = ledger.classify_statements(raw, registered, buckets=32)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = classified.groupBy(F.spark_partition_id().alias("task"), "REASON").count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    for reason in (None, "null_id"):
        counts = [r["count"] for r in tasks if r.REASON == reason]
        assert sum(counts) == 2000 and max(counts) < 700


def test_ledger_load_sorts_narrow_rows(spark):
    """The rows to sort start with their hash, and repeat no value that a typed
    column or the line's own columns hold."""
    rows = [("f/1T2024.csv", 1, "2024-01-01", "1", "CONTA", "0,00", "0,00"), ("f/1T2024.csv", 2, "x", "1", "CONTA", "0,00", "0,00")]
    raw = spark.createDataFrame(
        rows, "file_path string, line_no long, data string, reg_ans string, descricao string, vl_saldo_inicial string, vl_saldo_final string"
    )
    classified = ledger.classify_statements(raw, spark.createDataFrame([(1,)], "_registered_id int"))
    assert {r.line_no: r.raw_data for r in classified.collect()} == {1: None, 2: "x"}
    plan = classified._jdf.queryExecution().sparkPlan().toString()
    assert "struct(" not in plan
    sorts = [line for line in classified._jdf.queryExecution().executedPlan().toString().splitlines() if "Sort [" in line]
    assert "Sort [_hash#" in sorts[0]


def test_filters_run_before_copies_are_dropped(spark, small_dir):
    from balancete.plans import by_source

    plan = by_source.find_orphans(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate") < plan.index("Filter")


def test_tasks_that_drop_copies_hold_few_lines(spark, monkeypatch):
    from balancete.operators import ledger

    monkeypatch.setattr(ledger, "PART_LINES", 10)
    lines = spark.range(95).selectExpr("concat(id % 3, '.csv') AS file_path", "id AS line_no", "'1' AS reg_ans")
    side = spark.createDataFrame([(1,)], "_registered_id int")
    for found in (ledger.distinct_lines(lines.union(lines.limit(5)), "reg_ans"), ledger.keep_registered(lines, side)):
        assert found.count() == 95
        assert found.rdd.getNumPartitions() == 10
