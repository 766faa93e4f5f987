"""Stored tables stay right when several processes load the same source."""

from __future__ import annotations

import os
import subprocess
import sys

from balancete.plans import by_source, published

REPORT = """
import sys
from balancete.session import build_session
from balancete.plans import by_source
spark = build_session("local[2]", conf={"spark.sql.shuffle.partitions": "4", "spark.sql.warehouse.dir": sys.argv[2]})
spark.sparkContext.setLogLevel("OFF")
print([tuple(r) for r in by_source.top10_year(spark, sys.argv[1]).collect()])
"""


def test_two_processes_load_one_source(spark, small_dir, scratch):
    env = {**os.environ, "PYTHONPATH": os.pathsep.join(sys.path)}
    command = [sys.executable, "-c", REPORT, small_dir, f"{scratch}/shared-warehouse"]
    runs = [subprocess.Popen(command, env=env, stdout=subprocess.PIPE, text=True) for _ in range(2)]
    outputs = [run.communicate(timeout=600)[0].strip().splitlines()[-1] for run in runs]
    expected = str([tuple(r) for r in by_source.top10_year(spark, small_dir).collect()])
    assert outputs == [expected, expected]


def test_reload_keeps_tables_in_use(spark, small_dir):
    before = by_source.ensure_loaded(spark, small_dir).read("ledger")
    count = before.count()
    reloaded = by_source.run_standard_load(spark, small_dir)
    assert before.count() == reloaded.read("ledger").count() == count


def test_published_load_is_reused_until_input_changes(spark, small_dir, scratch):
    source = f"{scratch}/changing"
    registry = spark.read.parquet(f"{small_dir}/operator_registry.parquet")
    registry.write.parquet(f"{source}/operator_registry.parquet")
    first = by_source.ensure_registry(spark, source)
    assert by_source.ensure_registry(spark, source).root == first.root
    registry.limit(5).write.mode("append").parquet(f"{source}/operator_registry.parquet")
    assert by_source.ensure_registry(spark, source).root != first.root


def test_registry_reports_need_no_statements(spark, small_dir, scratch):
    source = f"{scratch}/registry-only"
    spark.read.parquet(f"{small_dir}/operator_registry.parquet").write.parquet(f"{source}/operator_registry.parquet")
    assert by_source.registry_name_collisions(spark, source).count() > 0


def test_unfinished_load_is_not_read(spark, small_dir):
    wh = published.new_load(spark, small_dir)
    spark.range(3).write.parquet(wh.path("ledger"))
    assert by_source.ensure_loaded(spark, small_dir).root != wh.root
