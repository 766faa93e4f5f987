"""The ledger load and the top-ten reports against the plain-Python version
in brute.py, on the landed tables and on their copy with odd rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest

import brute
from balancete.operators import ledger as ledger_ops
from balancete.operators import reports
from balancete.plans import loads
from balancete.plans.warehouse import EmptyRegistryError, MissingTableError, Warehouse
from balancete.sources import tables

AS_OF = dt.date(2025, 1, 1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def loaded(request, spark, data_root, scratch):
    source = f"{data_root}/{request.param}"
    if not os.path.isdir(source):
        pytest.skip(f"{source} is absent")
    wh = Warehouse(spark, f"{scratch}/load-{request.param}")
    raw_registry = tables.operator_registry(spark, source)
    raw_rows = tables.statement_rows(spark, source)
    loads.load_registry(raw_registry, wh)
    loads.load_ledger(raw_rows, wh)
    reg = brute.registry([r.asDict() for r in raw_registry.collect()])
    classified = brute.classify([r.asDict() for r in raw_rows.collect()], reg)
    return wh, reg, classified


def test_registry_matches_plain_python(loaded):
    wh, reg, _ = loaded
    got = {r.REGISTRO_ANS: (r.RAZAO_SOCIAL, r.CANONICAL_NAME) for r in wh.read("registry").collect()}
    assert got == reg


def test_ledger_matches_plain_python(loaded):
    wh, _, classified = loaded
    got = [tuple(r) for r in wh.read("ledger").select(*ledger_ops.LEDGER_COLUMNS).collect()]
    assert len(got) == len(set(got))
    assert set(got) == brute.ledger(classified)


def test_rejected_rows_match_plain_python(loaded):
    wh, _, classified = loaded
    got = {(r.FILE_PATH, r.LINE_NO): r.REASON for r in wh.read("rejected_rows").collect()}
    expected = {key: reason for key, (_, reason) in classified.items() if reason is not None}
    assert got == expected


def test_quality_report_laws(loaded):
    wh, _, classified = loaded
    report = wh.read("ledger_quality").collect()
    assert sum(r.STORED for r in report) == wh.read("ledger").count()
    for r in report:
        assert r.NULL_ID + r.UNREGISTERED + r.BAD_AMOUNT + r.LONG_DESCRIPTION + r.DUPLICATE + r.STORED == r.LINES
    assert sum(r.LINES for r in report) == len(classified)


@pytest.mark.parametrize("months,by_date", [(3, True), (12, True), (3, False), (12, False)])
def test_top_reports_match_plain_python(loaded, months, by_date):
    wh, reg, classified = loaded
    names = reports.registry_names(wh.read("registry"))
    got = reports.top_spenders(wh.read("ledger"), names, as_of=AS_OF, months=months, by_date=by_date)
    expected = brute.top_report(brute.ledger(classified), reg, AS_OF, months, by_date=by_date)
    assert [tuple(r) for r in got.collect()] == expected


def test_load_does_not_depend_on_partitioning(spark, loaded, scratch, data_root):
    wh, _, _ = loaded
    source = f"{data_root}/sf0.01"
    other = Warehouse(spark, f"{scratch}/repartitioned")
    loads.load_registry(tables.operator_registry(spark, source), other)
    shuffled = tables.statement_rows(spark, source).repartition(13).orderBy("reg_ans")
    loads.load_ledger(shuffled, other, buckets=3)
    first = Warehouse(spark, f"{scratch}/load-sf0.01")
    if not first.exists("ledger"):
        pytest.skip("first load not present")
    a = first.read("ledger").exceptAll(other.read("ledger")).count()
    b = other.read("ledger").exceptAll(first.read("ledger")).count()
    assert a == b == 0
    assert (
        first.read("rejected_rows").exceptAll(other.read("rejected_rows")).count() == 0
    )


def test_ledger_load_needs_registry(spark, scratch, data_root):
    wh = Warehouse(spark, f"{scratch}/no-registry")
    with pytest.raises(MissingTableError):
        loads.load_ledger(tables.statement_rows(spark, f"{data_root}/sf0.001"), wh)


def test_empty_registry_is_refused(spark, scratch):
    wh = Warehouse(spark, f"{scratch}/empty-registry")
    # Made-up registry lines whose ids are all unusable.
    raw = spark.createDataFrame(
        [("N/D", "1", "X"), (" ", "2", "Y")], "registro_ans string, cnpj string, razao_social string"
    )
    with pytest.raises(EmptyRegistryError):
        loads.load_registry(raw, wh)
    assert not wh.exists("registry")


def test_rerun_gives_same_tables(spark, scratch, data_root):
    source = f"{data_root}/sf0.001"
    wh = Warehouse(spark, f"{scratch}/rerun")
    for _ in range(2):
        loads.load_registry(tables.operator_registry(spark, source), wh)
        loads.load_ledger(tables.statement_rows(spark, source), wh)
        rows = sorted(map(tuple, wh.read("ledger").collect()), key=repr)
        if _ == 0:
            first = rows
    assert rows == first
