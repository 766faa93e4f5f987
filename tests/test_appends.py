"""Appending to and merging into stored tables."""

from __future__ import annotations

import itertools
from collections import Counter
from decimal import Decimal

import pytest

import brute
from balancete.plans import appends, by_source
from balancete.plans.warehouse import Warehouse
from balancete.sources import tables




@pytest.fixture
def wh(spark, scratch, request):
    return Warehouse(spark, f"{scratch}/{request.node.name}")


def test_append_by_name_and_retry(spark, wh):
    def rows(name, *values):
        return spark.sql("SELECT 1").selectExpr(
            f"inline(array({', '.join(f'named_struct({chr(39)}file{chr(39)}, {chr(39)}{name}{chr(39)}, {chr(39)}reg_ans{chr(39)}, {v}L)' for v in values)}))"
        )

    first, second = rows("a/1T2024.csv", 1, 1, 2), rows("b", 2)
    appends.append_table(wh, "ledger_appended", first, "file")
    appends.append_table(wh, "ledger_appended", second, "file")
    for again in (first, second, first.unionByName(second)):
        got = appends.append_table(wh, "ledger_appended", again, "file")
    assert sorted(r.REG_ANS for r in got.collect()) == [1, 1, 2, 2]
    assert got.columns == ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL", "VL_SALDO_INICIAL", "DATA"]
    assert got.where("DATA IS NOT NULL OR DESCRICAO IS NOT NULL").isEmpty()


def test_a_failed_append_stores_nothing(spark, wh):
    good = spark.createDataFrame([("a", 1)], "file string, REG_ANS int")
    appends.append_table(wh, "ledger_appended", good, "file")
    with pytest.raises(appends.UnknownColumnError):
        appends.append_table(wh, "ledger_appended", good.selectExpr("'b' AS file", "REG_ANS", "1 AS UF"), "file")
    broken = spark.range(100, numPartitions=4).selectExpr("'b' AS file", "IF(id = 99, raise_error('stopped'), id) AS REG_ANS")
    with pytest.raises(Exception, match="stopped"):
        appends.append_table(wh, "ledger_appended", broken, "file")
    assert wh.read("ledger_appended").count() == 1


@pytest.fixture(params=["sf0.001", "odd"])
def landed(request, spark, data_root):
    source = f"{data_root}/{request.param}"
    registry = brute.registry([r.asDict() for r in tables.operator_registry(spark, source).collect()])
    lines = [r.asDict() for r in tables.statement_rows(spark, source).collect()]
    return source, registry, lines


def test_every_file_appended(spark, landed):
    source, registry, lines = landed
    want = Counter()
    for _, group in itertools.groupby(sorted(lines, key=lambda r: r["file_path"]), key=lambda r: r["file_path"]):
        want.update(set(brute.ledger(brute.classify(list(group), registry))))
    got = Counter(tuple(r) for r in by_source.append_table(spark, source).collect())
    assert got == want


def test_latest_filing_stays(spark, landed):
    source, registry, lines = landed
    got = [tuple(r) for r in by_source.merge_restatements(spark, source).collect()]
    ledger = {tuple(r) for r in brute.ledger(brute.classify(lines, registry))}
    assert len(got) == len(set(got)) and set(got) <= ledger
    totals = Counter()
    for reg_ans, name, value, _, day in got:
        totals[reg_ans, name, day] += value
    impact = by_source.restatement_impact(spark, source).collect()
    assert all(totals[r.REG_ANS, r.DESCRICAO, r.DATA] == r.LAST_TOTAL for r in impact)
    restated = {(r.REG_ANS, r.DESCRICAO, r.DATA) for r in impact}
    assert {r for r in ledger if (r[0], r[1], r[4]) not in restated} <= set(got) | {
        r for r in ledger if r[1] is not None and r[4] is not None
    }
    assert {r for r in ledger if r[1] is None or r[4] is None} <= set(got)


def test_filings_merge_in_any_order(spark, wh):
    def filing(filed, *rows):
        values = [(1, name, Decimal(value), Decimal(0), day, filed) for name, value, day in rows]
        frame = spark.createDataFrame(values, "REG_ANS int, DESCRICAO string, F decimal(30,2), I decimal(30,2), D string, Q string")
        names = ["REG_ANS", "DESCRICAO", "F AS VL_SALDO_FINAL", "I AS VL_SALDO_INICIAL"]
        return frame.selectExpr(*names, "CAST(D AS date) AS DATA", "CAST(Q AS date) AS FILED")

    day, other = "2024-01-01", "2024-04-01"
    filings = [
        filing(None, ("A", 9, day), ("B", 1, day), ("C", 5, None)),
        filing("2024-01-01", ("A", 1, day), ("A", 2, day), (None, 3, day), ("C", 5, None)),
        filing("2024-04-01", ("A", 4, day), ("A", 7, other), ("C", 6, None)),
    ]
    want = sorted([("A", 4, day), ("A", 7, other), ("B", 1, day), ("C", 5, None), ("C", 6, None), (None, 3, day)], key=str)
    for order in ([0, 1, 2], [2, 1, 0], [1, 2, 0, 2, 1]):
        target = Warehouse(spark, f"{wh.root}/{len(order)}{order[0]}")
        for i in order:
            got = appends.merge_restatements(target, "ledger_merged", filings[i])
        found = [(r.DESCRICAO, int(r.VL_SALDO_FINAL), r.DATA and str(r.DATA)) for r in got.collect()]
        assert sorted(found, key=str) == want
