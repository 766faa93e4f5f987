"""Queries over the long run of statements, and repairs of damaged values, against
values computed row by row in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import os
from collections import Counter, defaultdict
from decimal import Decimal
from fractions import Fraction

import pytest

import brute
from balancete.operators import deliveries, repairs
from balancete.plans import by_source
from balancete.sources import tables
from balancete.streaming import ledger_stream, missing_statements
from test_values import filed, quarter

CATEGORY = brute.normalize(brute.CATEGORY)
AS_OF = dt.date(2025, 1, 1)
CONTENT = ["data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final"]


class Landed:
    def __init__(self, spark, source):
        self.source = source
        self.registry = brute.registry([r.asDict() for r in tables.operator_registry(spark, source).collect()])
        history = tables.statement_history(spark, source).collect()
        self.history = list({(r.file_path, r.line_no): r.asDict() for r in history}.values())
        rows = tables.statement_rows(spark, source).collect()
        self.rows = list({(r.file_path, r.line_no): r.asDict() for r in rows}.values())
        self.ledger = brute.ledger(brute.classify(self.history, self.registry))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def landed(request, spark, data_root):
    source = f"{data_root}/{request.param}"
    if not os.path.exists(source):
        pytest.skip("this folder of test data is absent")
    return Landed(spark, source)


def test_operator_silence(spark, landed):
    dates, totals = defaultdict(list), defaultdict(Decimal)
    for reg_ans, name, value, _, day in landed.ledger:
        if day and dt.date(2024, 1, 1) <= day < AS_OF:
            dates[reg_ans].append(day)
            if name == CATEGORY:
                totals[reg_ans] += value
    want = {
        (r, landed.registry[r][0], max(d), totals.get(r)) for r, d in dates.items() if max(d) < dt.date(2024, 10, 1)
    }
    got = by_source.operator_silence(spark, landed.source).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_spend_level_shifts(spark, landed):
    points = defaultdict(lambda: defaultdict(Decimal))
    for reg_ans, name, value, _, day in landed.ledger:
        if day and name == CATEGORY and landed.registry[reg_ans][1] is not None:
            points[landed.registry[reg_ans][1]][quarter(day)] += value

    def error(values):
        mean = sum(map(Fraction, values)) / len(values)
        return sum((Fraction(v) - mean) ** 2 for v in values)

    want = {}
    for name, by_quarter in points.items():
        days = sorted(by_quarter)
        values = [by_quarter[d] for d in days]
        if len(days) >= 4:
            left, cut = min((error(values[:k]) + error(values[k:]), k) for k in range(2, len(days) - 1))
            whole = error(values)
            levels = (sum(values[:cut]) / cut, sum(values[cut:]) / (len(days) - cut))
            want[name] = (len(days), days[cut], *map(float, levels), float(1 - left / whole) if whole else None)
    got = {r[0]: tuple(r)[1:] for r in by_source.spend_level_shifts(spark, landed.source).collect()}
    assert got.keys() == want.keys() and got
    for name, row in got.items():
        assert row[:2] == want[name][:2]
        assert row[2:] == pytest.approx(want[name][2:], rel=1e-9, abs=1e-9)


def test_account_code_conflicts(spark, landed):
    booked = defaultdict(list)
    for r in landed.history:
        name = brute.normalize(r["descricao"])
        if r["cd_conta_contabil"] and name and name.strip():
            booked[name].append((r["cd_conta_contabil"], r["file_path"]))
    want = set()
    for name, pairs in booked.items():
        if any(c != d and f != g for c, f in set(pairs) for d, g in set(pairs)):
            for code in {c for c, _ in pairs}:
                files = [f for c, f in pairs if c == code]
                quarters = [q for q in map(filed, files) if q]
                want.add((name, code, len(files), len(set(files)), min(quarters, default=None), max(quarters, default=None)))
    got = by_source.account_code_conflicts(spark, landed.source).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def shares(rows):
    files = defaultdict(set)
    for r in rows:
        files[r["file_path"]].add(tuple(r[c] for c in CONTENT))
    return {(a, b): (len(x), len(x & y) / len(x)) for a, x in files.items() for b, y in files.items() if a != b}


def test_files_alike(spark, landed):
    want = shares(landed.history)
    got = {(r[0], r[1]): (r[2], r[3]) for r in by_source.files_alike(spark, landed.source).collect()}
    assert {p for p, (_, share) in want.items() if share >= 0.55} <= got.keys() and got
    for pair, (lines, share) in got.items():
        assert lines == want[pair][0] and abs(share - want[pair][1]) <= 0.05 and want[pair][1] >= 0.45


def test_files_alike_of_large_files(spark):
    """Made-up files that share 70 % of 20,000 lines; nulls differ from empty text."""
    lines = spark.range(20_000).selectExpr("id AS line_no", *[f"CAST(id AS string) AS {c}" for c in CONTENT])
    first = lines.selectExpr("'a' AS file_path", "*")
    second = lines.where("line_no >= 6000").selectExpr("'b' AS file_path", "*")
    empty = lines.selectExpr("'c' AS file_path", "line_no", *[f"IF(line_no = 0, '', {c}) AS {c}" for c in CONTENT]).where("line_no = 0")
    null = empty.selectExpr("'d' AS file_path", "line_no", *[f"NULLIF({c}, '') AS {c}" for c in CONTENT])
    both = first.unionByName(second).unionByName(empty).unionByName(null)
    got = {(r[0], r[1]): (r[2], r[3]) for r in deliveries.files_alike(both, sampled=2500).collect()}
    assert got.keys() == {("a", "b"), ("b", "a")} and got["b", "a"] == (14_000, 1.0)
    assert got["a", "b"][0] == 20_000 and 0 < abs(got["a", "b"][1] - 0.7) < 0.05


def decoded_again(text):
    out = bytearray()
    for ch in text or "":
        try:
            out += ch.encode("cp1252")
        except UnicodeEncodeError:
            if ord(ch) > 255:
                return None
            out.append(ord(ch))
    try:
        return out.decode() if max(out, default=0) > 127 else None
    except UnicodeDecodeError:
        return None


def test_mojibake_descriptions(spark, landed):
    texts = {r["descricao"] for r in landed.rows}
    sound = {brute.normalize(t) for t in texts if t is not None and decoded_again(t) is None}
    want = {}
    for r in landed.rows:
        repaired = decoded_again(r["descricao"])
        if repaired is not None:
            category = brute.normalize(repaired)
            key = (r["descricao"], repaired, category, category in sound)
            rows, total = want.get(key, (0, None))
            value = brute.parse_decimal(r["vl_saldo_final"])
            want[key] = (rows + 1, total if value is None else (total or 0) + value)
    got = by_source.mojibake_descriptions(spark, landed.source).collect()
    assert {tuple(r) for r in got} == {(*k, *v) for k, v in want.items()} and len(got) == len(want) > 0


def test_decoding_is_undone_once(spark):
    texts = ["ação", "ação".encode().decode("latin-1"), "€".encode().decode("cp1252"), "ASCII", "é", "漢", "", None, "Ã\x81"]
    texts.append("ação".encode().decode("latin-1").encode().decode("latin-1"))
    frame = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in frame.select(repairs.decoded_again(frame.t)).collect()] == [decoded_again(t) for t in texts]


def one_error(a, b):
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if a[i + (len(a) == len(b)) :] == b[i + 1 :] else 2


def test_operator_id_repairs(spark, landed):
    texts = Counter(r["reg_ans"] for r in landed.rows)
    want = set()
    for text, rows in texts.items():
        if text is None or brute.clean_id(text) in landed.registry:
            continue
        typed = text.strip().removesuffix(".0").lstrip("0")
        near = [(i, d) for i in landed.registry if typed and (d := one_error(typed, str(i))) < 2]
        want |= {(text, i, d, len(near), rows) for i, d in near}
    got = by_source.operator_id_repairs(spark, landed.source).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def one_typing_error(a, b):
    swaps = {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    return abs(len(a) - len(b)) < 2 and (one_error(a, b) == 1 or b in swaps)


def similar_names(registry):
    """Every pair of names, compared in full."""
    ids = defaultdict(list)
    for reg_ans, name in sorted(registry):
        if name is not None:
            ids[name].append(reg_ans)
    letters = {name: "".join(c for c in brute.normalize(name) if c.isalnum()) for name in ids}
    out = []
    for a, b in itertools.combinations(sorted(n for n in ids if letters[n]), 2):
        if letters[a] == letters[b] or one_typing_error(letters[a], letters[b]):
            out.append((a, b, int(letters[a] != letters[b]), ids[a], ids[b]))
    return out


def test_similar_operator_names(spark, landed):
    registry = by_source.ensure_registry(spark, landed.source).read("registry").select("REGISTRO_ANS", "CANONICAL_NAME")
    got = by_source.similar_operator_names(spark, landed.source).collect()
    assert sorted(tuple(r) for r in got) == similar_names(map(tuple, registry.collect()))


def test_similar_operator_names_by_kind_of_error(spark):
    """Names made up for the test."""
    names = ["ALFA SAÚDE S.A.", "ALFA SAUDE SA", "ALFAS AUDE S/A", "AFLA SAÚDE S.A.", "LFAA SAÚDE S.A.", "ALFA SAÚD S.A."]
    names += ["ALFA SAÚDE S.B.", "BETA", "BETA ", "AB", "BA", "A", "", "---", "+++", None, "BETTA", "ATEB", "BETA"]
    registry = spark.createDataFrame(list(enumerate(names)), "REGISTRO_ANS int, CANONICAL_NAME string")
    got = sorted(tuple(r) for r in repairs.similar_operator_names(registry).collect())
    assert got == similar_names(enumerate(names))
    assert ("AB", "BA", 1, [9], [10]) in got and ("BETA", "BETA ", 0, [7, 18], [8]) in got
    assert repairs.similar_operator_names(registry.limit(0)).count() == 0


def missing(rows, registry):
    reached = max(filter(None, (filed(r["file_path"]) for r in rows)), default=None)
    reported = defaultdict(set)
    for reg_ans, *_, day in brute.ledger(brute.classify(rows, registry)):
        if day:
            reported[reg_ans].add(quarter(day))
    out = set()
    for reg_ans, quarters in reported.items():
        day = min(quarters)
        while reached and day <= reached:
            if day not in quarters:
                out.add((reg_ans, day, max(q for q in quarters if q < day)))
            day = quarter(day + dt.timedelta(days=100))
    return out


def test_missing_statements_in_a_stream(spark, scratch, small_dir):
    """Files arrive newest first, one of them twice, over two runs."""
    landed = Landed(spark, small_dir)
    table = tables.statement_history(spark, small_dir)
    registry = by_source.ensure_registry(spark, small_dir).read("registry")
    run = f"{scratch}/missing"
    files = sorted({r["file_path"] for r in landed.history}, key=lambda f: (filed(f) or AS_OF, f), reverse=True)
    seen = []
    for turn, part in enumerate((files[:5], files[5:] + files[:1])):
        table.where(table.file_path.isin(part)).coalesce(3).write.parquet(f"{run}/landing/{turn}")
        stream = ledger_stream.statement_stream(spark, f"{run}/landing", max_files_per_trigger=2)
        missing_statements.start_missing_statements(
            stream, registry, f"{run}/reported", f"{run}/alerts", f"{run}/checkpoint"
        ).awaitTermination()
        seen += part
        got = ledger_stream.latest_snapshot(spark, f"{run}/alerts").collect()
        want = missing([r for r in landed.history if r["file_path"] in seen], landed.registry)
        assert {tuple(r) for r in got} == want and len(got) == len(want) > 0
