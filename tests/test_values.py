"""Reports and checks over the landed tables, and over their copy with odd
rows, against values computed row by row in plain Python."""

from __future__ import annotations

import codecs
import datetime as dt
import io
import math
import os
import zipfile
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import pytest

import brute
from balancete.plans import by_source
from balancete.sources import tables

CATEGORY = brute.normalize(brute.CATEGORY)
AS_OF = dt.date(2025, 1, 1)


def quarter(day):
    return dt.date(day.year, (day.month - 1) // 3 * 3 + 1, 1)


def filed(path):
    name = path.rsplit("/", 1)[-1]
    if name[:1] in "1234" and name[1:2] == "T" and name[2:6].isdigit() and name[6:7] == ".":
        return dt.date(int(name[2:6]), int(name[0]) * 3 - 2, 1)
    return None


class Expected:
    """The landed rows of one source and what the cleaning rules make of them."""

    def __init__(self, spark, source):
        self.source = source
        self.raw_registry = [r.asDict() for r in tables.operator_registry(spark, source).collect()]
        self.registry = brute.registry(self.raw_registry)
        self.lines = {(r.file_path, r.line_no): r.asDict() for r in tables.statement_rows(spark, source).collect()}
        self.classified = brute.classify(list(self.lines.values()), self.registry)
        self.ledger = brute.ledger(self.classified)

    def sums(self, key, rows=None):
        """{key: [rows, total]} of closing balances; a key of None is left out."""
        out = defaultdict(lambda: [0, Decimal(0)])
        for row in self.ledger if rows is None else rows:
            k = key(*row)
            if k is not None:
                out[k][0] += 1
                out[k][1] += row[2]
        return out

    def name(self, reg_ans):
        return self.registry[reg_ans][1]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def expected(request, spark, data_root):
    source = f"{data_root}/{request.param}"
    if not os.path.isdir(source):
        pytest.skip(f"{source} is absent")
    return Expected(spark, source)


def got(report, spark, expected):
    return [tuple(r) for r in report(spark, expected.source).collect()]


def same(rows, wanted):
    assert sorted(rows, key=repr) == sorted(wanted, key=repr)


def test_ledger_rows_of_a_category(spark, expected):
    rows = [r for r in expected.ledger if r[1] == CATEGORY]
    same(got(by_source.filter_category, spark, expected), rows)
    same(got(by_source.join_registry, spark, expected), [(*r, *expected.registry[r[0]]) for r in expected.ledger])


def test_spend_by_quarter_and_tops(spark, expected):
    spend = expected.sums(lambda i, d, f, o, day: (expected.name(i), d, quarter(day)) if d is not None and day else None)
    same(got(by_source.spend_by_category_quarter, spark, expected), [(*k, *v) for k, v in spend.items()])

    def ranked(totals):
        """The ten largest per group: {(group, name): total} to rows."""
        groups = defaultdict(list)
        for (group, name), (_, total) in totals.items():
            groups[group].append((-total, name is None, name or "", name))
        for group, rows in groups.items():
            for rank, (total, _, _, name) in enumerate(sorted(rows, key=lambda r: r[:3])[:10], start=1):
                yield group, rank, name, -total, brute.format_money(-total)

    cutoff = brute.months_back(AS_OF, 12)
    year = expected.sums(lambda i, d, f, o, day: (d, expected.name(i)) if d is not None and day and day >= cutoff else None)
    same(got(by_source.top10_by_category, spark, expected), ranked(year))
    each = expected.sums(lambda i, d, f, o, day: (quarter(day), expected.name(i)) if d == CATEGORY and day else None)
    same(got(by_source.top10_each_quarter, spark, expected), ranked(each))

    years = defaultdict(Decimal)
    for (name, d, q), (_, total) in spend.items():
        years[name, q.year, d] += total
    wholes = defaultdict(Decimal)
    for (name, year_, _), total in years.items():
        wholes[name, year_] += total
    mix = {(r[0], r[1], r[2]): r[3:] for r in got(by_source.operator_category_mix, spark, expected)}
    assert mix.keys() == years.keys()
    for key, (total, whole, share) in mix.items():
        assert (total, whole) == (years[key], wholes[key[:2]])
        assert share == (pytest.approx(float(total) / float(whole)) if whole else None)


def test_quantile_ranks(spark, expected):
    totals = expected.sums(lambda i, d, f, o, day: (quarter(day), expected.name(i)) if d == CATEGORY and day else None)
    values = defaultdict(list)
    for (q, _), (_, total) in totals.items():
        values[q].append(float(total))
    rows = got(by_source.approx_spend_quantiles, spark, expected)
    assert {r[0] for r in rows} == values.keys()
    for q, count, *quantiles in rows:
        ordered = sorted(values[q])
        assert count == len(ordered)
        for p, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = [i for i, v in enumerate(ordered, start=1) if v == pytest.approx(value)]
            assert min(abs(r - math.ceil(p * count)) for r in ranks) <= max(1, 0.01 * count)


def test_operator_reports(spark, expected):
    by_id = defaultdict(list)
    for row in expected.ledger:
        by_id[row[0]].append(row)
    wanted = []
    for i, (name, _) in expected.registry.items():
        days = [r[4] for r in by_id[i] if r[4]]
        spent = [r[2] for r in by_id[i] if r[1] == CATEGORY]
        dates = (min(days), max(days)) if days else (None, None)
        wanted.append((i, name, len(by_id[i]), len({quarter(d) for d in days}), *dates, sum(spent) if spent else None))
    same(got(by_source.operator_activity, spark, expected), wanted)

    years, distinct = expected.sums(lambda i, d, f, o, day: (day.year, d) if day and d is not None else None), defaultdict(set)
    for i, d, _, _, day in expected.ledger:
        if day and d is not None:
            distinct[day.year, d].add(i)
            distinct[quarter(day), d].add(i)
    same(
        got(by_source.yearly_totals_by_category, spark, expected),
        [(*k, len(distinct[k]), *v) for k, v in years.items()],
    )
    estimates = got(by_source.approx_distinct_operators, spark, expected)
    assert {r[:2] for r in estimates} == {k for k in distinct if isinstance(k[0], dt.date)}
    assert all(abs(n - len(distinct[q, d])) <= max(1, 0.05 * len(distinct[q, d])) for q, d, n in estimates)


def test_rollforward_and_regions(spark, expected):
    sums = defaultdict(lambda: [Decimal(0), Decimal(0)])
    for i, d, final, initial, day in expected.ledger:
        if day and d is not None:
            sums[i, d, quarter(day)][0] += initial
            sums[i, d, quarter(day)][1] += final
    wanted = []
    for (i, d, q), (opening, closing) in sums.items():
        before = sums.get((i, d, brute.months_back(q, 3)), (None, None))[1]
        wanted.append((i, d, q, opening, closing, closing - opening, before, None if before is None else opening - before))
    same(got(by_source.balance_rollforward, spark, expected), wanted)

    places = defaultdict(lambda: ([], []))
    for r in expected.raw_registry:
        for values, field in zip(places[brute.clean_id(r["registro_ans"])], ("uf", "modalidade"), strict=True):
            values += [r[field]] if r[field] is not None else []
    ids, totals = defaultdict(set), defaultdict(Decimal)
    for i, d, final, _, day in expected.ledger:
        if d == CATEGORY and day:
            key = (*[min(v) if v else None for v in places[i]], quarter(day))
            ids[key].add(i)
            totals[key] += final
    same(got(by_source.regional_spend, spark, expected), [(*k, len(ids[k]), totals[k]) for k in totals])

    level_ids, level_totals = defaultdict(set), defaultdict(Decimal)
    for key, total in totals.items():
        for summed in product((False, True), repeat=3):
            level = (*[None if gone else v for v, gone in zip(key, summed, strict=True)], *summed)
            level_ids[level] |= ids[key]
            level_totals[level] += total
    same(got(by_source.totals_by_level, spark, expected), [(*k, len(level_ids[k]), level_totals[k]) for k in level_totals])


def test_line_checks(spark, expected):
    late, orphans, catalog = [], defaultdict(lambda: [0, Decimal(0)]), {}
    for (path, line), raw in expected.lines.items():
        (i, d, final, _, day), reason = expected.classified[path, line]
        start = filed(path)
        if start and day and quarter(day) != start:
            off = (quarter(day).year - start.year) * 4 + (quarter(day).month - start.month) // 3
            late.append((path, line, start, day, off))
        if reason == "unregistered" and d == CATEGORY and final is not None:
            orphans[i, day][0] += 1
            orphans[i, day][1] += final
        rows, spellings, codes = catalog.setdefault(d, ([], set(), set()))
        rows.append(line)
        spellings |= {raw["descricao"]} - {None}
        codes |= {raw["cd_conta_contabil"]} - {None}
    same(got(by_source.late_rows, spark, expected), late)
    same(got(by_source.orphan_spend, spark, expected), [(*k, *v) for k, v in orphans.items()])
    same(
        got(by_source.category_catalog, spark, expected),
        [(d, len(rows), len(spellings), sorted(codes)) for d, (rows, spellings, codes) in catalog.items()],
    )


def test_restatements(spark, expected):
    filings = defaultdict(lambda: defaultdict(set))
    for (path, _), (row, reason) in expected.classified.items():
        if reason in (None, "duplicate") and filed(path) and row[4] and row[1] is not None:
            filings[row[0], row[1], row[4]][filed(path)].add(row)
    wanted = []
    for key, by_quarter in filings.items():
        if len(by_quarter) > 1:
            first, last = (sum(r[2] for r in by_quarter[pick(by_quarter)]) for pick in (min, max))
            wanted.append((*key, len(by_quarter), min(by_quarter), max(by_quarter), first, last, last - first))
    same(got(by_source.restatement_impact, spark, expected), wanted)


def test_registry_reports(spark, expected):
    rejects = []
    for r in expected.raw_registry:
        name = r["razao_social"]
        if brute.clean_id(r["registro_ans"]) is None:
            rejects.append((r["registro_ans"], name, "null_id"))
        elif name is not None and len(name) > 255:
            rejects.append((r["registro_ans"], name, "long_name"))
    same(got(by_source.registry_rejects, spark, expected), rejects)
    shared = defaultdict(list)
    for i, (name, canonical) in expected.registry.items():
        if canonical is not None:
            shared[canonical].append((i, name))
    wanted = [(c, sorted(i for i, _ in v), sorted({n for _, n in v})) for c, v in shared.items() if len(v) > 1]
    same(got(by_source.registry_name_collisions, spark, expected), wanted)


def test_first_per_chunk_rule(spark, expected):
    number, rows, seen = defaultdict(int), [], set()
    for path, line in sorted(expected.lines):
        chunk, number[path] = number[path] // 50_000, number[path] + 1
        row, reason = expected.classified[path, line]
        if (path, chunk, row[0]) not in seen:
            seen.add((path, chunk, row[0]))
            rows += [row] if reason in (None, "duplicate") else []
    same(got(by_source.load_ledger_literal_dedup, spark, expected), rows)


def test_archive_load(spark, expected):
    records = by_source.expand_zip(spark, expected.source).collect()
    lines = [
        {"file_path": f"{r.ARCHIVE}!{r.MEMBER}", "line_no": r.RECORD, **{c.lower(): r[c] for c in r.asDict()}} for r in records
    ]
    classified = brute.classify(lines, expected.registry)
    same(got(by_source.load_ledger_from_archives, spark, expected), brute.ledger(classified))
    status = by_source.archive_ledger_status(spark, expected.source).collect()
    counts = defaultdict(lambda: defaultdict(int))
    for (path, _), (_, reason) in classified.items():
        counts[path][(reason or "stored").upper()] += 1
    for r in status:
        reasons = ("NULL_ID", "UNREGISTERED", "BAD_AMOUNT", "LONG_DESCRIPTION", "DUPLICATE", "STORED")
        member = counts[f"{r.ARCHIVE}!{r.MEMBER}"]
        assert [r[c] for c in reasons] == ([member[c] for c in reasons] if r.STATUS == "ok" else [None] * 6)
    union = by_source.union_files(spark, expected.source).groupBy("SOURCE").count().collect()
    assert dict(map(tuple, union)) == {"file": len(expected.lines), "archive": len(records)}


def test_summary_and_tables(spark, expected):
    counts = {"registry": len(expected.registry), "ledger": len(expected.ledger)}
    summary = by_source.load_summary(spark, expected.source).collect()
    assert {r.TABLE_NAME: r.ROW_COUNT for r in summary} == counts and all(len(r.SAMPLE) == 5 for r in summary)
    unnamed = sum(name is None for name, _ in expected.registry.values())
    nulls = {"DESCRICAO": sum(r[1] is None for r in expected.ledger), "DATA": sum(r[4] is None for r in expected.ledger)}
    nulls |= {"RAZAO_SOCIAL": unnamed, "CANONICAL_NAME": unnamed}
    types = {"REGISTRO_ANS": "int", "REG_ANS": "int", "DATA": "date"}
    types |= dict.fromkeys(["RAZAO_SOCIAL", "CANONICAL_NAME", "DESCRICAO"], "varchar(255)")
    for r in by_source.create_tables(spark, expected.source).collect():
        assert (r.ROWS, r.NULLS) == (counts[r.TABLE_NAME], nulls.get(r.COLUMN_NAME, 0))
        assert r.TYPE == types.get(r.COLUMN_NAME, "decimal(30,2)")
    both = got(by_source.refresh_and_report, spark, expected)
    for label, months in (("quarter", 3), ("year", 12)):
        top = brute.top_report(expected.ledger, expected.registry, AS_OF, months)
        assert [r[1:] for r in both if r[0] == label] == top


def is_loadable(content):
    """Whether a CSV member can be read to its end and has the needed header."""
    needed = {"DATA", "REG_ANS", "DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"}
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        members = [archive.read(name) for name in archive.namelist() if name.endswith(".csv")]
    except zipfile.BadZipFile:
        return False
    headers = [m.removeprefix(codecs.BOM_UTF8).decode("cp1252", "replace").split("\n")[0].strip() for m in members]
    return any(needed <= set(h.replace('"', "").split(";")) for h in headers)


def test_coverage(spark, expected):
    rows = by_source.delivery_coverage(spark, expected.source, as_of="2025-06-01").collect()
    assert sorted((r.YEAR, r.QUARTER) for r in rows) == [(y, q) for y in (2023, 2024) for q in range(1, 5)]
    archives = tables.statement_archives(spark, expected.source).select("path", "content").collect()
    delivered = Counter(filed(a.path) for a in archives)
    loadable = Counter(filed(a.path) for a in archives if is_loadable(a.content))
    links = Counter(filed(r.FILE_NAME) for r in by_source.plan_downloads(spark, expected.source).collect() if r.KIND == "archive")
    assert any(links.values()) and any(loadable.values())
    for r in rows:
        start = dt.date(r.YEAR, r.QUARTER * 3 - 2, 1)
        counts = links[start], delivered[start], loadable[start]
        status = "loadable" if counts[2] else "damaged" if counts[1] else "to_fetch" if counts[0] else "unlisted"
        assert (r.LINKS, r.DELIVERED, r.LOADABLE, r.STATUS) == (*counts, status)


def test_iso_dates(spark, expected):
    texts = {r["data"] for r in expected.lines.values()}
    days = {t: brute.parse_date(t) for t in texts}
    want = {(t, d, d and f"{d.year:04}-{d.month:02}-{d.day:02}") for t, d in days.items()}
    assert set(got(by_source.format_date_iso, spark, expected)) == want and len(want) > 3


def test_union_keeps_every_field(spark, expected):
    fields = ["data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final"]
    union = by_source.union_files(spark, expected.source)
    found = [tuple(r) for r in union.where("SOURCE = 'file'").select("ORIGIN", "RECORD", *map(str.upper, fields)).collect()]
    assert set(found) == {(*key, *(r[f] for f in fields)) for key, r in expected.lines.items()}


def test_report_parameters(spark, expected):
    top = by_source.top10_year(spark, expected.source, category=brute.CATEGORY.lower(), as_of="2024-07-01", months=6, k=3)
    wanted = brute.top_report(expected.ledger, expected.registry, dt.date(2024, 7, 1), 6, k=3)
    assert [tuple(r) for r in top.collect()] == wanted
