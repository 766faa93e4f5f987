"""Queries against their DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb
import pytest

from balancete.operators import analytics, ledger, ordering, registry
from balancete.plans import by_source

TABLES = ["statement_rows", "operator_registry", "statement_archives", "listing_pages"]

CASES = {
    "find_key_violations": (by_source.find_key_violations, registry.KEY_VIOLATIONS_SQL),
    "keep_registered": (by_source.keep_registered, ledger.REGISTERED_LINES_SQL),
    "find_orphans": (by_source.find_orphans, ledger.ORPHAN_LINES_SQL),
    "approx_heavy_operators": (by_source.approx_heavy_operators, analytics.HEAVY_OPERATORS_SQL),
    "dedup_first": (by_source.dedup_first, ordering.FIRST_PER_CHUNK_SQL),
    "period_from_filename": (by_source.period_from_filename, by_source.PERIOD_FROM_FILENAME_SQL),
    "select_recent_years": (by_source.select_recent_years, by_source.SELECT_RECENT_YEARS_SQL),
    "strip_special": (by_source.strip_special, by_source.STRIP_SPECIAL_SQL),
    "parse_date_dayfirst": (by_source.parse_date_dayfirst, by_source.PARSE_DATE_DAYFIRST_SQL),
}


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.date()
    return value


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, mid_dir, name):
    query, sql = CASES[name]
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{mid_dir}/{t}.parquet')")
    expected = Counter(tuple(_norm(v) for v in row) for row in con.execute(sql).fetchall())
    df = query(spark, mid_dir)
    got = Counter(tuple(_norm(v) for v in row) for row in df.collect())
    assert got == expected
