"""Scalar cleaning functions: fixed edge cases, and every distinct landed
value against the plain-Python version in brute.py."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import brute
from balancete import functions as fn


def _eval(spark, values, func, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(func(F.col("v"))).collect()]


def test_strip_special_edges(spark):
    assert _eval(spark, ["EVENTOS/ SAÚDE", "a - b", None, "x y z\u001c!"], fn.strip_special) == [
        "EVENTOS SADE",
        "a  b",
        None,
        "x y z\u001c",
    ]


def test_normalize_laws(spark):
    values = ["eventos/ saúde", "EVENTOS/ SAÚDE", "Atenção  à", "ÇÃÉ", "ǖ", "ß"]
    once = _eval(spark, values, fn.normalize_description)
    assert once[:2] == ["EVENTOS SAUDE", "EVENTOS SAUDE"]
    assert once[2] == "ATENCAO  A"
    assert once[3] == "CAE" and once[4] == "U" and once[5] == ""
    assert _eval(spark, once, fn.normalize_description) == once


def test_normalize_repeated_equals_normalize(spark):
    values = ["SAÚDE - Rede", "SAÚDE - Rede", None, "", "a\u0301b\u00a0漢 €", "ß/ǖ\x00\x85x", "𝒜é]^-\\d"]
    assert _eval(spark, values, fn.normalize_repeated) == _eval(spark, values, fn.normalize_description)


def test_common_forms_end_with_the_text(spark):
    assert _eval(spark, ["1,5\n", "1,5\u2028", "-2", "+2", ",5"], fn.parse_decimal_comma) == [
        Decimal(v) for v in ("1.50", "1.50", "-2.00", "2.00", "0.50")
    ]
    assert _eval(spark, ["007\n", "7\u2028", "7\u00a0", "2147483648"], fn.clean_operator_id) == [7, 7, 7, None]


def test_parse_decimal_edges(spark):
    values = ["1234,56", "-0,5", "1e3", " 7,1 ", "2,675", "0,125", "-10,005", "1234.56", "1,2345E+05"]
    assert _eval(spark, values, fn.parse_decimal_comma) == [
        Decimal("1234.56"), Decimal("-0.50"), Decimal("1000.00"), Decimal("7.10"), Decimal("2.68"),
        Decimal("0.13"), Decimal("-10.01"), Decimal("1234.56"), Decimal("123450.00"),
    ]
    bad = ["1.234,56", "abc", "", "NaN", "inf", "-", "1" + "0" * 28, None, "1e400"]
    assert _eval(spark, bad, fn.parse_decimal_comma) == [None] * len(bad)


def test_parse_date_edges(spark):
    good = ["01/04/2024", "1/4/2024", "2024-04-01"]
    assert _eval(spark, good, fn.parse_date_dayfirst) == [dt.date(2024, 4, 1)] * 3
    assert _eval(spark, ["04/01/2024"], fn.parse_date_dayfirst) == [dt.date(2024, 1, 4)]
    bad = ["31/02/2024", "04/13/2024", "01/04/24", "2024-04-01 10:00:00", "", None, "31/11/2024", "0000-01-01"]
    assert _eval(spark, bad, fn.parse_date_dayfirst) == [None] * len(bad)


def test_months_back_clamps(spark):
    out = spark.range(1).select(fn.months_back("2024-05-31", 3), fn.months_back("2024-02-29", 12)).first()
    assert tuple(out) == (dt.date(2024, 2, 29), dt.date(2023, 2, 28))


def test_format_money(spark):
    values = [Decimal("1234567.50"), Decimal("-0.50"), Decimal("0.00"), None]
    assert _eval(spark, values, fn.format_money_br, "decimal(30,2)") == ["1.234.567,50", "-0,50", "0,00", None]


def test_period_and_base_name(spark):
    names = ["a/b/1T2024.zip", "x.zip", "2024_retificado.zip", "a/3t2024.csv", "dir/"]
    df = spark.createDataFrame([(n,) for n in names], "p string").select(
        fn.base_name("p"), fn.period_quarter(fn.base_name("p")), fn.period_year(fn.base_name("p"))
    )
    assert [tuple(r) for r in df.collect()] == [
        ("1T2024.zip", 1, 2024), ("x.zip", None, None), ("2024_retificado.zip", None, None),
        ("3t2024.csv", None, None), ("", None, None),
    ]


@pytest.fixture(scope="module")
def odd_rows(spark, data_root):
    path = f"{data_root}/odd/statement_rows.parquet"
    if not os.path.exists(path):
        path = f"{data_root}/sf0.01/statement_rows.parquet"
    return spark.read.parquet(path)


def test_every_description_matches_plain_python(odd_rows):
    rows = odd_rows.select("descricao").distinct().select(
        "descricao", fn.strip_special("descricao").alias("s"), fn.normalize_description("descricao").alias("n")
    ).collect()
    for r in rows:
        assert r.s == brute.strip_special(r.descricao), r.descricao
        assert r.n == brute.normalize(r.descricao), r.descricao


def test_every_amount_matches_plain_python(odd_rows):
    values = odd_rows.select(F.col("vl_saldo_final").alias("v")).unionByName(
        odd_rows.select(F.col("vl_saldo_inicial").alias("v"))
    ).distinct()
    for r in values.select("v", fn.parse_decimal_comma("v").alias("d")).collect():
        assert r.d == brute.parse_decimal(r.v), r.v


def test_every_date_and_id_matches_plain_python(odd_rows):
    for r in odd_rows.select("data").distinct().select("data", fn.parse_date_dayfirst("data").alias("d")).collect():
        assert r.d == brute.parse_date(r.data), r.data
    for r in odd_rows.select("reg_ans").distinct().select("reg_ans", fn.clean_operator_id("reg_ans").alias("i")).collect():
        assert r.i == brute.clean_id(r.reg_ans), r.reg_ans


def test_money_round_trip(odd_rows):
    values = odd_rows.select(fn.parse_decimal_comma("vl_saldo_final").alias("v")).where("v is not null").distinct()
    back = values.select(
        "v", fn.parse_decimal_comma(F.regexp_replace(fn.format_money_br("v"), r"\.", "")).alias("w")
    )
    assert back.where("v != w").count() == 0
