"""Spending reports over the stored ledger.

Every report filters the ledger by one normalised account description and a
trailing date window, joins the registry for the canonical operator name,
sums closing balances and keeps the largest groups. Filters on ``DESCRICAO``
and ``DATA`` reach the Parquet scan (``DATA`` also prunes partitions of the
stored ledger); the registry is small enough for Spark to broadcast; the sum is a
partial aggregate before a single shuffle; the top-k is planned as
``TakeOrderedAndProject`` (or ``WindowGroupLimit`` per group).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import format_money_br, months_back, normalize_description, quarter_start
from balancete.functions.dates import as_date
from balancete.operators.ledger import LEDGER_COLUMNS

# The account category ranked by default: claims of hospital care.
DEFAULT_CATEGORY = "EVENTOS/ SINISTROS DE ATENÇÃO À SAÚDE - REDE HOSPITALAR"


def category_value(category: str = DEFAULT_CATEGORY) -> Column:
    """The stored form of a category name; Catalyst folds it to a literal."""
    return normalize_description(F.lit(category))


def registry_names(registry: DataFrame) -> DataFrame:
    return registry.select("REGISTRO_ANS", "RAZAO_SOCIAL", "CANONICAL_NAME")


def filter_category(ledger: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Ledger rows of one category, ignoring case and accents of both the
    stored description and the argument; null descriptions never match."""
    return ledger.where(F.col("DESCRICAO") == category_value(category))


def join_registry(ledger: DataFrame, names_side: DataFrame) -> DataFrame:
    """Attach ``RAZAO_SOCIAL`` and ``CANONICAL_NAME`` to each ledger row.
    ``names_side`` is ``registry_names``; stored ids are unique, so no row
    repeats."""
    joined = ledger.join(names_side, ledger["REG_ANS"] == names_side["REGISTRO_ANS"], "inner")
    return joined.select(*LEDGER_COLUMNS, "RAZAO_SOCIAL", "CANONICAL_NAME")


def sum_by_name_date(ledger: DataFrame, names_side: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Rows and exact total of closing balances per canonical name and date
    for one category, over all dates."""
    return (
        join_registry(filter_category(ledger, category), names_side)
        .groupBy("CANONICAL_NAME", "DATA")
        .agg(F.count(F.lit(1)).alias("ROWS"), F.sum("VL_SALDO_FINAL").alias("TOTAL"))
    )


def window_rows(
    ledger: DataFrame,
    category: str | None,
    as_of: dt.date | str | None,
    months: int,
) -> DataFrame:
    """Ledger rows on or after ``as_of`` minus ``months`` (null dates drop
    out, later dates stay), of one category or of all non-null ones."""
    cutoff = months_back(as_date(as_of), months)
    rows = ledger.where(F.col("DATA") >= cutoff)
    if category is None:
        return rows.where(F.col("DESCRICAO").isNotNull())
    return filter_category(rows, category)


def ranked_top(totals: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of ``totals`` in ``order`` with ``RANK`` 1..k."""
    top = totals.orderBy(*order).limit(k)
    return top.withColumn("RANK", F.row_number().over(Window.orderBy(*order)))


def top_spenders(
    ledger: DataFrame,
    names_side: DataFrame,
    category: str = DEFAULT_CATEGORY,
    as_of: dt.date | str | None = None,
    months: int = 3,
    k: int = 10,
    by_date: bool = True,
) -> DataFrame:
    """The ``k`` largest spenders in ``category`` over the ``months`` up to
    ``as_of`` (default today).

    With ``by_date`` groups are (canonical name, date), so one operator can
    take several places; otherwise one total per canonical name. Ties are
    broken by name, then date, ascending with nulls last. ``DESPESAS`` is
    the total in Brazilian notation.
    """
    keys = ["CANONICAL_NAME", "DATA"] if by_date else ["CANONICAL_NAME"]
    totals = (
        join_registry(window_rows(ledger, category, as_of, months), names_side)
        .groupBy(*keys)
        .agg(F.sum("VL_SALDO_FINAL").alias("TOTAL"))
        .withColumnRenamed("CANONICAL_NAME", "OPERADORA")
    )
    order = [F.col("TOTAL").desc(), F.col("OPERADORA").asc_nulls_last()]
    if by_date:
        order.append(F.col("DATA").asc_nulls_last())
    ranked = ranked_top(totals, order, k)
    columns = [
        F.col("RANK").cast("int").alias("RANK"),
        "OPERADORA",
        format_money_br("TOTAL").alias("DESPESAS"),
        category_value(category).alias("DESCRICAO"),
    ]
    if by_date:
        columns.append("DATA")
    return ranked.select(*columns)


def rank_within(df: DataFrame, group: str, k: int) -> DataFrame:
    """Keep the ``k`` largest ``TOTAL`` rows per ``group`` (ties by
    ``OPERADORA`` ascending, nulls last) with ``RANK``. Spark plans the
    filter on ``row_number`` as a ``WindowGroupLimit`` below the shuffle,
    so each task forwards at most ``k`` rows per group."""
    w = Window.partitionBy(group).orderBy(F.col("TOTAL").desc(), F.col("OPERADORA").asc_nulls_last())
    return df.withColumn("RANK", F.row_number().over(w)).where(F.col("RANK") <= k)


def top_by_category(
    ledger: DataFrame,
    names_side: DataFrame,
    as_of: dt.date | str | None = None,
    months: int = 12,
    k: int = 10,
) -> DataFrame:
    """For every non-null category, the ``k`` canonical operators with the
    largest total over the trailing window."""
    totals = (
        join_registry(window_rows(ledger, None, as_of, months), names_side)
        .groupBy("DESCRICAO", F.col("CANONICAL_NAME").alias("OPERADORA"))
        .agg(F.sum("VL_SALDO_FINAL").alias("TOTAL"))
    )
    return rank_within(totals, "DESCRICAO", k).select(
        "DESCRICAO",
        F.col("RANK").cast("int").alias("RANK"),
        "OPERADORA",
        "TOTAL",
        format_money_br("TOTAL").alias("DESPESAS"),
    )


def spend_by_category_quarter(ledger: DataFrame, names_side: DataFrame, category: str | None = None) -> DataFrame:
    """Rows and exact total per (canonical name, description, quarter);
    rows with a null date or description are left out. ``category``
    restricts it to one normalised description."""
    rows = ledger.where(F.col("DATA").isNotNull() & F.col("DESCRICAO").isNotNull())
    if category is not None:
        rows = filter_category(rows, category)
    return (
        join_registry(rows, names_side)
        .groupBy("CANONICAL_NAME", "DESCRICAO", quarter_start("DATA").alias("QUARTER"))
        .agg(F.count(F.lit(1)).alias("ROWS"), F.sum("VL_SALDO_FINAL").alias("TOTAL"))
    )


def top_each_quarter(ledger: DataFrame, names_side: DataFrame, category: str = DEFAULT_CATEGORY, k: int = 10) -> DataFrame:
    """For every quarter, the ``k`` canonical operators with the largest
    total in one category."""
    totals = spend_by_category_quarter(ledger, names_side, category).withColumnRenamed(
        "CANONICAL_NAME", "OPERADORA"
    )
    return rank_within(totals, "QUARTER", k).select(
        "QUARTER",
        F.col("RANK").cast("int").alias("RANK"),
        "OPERADORA",
        "TOTAL",
        format_money_br("TOTAL").alias("DESPESAS"),
    )
