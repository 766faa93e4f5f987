"""Analyses of category spending over time, built on per-quarter totals.

Most inputs here are ``spend_by_category_quarter`` rows for one category:
one row per (canonical operator, quarter). Their number is bounded by the
registry size times the number of quarters, whatever the volume of
statements, so windows partitioned by operator or by quarter stay small.
"""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import clean_operator_id, months_back, quarter_index, quarter_start
from balancete.functions.dates import as_date
from balancete.operators.reports import DEFAULT_CATEGORY, category_value, spend_by_category_quarter

# Quarter numbered 0 in trend fits.
TREND_ORIGIN = dt.date(2023, 1, 1)
# Consistency constant that makes the MAD estimate the standard deviation
# of normally distributed values.
MAD_SCALE = 1.4826
OUTLIER_Z = 3.5


def category_quarters(ledger: DataFrame, names_side: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """(CANONICAL_NAME, QUARTER, ROWS, TOTAL) for one category."""
    return spend_by_category_quarter(ledger, names_side, category).drop("DESCRICAO")


def quarter_over_quarter_change(quarters: DataFrame) -> DataFrame:
    """Per operator and quarter: total, the previous calendar quarter's
    total (null when that quarter has no row; gaps are not skipped), the
    change and the change relative to the previous total's magnitude."""
    named = quarters.where(F.col("CANONICAL_NAME").isNotNull())
    w = Window.partitionBy("CANONICAL_NAME").orderBy("QUARTER")
    prev_quarter = F.lag("QUARTER").over(w)
    prev_total = F.lag("TOTAL").over(w)
    with_prev = named.select(
        "CANONICAL_NAME",
        "QUARTER",
        "TOTAL",
        F.when(prev_quarter == F.add_months("QUARTER", -3), prev_total).alias("PREV_TOTAL"),
    )
    change = F.col("TOTAL") - F.col("PREV_TOTAL")
    return with_prev.select(
        "CANONICAL_NAME",
        "QUARTER",
        "TOTAL",
        "PREV_TOTAL",
        change.cast("decimal(38,2)").alias("CHANGE"),
        F.when(
            F.col("PREV_TOTAL") != 0,
            change.cast("double") / F.abs(F.col("PREV_TOTAL")).cast("double"),
        ).alias("PCT_CHANGE"),
    )


def market_share_by_quarter(quarters: DataFrame) -> DataFrame:
    """Share of each operator in its quarter's positive category total,
    its rank, and the quarter's Herfindahl-Hirschman index (sum of
    squared shares). Quarter sums are plain aggregates joined back; only
    the rank needs a window per quarter."""
    positive = quarters.where(F.col("TOTAL") > 0).select("CANONICAL_NAME", "QUARTER", "TOTAL")
    quarter_totals = positive.groupBy("QUARTER").agg(F.sum("TOTAL").alias("QUARTER_TOTAL"))
    shares = positive.join(quarter_totals, "QUARTER").withColumn(
        "SHARE", F.col("TOTAL").cast("double") / F.col("QUARTER_TOTAL").cast("double")
    )
    hhi = shares.groupBy("QUARTER").agg(F.sum(F.col("SHARE") * F.col("SHARE")).alias("HHI"))
    rank = F.row_number().over(
        Window.partitionBy("QUARTER").orderBy(F.col("TOTAL").desc(), F.col("CANONICAL_NAME").asc_nulls_last())
    )
    return shares.join(hhi, "QUARTER").select(
        "CANONICAL_NAME",
        "QUARTER",
        "TOTAL",
        F.col("QUARTER_TOTAL").cast("decimal(38,2)").alias("QUARTER_TOTAL"),
        "SHARE",
        rank.cast("int").alias("RANK"),
        "HHI",
    )


def operator_activity(ledger: DataFrame, registry: DataFrame, category: str = DEFAULT_CATEGORY) -> DataFrame:
    """Per stored registry id: ledger rows, distinct quarters with a date,
    first and last date, and the category total; ids without rows get
    zero rows and null dates and total. The ledger is aggregated per id
    before the join, so the join sees one row per id on each side."""
    per_id = ledger.groupBy("REG_ANS").agg(
        F.count(F.lit(1)).alias("ROWS"),
        F.count_distinct(quarter_start("DATA")).alias("QUARTERS"),
        F.min("DATA").alias("FIRST_DATA"),
        F.max("DATA").alias("LAST_DATA"),
        F.sum(F.when(F.col("DESCRICAO") == category_value(category), F.col("VL_SALDO_FINAL"))).alias(
            "CATEGORY_TOTAL"
        ),
    )
    joined = registry.select("REGISTRO_ANS", "RAZAO_SOCIAL").join(
        per_id, F.col("REGISTRO_ANS") == F.col("REG_ANS"), "left"
    )
    return joined.select(
        "REGISTRO_ANS",
        "RAZAO_SOCIAL",
        F.coalesce("ROWS", F.lit(0)).cast("bigint").alias("ROWS"),
        F.coalesce("QUARTERS", F.lit(0)).cast("bigint").alias("QUARTERS"),
        "FIRST_DATA",
        "LAST_DATA",
        "CATEGORY_TOTAL",
    )


def yearly_totals_by_category(ledger: DataFrame) -> DataFrame:
    """Per calendar year and description: distinct reporting operators,
    rows and the exact total; rows with null date or description left out."""
    return (
        ledger.where(F.col("DATA").isNotNull() & F.col("DESCRICAO").isNotNull())
        .groupBy(F.year("DATA").alias("YEAR"), "DESCRICAO")
        .agg(
            F.count_distinct("REG_ANS").alias("OPERATORS"),
            F.count(F.lit(1)).alias("ROWS"),
            F.sum("VL_SALDO_FINAL").alias("TOTAL"),
        )
    )


def expense_outliers(quarters: DataFrame, min_quarters: int = 4, threshold: float = OUTLIER_Z) -> DataFrame:
    """Quarters whose total lies far from the operator's own typical
    quarter, by the robust z-score (TOTAL - median) / (1.4826 * MAD).

    Only operators with at least ``min_quarters`` quarters and a positive
    MAD are scored; ``|z| > threshold`` is flagged. Medians are exact
    (the mean of the two middle values for an even count)."""
    points = quarters.where(F.col("CANONICAL_NAME").isNotNull()).select(
        "CANONICAL_NAME", "QUARTER", F.col("TOTAL").cast("double").alias("TOTAL")
    )
    medians = points.groupBy("CANONICAL_NAME").agg(
        F.count(F.lit(1)).alias("n"), F.median("TOTAL").alias("MEDIAN")
    )
    scored = points.join(medians.where(F.col("n") >= min_quarters), "CANONICAL_NAME")
    mads = scored.groupBy("CANONICAL_NAME").agg(F.median(F.abs(F.col("TOTAL") - F.col("MEDIAN"))).alias("MAD"))
    z = (F.col("TOTAL") - F.col("MEDIAN")) / (F.lit(MAD_SCALE) * F.col("MAD"))
    return (
        scored.join(mads, "CANONICAL_NAME")
        .where(F.col("MAD") > 0)
        .select("CANONICAL_NAME", "QUARTER", "TOTAL", "MEDIAN", "MAD", z.alias("ROBUST_Z"))
        .where(F.abs(F.col("ROBUST_Z")) > threshold)
    )


def trend_points(quarters: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """(CANONICAL_NAME, x, y): quarters counted from ``origin`` and totals."""
    return quarters.where(F.col("CANONICAL_NAME").isNotNull()).select(
        "CANONICAL_NAME",
        quarter_index("QUARTER", origin).cast("double").alias("x"),
        F.col("TOTAL").cast("double").alias("y"),
    )


def spend_trend_by_operator(quarters: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Ordinary least-squares line of quarterly total on quarter number per
    operator with at least two distinct quarters, using Spark's built-in
    regression aggregates (one pass, partial aggregation)."""
    return (
        trend_points(quarters, origin)
        .groupBy("CANONICAL_NAME")
        .agg(
            F.count(F.lit(1)).alias("QUARTERS"),
            F.count_distinct("x").alias("_distinct_x"),
            F.regr_slope("y", "x").alias("SLOPE"),
            F.regr_intercept("y", "x").alias("INTERCEPT"),
        )
        .where(F.col("_distinct_x") >= 2)
        .drop("_distinct_x")
    )


def forecast_category_spend(quarters: DataFrame, origin: dt.date = TREND_ORIGIN) -> DataFrame:
    """Next-quarter category spending per operator.

    The forecast quarter is the one after the latest quarter in the data.
    Operators with two or more quarters get their least-squares trend
    extrapolated to it (``METHOD`` ``trend``); operators with one quarter
    get that quarter's total carried forward (``last_value``). ``LOW`` and
    ``HIGH`` bound the forecast by the residual standard error of the fit
    (zero width for ``last_value``), as a rough spread, not an interval
    with a guaranteed level.
    """
    points = trend_points(quarters, origin)
    next_quarter = F.add_months(quarters.agg(F.max("QUARTER")).scalar(), 3)
    fits = points.groupBy("CANONICAL_NAME").agg(
        F.count(F.lit(1)).alias("QUARTERS"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.max_by("y", "x").alias("last_y"),
        F.regr_sxx("y", "x").alias("sxx"),
        F.regr_syy("y", "x").alias("syy"),
        F.regr_sxy("y", "x").alias("sxy"),
    )
    x_next = quarter_index(next_quarter, origin).cast("double")
    has_trend = (F.col("QUARTERS") >= 2) & F.col("slope").isNotNull()
    forecast = F.when(has_trend, F.col("intercept") + F.col("slope") * x_next).otherwise(F.col("last_y"))
    sse = F.greatest(F.col("syy") - F.col("sxy") * F.col("sxy") / F.col("sxx"), F.lit(0.0))
    spread = F.when(has_trend & (F.col("QUARTERS") > 2), F.sqrt(sse / (F.col("QUARTERS") - 2))).otherwise(
        F.lit(0.0)
    )
    return fits.select(
        "CANONICAL_NAME",
        next_quarter.alias("QUARTER"),
        "QUARTERS",
        F.when(has_trend, F.lit("trend")).otherwise(F.lit("last_value")).alias("METHOD"),
        forecast.alias("FORECAST"),
        (forecast - spread).alias("LOW"),
        (forecast + spread).alias("HIGH"),
    )


def approx_distinct_operators(ledger: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct operators per (quarter, description) with
    HyperLogLog++ sketches merged across partitions."""
    return (
        ledger.where(F.col("DATA").isNotNull() & F.col("DESCRICAO").isNotNull())
        .groupBy(quarter_start("DATA").alias("QUARTER"), "DESCRICAO")
        .agg(F.approx_count_distinct("REG_ANS", rsd=relative_error).alias("OPERATORS_EST"))
    )


def approx_spend_quantiles(quarters: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of per-operator totals per quarter
    from a mergeable quantile sketch; every returned value is one of the
    quarter's totals with rank error at most ``1/accuracy`` of the count."""
    values = F.col("TOTAL").cast("double")
    return quarters.groupBy("QUARTER").agg(
        F.count(F.lit(1)).alias("OPERATORS"),
        F.percentile_approx(values, [0.5, 0.9, 0.99], accuracy).alias("_p"),
    ).select(
        "QUARTER",
        "OPERATORS",
        F.col("_p")[0].alias("P50"),
        F.col("_p")[1].alias("P90"),
        F.col("_p")[2].alias("P99"),
    )


def approx_heavy_operators(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Raw operator ids holding more than ``share`` of all statement rows.

    Per-key counts are aggregated map-side before the shuffle, so a key
    holding a third of the rows costs one partial count per task; the
    counts are exact, which is within any error bound."""
    counts = raw.groupBy(F.col("reg_ans").alias("REG_ANS_RAW")).agg(F.count(F.lit(1)).alias("ROWS_EST"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("ROWS_EST") > F.lit(share) * total)


def operator_category_mix(spend: DataFrame) -> DataFrame:
    """Each category's share of an operator's yearly total, from the rows of
    ``reports.spend_by_category_quarter``. The share is null when the
    operator's total is zero, and outside 0 to 1 when signs differ."""
    years = spend.groupBy("CANONICAL_NAME", F.year("QUARTER").alias("YEAR"), "DESCRICAO").agg(
        F.sum("TOTAL").cast("decimal(38,2)").alias("TOTAL")
    )
    whole = F.sum("TOTAL").over(Window.partitionBy("CANONICAL_NAME", "YEAR")).cast("decimal(38,2)")
    share = F.when(F.col("OPERATOR_TOTAL") != 0, F.col("TOTAL").cast("double") / F.col("OPERATOR_TOTAL").cast("double"))
    return years.withColumn("OPERATOR_TOTAL", whole).withColumn("SHARE", share)


def balance_rollforward(ledger: DataFrame) -> DataFrame:
    """Opening and closing balance per operator, category and quarter, the
    movement between them, and the gap to the closing balance of the calendar
    quarter just before (null when that quarter has no row)."""
    keys = ["REG_ANS", "DESCRICAO"]
    dated = ledger.where(F.col("DATA").isNotNull() & F.col("DESCRICAO").isNotNull())
    sums = dated.groupBy(*keys, quarter_start("DATA").alias("QUARTER")).agg(
        F.sum("VL_SALDO_INICIAL").cast("decimal(38,2)").alias("OPENING"),
        F.sum("VL_SALDO_FINAL").cast("decimal(38,2)").alias("CLOSING"),
    )
    before = Window.partitionBy(*keys).orderBy("QUARTER")
    adjoins = F.lag("QUARTER").over(before) == F.add_months("QUARTER", -3)
    movement = (F.col("CLOSING") - F.col("OPENING")).cast("decimal(38,2)")
    rolled = sums.select("*", movement.alias("MOVEMENT"), F.when(adjoins, F.lag("CLOSING").over(before)).alias("PREV_CLOSING"))
    return rolled.withColumn("GAP", (F.col("OPENING") - F.col("PREV_CLOSING")).cast("decimal(38,2)"))


def _placed_rows(rows: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Dated ledger rows with the state and kind of their operator. An id
    listed several times takes the least state and kind."""
    places = raw_registry.groupBy(clean_operator_id("registro_ans").alias("REG_ANS")).agg(
        F.min("uf").alias("UF"), F.min("modalidade").alias("MODALIDADE")
    )
    dated = rows.where(F.col("DATA").isNotNull()).withColumn("QUARTER", quarter_start("DATA"))
    return dated.join(places, "REG_ANS", "left")


def regional_spend(rows: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """Totals of one category's ledger rows per state, kind of operator and
    quarter."""
    return (
        _placed_rows(rows, raw_registry)
        .groupBy("UF", "MODALIDADE", "QUARTER")
        .agg(F.count_distinct("REG_ANS").alias("OPERATORS"), F.sum("VL_SALDO_FINAL").cast("decimal(38,2)").alias("TOTAL"))
    )


def totals_by_level(rows: DataFrame, raw_registry: DataFrame) -> DataFrame:
    """``regional_spend`` with every subtotal up to the grand total.

    ``ALL_STATES``, ``ALL_KINDS`` and ``ALL_QUARTERS`` mark what a row sums
    over, since a state or kind can also be null because it is unknown. Rows
    are summed per operator and quarter before Spark multiplies them by level."""
    levels = ["UF", "MODALIDADE", "QUARTER"]
    sums = _placed_rows(rows, raw_registry).groupBy(*levels, "REG_ANS").agg(F.sum("VL_SALDO_FINAL").alias("SPENT"))
    return sums.cube(*levels).agg(
        *[
            (F.grouping(level) == 1).alias(name)
            for level, name in zip(levels, ("ALL_STATES", "ALL_KINDS", "ALL_QUARTERS"), strict=True)
        ],
        F.count_distinct("REG_ANS").alias("OPERATORS"),
        F.sum("SPENT").cast("decimal(38,2)").alias("TOTAL"),
    )


# DuckDB SQL over ``statement_rows``: raw ids holding over 1% of all rows,
# counted exactly (tests ``approx_heavy_operators``).
HEAVY_OPERATORS_SQL = """
SELECT reg_ans AS REG_ANS_RAW, CAST(count(*) AS BIGINT) AS ROWS_EST
FROM statement_rows
GROUP BY reg_ans
HAVING count(*) > 0.01 * (SELECT count(*) FROM statement_rows)
"""


def operator_silence(
    ledger: DataFrame, registry: DataFrame, as_of: dt.date | str | None = None, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Registered operators with ledger rows in the year before ``as_of`` but
    none in its last three months: their last date and their total in one category
    over that year (null without rows of it)."""
    day = as_date(as_of)
    year = ledger.where((F.col("DATA") >= months_back(day, 12)) & (F.col("DATA") < F.lit(day)))
    spent = F.when(F.col("DESCRICAO") == category_value(category), F.col("VL_SALDO_FINAL"))
    activity = year.groupBy(F.col("REG_ANS").alias("REGISTRO_ANS")).agg(
        F.max("DATA").alias("LAST_DATA"), F.sum(spent).alias("CATEGORY_TOTAL")
    )
    silent = activity.where(F.col("LAST_DATA") < months_back(day, 3))
    return registry.join(silent, "REGISTRO_ANS").select("REGISTRO_ANS", "RAZAO_SOCIAL", "LAST_DATA", "CATEGORY_TOTAL")


def best_split(cents: list[int]) -> tuple[int, float, float, float | None]:
    """Cut a series into two parts of two values or more so that the squared
    deviations from the means of the parts are least; the earliest such cut. Returns
    its place, the two means and the share of the deviations that it explains.
    Whole numbers throughout, so equal errors compare as equal."""
    n, total = len(cents), sum(cents)
    squares = n * sum(c * c for c in cents) - total * total
    place, before, best = 2, sum(cents[:2]), None
    running = before
    for cut in range(2, n - 1):
        # n times the deviation between the parts: the larger, the less is left.
        between = Fraction((n * running - cut * total) ** 2, cut * (n - cut))
        if best is None or between > best:
            place, before, best = cut, running, between
        running += cents[cut]
    explained = float(best / squares) if squares else None
    return place, before / place / 100, (total - before) / (n - place) / 100, explained


def spend_level_shifts(quarters: DataFrame) -> DataFrame:
    """Per operator with four quarters or more, the quarter in which its total
    moved to a new level, the levels before and after, and the share of the
    variation that the step explains. An operator has one value per quarter, so its
    series is short."""

    @F.udf("place int, before double, after double, explained double")
    def split(points):
        return best_split([int(p.TOTAL.scaleb(2)) for p in points])

    points = F.sort_array(F.collect_list(F.struct("QUARTER", "TOTAL"))).alias("points")
    series = quarters.where("CANONICAL_NAME IS NOT NULL").groupBy("CANONICAL_NAME").agg(points)
    cut = series.where(F.size("points") >= 4).withColumn("cut", split("points"))
    return cut.select(
        "CANONICAL_NAME",
        F.size("points").cast("long").alias("QUARTERS"),
        F.get("points", F.col("cut.place")).QUARTER.alias("SHIFT_QUARTER"),
        F.col("cut.before").alias("LEVEL_BEFORE"),
        F.col("cut.after").alias("LEVEL_AFTER"),
        F.col("cut.explained").alias("EXPLAINED"),
    )
