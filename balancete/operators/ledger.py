"""Cleaning and checking of statement rows into the typed ledger.

The typed ledger has five columns, ``REG_ANS int``, ``DESCRICAO string``,
``VL_SALDO_FINAL decimal(30,2)``, ``VL_SALDO_INICIAL decimal(30,2)`` and
``DATA date``. A statement row is stored when its cleaned operator id is in
the registry, both balances parse, and its normalised description has at
most 255 characters; rows equal in all five cleaned columns are stored once.

``classify_statements`` gives every distinct (file_path, line_no) its
cleaned values and the first reason it is not stored (null when it is). The
load, the quarantine of rejected rows and the per-file quality report are
all projections of that one plan, which needs a single shuffle: rows are
partitioned by a hash of all five cleaned columns. Copies of one line and rows
with equal cleaned values then meet in the same task, so the copy dedup and the
whole-row dedup run without further exchanges. A date that holds a third of all
rows is still spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import (
    clean_operator_id,
    normalize_description,
    normalize_repeated,
    parse_date_dayfirst,
    parse_decimal_comma,
)

LEDGER_COLUMNS = ["REG_ANS", "DESCRICAO", "VL_SALDO_FINAL", "VL_SALDO_INICIAL", "DATA"]
LEDGER_SCHEMA = (
    "REG_ANS int, DESCRICAO string, VL_SALDO_FINAL decimal(30,2), "
    "VL_SALDO_INICIAL decimal(30,2), DATA date"
)
DESCRIPTION_LIMIT = 255

# Lines that one task compares when copies are dropped.
PART_LINES = 500_000

# Reasons a statement row is not stored, in the order they are checked.
REASONS = ["null_id", "unregistered", "bad_amount", "long_description", "duplicate"]


def cleaned_column(name: str, prefix: str = "") -> Column:
    """One typed ledger column computed from its raw statement field
    (read from ``prefix + field``)."""
    builders = {
        "REG_ANS": lambda: clean_operator_id(f"{prefix}reg_ans"),
        "DESCRICAO": lambda: normalize_repeated(f"{prefix}descricao"),
        "VL_SALDO_FINAL": lambda: parse_decimal_comma(f"{prefix}vl_saldo_final"),
        "VL_SALDO_INICIAL": lambda: parse_decimal_comma(f"{prefix}vl_saldo_inicial"),
        "DATA": lambda: parse_date_dayfirst(f"{prefix}data"),
    }
    return builders[name]().alias(name)


def cleaned_columns() -> list[Column]:
    """The five typed ledger columns computed from raw statement fields."""
    return [cleaned_column(name) for name in LEDGER_COLUMNS]


def registered_ids(registry: DataFrame) -> DataFrame:
    """The set of stored registry ids as a one-column join side."""
    return registry.select(F.col("REGISTRO_ANS").alias("_registered_id"))


def with_registration(cleaned: DataFrame, registry_side: DataFrame) -> DataFrame:
    """Add ``_registered``: whether the cleaned id is a stored registry id.

    ``registry_side`` is the output of ``registered_ids``. Stored ids are unique, so the
    left join never repeats a statement row.
    """
    joined = cleaned.join(registry_side, cleaned["REG_ANS"] == registry_side["_registered_id"], "left")
    return joined.withColumn("_registered", F.col("_registered_id").isNotNull()).drop("_registered_id")


def precheck_reason() -> Column:
    """First failing check among the four row-level checks, else null."""
    return (
        F.when(F.col("REG_ANS").isNull(), F.lit("null_id"))
        .when(~F.col("_registered"), F.lit("unregistered"))
        .when(
            F.col("VL_SALDO_FINAL").isNull() | F.col("VL_SALDO_INICIAL").isNull(),
            F.lit("bad_amount"),
        )
        .when(F.length("DESCRICAO") > DESCRIPTION_LIMIT, F.lit("long_description"))
    )


def content_hash() -> Column:
    """Rows that may be stored hash by all cleaned values, so equal ones meet.
    Rejected rows hash by their line, so only copies of a line meet, and a value
    that many of them share is no hot key."""
    content, line = F.xxhash64(*LEDGER_COLUMNS), F.xxhash64("file_path", "line_no")
    return F.when(F.col("_reason").isNull(), content).otherwise(line)


def classify_statements(raw: DataFrame, registry_side: DataFrame, buckets: int | None = None) -> DataFrame:
    """One row per distinct (file_path, line_no) with cleaned values and
    ``REASON``, the first reason the row is not stored (null when stored).
    The rows are dealt into ``buckets`` tasks, or as many as Spark finds fit.

    Output columns: ``file_path``, ``line_no``, ``REPEATED`` (the line was
    landed more than once), the raw ``raw_reg_ans``, ``raw_vl_saldo_inicial``,
    ``raw_vl_saldo_final`` and, where it gives no date, ``raw_data``, the five
    ledger columns, ``REASON``.

    The ``duplicate`` reason marks a row that passes every other check but
    whose five cleaned values equal those of a passing row with a smaller
    (file_path, line_no); of each such group exactly the smallest is kept,
    so the result does not depend on file order or partitioning.

    After the single exchange, one window ordered by (file_path, line_no)
    within each group of equal cleaned values does all the rest in one
    sort. Equal values have the same reason, and copies of a line are neighbours
    with the same rank, so the first copy is the one whose place is its rank.
    The sort compares the hash first: comparing texts and decimals takes long.
    """
    # Spark resolves names case-insensitively, so raw fields travel under
    # a prefix next to the typed columns of the same name.
    raw_cols = [f"raw_{c}" for c in ("data", "reg_ans", "vl_saldo_inicial", "vl_saldo_final")]
    staged = with_registration(
        raw.select("file_path", "line_no", *[F.col(c[4:]).alias(c) for c in raw_cols], *cleaned_columns()),
        registry_side,
    )
    checked = staged.withColumn("_reason", precheck_reason()).drop("_registered")
    checked = checked.withColumn("raw_data", F.when(F.col("DATA").isNull(), F.col("raw_data")))
    hashed = checked.withColumn("_hash", content_hash())
    partitioned = hashed.repartition(buckets, "_hash") if buckets else hashed.repartition("_hash")

    same_content = Window.partitionBy("_hash", *LEDGER_COLUMNS).orderBy("file_path", "line_no")
    windowed = partitioned.select(
        "*",
        F.rank().over(same_content).alias("_rank"),
        F.row_number().over(same_content).alias("_place"),
        F.lead("file_path").over(same_content).alias("_next_file"),
        F.lead("line_no").over(same_content).alias("_next_line"),
    )
    repeated = (F.col("_next_file") == F.col("file_path")) & (F.col("_next_line") == F.col("line_no"))
    return windowed.where("_place = _rank").select(
        "file_path",
        "line_no",
        F.coalesce(repeated, F.lit(False)).alias("REPEATED"),
        *raw_cols,
        *LEDGER_COLUMNS,
        F.coalesce("_reason", F.when(F.col("_rank") > 1, F.lit("duplicate"))).alias("REASON"),
    )


def accepted_rows(raw: DataFrame, registry_side: DataFrame, *columns: Column) -> DataFrame:
    """The distinct cleaned rows that pass every check, beside ``columns`` of
    their raw row."""
    checked = with_registration(raw.select(*columns, *cleaned_columns()), registry_side)
    return checked.where(precheck_reason().isNull()).drop("_registered").distinct()


def stored_rows(classified: DataFrame) -> DataFrame:
    """Ledger rows: the classified rows without a reason, five columns."""
    return classified.where(F.col("REASON").isNull()).select(*LEDGER_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Quarantine: every distinct statement row that is not stored, with its
    reason and the raw id and balances."""
    return classified.where(F.col("REASON").isNotNull()).select(
        F.col("file_path").alias("FILE_PATH"),
        F.col("line_no").alias("LINE_NO"),
        "REASON",
        F.col("raw_reg_ans").alias("reg_ans"),
        F.col("raw_vl_saldo_inicial").alias("vl_saldo_inicial"),
        F.col("raw_vl_saldo_final").alias("vl_saldo_final"),
    )


def ledger_quality_report(classified: DataFrame) -> DataFrame:
    """Per landed file: lines read, lines landed twice, rejected rows per
    reason, stored rows, and stored rows whose date is null (all of them,
    and those whose raw date text was non-empty)."""

    def count_if(cond: Column) -> Column:
        return F.count(F.when(cond, F.lit(1)))

    reason = F.col("REASON")
    kept = reason.isNull()
    no_date = kept & F.col("DATA").isNull()
    return classified.groupBy(F.col("file_path").alias("FILE_PATH")).agg(
        F.count(F.lit(1)).alias("LINES"),
        count_if(F.col("REPEATED")).alias("LANDED_TWICE"),
        count_if(reason == "null_id").alias("NULL_ID"),
        count_if(reason == "unregistered").alias("UNREGISTERED"),
        count_if(reason == "bad_amount").alias("BAD_AMOUNT"),
        count_if(reason == "long_description").alias("LONG_DESCRIPTION"),
        count_if(reason == "duplicate").alias("DUPLICATE"),
        count_if(kept).alias("STORED"),
        count_if(no_date).alias("NULL_DATE"),
        count_if(no_date & (F.coalesce(F.col("raw_data"), F.lit("")) != "")).alias("BAD_DATE_TEXT"),
    )


def in_parts(rows: DataFrame, raw: DataFrame, *keys: str) -> DataFrame:
    """Deal ``rows``, made from the stored lines ``raw``, out by ``keys`` into tasks of
    about ``PART_LINES``. Narrow rows compress so well that tasks sized by bytes would
    hold many millions. Copies are few, so comparing them before would only cost memory."""
    return rows.repartition(max(1, -(-raw.count() // PART_LINES)), *keys)


def distinct_lines(raw: DataFrame, *columns: str) -> DataFrame:
    """One row per (file_path, line_no) with the given raw columns. Copies
    of a line are identical, so any one of them stands for the line."""
    lines = in_parts(raw.select("file_path", "line_no", *columns), raw, "file_path", "line_no")
    return lines.dropDuplicates(["file_path", "line_no"])


def _lines_where(raw: DataFrame, registry_side: DataFrame, condition: Column) -> DataFrame:
    """Distinct lines that meet a condition on their cleaned id. Copies of a
    line are identical, so they are dropped after the filter, among the few
    rows that are left."""
    lines = raw.select(
        F.col("file_path").alias("FILE_PATH"), F.col("line_no").alias("LINE_NO"), clean_operator_id("reg_ans").alias("REG_ANS")
    )
    found = with_registration(lines, registry_side).where(condition).select("FILE_PATH", "LINE_NO", "REG_ANS")
    return in_parts(found, raw, "FILE_PATH", "LINE_NO").distinct()


def keep_registered(raw: DataFrame, registry_side: DataFrame) -> DataFrame:
    """Distinct statement lines whose cleaned operator id is registered."""
    return _lines_where(raw, registry_side, F.col("_registered"))


def find_orphans(raw: DataFrame, registry_side: DataFrame) -> DataFrame:
    """Foreign-key check: distinct statement lines with a well-formed id that
    the registry does not hold. Lines with a null id are not orphans."""
    return _lines_where(raw, registry_side, F.col("REG_ANS").isNotNull() & ~F.col("_registered"))


def orphan_spend(raw: DataFrame, registry_side: DataFrame, category_value: Column) -> DataFrame:
    """Closing balances the registry filter drops, per unregistered id and
    date, for one normalised category; null balances are skipped."""
    cleaned = with_registration(
        raw.select(
            "file_path",
            "line_no",
            clean_operator_id("reg_ans").alias("REG_ANS"),
            normalize_description("descricao").alias("DESCRICAO"),
            parse_decimal_comma("vl_saldo_final").alias("VL_SALDO_FINAL"),
            parse_date_dayfirst("data").alias("DATA"),
        ),
        registry_side,
    )
    dropped = cleaned.where(
        F.col("REG_ANS").isNotNull()
        & ~F.col("_registered")
        & (F.col("DESCRICAO") == category_value)
        & F.col("VL_SALDO_FINAL").isNotNull()
    )
    return (
        dropped.distinct()
        .groupBy("REG_ANS", "DATA")
        .agg(F.count(F.lit(1)).alias("ROWS"), F.sum("VL_SALDO_FINAL").alias("TOTAL"))
    )


def late_rows(raw: DataFrame) -> DataFrame:
    """Distinct statement lines dated in another quarter than the file that
    delivered them (restated earlier quarters show negative
    ``QUARTERS_OFF``). Files without a ``<q>T<yyyy>`` name and lines whose
    date does not parse are not listed."""
    from balancete.functions import base_name, period_start, quarter_start

    lines = raw.select(
        "file_path",
        "line_no",
        period_start(base_name("file_path")).alias("FILE_QUARTER"),
        parse_date_dayfirst("data").alias("DATA"),
    )
    months_apart = F.months_between(quarter_start("DATA"), F.col("FILE_QUARTER"))
    return lines.where(
        F.col("FILE_QUARTER").isNotNull()
        & F.col("DATA").isNotNull()
        & (quarter_start("DATA") != F.col("FILE_QUARTER"))
    ).select(
        F.col("file_path").alias("FILE_PATH"),
        F.col("line_no").alias("LINE_NO"),
        "FILE_QUARTER",
        "DATA",
        (months_apart / 3).cast("int").alias("QUARTERS_OFF"),
    ).distinct()


def category_catalog(raw: DataFrame) -> DataFrame:
    """Normalised account descriptions with their row counts, the number of
    raw spellings mapping to each (empty text counts, null does not) and
    the distinct account codes, ascending as text."""
    lines = distinct_lines(raw, "descricao", "cd_conta_contabil")
    # Normalise each spelling once, not each line.
    spellings = lines.groupBy("descricao", "cd_conta_contabil").agg(F.count(F.lit(1)).alias("n"))
    return spellings.groupBy(normalize_description("descricao").alias("DESCRICAO")).agg(
        F.sum("n").alias("ROWS"),
        F.count_distinct("descricao").alias("SPELLINGS"),
        F.sort_array(F.collect_set("cd_conta_contabil")).alias("CODES"),
    )


def restatement_impact(raw: DataFrame, registry_side: DataFrame) -> DataFrame:
    """Balances that files of two or more quarters report: per operator,
    description and date, the totals of the first and the last filing and the
    change between them. Files of one quarter are one filing, in which equal
    rows count once."""
    from balancete.functions import base_name, period_start

    filed = with_registration(
        raw.select(period_start(base_name("file_path")).alias("FILED"), *cleaned_columns()), registry_side
    )
    usable = precheck_reason().isNull() & F.col("FILED").isNotNull() & F.col("DATA").isNotNull()
    keys = ["REG_ANS", "DESCRICAO", "DATA"]
    # Dealt out by balance once, the rows need no other exchange.
    rows = filed.where(usable & F.col("DESCRICAO").isNotNull()).select("FILED", *LEDGER_COLUMNS)
    rows = in_parts(rows, raw, *keys).distinct()
    totals = rows.groupBy(*keys, "FILED").agg(F.sum("VL_SALDO_FINAL").alias("TOTAL"))
    spans = totals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("FILINGS"),
        F.min("FILED").alias("FIRST_FILED"),
        F.max("FILED").alias("LAST_FILED"),
        F.min_by("TOTAL", "FILED").alias("FIRST_TOTAL"),
        F.max_by("TOTAL", "FILED").alias("LAST_TOTAL"),
    )
    change = (F.col("LAST_TOTAL") - F.col("FIRST_TOTAL")).cast("decimal(38,2)")
    return spans.where("FILINGS > 1").withColumn("CHANGE", change)


def literal_dedup_rows(
    raw: DataFrame, registry_side: DataFrame, keys: list[str] | None = None, chunk_rows: int = 50_000
) -> DataFrame:
    """Ledger rows under the first-per-chunk duplicate rule: right after
    cleaning, keep only the first line of each group of equal cleaned
    ``keys`` (default ``REG_ANS``) per file and chunk of ``chunk_rows``
    lines; then apply the registry, balance and description checks. No
    whole-row dedup follows, so repeated rows stay."""
    from balancete.operators.ordering import keep_first_per_chunk

    keys = keys or ["REG_ANS"]
    lines = raw.select("file_path", "line_no", *cleaned_columns())
    survivors = keep_first_per_chunk(lines, keys, chunk_rows)
    checked = with_registration(survivors, registry_side)
    return checked.where(precheck_reason().isNull()).select(*LEDGER_COLUMNS)


# DuckDB SQL over the landed tables: distinct statement lines with their
# cleaned id, and the ids the registry load stores.
_CLEAN_LINES_SQL = """
WITH stored_ids AS (
  SELECT DISTINCT CAST(trim(registro_ans) AS INTEGER) AS id
  FROM operator_registry
  WHERE regexp_full_match(trim(registro_ans), '[0-9]+')
    AND TRY_CAST(trim(registro_ans) AS HUGEINT) <= 2147483647
    AND (razao_social IS NULL OR length(razao_social) <= 255)),
lines AS (SELECT DISTINCT file_path, line_no, reg_ans FROM statement_rows),
cleaned AS (
  SELECT file_path AS FILE_PATH, line_no AS LINE_NO,
         CASE WHEN regexp_full_match(trim(reg_ans), '[0-9]+')
                AND TRY_CAST(trim(reg_ans) AS HUGEINT) <= 2147483647
              THEN CAST(trim(reg_ans) AS INTEGER) END AS REG_ANS
  FROM lines)
"""

# Statement lines whose cleaned id is registered (tests ``keep_registered``).
REGISTERED_LINES_SQL = _CLEAN_LINES_SQL + """
SELECT FILE_PATH, LINE_NO, REG_ANS FROM cleaned WHERE REG_ANS IN (SELECT id FROM stored_ids)
"""

# Statement lines with a well-formed id missing from the registry (tests
# ``find_orphans``).
ORPHAN_LINES_SQL = _CLEAN_LINES_SQL + """
SELECT FILE_PATH, LINE_NO, REG_ANS FROM cleaned
WHERE REG_ANS IS NOT NULL AND REG_ANS NOT IN (SELECT id FROM stored_ids)
"""
