"""Every job and report as a function of (spark, source_dir).

``source_dir`` is a landing folder holding the raw tables
(``statement_rows``, ``operator_registry``, ``statement_archives``,
``listing_pages``) as Parquet. Reports run over the typed tables stored in
the warehouse for that folder (see ``published``); the first report loads
them, and later ones, in any session, reuse them while the input files are
the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete import functions as fn
from balancete.functions import period_quarter, period_year
from balancete.functions import base_name as fn_base_name
from balancete.functions.dates import as_date
from balancete.operators import analytics, deliveries, repairs, reports
from balancete.operators import ledger as ledger_ops
from balancete.operators import registry as registry_ops
from balancete.plans import appends, loads, published
from balancete.plans.warehouse import Warehouse, declare_tables, describe_tables, source_root
from balancete.session import stored
from balancete.sources import archives, listings, tables, union

# Report date of the bundled spending reports.
REPORT_AS_OF = "2025-01-01"
# Fetch date of the bundled download plan (the listings were fetched in June 2025).
DOWNLOAD_AS_OF = "2025-06-01"
# Date for which the bundled coverage report plans a load.
COVERAGE_AS_OF = "2026-01-15"

LEDGER_INPUT = ("operator_registry", "statement_rows")


def ensure_loaded(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored registry and ledger of ``source_dir``, loaded now unless a
    published load of the same input files exists."""
    source_print = published.fingerprint(spark, source_dir, *LEDGER_INPUT)
    return published.newest(spark, source_dir, "ledger", source_print) or run_standard_load(
        spark, source_dir, source_print
    )


def ensure_history(spark: SparkSession, source_dir: str) -> Warehouse:
    """As ``ensure_loaded``, with the ledger of the long run of statements."""
    source_print = published.fingerprint(spark, source_dir, "operator_registry", "statement_history")
    found = published.newest(spark, source_dir, "history", source_print)
    if found:
        return found
    wh = published.new_load(spark, source_dir)
    loads.load_registry(tables.operator_registry(spark, source_dir), wh)
    loads.load_ledger(tables.statement_history(spark, source_dir), wh)
    published.publish(wh, source_dir, "history", source_print)
    return wh


def ensure_registry(spark: SparkSession, source_dir: str) -> Warehouse:
    """The stored registry of ``source_dir``; never touches the statements."""
    source_print = published.fingerprint(spark, source_dir, "operator_registry")
    return published.newest(spark, source_dir, "registry", source_print) or run_registry_load(
        spark, source_dir, source_print
    )


def run_registry_load(spark: SparkSession, source_dir: str, source_print: str | None = None) -> Warehouse:
    source_print = source_print or published.fingerprint(spark, source_dir, "operator_registry")
    wh = published.new_load(spark, source_dir)
    loads.load_registry(tables.operator_registry(spark, source_dir), wh)
    published.publish(wh, source_dir, "registry", source_print)
    return wh


def run_standard_load(spark: SparkSession, source_dir: str, source_print: str | None = None) -> Warehouse:
    """Load registry, then ledger, into one new folder and publish it."""
    source_print = source_print or published.fingerprint(spark, source_dir, *LEDGER_INPUT)
    wh = published.new_load(spark, source_dir)
    loads.load_registry(tables.operator_registry(spark, source_dir), wh)
    loads.load_ledger(tables.statement_rows(spark, source_dir), wh)
    published.publish(wh, source_dir, "ledger", source_print)
    return wh


def names_side(wh: Warehouse) -> DataFrame:
    return reports.registry_names(wh.read("registry"))


# --- loads -----------------------------------------------------------------


def load_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed registry, stored; one row per id with its canonical name."""
    return run_registry_load(spark, source_dir).read("registry")


def load_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Typed ledger, stored after loading the registry first."""
    wh = run_standard_load(spark, source_dir)
    return wh.read("ledger")


# --- reports ---------------------------------------------------------------


def top10_quarter(
    spark: SparkSession,
    source_dir: str,
    category: str = reports.DEFAULT_CATEGORY,
    as_of: str = REPORT_AS_OF,
    months: int = 3,
    k: int = 10,
) -> DataFrame:
    """Ten (operator, date) groups with the largest hospital-claims total
    over the three months up to the report date."""
    wh = ensure_loaded(spark, source_dir)
    return reports.top_spenders(wh.read("ledger"), names_side(wh), category, as_of, months, k, by_date=True)


def top10_year(
    spark: SparkSession,
    source_dir: str,
    category: str = reports.DEFAULT_CATEGORY,
    as_of: str = REPORT_AS_OF,
    months: int = 12,
    k: int = 10,
) -> DataFrame:
    """As ``top10_quarter`` over twelve months."""
    wh = ensure_loaded(spark, source_dir)
    return reports.top_spenders(wh.read("ledger"), names_side(wh), category, as_of, months, k, by_date=True)


def top10_quarter_by_name(
    spark: SparkSession,
    source_dir: str,
    category: str = reports.DEFAULT_CATEGORY,
    as_of: str = REPORT_AS_OF,
    months: int = 3,
    k: int = 10,
) -> DataFrame:
    """Ten operators with the largest three-month total, one per operator."""
    wh = ensure_loaded(spark, source_dir)
    return reports.top_spenders(wh.read("ledger"), names_side(wh), category, as_of, months, k, by_date=False)


def top10_year_by_name(
    spark: SparkSession,
    source_dir: str,
    category: str = reports.DEFAULT_CATEGORY,
    as_of: str = REPORT_AS_OF,
    months: int = 12,
    k: int = 10,
) -> DataFrame:
    """Ten operators with the largest twelve-month total, one per operator."""
    wh = ensure_loaded(spark, source_dir)
    return reports.top_spenders(wh.read("ledger"), names_side(wh), category, as_of, months, k, by_date=False)


def filter_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored ledger rows of the hospital-claims category."""
    wh = ensure_loaded(spark, source_dir)
    return reports.filter_category(wh.read("ledger"))


def join_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored ledger rows with legal and canonical operator name."""
    wh = ensure_loaded(spark, source_dir)
    return reports.join_registry(wh.read("ledger"), names_side(wh))


def sum_by_name_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital-claims rows and total per canonical operator and date."""
    wh = ensure_loaded(spark, source_dir)
    return reports.sum_by_name_date(wh.read("ledger"), names_side(wh))


def spend_by_category_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows and total per canonical operator, category and quarter."""
    wh = ensure_loaded(spark, source_dir)
    return reports.spend_by_category_quarter(wh.read("ledger"), names_side(wh))


def top10_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per category, the ten largest twelve-month spenders."""
    wh = ensure_loaded(spark, source_dir)
    return reports.top_by_category(wh.read("ledger"), names_side(wh), as_of=REPORT_AS_OF)


def top10_each_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per quarter, the ten largest hospital-claims spenders."""
    wh = ensure_loaded(spark, source_dir)
    return reports.top_each_quarter(wh.read("ledger"), names_side(wh))


def _category_quarters(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = ensure_loaded(spark, source_dir)
    return analytics.category_quarters(wh.read("ledger"), names_side(wh))


def quarter_over_quarter_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital-claims total per operator and quarter against the quarter before."""
    return analytics.quarter_over_quarter_change(_category_quarters(spark, source_dir))


def market_share_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operators' shares of each quarter's hospital-claims total, with HHI."""
    return analytics.market_share_by_quarter(_category_quarters(spark, source_dir))


def expense_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarters far from an operator's typical hospital-claims total."""
    return analytics.expense_outliers(_category_quarters(spark, source_dir))


def spend_trend_by_operator(spark: SparkSession, source_dir: str) -> DataFrame:
    """Least-squares trend of each operator's quarterly hospital-claims total."""
    return analytics.spend_trend_by_operator(_category_quarters(spark, source_dir))


def forecast_category_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Next-quarter hospital-claims forecast per operator."""
    return analytics.forecast_category_spend(_category_quarters(spark, source_dir))


def approx_spend_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of operator totals per quarter."""
    return analytics.approx_spend_quantiles(_category_quarters(spark, source_dir))


def operator_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per registered operator: rows, quarters, date range, category total."""
    wh = ensure_loaded(spark, source_dir)
    return analytics.operator_activity(wh.read("ledger"), wh.read("registry"))


def yearly_totals_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year and category: operators, rows, total."""
    wh = ensure_loaded(spark, source_dir)
    return analytics.yearly_totals_by_category(wh.read("ledger"))


def approx_distinct_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct operators per quarter and category."""
    wh = ensure_loaded(spark, source_dir)
    return analytics.approx_distinct_operators(wh.read("ledger"))


def approx_heavy_operators(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw operator ids holding over 1% of statement rows."""
    return analytics.approx_heavy_operators(tables.statement_rows(spark, source_dir))


def operator_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of an operator's total per year."""
    return analytics.operator_category_mix(spend_by_category_quarter(spark, source_dir))


def balance_rollforward(spark: SparkSession, source_dir: str) -> DataFrame:
    """Movement from opening to closing balance, and gaps between quarters."""
    return analytics.balance_rollforward(ensure_loaded(spark, source_dir).read("ledger"))


def regional_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital-claims totals per state, kind of operator and quarter."""
    return analytics.regional_spend(filter_category(spark, source_dir), tables.operator_registry(spark, source_dir))


def totals_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital-claims totals per state, kind of operator and quarter, with
    all subtotals."""
    return analytics.totals_by_level(filter_category(spark, source_dir), tables.operator_registry(spark, source_dir))


def restatement_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Balances that later filings reported again, and how they changed."""
    wh = ensure_registry(spark, source_dir)
    return ledger_ops.restatement_impact(tables.statement_rows(spark, source_dir), _registry_side(wh))


def operator_silence(spark: SparkSession, source_dir: str, as_of: str = REPORT_AS_OF) -> DataFrame:
    """Operators that reported within a year, but not in its last quarter."""
    wh = ensure_history(spark, source_dir)
    return analytics.operator_silence(wh.read("ledger"), wh.read("registry"), as_of)


def spend_level_shifts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The quarter in which each operator's hospital claims changed level."""
    wh = ensure_history(spark, source_dir)
    return analytics.spend_level_shifts(analytics.category_quarters(wh.read("ledger"), names_side(wh)))


# --- registry checks ---------------------------------------------------------


def find_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null or repeated registry ids."""
    return registry_ops.find_key_violations(tables.operator_registry(spark, source_dir))


def registry_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry lines that the registry load does not store, with the reason."""
    return ensure_registry(spark, source_dir).read("registry_rejects")


def registry_name_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Canonical names shared by several registry ids."""
    wh = ensure_registry(spark, source_dir)
    return registry_ops.registry_name_collisions(wh.read("registry"))


def operator_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registry ids grouped by shared canonical name or tax-number root."""
    wh = ensure_registry(spark, source_dir)
    return registry_ops.operator_identity_groups(
        spark, tables.operator_registry(spark, source_dir), wh.read("registry")
    )


def similar_operator_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of registered names that differ by a typing error at most."""
    return repairs.similar_operator_names(ensure_registry(spark, source_dir).read("registry"))


# --- statement checks --------------------------------------------------------


def _registry_side(wh: Warehouse) -> DataFrame:
    return ledger_ops.registered_ids(wh.read("registry"))


def keep_registered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines whose cleaned operator id is registered."""
    wh = ensure_registry(spark, source_dir)
    return ledger_ops.keep_registered(tables.statement_rows(spark, source_dir), _registry_side(wh))


def find_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines with a well-formed but unregistered operator id."""
    wh = ensure_registry(spark, source_dir)
    return ledger_ops.find_orphans(tables.statement_rows(spark, source_dir), _registry_side(wh))


def orphan_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hospital-claims totals dropped by the registry filter, per id and date."""
    wh = ensure_registry(spark, source_dir)
    return ledger_ops.orphan_spend(
        tables.statement_rows(spark, source_dir), _registry_side(wh), reports.category_value()
    )


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined statement lines with the reason they were not stored."""
    wh = ensure_loaded(spark, source_dir)
    return wh.read("rejected_rows")


def ledger_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed file: lines, copies, rejects per reason, stored rows."""
    wh = ensure_loaded(spark, source_dir)
    return wh.read("ledger_quality")


def late_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines dated in another quarter than their file."""
    return ledger_ops.late_rows(tables.statement_rows(spark, source_dir))


def account_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptions that different files book under different account codes."""
    return deliveries.account_code_conflicts(tables.statement_history(spark, source_dir))


def files_alike(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered files that mostly repeat another file."""
    return deliveries.files_alike(tables.statement_history(spark, source_dir))


def mojibake_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Descriptions garbled by a wrong decoding, and their category."""
    return repairs.mojibake_descriptions(tables.statement_rows(spark, source_dir))


def operator_id_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Registered ids one typing error away from an id that matches none."""
    side = _registry_side(ensure_registry(spark, source_dir))
    return repairs.operator_id_repairs(tables.statement_rows(spark, source_dir), side)


def category_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised descriptions with row counts, spellings and account codes."""
    return ledger_ops.category_catalog(tables.statement_rows(spark, source_dir))


def dedup_first(spark: SparkSession, source_dir: str) -> DataFrame:
    """First line per operator id text in each 50,000-line chunk of a file."""
    from balancete.operators.ordering import keep_first_per_chunk

    return keep_first_per_chunk(tables.statement_rows(spark, source_dir), ["reg_ans"])


# --- more loads ----------------------------------------------------------------


def load_ledger_literal_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger that keeps one line per operator and 50,000-line chunk."""
    wh = published.new_load(spark, source_dir, parent=ensure_registry(spark, source_dir))
    return loads.load_ledger_literal_dedup(tables.statement_rows(spark, source_dir), wh)


def load_ledger_from_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger loaded from the delivered ZIP archives, in a folder of its own."""
    wh = published.new_load(spark, source_dir, parent=ensure_registry(spark, source_dir))
    return loads.load_ledger_from_archives(tables.statement_archives(spark, source_dir), wh)


def archive_ledger_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per archive member, records read, rejected and stored by the load."""
    wh = published.new_load(spark, source_dir, parent=ensure_registry(spark, source_dir))
    loads.load_ledger_from_archives(tables.statement_archives(spark, source_dir), wh)
    return loads.archive_ledger_status(wh)


def create_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declare the typed tables in an empty store, load them, declare them
    again, and describe their columns."""
    wh = published.new_load(spark, source_dir)
    declare_tables(wh)
    loads.load_registry(tables.operator_registry(spark, source_dir), wh)
    loads.load_ledger(tables.statement_rows(spark, source_dir), wh)
    declare_tables(wh)
    return describe_tables(wh)


def load_ledger_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger loaded as files land, each file exactly once."""
    from balancete.plans import incremental

    registry = ensure_registry(spark, source_dir)
    wh = Warehouse(spark, f"{source_root(spark, source_dir)}/incremental", parent=registry)
    return incremental.load_ledger_incremental(spark, tables.table_path(source_dir, "statement_rows"), wh)


def append_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger to which every statement file is appended, and then once more,
    as after a failure that left its caller in doubt."""
    wh = published.new_load(spark, source_dir, parent=ensure_registry(spark, source_dir))
    raw = tables.statement_rows(spark, source_dir)
    rows = stored(ledger_ops.accepted_rows(raw, _registry_side(wh), F.col("file_path")), "accepted")
    appends.append_table(wh, "ledger_appended", rows, "file_path")
    return appends.append_table(wh, "ledger_appended", rows, "file_path")


def merge_restatements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger in which a restated balance replaces the one filed earlier."""
    wh = published.new_load(spark, source_dir, parent=ensure_registry(spark, source_dir))
    filed = fn.period_start(fn_base_name("file_path")).alias("FILED")
    filings = ledger_ops.accepted_rows(tables.statement_rows(spark, source_dir), _registry_side(wh), filed)
    return appends.merge_restatements(wh, "ledger_merged", filings)


def load_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and sample of the stored registry and ledger."""
    wh = ensure_loaded(spark, source_dir)
    return loads.load_summary(wh)


def refresh_and_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load registry then ledger, summarise, and return both top-ten reports."""
    wh = run_standard_load(spark, source_dir)
    summary = loads.load_summary(wh)
    wh.overwrite(summary, "load_summary")
    ledger, names = wh.read("ledger"), names_side(wh)
    quarter = reports.top_spenders(ledger, names, as_of=REPORT_AS_OF, months=3)
    year = reports.top_spenders(ledger, names, as_of=REPORT_AS_OF, months=12)
    return quarter.select(F.lit("quarter").alias("REPORT"), "*").unionByName(
        year.select(F.lit("year").alias("REPORT"), "*")
    )


# --- sources -------------------------------------------------------------------


def extract_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive links of the listing pages, in page order."""
    return listings.extract_links(tables.listing_pages(spark, source_dir), ".zip")


def first_link(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing page's first registry-file link."""
    return listings.first_link(tables.listing_pages(spark, source_dir), ".csv")


def plan_downloads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archives of the two years before the fetch date, and registry files."""
    return listings.plan_downloads(tables.listing_pages(spark, source_dir), as_of=DOWNLOAD_AS_OF)


def delivery_coverage(spark: SparkSession, source_dir: str, as_of: str = COVERAGE_AS_OF, years: int = 2) -> DataFrame:
    """Whether each quarter's archive is listed, delivered and loadable."""
    return listings.delivery_coverage(
        tables.listing_pages(spark, source_dir), tables.statement_archives(spark, source_dir), as_of, years
    )


def expand_zip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Records of every CSV member of every delivered archive."""
    return archives.expand_zip(tables.statement_archives(spark, source_dir))


def isolate_bad_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load status of every archive and CSV member."""
    return archives.isolate_bad_files(tables.statement_archives(spark, source_dir))


def union_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed lines and archive records in one raw table."""
    return union.union_files(
        tables.statement_rows(spark, source_dir), tables.statement_archives(spark, source_dir)
    )


def select_recent_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered archives of the two years before the fetch date."""
    year = as_date(DOWNLOAD_AS_OF).year
    paths = tables.statement_archives(spark, source_dir).select(
        F.col("path").alias("PATH"), period_year(fn_base_name("path")).alias("YEAR")
    )
    return paths.where(F.col("YEAR").between(year - 2, year - 1))


def _all_paths(spark: SparkSession, source_dir: str) -> DataFrame:
    archive_paths = tables.statement_archives(spark, source_dir).select(F.col("path").alias("PATH"))
    file_paths = tables.statement_rows(spark, source_dir).select(F.col("file_path").alias("PATH"))
    return archive_paths.unionByName(file_paths).distinct()


def period_from_filename(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarter and year named by each archive and file name."""
    name = fn_base_name("PATH")
    return _all_paths(spark, source_dir).select(
        "PATH",
        name.alias("FILE_NAME"),
        period_quarter(name).alias("QUARTER"),
        period_year(name).alias("YEAR"),
    )


def path_base_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Last path segment of archive paths, file paths and archive links."""
    links = listings.extract_links(tables.listing_pages(spark, source_dir), ".zip").select(
        F.col("LINK").alias("PATH")
    )
    paths = _all_paths(spark, source_dir).unionByName(links).distinct()
    return paths.select("PATH", fn_base_name("PATH").alias("BASE_NAME"))


# --- scalar functions over the landed text ---------------------------------------


def _distinct_descriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.statement_rows(spark, source_dir).select(F.col("descricao").alias("DESCRICAO_RAW")).distinct()


def strip_special(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct description with special characters deleted."""
    return _distinct_descriptions(spark, source_dir).select(
        "DESCRICAO_RAW", fn.strip_special("DESCRICAO_RAW").alias("STRIPPED")
    )


def normalize_description(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct description in its stored, normalised form."""
    return _distinct_descriptions(spark, source_dir).select(
        "DESCRICAO_RAW", fn.normalize_description("DESCRICAO_RAW").alias("DESCRICAO")
    )


def parse_decimal_comma(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct balance text parsed to decimal(30,2)."""
    raw = tables.statement_rows(spark, source_dir)
    texts = raw.select(F.col("vl_saldo_inicial").alias("RAW")).unionByName(
        raw.select(F.col("vl_saldo_final").alias("RAW"))
    ).distinct()
    return texts.select("RAW", fn.parse_decimal_comma("RAW").alias("VALUE"))


def parse_date_dayfirst(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct reference-date text parsed to a date."""
    texts = tables.statement_rows(spark, source_dir).select(F.col("data").alias("RAW")).distinct()
    return texts.select("RAW", fn.parse_date_dayfirst("RAW").alias("DATA"))


def format_date_iso(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct reference-date text parsed and rendered as ISO text."""
    parsed = parse_date_dayfirst(spark, source_dir)
    return parsed.select("RAW", "DATA", fn.format_date_iso("DATA").alias("DATA_ISO"))


def format_money_br(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct stored closing balance in Brazilian notation."""
    wh = ensure_loaded(spark, source_dir)
    values = wh.read("ledger").select(F.col("VL_SALDO_FINAL").alias("VALUE")).distinct()
    return values.select("VALUE", fn.format_money_br("VALUE").alias("TEXT"))


# DuckDB SQL over the landed tables for the queries above whose result plain
# SQL states exactly; tests compare each query with its SQL.
PERIOD_FROM_FILENAME_SQL = r"""
WITH paths AS (
  SELECT path AS PATH FROM statement_archives UNION SELECT file_path FROM statement_rows),
named AS (SELECT PATH, regexp_extract(PATH, '[^/]*$') AS FILE_NAME FROM paths)
SELECT PATH, FILE_NAME,
       CASE WHEN regexp_matches(FILE_NAME, '^[1-4]T[0-9]{4}\.') THEN CAST(substr(FILE_NAME, 1, 1) AS INTEGER) END AS QUARTER,
       CASE WHEN regexp_matches(FILE_NAME, '^[1-4]T[0-9]{4}\.') THEN CAST(substr(FILE_NAME, 3, 4) AS INTEGER) END AS YEAR
FROM named
"""

SELECT_RECENT_YEARS_SQL = r"""
WITH named AS (SELECT path AS PATH, regexp_extract(path, '[^/]*$') AS FILE_NAME FROM statement_archives)
SELECT PATH, CAST(substr(FILE_NAME, 3, 4) AS INTEGER) AS YEAR
FROM named
WHERE regexp_matches(FILE_NAME, '^[1-4]T[0-9]{4}\.')
  AND CAST(substr(FILE_NAME, 3, 4) AS INTEGER) BETWEEN 2023 AND 2024
"""

STRIP_SPECIAL_SQL = r"""
SELECT DISTINCT descricao AS DESCRICAO_RAW,
       regexp_replace(descricao, '[^a-zA-Z0-9\s\x0b\p{Z}\x1c-\x1f\x85]', '', 'g') AS STRIPPED
FROM statement_rows
"""

PARSE_DATE_DAYFIRST_SQL = r"""
SELECT DISTINCT data AS RAW,
  CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND NOT suffix(data, '/0000')
         THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE)
       WHEN regexp_full_match(data, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND NOT prefix(data, '0000')
         THEN CAST(try_strptime(data, '%Y-%m-%d') AS DATE) END AS DATA
FROM statement_rows
"""
