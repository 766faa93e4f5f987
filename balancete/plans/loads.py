"""Load jobs: landed text in, typed stored tables out.

``load_registry`` must run before any ledger load: the ledger keeps only
rows of registered operators, and a load against a missing or empty
registry fails instead of silently storing nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.functions import base_name
from balancete.operators import ledger as ledger_ops
from balancete.operators import registry as registry_ops
from balancete.plans.warehouse import EmptyRegistryError, MissingTableError, Warehouse
from balancete.session import stored


def load_registry(raw_registry: DataFrame, wh: Warehouse) -> DataFrame:
    """Type the active-operator registry and store it, replacing the
    earlier table. Also stores the rejected lines (null ids, names over
    255 characters) and the primary-key violations. Fails, storing
    nothing, when no line would be stored."""
    table = registry_ops.registry_table(raw_registry)
    if table.isEmpty():
        raise EmptyRegistryError("the registry has no storable row; nothing was written")
    wh.overwrite(table, "registry")
    wh.overwrite(registry_ops.registry_rejects(raw_registry), "registry_rejects")
    wh.overwrite(registry_ops.find_key_violations(raw_registry), "key_violations")
    return wh.read("registry")


def stored_registry(wh: Warehouse) -> DataFrame:
    """The stored registry; fails when it is missing or empty."""
    if not wh.exists("registry"):
        raise MissingTableError("load the registry before the ledger: stored table 'registry' is missing")
    registry = wh.read("registry")
    if registry.isEmpty():
        raise EmptyRegistryError("the stored registry is empty")
    return registry


def load_ledger(statements: DataFrame, wh: Warehouse, buckets: int | None = None) -> DataFrame:
    """Clean, check and store the typed ledger (partitioned by ``DATA``),
    the quarantine of rejected rows and the per-file quality report.

    The classified rows feed all three, so they are written to shared storage
    once: a lost executor costs its own tasks, not the cleaning of every row.
    """
    registry = stored_registry(wh)
    side = ledger_ops.registered_ids(registry)
    classified = stored(ledger_ops.classify_statements(statements, side, buckets), "classified")
    wh.overwrite(ledger_ops.stored_rows(classified), "ledger", partition_by=["DATA"])
    wh.overwrite(ledger_ops.rejected_rows(classified), "rejected_rows")
    wh.overwrite(ledger_ops.ledger_quality_report(classified), "ledger_quality")
    return wh.read("ledger")


def load_ledger_from_archives(archives: DataFrame, wh: Warehouse, buckets: int | None = None) -> DataFrame:
    """Unpack quarterly ZIP archives and store the typed ledger from their
    records exactly as ``load_ledger`` does from landed statement rows.
    Unreadable archives and members without the needed header are skipped
    and reported in the stored table ``archive_status``."""
    from balancete.sources.archives import archive_statements, member_status, unpack_archives

    unpacked = unpack_archives(archives)
    wh.overwrite(member_status(unpacked), "archive_status")
    return load_ledger(archive_statements(unpacked), wh, buckets)


def archive_ledger_status(wh: Warehouse) -> DataFrame:
    """Per archive and member of the last load from archives: its status, and
    for loadable ones the records read, rejected by reason, and stored."""
    counts = wh.read("ledger_quality").withColumnRenamed("LINES", "COUNTED")
    reasons = [*(reason.upper() for reason in ledger_ops.REASONS), "STORED"]
    status = wh.read("archive_status")
    joined = status.join(counts, F.concat_ws("!", "ARCHIVE", "MEMBER") == F.col("FILE_PATH"), "left")
    zero = F.when(F.col("STATUS") == "ok", F.lit(0).cast("bigint"))
    return joined.select("ARCHIVE", "MEMBER", "STATUS", "ROWS", *[F.coalesce(c, zero).alias(c) for c in reasons])


def load_csv_folder(
    spark: SparkSession, folder: str, wh: Warehouse, registry_file: str = "Relatorio_Operadoras_Ativas.csv"
) -> DataFrame:
    """Load a delivery folder of ``;``-separated files: the registry file,
    then every other ``.csv`` at any depth as a statement file, columns bound
    by header name. Files that lack a needed column are listed in the stored
    table ``file_status`` and skipped. Fails when the registry file is missing
    or gives no stored row."""
    from balancete.sources import csv_files

    found = spark.read.options(recursiveFileLookup=True, pathGlobFilter=registry_file)
    if found.format("binaryFile").load(folder).select("path").isEmpty():
        raise MissingTableError(f"registry file {registry_file} is missing under {folder}")
    lines = spark.read.options(recursiveFileLookup=True, pathGlobFilter=registry_file)
    registry = lines.csv(folder, sep=";", header=True, quote='"', escape='"', multiLine=True)
    load_registry(
        registry.select(
            F.col("Registro_ANS").alias("registro_ans"),
            F.col("Razao_Social").alias("razao_social"),
            F.lit(None).cast("string").alias("cnpj"),
        ),
        wh,
    )
    headers = csv_files.file_headers(csv_files.read_lines(spark, folder, folder))
    missing = csv_files.missing_fields(csv_files.LOADABLE_HEADER)
    status = headers.where(base_name("FILE_PATH") != registry_file).select("FILE_PATH", missing.alias("MISSING"))
    wh.overwrite(status, "file_status")
    rows = csv_files.scan_csv(spark, folder, folder, needed=csv_files.LOADABLE_HEADER, leave_out=registry_file)
    return load_ledger(rows.select(*[F.col(c).alias(c.lower()) for c in rows.columns]), wh)


def load_ledger_literal_dedup(
    statements: DataFrame, wh: Warehouse, keys: list[str] | None = None, chunk_rows: int = 50_000
) -> DataFrame:
    """Store the ledger under the first-per-chunk duplicate rule (first
    line per operator in each chunk of each file, before the checks) in
    the table ``ledger_literal``."""
    registry = stored_registry(wh)
    side = ledger_ops.registered_ids(registry)
    rows = ledger_ops.literal_dedup_rows(statements, side, keys, chunk_rows)
    return wh.overwrite(rows, "ledger_literal", partition_by=["DATA"])


def load_summary(wh: Warehouse, sample_rows: int = 5) -> DataFrame:
    """Row count and a small sample of each stored table (registry and
    ledger); fails naming a table that is missing. Each sample row is its
    values as text joined by ``;`` (null as empty text)."""
    parts = []
    for label, table in (("registry", "registry"), ("ledger", "ledger")):
        if not wh.exists(table):
            raise MissingTableError(f"cannot summarise: stored table '{table}' is missing")
        df = wh.read(table)
        rendered = F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
        sample = df.limit(sample_rows).agg(F.collect_list(rendered).alias("SAMPLE"))
        parts.append(
            sample.select(
                F.lit(label).alias("TABLE_NAME"),
                df.agg(F.count(F.lit(1))).scalar().alias("ROW_COUNT"),
                "SAMPLE",
            )
        )
    return parts[0].unionByName(parts[1])
