"""Stored tables: typed Parquet folders under one root.

A ``Warehouse`` is a root folder (shared storage on a cluster) holding the
typed tables a load writes, each as a Parquet folder:

=================  ==========================================================
``registry``       one row per operator id with legal and canonical name
``registry_rejects`` registry lines not stored, with the reason
``key_violations`` null or repeated registry ids
``ledger``         the typed ledger, partitioned by ``DATA``
``rejected_rows``  quarantined statement rows with the reason
``ledger_quality`` per-file counts of the last load
=================  ==========================================================

A table counts as present only when Spark's commit marker ``_SUCCESS`` is
there, so a write that was stopped half-way is treated as missing and the
rerun replaces it.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.operators.ledger import LEDGER_SCHEMA
from balancete.operators.registry import REGISTRY_SCHEMA

WAREHOUSE_CONF = "spark.balancete.warehouse.dir"


# Columns and types that the two main tables declare to their readers.
DECLARED = {
    "registry": {"REGISTRO_ANS": "int", "RAZAO_SOCIAL": "varchar(255)", "CANONICAL_NAME": "varchar(255)"},
    "ledger": {
        "REG_ANS": "int",
        "DESCRICAO": "varchar(255)",
        "VL_SALDO_FINAL": "decimal(30,2)",
        "VL_SALDO_INICIAL": "decimal(30,2)",
        "DATA": "date",
    },
}


class MissingTableError(RuntimeError):
    """A stored table that a job needs has not been written."""


class EmptyRegistryError(RuntimeError):
    """The registry would hold no rows, so no statement row could be kept."""


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names in a folder; empty when the folder is absent."""
    fs, hpath = _hadoop_path(spark, folder)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def create_marker(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it already exists."""
    fs, hpath = _hadoop_path(spark, path)
    fs.mkdirs(hpath.getParent())
    return bool(fs.createNewFile(hpath))


# Every stored table is read with its declared schema, so column types do
# not depend on which rows a load happened to store.
TABLE_SCHEMAS = {
    "registry": REGISTRY_SCHEMA,
    "registry_rejects": "registro_ans string, razao_social string, REASON string",
    "key_violations": "REGISTRO_ANS int, KIND string, ROWS bigint",
    "ledger": LEDGER_SCHEMA,
    "ledger_literal": LEDGER_SCHEMA,
    "ledger_appended": LEDGER_SCHEMA,
    "ledger_merged": LEDGER_SCHEMA,
    "rejected_rows": "FILE_PATH string, LINE_NO bigint, REASON string, reg_ans string, "
    "vl_saldo_inicial string, vl_saldo_final string",
}


class Warehouse:
    """Typed tables stored as Parquet folders under ``root``. A table that
    is not there is looked up in ``parent``, when one is given."""

    def __init__(self, spark: SparkSession, root: str, parent: Warehouse | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.parent = parent

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _own(self, table: str) -> bool:
        return path_exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def exists(self, table: str) -> bool:
        return self._own(table) or (self.parent is not None and self.parent.exists(table))

    def read(self, table: str) -> DataFrame:
        if self._own(table):
            return self._stored(table)
        if self.parent is None:
            raise MissingTableError(f"stored table '{table}' is missing under {self.root}")
        return self.parent.read(table)

    def _stored(self, table: str) -> DataFrame:
        schema = TABLE_SCHEMAS.get(table)
        if schema is None:
            return self.spark.read.parquet(self.path(table))
        stored = self.spark.read.schema(schema).parquet(self.path(table))
        return stored.select(*[field.split()[0] for field in schema.split(", ")])

    def overwrite(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Replace ``table`` with ``df`` and return the stored table."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(table))
        return self._stored(table)


def declare_tables(wh: Warehouse) -> None:
    """Create the declared tables that are absent, without rows. Stored
    tables stay as they are."""
    for table in DECLARED:
        if not wh.exists(table):
            wh.overwrite(wh.spark.createDataFrame([], TABLE_SCHEMAS[table]), table)


def describe_tables(wh: Warehouse) -> DataFrame:
    """One row per declared column with its place and type, the stored rows
    of its table and how many of them are null there."""
    parts = []
    for table, columns in DECLARED.items():
        counts = wh.read(table).agg(
            F.count(F.lit(1)).alias("ROWS"),
            F.array(
                *[
                    F.struct(
                        F.lit(place).alias("POSITION"),
                        F.lit(name).alias("COLUMN_NAME"),
                        F.lit(kind).alias("TYPE"),
                        F.count(F.when(F.col(name).isNull(), 1)).alias("NULLS"),
                    )
                    for place, (name, kind) in enumerate(columns.items(), start=1)
                ]
            ).alias("columns"),
        )
        parts.append(counts.select(F.lit(table).alias("TABLE_NAME"), "ROWS", F.inline("columns")))
    return parts[0].unionByName(parts[1]).select("TABLE_NAME", "POSITION", "COLUMN_NAME", "TYPE", "ROWS", "NULLS")


def default_root(spark: SparkSession) -> str:
    """``spark.balancete.warehouse.dir`` when set, else a ``balancete`` folder
    inside Spark's SQL warehouse folder."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    return f"{base.rstrip('/')}/balancete"


def source_key(source_dir: str) -> str:
    """Folder name for the tables loaded from one landing folder."""
    tail = "_".join(part for part in source_dir.rstrip("/").split("/")[-2:] if part)
    tail = re.sub(r"[^A-Za-z0-9_.-]", "_", tail) or "source"
    digest = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:10]
    return f"{tail}-{digest}"


def source_root(spark: SparkSession, source_dir: str, root: str | None = None) -> str:
    """The folder that holds every load made from ``source_dir``."""
    return f"{root or default_root(spark)}/{source_key(source_dir)}"
