"""Raw landed tables, read from Parquet by name.

The landed tables keep every value as delivered text:

* ``statement_rows``: one row per data line of a quarterly statement CSV
  (``file_path``, ``line_no``, ``data``, ``reg_ans``, ``cd_conta_contabil``,
  ``descricao``, ``vl_saldo_inicial``, ``vl_saldo_final``); a
  (file_path, line_no) landed twice appears as two identical rows.
* ``statement_history``: the same for older and recent quarters.
* ``operator_registry``: one row per line of the active-operator file.
* ``statement_archives``: one row per delivered ZIP archive
  (``path``, ``modification_time``, ``length``, ``content``), the layout of
  Spark's ``binaryFile`` source.
* ``listing_pages``: one row per fetched directory listing (``url``,
  ``html``, ``fetched_at``).

Readers return lazy DataFrames; Catalyst prunes columns and pushes filters
into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, name))


def statement_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "statement_rows")


def statement_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "statement_history")


def operator_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "operator_registry")


def statement_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "statement_archives")


def listing_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listing_pages")
