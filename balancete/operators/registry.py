"""Registry of active operators: typing, key checks and name canonicalisation.

The registry is a dimension table of a few thousand rows that does not grow
with the statements, so the operators here are plain aggregations; it is
joined to the ledger with a size-checked broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from balancete.functions import clean_operator_id, name_key

NAME_LIMIT = 255

REGISTRY_SCHEMA = "REGISTRO_ANS int, RAZAO_SOCIAL string, CANONICAL_NAME string"


def typed_registry_rows(raw: DataFrame) -> DataFrame:
    """Every registry line with its cleaned id: ``REGISTRO_ANS`` (int or
    null), ``RAZAO_SOCIAL`` unchanged, plus the raw ``cnpj``."""
    return raw.select(
        clean_operator_id("registro_ans").alias("REGISTRO_ANS"),
        F.col("razao_social").alias("RAZAO_SOCIAL"),
        F.col("cnpj").alias("CNPJ"),
    )


def _storable_condition():
    return F.col("REGISTRO_ANS").isNotNull() & (
        F.col("RAZAO_SOCIAL").isNull() | (F.length("RAZAO_SOCIAL") <= NAME_LIMIT)
    )


def registry_table(raw: DataFrame) -> DataFrame:
    """The stored registry: one row per id with a canonical legal name.

    Lines with a null id or a name over 255 characters are left out. An id
    listed several times keeps the least of its names in binary order
    (nulls last). ``CANONICAL_NAME`` is the least stored name among those
    equal after accent folding and lower-casing, so ``ALFA SAÚDE`` and
    ``Alfa Saude`` report as one operator; trailing spaces keep names apart.
    """
    per_id = (
        typed_registry_rows(raw)
        .where(_storable_condition())
        .groupBy("REGISTRO_ANS")
        .agg(F.min("RAZAO_SOCIAL").alias("RAZAO_SOCIAL"))
    )
    by_key = Window.partitionBy(name_key("RAZAO_SOCIAL"))
    return per_id.select(
        "REGISTRO_ANS",
        "RAZAO_SOCIAL",
        F.when(F.col("RAZAO_SOCIAL").isNotNull(), F.min("RAZAO_SOCIAL").over(by_key)).alias(
            "CANONICAL_NAME"
        ),
    )


def registry_rejects(raw: DataFrame) -> DataFrame:
    """Registry lines that are not stored, with the reason: ``null_id`` or
    ``long_name`` (over 255 characters)."""
    rows = raw.select(
        "registro_ans",
        "razao_social",
        clean_operator_id("registro_ans").alias("CLEAN_ID"),
    )
    reason = (
        F.when(F.col("CLEAN_ID").isNull(), F.lit("null_id"))
        .when(F.length("razao_social") > NAME_LIMIT, F.lit("long_name"))
    )
    return rows.withColumn("REASON", reason).where(F.col("REASON").isNotNull()).drop("CLEAN_ID")


def find_key_violations(raw: DataFrame) -> DataFrame:
    """Primary-key check of the registry: one row for all lines whose id is
    null (``KIND`` ``null``) and one per id on two or more lines
    (``repeated``), with ``ROWS`` the number of lines."""
    counts = (
        raw.select(clean_operator_id("registro_ans").alias("REGISTRO_ANS"))
        .groupBy("REGISTRO_ANS")
        .agg(F.count(F.lit(1)).alias("ROWS"))
    )
    return counts.where(F.col("REGISTRO_ANS").isNull() | (F.col("ROWS") > 1)).select(
        "REGISTRO_ANS",
        F.when(F.col("REGISTRO_ANS").isNull(), F.lit("null")).otherwise(F.lit("repeated")).alias("KIND"),
        "ROWS",
    )


def registry_name_collisions(registry: DataFrame) -> DataFrame:
    """Canonical names held by two or more stored ids, which the reports
    merge into one operator: the ids ascending and their distinct legal
    names in binary order."""
    return (
        registry.where(F.col("CANONICAL_NAME").isNotNull())
        .groupBy("CANONICAL_NAME")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list("REGISTRO_ANS")).alias("IDS"),
            F.sort_array(F.collect_set("RAZAO_SOCIAL")).alias("NAMES"),
        )
        .where(F.col("n") >= 2)
        .select("CANONICAL_NAME", "IDS", "NAMES")
    )


def tax_root(cnpj_col: str = "CNPJ"):
    """First 8 digits of a company tax number (the company root shared by
    its branches), or null when it has fewer than 14 digits."""
    digits = F.regexp_replace(F.col(cnpj_col), r"[^0-9]", "")
    return F.when(F.length(digits) >= 14, F.substring(digits, 1, 8))


def operator_identity_groups(spark, raw: DataFrame, registry: DataFrame) -> DataFrame:
    """Group stored ids that are the same company: linked when they share a
    non-null canonical name, or when registry lines of both carry tax
    numbers with the same 8-digit root; links chain. One row per stored id
    with ``GROUP_ID`` (least id of its group) and ``GROUP_SIZE``."""
    from balancete.operators.graph import connected_components

    stored = registry.select(F.col("REGISTRO_ANS").alias("node"))
    by_name = registry.where(F.col("CANONICAL_NAME").isNotNull()).select(
        F.col("REGISTRO_ANS").alias("node"), F.concat(F.lit("name:"), "CANONICAL_NAME").alias("key")
    )
    by_tax = (
        typed_registry_rows(raw)
        .select(F.col("REGISTRO_ANS").alias("node"), tax_root().alias("root"))
        .where(F.col("root").isNotNull())
        .join(stored, "node", "left_semi")
        .select("node", F.concat(F.lit("cnpj:"), "root").alias("key"))
    )
    components = connected_components(spark, stored, by_name.unionByName(by_tax))
    sizes = components.groupBy("component").agg(F.count(F.lit(1)).alias("GROUP_SIZE"))
    return components.join(sizes, "component").select(
        F.col("node").alias("REGISTRO_ANS"),
        F.col("component").alias("GROUP_ID"),
        "GROUP_SIZE",
    )


# DuckDB SQL over the landed table ``operator_registry`` stating the
# primary-key check, used to test ``find_key_violations``.
KEY_VIOLATIONS_SQL = """
WITH ids AS (
  SELECT CASE WHEN regexp_full_match(trim(registro_ans), '[0-9]+')
                AND TRY_CAST(trim(registro_ans) AS HUGEINT) <= 2147483647
              THEN CAST(trim(registro_ans) AS INTEGER) END AS REGISTRO_ANS
  FROM operator_registry)
SELECT REGISTRO_ANS,
       CASE WHEN REGISTRO_ANS IS NULL THEN 'null' ELSE 'repeated' END AS KIND,
       CAST(count(*) AS BIGINT) AS ROWS
FROM ids
GROUP BY REGISTRO_ANS
HAVING REGISTRO_ANS IS NULL OR count(*) > 1
"""
