"""Appending to and merging into stored tables.

Every append has a name, such as the file that its rows come from, and its rows are
one partition of the table. Spark stages the files of a write and moves whole
partitions into place at its end, so an append is stored in full or not at all. An
append whose name is stored already is left out, so trying again adds nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from balancete.operators.ledger import LEDGER_COLUMNS
from balancete.plans.warehouse import TABLE_SCHEMAS, Warehouse

APPEND = "_append"


class UnknownColumnError(ValueError):
    """The rows have a column that the stored table lacks."""


def _replace_partitions(wh: Warehouse, rows: DataFrame, table: str, column: str) -> None:
    # Rebalancing gives each partition few files and splits a large one.
    writer = rows.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(column).parquet(wh.path(table))


def append_table(wh: Warehouse, table: str, rows: DataFrame, name: str) -> DataFrame:
    """Append ``rows`` to the stored ``table``, which is created when absent, and
    return the table. The column ``name`` tells the append of each row; a call may
    hold many.

    Columns are matched by name, whatever their order and case. A column of the
    table that the rows lack becomes null; one that the table lacks fails the
    whole call before anything is stored."""
    declared = StructType.fromDDL(TABLE_SCHEMAS[table])
    given = {c.lower(): c for c in rows.columns if c != name}
    unknown = set(given) - {f.name.lower() for f in declared}
    if unknown:
        raise UnknownColumnError(f"table '{table}' has no column {', '.join(sorted(unknown))}")
    typed = rows.select(
        F.col(name).cast("string").alias(APPEND),
        *[
            (F.col(given[f.name.lower()]) if f.name.lower() in given else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in declared
        ],
    )
    if not wh.exists(table):
        wh.overwrite(typed.limit(0), table, partition_by=[APPEND])
    stored = wh.spark.read.schema(f"{TABLE_SCHEMAS[table]}, {APPEND} string").parquet(wh.path(table))
    done = stored.select(F.col(APPEND).alias("_done")).distinct()
    fresh = typed.join(done, F.col(APPEND).eqNullSafe(F.col("_done")), "left_anti")
    _replace_partitions(wh, fresh, table, APPEND)
    return wh.read(table)


def merge_restatements(wh: Warehouse, table: str, filings: DataFrame) -> DataFrame:
    """Merge accepted rows with their filing date ``FILED`` into the stored
    ``table`` and return the table.

    For each operator, description and date only the rows of the latest filing
    stay, all together. A null ``FILED`` is older than any date. Rows without a
    date or a description replace nothing and are never replaced. So filings may
    come in any order, and again. Only the dates that ``filings`` hold are read
    and written."""
    schema = f"{TABLE_SCHEMAS[table]}, FILED date"
    keyed = F.col("DATA").isNotNull() & F.col("DESCRICAO").isNotNull()
    new = filings.select(*LEDGER_COLUMNS, F.when(keyed, F.col("FILED")).alias("FILED"))
    if not wh.exists(table):
        wh.overwrite(new.limit(0), table, partition_by=["DATA"])
    dates = new.select(F.col("DATA").alias("_date")).distinct()
    stored = wh.spark.read.schema(schema).parquet(wh.path(table)).select(*new.columns)
    touched = stored.join(dates, F.col("DATA").eqNullSafe(F.col("_date")), "left_semi")
    rows = touched.unionByName(new).distinct()
    keys = ["REG_ANS", "DESCRICAO", "DATA"]
    latest = rows.groupBy(*keys).agg(F.max("FILED").alias("_latest"))
    latest = latest.select(*[F.col(k).alias(f"_{k}") for k in keys], "_latest")
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    kept = rows.join(latest, same & F.col("FILED").eqNullSafe(F.col("_latest")), "left_semi")
    _replace_partitions(wh, kept, table, "DATA")
    return wh.read(table)
