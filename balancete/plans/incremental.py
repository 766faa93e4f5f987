"""Incremental ledger load: each landed file is loaded exactly once.

The load is a streaming query that takes all files landed since its last run and
ends. Spark's checkpoint records the loaded files. A run that stops at any point is
completed by the next one under the same batch number, in which its output is
replaced, so nothing is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from balancete.plans.loads import stored_registry
from balancete.plans.warehouse import Warehouse
from balancete.streaming import ledger_stream

TABLE = "ledger_incremental"


def load_ledger_incremental(spark: SparkSession, landing: str, wh: Warehouse, files_per_batch: int | None = None) -> DataFrame:
    """Load the statement files under ``landing`` that no earlier run has
    loaded into the ledger of ``wh`` and return it. After all files are loaded,
    in any batches, it equals the ledger of a full load. Fails when the stored
    registry is missing or empty."""
    folder = wh.path(TABLE)
    query = ledger_stream.start_ledger_stream(
        ledger_stream.statement_stream(spark, landing, files_per_batch),
        stored_registry(wh),
        f"{folder}/rows",
        f"{folder}/rejected",
        f"{folder}/progress",
    )
    query.awaitTermination()
    return ledger_stream.read_stream_ledger(spark, f"{folder}/rows")
