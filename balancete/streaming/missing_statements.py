"""Operators that stop reporting, found while statements stream in.

An operator reports in a quarter when an accepted row has its id and a date in that
quarter. The stream has reached the latest quarter named by a landed file. A
quarter is missing for an operator when it lies after its first report, not after
the quarter reached, and holds no report.

What is kept between batches is one row per operator and reported quarter, which
grows with the registry and the calendar, not with the stream. Each batch
writes the next version of it and the alerts that follow from it, so rows that come
late withdraw an alert, a line that lands twice changes nothing, and a replayed
batch gives the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from balancete.functions import base_name, period_start, quarter_start
from balancete.operators import ledger as ledger_ops
from balancete.streaming.ledger_stream import committed_versions, start_batches


def reported_quarters(raw: DataFrame, registry_side: DataFrame) -> DataFrame:
    """``REG_ANS`` and ``QUARTER`` of every report, and with a null operator
    the quarters that the file names tell."""
    accepted = ledger_ops.accepted_rows(raw, registry_side).where("DATA IS NOT NULL")
    reports = accepted.select("REG_ANS", quarter_start("DATA").alias("QUARTER"))
    files = raw.select(F.lit(None).cast("int").alias("REG_ANS"), period_start(base_name("file_path")).alias("QUARTER"))
    return reports.unionByName(files.where("QUARTER IS NOT NULL")).distinct()


def missing_quarters(reported: DataFrame) -> DataFrame:
    """One row per operator and missing quarter, with ``LAST_REPORTED``, its
    latest quarter with a report before it."""
    reached = reported.where("REG_ANS IS NULL").agg(F.max("QUARTER").alias("reached"))
    by_quarter = Window.partitionBy("REG_ANS").orderBy("QUARTER")
    spans = reported.where("REG_ANS IS NOT NULL").withColumn("next", F.lead("QUARTER").over(by_quarter))
    spans = spans.join(F.broadcast(reached)).withColumn(
        "last", F.least(F.coalesce(F.add_months("next", -3), "reached"), "reached")
    )
    first = F.add_months("QUARTER", 3)
    gaps = spans.where(first <= F.col("last"))
    quarters = F.explode(F.sequence(first, "last", F.expr("INTERVAL 3 MONTHS")))
    return gaps.select("REG_ANS", F.col("QUARTER").alias("LAST_REPORTED"), quarters.alias("QUARTER")).select(
        "REG_ANS", "QUARTER", "LAST_REPORTED"
    )


def start_missing_statements(
    stream: DataFrame, registry: DataFrame, reported_dir: str, alerts_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep the missing quarters current; ``latest_snapshot(alerts_dir)`` reads
    them."""
    side = ledger_ops.registered_ids(registry)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reported = reported_quarters(batch, side)
        done = [v for v in committed_versions(spark, reported_dir) if v < batch_id]
        if done:
            reported = spark.read.parquet(f"{reported_dir}/version={done[-1]}").unionByName(reported).distinct()
        reported.write.mode("overwrite").parquet(f"{reported_dir}/version={batch_id}")
        known = spark.read.parquet(f"{reported_dir}/version={batch_id}")
        missing_quarters(known).write.mode("overwrite").parquet(f"{alerts_dir}/version={batch_id}")

    return start_batches(stream, write_batch, checkpoint, available_now)
