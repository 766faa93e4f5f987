"""All raw statement records in one table, whatever their source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.operators.ledger import distinct_lines
from balancete.sources.archives import expand_zip
from balancete.sources.csv_files import STATEMENT_HEADER


def union_files(statements: DataFrame, archives: DataFrame) -> DataFrame:
    """Every distinct landed line of ``statement_rows`` (``SOURCE`` ``file``)
    and every archive record (``archive``), fields matched by name.
    ``ORIGIN`` is the file path, or the archive path and member joined by
    ``!``; ``RECORD`` the line number or the member's record number."""
    lines = distinct_lines(statements, *[name.lower() for name in STATEMENT_HEADER]).select(
        F.lit("file").alias("SOURCE"),
        F.col("file_path").alias("ORIGIN"),
        F.col("line_no").alias("RECORD"),
        *[F.col(name.lower()).alias(name) for name in STATEMENT_HEADER],
    )
    records = expand_zip(archives).select(
        F.lit("archive").alias("SOURCE"),
        F.concat_ws("!", "ARCHIVE", "MEMBER").alias("ORIGIN"),
        "RECORD",
        *STATEMENT_HEADER,
    )
    return lines.unionByName(records)
