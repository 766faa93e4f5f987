"""Line order within files, and the keep-first duplicate rule.

The keep-first rule numbers the data lines of each file from 0 in line
order. A window ordered over a whole file would sort every line of a large
file in one task, so the number is built from bounded pieces instead: lines
fall into blocks of ``block_lines`` consecutive line numbers; a small table
of per-block counts gives each block's offset (a running sum over the
blocks of the file); and the rank inside a block is a window over at most
``block_lines`` rows. The result equals a rank over the whole file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_LINES = 1 << 16


def line_ordinal(
    lines: DataFrame,
    file_col: str = "file_path",
    line_col: str = "line_no",
    out_col: str = "ordinal",
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Add ``out_col``: the 0-based rank of ``line_col`` within
    ``file_col``. ``lines`` must hold each (file, line) once."""
    blocked = lines.withColumn("_block", F.floor(F.col(line_col) / F.lit(block_lines)))
    counts = blocked.groupBy(file_col, "_block").agg(F.count(F.lit(1)).alias("_n"))
    running = Window.partitionBy(file_col).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file_col, "_block", F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"))
    in_block = Window.partitionBy(file_col, "_block").orderBy(line_col)
    return (
        blocked.join(offsets, [file_col, "_block"])
        .withColumn(out_col, F.col("_offset") + F.row_number().over(in_block) - 1)
        .drop("_block", "_offset")
    )


def keep_first_per_chunk(
    lines: DataFrame,
    keys: list[str],
    chunk_rows: int = 50_000,
    file_col: str = "file_path",
    line_col: str = "line_no",
) -> DataFrame:
    """Keep, within each file and chunk of ``chunk_rows`` consecutive data
    lines, only the first line (smallest line number) of each group of
    equal ``keys`` (null equal to null). Identical copies of a line count once.

    Only file, line and keys are shuffled to find the lines to keep. They are
    few, and the whole rows are picked by them."""
    line = [file_col, line_col]
    narrow = lines.select(*line, *[k for k in keys if k not in line]).distinct()
    chunk = F.floor(F.col("ordinal") / F.lit(chunk_rows)).alias("_chunk")
    numbered = line_ordinal(narrow, file_col, line_col).select("*", chunk)
    first = numbered.groupBy(file_col, "_chunk", *keys).agg(F.min(line_col).alias("_first"))
    first = first.select(F.col(file_col).alias("_file"), "_first")
    kept = lines.join(first, (lines[file_col] == first["_file"]) & (lines[line_col] == first["_first"]), "left_semi")
    return kept.dropDuplicates(line)


# DuckDB SQL over ``statement_rows``: the first line per raw operator id in
# each 50,000-line chunk of each file (tests ``keep_first_per_chunk``).
FIRST_PER_CHUNK_SQL = """
WITH lines AS (SELECT DISTINCT * FROM statement_rows),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY file_path ORDER BY line_no) - 1) // 50000 AS chunk
  FROM lines),
firsts AS (
  SELECT file_path, chunk, reg_ans, min(line_no) AS line_no FROM numbered GROUP BY file_path, chunk, reg_ans)
SELECT n.file_path, n.line_no, n.data, n.reg_ans, n.cd_conta_contabil, n.descricao,
       n.vl_saldo_inicial, n.vl_saldo_final
FROM numbered n JOIN firsts f ON n.file_path = f.file_path AND n.line_no = f.line_no
"""
