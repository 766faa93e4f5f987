"""Comparisons between delivered files: repeated deliveries, and accounts that
files book differently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from balancete.functions import base_name, normalize_description, period_start, strip_whitespace
from balancete.operators.ledger import distinct_lines
from balancete.session import stored

CONTENT = ["data", "reg_ans", "cd_conta_contabil", "descricao", "vl_saldo_inicial", "vl_saldo_final"]
# Lines of a file that are looked up in the others. The share found differs from
# the exact one by more than 0.05 in fewer than one pair in a million.
SAMPLED_LINES = 2500


def files_alike(raw: DataFrame, least_share: float = 0.5, sampled: int = SAMPLED_LINES) -> DataFrame:
    """Ordered pairs of files of which the first mostly repeats the second:
    ``LINES``, its distinct lines, and ``SHARE``, the part of them that the second
    holds too. Line numbers and order do not matter.

    Every file keeps the hashes of all its lines, and those below a bound of its own
    are looked up in the other files. The bound leaves about ``sampled`` lines
    of a large file and all of a small one, whose share is exact."""
    # A hash passes over nulls, so each field goes with whether it is null.
    line = F.xxhash64(*[c for name in CONTENT for c in (F.col(name), F.col(name).isNull())])
    lines = raw.select(F.col("file_path").alias("OTHER_PATH"), line.alias("line")).distinct()
    sizes = lines.groupBy(F.col("OTHER_PATH").alias("FILE_PATH")).agg(F.count(F.lit(1)).alias("LINES"))
    place = (F.xxhash64("line").cast("double") + 2.0**63) / 2.0**64
    asked = lines.withColumnRenamed("OTHER_PATH", "FILE_PATH").join(sizes, "FILE_PATH")
    asked = asked.where(place * F.col("LINES") <= sampled).select("FILE_PATH", "LINES", "line")
    # A file meets its own lines too, which counts the lines looked up.
    met = asked.join(lines, "line").groupBy("FILE_PATH", "LINES", "OTHER_PATH").agg(F.count(F.lit(1)).alias("found"))
    own = met.where("FILE_PATH = OTHER_PATH").select("FILE_PATH", F.col("found").alias("asked"))
    share = F.col("found") / F.col("asked")
    pairs = met.where("FILE_PATH != OTHER_PATH").join(own, "FILE_PATH").where(share >= least_share)
    return pairs.select("FILE_PATH", "OTHER_PATH", "LINES", share.alias("SHARE"))


def account_code_conflicts(raw: DataFrame) -> DataFrame:
    """Normalised descriptions that different files book under different codes:
    one row per description and code with its statement rows, the number of files,
    and the first and last quarter that the names of those files tell."""
    lines = distinct_lines(raw, "descricao", "cd_conta_contabil").where("cd_conta_contabil != ''")
    # Normalise each spelling once, not each line.
    spellings = lines.groupBy("file_path", "descricao", F.col("cd_conta_contabil").alias("CODE"))
    spellings = spellings.agg(F.count(F.lit(1)).alias("n")).withColumn("DESCRICAO", normalize_description("descricao"))
    booked = spellings.where(strip_whitespace("DESCRICAO") != "").groupBy("DESCRICAO", "CODE", "file_path")
    booked = booked.agg(F.sum("n").alias("n")).withColumn("filed", period_start(base_name("file_path")))
    codes = booked.groupBy("DESCRICAO", "CODE").agg(
        F.sum("n").alias("ROWS"),
        F.count(F.lit(1)).alias("FILES"),
        F.min("filed").alias("FIRST_FILED"),
        F.max("filed").alias("LAST_FILED"),
        F.min("file_path").alias("first_file"),
        F.max("file_path").alias("last_file"),
    )
    # Read twice below: stored, the lines are compared once.
    codes = stored(codes, "codes")
    # With two codes and two files, some two files differ in their code.
    several = (F.count(F.lit(1)) > 1) & (F.min("first_file") != F.max("last_file"))
    conflicts = codes.groupBy("DESCRICAO").agg(several.alias("several")).where("several").select("DESCRICAO")
    return codes.join(conflicts, "DESCRICAO", "left_semi").drop("first_file", "last_file")
