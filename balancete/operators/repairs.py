"""Suggestions for landed values that were damaged on their way: descriptions
read with a wrong encoding, and mistyped operator ids and names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.functions import clean_operator_id, normalize_description, parse_decimal_comma, strip_whitespace
from balancete.operators.ledger import distinct_lines, with_registration
from balancete.sources.archives import LATIN_CONTROLS, WINDOWS_CHARACTERS


def decoded_again(text: Column) -> Column:
    """The text whose UTF-8 bytes were read as Windows-1252, or null when
    ``text`` is none of these or plain ASCII. One wrong reading is undone."""
    latin = F.translate(text, WINDOWS_CHARACTERS, LATIN_CONTROLS)
    has_bytes = ~latin.rlike(r"[^\x00-\xFF]") & latin.rlike(r"[\x80-\xFF]")
    repaired = F.encode(F.when(has_bytes, latin), "ISO-8859-1").cast("string")
    return F.when(F.is_valid_utf8(repaired), repaired)


def mojibake_descriptions(raw: DataFrame) -> DataFrame:
    """Descriptions garbled by a wrong decoding: the text they stand for, its
    category, whether an ungarbled description has it too (``KNOWN``), and the
    statement rows and closing balances booked under the garbled one."""
    lines = distinct_lines(raw, "descricao", "vl_saldo_final").where("descricao IS NOT NULL")
    spellings = lines.groupBy(F.col("descricao").alias("DESCRICAO_RAW")).agg(
        F.count(F.lit(1)).alias("ROWS"), F.sum(parse_decimal_comma("vl_saldo_final")).alias("TOTAL")
    )
    read = spellings.withColumn("REPAIRED", decoded_again(F.col("DESCRICAO_RAW")))
    read = read.withColumn("CATEGORY", normalize_description(F.coalesce("REPAIRED", "DESCRICAO_RAW")))
    sound = read.where("REPAIRED IS NULL").select("CATEGORY", F.lit(True).alias("sound")).distinct()
    garbled = read.where("REPAIRED IS NOT NULL").join(sound, "CATEGORY", "left")
    known = F.coalesce("sound", F.lit(False)).alias("KNOWN")
    return garbled.select("DESCRICAO_RAW", "REPAIRED", "CATEGORY", known, "ROWS", "TOTAL")


def one_shorter(text: Column) -> Column:
    """The text and every text that lacks one of its characters. Two texts one
    typing error apart have one of these in common."""
    places = F.sequence(F.lit(1), F.length(text))
    cut = F.transform(places, lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))
    return F.array_distinct(F.array_append(cut, text))


def operator_id_repairs(raw: DataFrame, registry_side: DataFrame) -> DataFrame:
    """Registered ids that a statement id, null or unregistered after cleaning,
    equals (``DISTANCE`` 0) or reaches by one typing error (1), once spaces, an
    ending ``.0`` and leading zeros are dropped."""
    lines = distinct_lines(raw, "reg_ans").groupBy(F.col("reg_ans").alias("REG_ANS_RAW")).agg(F.count(F.lit(1)).alias("ROWS"))
    checked = with_registration(lines.withColumn("REG_ANS", clean_operator_id("REG_ANS_RAW")), registry_side)
    left = F.regexp_replace(F.regexp_replace(strip_whitespace("REG_ANS_RAW"), r"\.0\z", ""), "^0+", "")
    open_ids = checked.where("NOT _registered").select("REG_ANS_RAW", "ROWS", left.alias("typed"))
    # No id has more than ten digits.
    open_ids = open_ids.where(F.length("typed").between(1, 11)).withColumn("key", F.explode(one_shorter(F.col("typed"))))
    ids = registry_side.select(
        F.col("_registered_id").alias("REGISTRO_ANS"), F.col("_registered_id").cast("string").alias("digits")
    ).withColumn("key", F.explode(one_shorter(F.col("digits"))))
    pairs = open_ids.join(ids, "key").select(
        "REG_ANS_RAW", "ROWS", "REGISTRO_ANS", F.levenshtein("typed", "digits").alias("DISTANCE")
    )
    pairs = pairs.where("DISTANCE <= 1").distinct()
    counts = pairs.groupBy(F.col("REG_ANS_RAW").alias("_raw")).agg(F.count(F.lit(1)).alias("CANDIDATES"))
    found = pairs.join(counts, F.col("REG_ANS_RAW") == F.col("_raw"))
    return found.select("REG_ANS_RAW", "REGISTRO_ANS", "DISTANCE", "CANDIDATES", "ROWS")


def one_typing_error(a: Column, b: Column) -> Column:
    """Whether ``b`` is ``a`` with one character added, left out or replaced, or
    with two neighbours swapped."""
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = F.exists(
        places,
        lambda i: F.concat(
            F.substring(a, F.lit(1), i - 1),
            F.substring(a, i + 1, F.lit(1)),
            F.substring(a, i, F.lit(1)),
            F.substring(a, i + 2, F.length(a)),
        ) == b,
    )
    distance = F.levenshtein(a, b)
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def similar_operator_names(registry: DataFrame) -> DataFrame:
    """Pairs of canonical names that may be one operator registered twice: their
    letters and digits agree (``DISTANCE`` 0) or are one typing error apart (1).
    Each pair comes once, the lesser name first, with the stored ids of both.

    Names meet on their letters and digits with one of them left out, so a name is
    compared only with names at most two errors away. Names without Latin letters or
    digits are left out."""
    names = registry.where("CANONICAL_NAME IS NOT NULL").groupBy(F.col("CANONICAL_NAME").alias("NAME"))
    names = names.agg(F.sort_array(F.collect_list("REGISTRO_ANS")).alias("IDS"))
    letters = F.regexp_replace(normalize_description("NAME"), "[^A-Z0-9]+", "")
    keyed = names.select("NAME", letters.alias("letters")).where("letters != ''")
    # Hashes are short, and names that share one by chance fail the comparison.
    keyed = keyed.withColumn("key", F.explode(F.transform(one_shorter(F.col("letters")), lambda t: F.xxhash64(t))))
    other = keyed.select(F.col("NAME").alias("OTHER_NAME"), F.col("letters").alias("others"), "key")
    met = keyed.join(other, "key").where("NAME < OTHER_NAME").drop("key").distinct()
    same = F.col("letters") == F.col("others")
    pairs = met.where(same | one_typing_error(F.col("letters"), F.col("others")))
    pairs = pairs.select("NAME", "OTHER_NAME", F.when(same, 0).otherwise(1).alias("DISTANCE"))
    other_ids = names.select(F.col("NAME").alias("OTHER_NAME"), F.col("IDS").alias("OTHER_IDS"))
    return pairs.join(names, "NAME").join(other_ids, "OTHER_NAME").select("NAME", "OTHER_NAME", "DISTANCE", "IDS", "OTHER_IDS")
