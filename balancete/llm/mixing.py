"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of ``BLOCK_WORDS`` words. Slot ``i`` takes the
point ``frac(i / golden ratio)``, and the cumulative target shares of the
sources turn that point into a source. Golden-ratio points fill the unit
interval evenly, so every stretch of the mix holds the sources in nearly the
target proportions. The slots of a source are ranked, and the rank names a
block of the source's documents, which are shuffled by hash and cut into
blocks of equal size. Past its last block a source starts again. A source
that the points gave too few slots for its target gets the missing ones at the
end of the mix.

Nothing depends on the order of rows or partitions, so reruns agree.
Documents without words (null or blank text) have size 0 and are never taken.
A null source is a source of its own. Repeated ``doc_id`` values count once
each. Extra input columns are ignored, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.llm.shared import bucket_count, documents, hash_bucket, running_total
from balancete.session import stored

WEIGHTS = (3, 1, 2)
BLOCK_WORDS = 64
# Golden-ratio steps on a grid of 2**31 points: round(2**31 / golden ratio).
GRID = 1 << 31
GOLDEN_STEP = 1327217885
# Cells in which points and source intervals meet.
CELLS = 4096


def sized_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``: the number of runs of characters
    other than ASCII white space."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.col("source").cast("string").alias("source"),
        F.coalesce(words, F.lit(0)).cast("long").alias("size"),
    )


def source_targets(
    sized: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """Words to take from each source: one row per source.

    Sources in code-point order, null last, weigh ``weights`` in turn and
    share ``share`` times all words by weight. No source gives more than
    ``max_repeats`` times its size; what it cannot give is shared again.
    That fixed point is ``min(cap, level * weight)`` with one level for all,
    found by filling the sources in the order in which they reach their cap.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    position = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = totals.select(
        "source",
        "source_size",
        position.alias("source_no"),
        F.get(cycle, position % len(weights)).alias("weight"),
        (F.col("source_size") * max_repeats).alias("cap"),
    )
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source_no")
    earlier = fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    budget = F.sum("source_size").over(everything) * share
    levels = weighed.withColumn(
        "level", (budget - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    )
    target = F.least("cap", F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def schedule(spark: SparkSession, targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The mix: ``slot``, ``source_no``, ``epoch``, ``block`` and ``words``,
    the words the slot takes from the start of that block. The last slot of
    a source is cut so that the source ends at its target."""
    by_number = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("target").over(Window.partitionBy(F.lit(0)))
    low = F.coalesce(F.sum("target").over(by_number), F.lit(0.0)) / total * GRID
    wanted = targets.where("target >= 1")
    spans = wanted.select("source_no", "source_size", "target", low.cast("long").alias("low"))
    edge = F.coalesce(F.lead("low").over(Window.orderBy("source_no")), F.lit(GRID))
    width = GRID // CELLS
    spans = spans.withColumn("high", edge).where("low < high").withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor((F.col("high") - 1) / width)))
    )

    size = wanted.agg(F.sum("target").alias("words"), F.count(F.lit(1)).alias("sources")).first()
    slots = int((size.words or 0) // block_words) + 16 * size.sources
    points = spark.range(slots).select(
        F.col("id").alias("slot"),
        (F.col("id") % GRID * GOLDEN_STEP % GRID).alias("point"),
        F.floor(F.col("id") / (1 << 16)).alias("stretch"),
        F.lit(1).alias("one"),
    )
    placed = points.withColumn("cell", F.floor(F.col("point") / width)).join(spans, "cell")
    placed = placed.where("low <= point AND point < high").drop("cell", "point", "low", "high")
    columns = ["slot", "source_no", "source_size", "target", "rank"]
    ranked = running_total(placed, ["source_no"], "stretch", ["slot"], "one", "rank").select(*columns)

    blocks = F.ceil(F.col("source_size") / block_words)
    goal = F.round("target").cast("long")
    needed = F.floor(goal / F.col("source_size")) * blocks + F.ceil(goal % F.col("source_size") / block_words)
    given = placed.groupBy("source_no").agg(F.count(F.lit(1)).alias("given"))
    short = wanted.join(given, "source_no", "left").withColumn("given", F.coalesce("given", F.lit(0).cast("long")))
    short = short.withColumn("needed", needed.cast("long")).where("given < needed")
    earlier = F.coalesce(F.sum(F.col("needed") - F.col("given")).over(by_number), F.lit(0))
    late = short.withColumn("slot", slots + earlier - F.col("given")).withColumn(
        "rank", F.explode(F.sequence("given", F.col("needed") - 1))
    )
    ranked = ranked.unionByName(late.withColumn("slot", F.col("slot") + F.col("rank")).select(*columns))

    epoch, block = F.floor(F.col("rank") / blocks), F.col("rank") % blocks
    length = F.least(F.lit(block_words), F.col("source_size") - block * block_words)
    left = F.round("target").cast("long") - epoch * F.col("source_size") - block * block_words
    return ranked.select(
        "slot", "source_no", epoch.alias("epoch"), block.alias("block"), F.least(length, left).alias("words")
    ).where("words > 0")


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, max_repeats: float = 2.0
) -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``,
    ``target`` (both of its source) and ``taken``, the words that the mix
    takes from it, repeats counted."""
    spark = docs.sparkSession
    sized = stored(sized_documents(docs), "sizes")
    targets = stored(source_targets(sized, weights, share, max_repeats), "targets")
    slots = schedule(spark, targets)

    shuffled = sized.join(targets, sized["source"].eqNullSafe(targets["source"])).select(
        "row", "doc_id", "size", "source_no", "source_size", "target", F.xxhash64("doc_id", F.lit(17)).alias("order")
    )
    shuffled = shuffled.withColumn("bucket", hash_bucket(F.col("order"), bucket_count(sized.count())))
    placed = running_total(shuffled, ["source_no"], "bucket", ["order", "row"], "size", "start")

    first = F.floor(F.col("start") / BLOCK_WORDS)
    last = F.floor((F.col("start") + F.col("size") - 1) / BLOCK_WORDS)
    parts = placed.where("size > 0").select("row", "source_no", "start", "size", F.explode(F.sequence(first, last)).alias("block"))
    begin = F.greatest(F.col("start") - F.col("block") * BLOCK_WORDS, F.lit(0))
    end = F.least(F.col("start") + F.col("size") - F.col("block") * BLOCK_WORDS, F.col("words"))
    taken = (
        parts.join(slots, ["source_no", "block"])
        .groupBy("row")
        .agg(F.sum(F.greatest(end - begin, F.lit(0))).cast("long").alias("taken"))
    )
    return placed.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )


def mix_all_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The words each stored document gives to the mix."""
    return mix_documents(documents(spark, source_dir))
