"""Remove passages of lines that repeat anywhere in the corpus.

A passage is a run of at least two successive lines, or a single line of more
than ``LONG_LINE`` words. One that stands earlier too, in the order of
``doc_id`` and position, loses its lines. The first copy of each line
therefore stays.

Documents are cut into chunks of lines where a rolling hash over the hashes of
the lines says so. The cut depends only on the lines around it, so a passage
keeps its chunks wherever it stands, and repeated chunks find all of a long
passage but its borders. Each two successive lines and each long line are
compared too, in the first document that has their chunk. They find short
passages and the borders of long ones, so a passage goes from its first line
to its last, whatever stands around it.

Chunks and lines with equal hashes are candidates, and candidates are grouped
by their bytes: only really equal ones count as repeats.

All steps are DataFrame functions. Copies of a chunk collapse in partial
aggregation before any shuffle, so a passage that a third of all documents
share is no hot key there. Very long texts are read whole, by one task each.

Lines end at LF. Blank lines match nothing and do not part the lines around
them; they go or stay with the line above. Null texts stay null and empty
texts stay empty. Rows that repeat both id and text count as one document and
get the same result. A null ``doc_id`` is a document of its own that comes
last. Extra columns pass through unless they bear the name of an output
column, and an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm.shared import documents
from balancete.session import stored

LAST = (1 << 63) - 1
# A single line is a passage when it has more words than this.
LONG_LINE = 50


def with_lines(docs: DataFrame) -> DataFrame:
    """Add ``pieces``: the text cut before each line that is not blank.
    Joining them with LF gives the text. ``lines`` has the line that each
    piece begins with."""
    cut = docs.withColumn("pieces", F.split(F.coalesce("text", F.lit("")), r"\n(?=[^\S\n]*\S)", -1))
    return cut.withColumn("lines", F.transform("pieces", lambda piece: F.substring_index(piece, "\n", 1)))


def line_chunks(docs: DataFrame, key: list[str]) -> DataFrame:
    """The documents cut into chunks of lines where the content says so.

    A rolling hash covers each two successive lines, and a chunk begins at each
    local minimum. A chunk ends with the line that the next one begins with, so
    each two successive lines share exactly one chunk.

    ``position`` and ``length`` tell its lines and ``hash`` its content.
    ``pairs`` has the rolling hash from each line on, ``singles`` the hash of
    each line that may be a passage by itself."""
    # Only the first line of a text can be blank here.
    hashes = F.transform("lines", lambda line, i: F.when((i > 0) | line.rlike(r"\S"), F.xxhash64(line)))
    hashed = with_lines(docs).select(*key, "lines", hashes.alias("hashes"))

    # Spark puts a value that is used once into the function that uses it and
    # computes it again for every element. All arrays below are used twice.
    def pair(own: Column, i: Column) -> Column:
        following = F.get("hashes", i + 1)
        return F.when(own.isNotNull() & following.isNotNull(), F.xxhash64(own, following))

    def single(line: Column, own: Column) -> Column:
        # So many words have at least so many bytes.
        long = (F.octet_length(line) > 2 * LONG_LINE) & line.rlike(rf"^\s*+(?:\S++\s++){{{LONG_LINE}}}\S")
        return F.when(long, own)

    rolled = hashed.select(*key, F.transform("hashes", pair).alias("pairs"), F.zip_with("lines", "hashes", single).alias("singles"))

    lowest = F.transform(
        "pairs", lambda own, i: F.when((own < F.get("pairs", i - 1)) & (own < F.get("pairs", i + 1)), i)
    )
    begin = F.when((F.size("pairs") > 1) & F.get("pairs", F.lit(0)).isNull(), 1).otherwise(0)
    cut = rolled.select(*key, "pairs", "singles", F.concat(F.array(begin), F.array_compact(lowest)).alias("starts"))

    def chunk(start: Column, i: Column) -> Column:
        n = F.coalesce(F.get("starts", i + 1), F.size("pairs")) - start
        return F.struct(
            start.alias("position"),
            F.slice("pairs", start + 1, n).alias("pairs"),
            F.slice("singles", start + 1, n).alias("singles"),
        )

    # An outer explode, since Spark would compute the array again to filter out
    # empty ones, and there are none.
    chunks = cut.select(*key, F.explode_outer(F.transform("starts", chunk)).alias("chunk")).select(*key, "chunk.*")
    length = F.size(F.array_compact("pairs")) + 1
    # Chunks of one line are no passages; their hash only spreads them.
    content = F.when(length > 1, F.xxhash64("pairs")).otherwise(F.xxhash64(*key))
    return chunks.select("*", length.alias("length"), content.alias("hash"))


def passage_windows(chunks: DataFrame, key: list[str]) -> DataFrame:
    """``position``, ``length`` (in lines) and ``hash`` of all that is compared:
    each repeated chunk, and the pairs of lines and long lines of each chunk
    that no earlier document has. Later copies of a chunk need no closer look,
    since all their lines go with it."""
    known = chunks.where("length > 1").groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("_order").alias("first"))
    # Stored first, so that Spark can split a frequent hash in the join.
    known = stored(known.where("n > 1").select("hash", "first"), "frequent-chunks")
    met = chunks.join(known, "hash", "left")

    def window(position: Column, length: Column, content: Column) -> Column:
        return F.struct(position.alias("position"), length.alias("length"), content.alias("hash"))

    whole = F.array(window(F.col("position"), F.col("length"), F.when(F.col("first").isNotNull(), F.col("hash"))))
    pairs = F.transform("pairs", lambda own, i: window(F.col("position") + i, F.lit(2), own))
    singles = F.transform("singles", lambda own, i: window(F.col("position") + i, F.lit(1), own))
    new = F.col("first").isNull() | (F.col("first") == F.col("_order"))
    windows = F.when(new, F.concat(whole, pairs, singles)).otherwise(whole)
    return met.select(*key, F.explode_outer(windows).alias("window")).select(*key, "window.*").where("hash IS NOT NULL")


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` freed of repeated passages, and with
    ``n_lines``, ``removed_lines`` and ``removed_chunks``, the number of
    places where lines were removed."""
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("_row")
    source = docs.select(row, order.alias("_order"), F.xxhash64("text").alias("_content"), "text")
    key = ["_order", "_content"]

    # Hashes first: small rows without text.
    chunks = stored(line_chunks(source.drop("_row"), key), "line-chunks")
    places = stored(passage_windows(chunks, key), "window-hashes")
    again = places.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash")
    again = stored(again, "frequent-hashes")
    repeated = stored(places.join(again, "hash", "left_semi"), "repeated-windows")

    # Grouping by the body compares bytes. Different bodies under one hash
    # are told apart here and left alone. Texts always move by a merge join,
    # so the job behaves alike at every size.
    wanted = repeated.groupBy(*key).agg(F.collect_set(F.struct("position", "length", "hash")).alias("wanted"))
    met = with_lines(source.drop("_row").join(wanted.hint("merge"), key))
    # The lines are named twice, or Spark would cut the text again for every window.
    bodies = F.transform(
        "wanted",
        lambda w: F.struct(
            w["hash"].alias("hash"),
            F.array_join(F.slice("lines", w["position"] + 1, F.least(w["length"], F.size("lines"))), "\n").alias("body"),
        ),
    )
    bodies = met.select(bodies.alias("bodies")).select(F.explode_outer("bodies").alias("b")).select("b.*").distinct()
    verified = bodies.groupBy("hash").agg(F.count(F.lit(1)).alias("bodies")).where("bodies = 1").select("hash")
    place = F.struct(*key, "position")
    first = repeated.groupBy("hash").agg(F.min(place).alias("first"))
    first = stored(first.join(verified, "hash"), "first-windows")
    extra = repeated.join(first, "hash").where(place != F.col("first"))
    gone = extra.select(*key, F.explode(F.sequence("position", F.col("position") + F.col("length") - 1)).alias("line"))
    removed = stored(gone.groupBy(*key).agg(F.collect_set("line").alias("_removed")), "removed-lines")

    # Only texts that lose something are cut again.
    marked = source.join(removed.hint("merge"), key, "left").withColumnRenamed("text", "_text")
    marked = with_lines(marked.withColumn("text", F.when(F.col("_removed").isNotNull(), F.col("_text"))))
    left = F.array_except(F.sequence(F.lit(0), F.size("pieces") - 1), "_removed")
    split = marked.withColumn("_kept", F.transform(left, lambda i: F.get("pieces", i)))
    cleaned = F.when(F.col("_removed").isNull(), F.col("_text")).otherwise(F.array_join("_kept", "\n"))
    split = split.withColumn("_cleaned", cleaned)

    def line_count(text: str) -> Column:
        whole = F.coalesce(text, F.lit(""))
        return F.length(whole) - F.length(F.replace(whole, F.lit("\n"))) + 1

    lines_left = F.when(F.size("_kept") == 0, 0).otherwise(line_count("_cleaned"))
    runs = F.size(F.array_except("_removed", F.transform("_removed", lambda i: i + 1)))
    added = {
        "n_lines": line_count("_text"),
        "removed_lines": F.when(F.col("_removed").isNull(), 0).otherwise(line_count("_text") - lines_left),
        "removed_chunks": F.when(F.col("_removed").isNull(), 0).otherwise(runs),
    }
    passed = [F.col("_cleaned").alias(c) if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns if c not in added]
    return split.select(*passed, *[value.alias(name) for name, value in added.items()])


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every stored document without its repeated passages."""
    return remove_repeated_passages(documents(spark, source_dir)).select(
        "doc_id", "text", "n_lines", "removed_lines", "removed_chunks"
    )
