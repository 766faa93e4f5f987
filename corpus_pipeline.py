"""From stored documents to packed training sequences, in five stages.

Each stage is a function of (session, documents, source folder). It gets all
rows that the stage before it kept, and its decisions take effect: rejected
documents go, cut texts stay cut, repeats are repeated. All stages but the
last return the columns of ``documents`` as they came, whatever their names, and only
``text`` and ``n_chars`` may change. ``run`` writes each result and reads it back, so a
stopped run loses one stage at most.

Every stage takes an empty table and gives an empty one, and reads texts of any length
whole. What it does with null and empty texts, ties and repeated rows stands in its
docstring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.llm import line_dedup, mixing, near_dedup, packing, quality
from balancete.llm.shared import documents
from balancete.session import stored
from balancete.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects. Null and empty texts
    are scored like any other, and rows that repeat a text share its score."""
    return quality.good_documents(docs, read_table(spark, source_dir, "labels"))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages that stand elsewhere too; documents with nothing else go. The
    first copy of a passage stays, by id and place. Rows that repeat id and text are
    one document. Null and empty texts hold no passage and stay."""
    rows = docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    cleaned = line_dedup.remove_repeated_passages(rows)
    left = cleaned.where("removed_chunks = 0 OR text != ''")
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long").alias("n_chars")}
    return left.select(*[changed.get(c, F.col(f"row.`{c}`")) for c in docs.columns])


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id. Null and empty
    texts are alike, so one of them stays."""
    classes = near_dedup.near_duplicate_classes(docs)
    first = classes.where("doc_id = class_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat each document as often as the mix takes it; the mix ends inside
    one document of a source at most, which is rounded to whole texts. A null source
    is a source of its own. Texts without words have no weight in a mix and go."""
    taken = mixing.mix_documents(docs).where("size > 0")
    times = taken.groupBy("doc_id").agg(F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times"))
    rows = docs.select("doc_id", F.struct(*docs.columns).alias("row"))
    repeated = rows.join(times.where("times > 0"), "doc_id")
    return repeated.select("row", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut and pack the tokenised documents into windows of 1024 tokens. Null and
    empty texts are a separator alone, and each repeated row is packed anew."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("line_dedup", drop_repeated_passages),
    ("near_dedup", keep_one_of_each_class),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every stage to the stored documents."""
    docs = documents(spark, source_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name)
    return docs
