"""Content-addressed web archive.

Pages become WARC records in two tables: the payload bytes, once per SHA-256
digest, and the exact header text of every record with the digest of its
payload. A join puts the original records together again, and they can be
written as WARC files and read back. Files are limited by bytes, and are read as a
stream, a few records at a time, so pages of any size fit.

Of records with equal payloads of at least ``LEAST_SHARED`` bytes, the one
with the largest ``page_id`` is a ``response`` and the others are ``revisit``
records that refer to it. Smaller payloads are repeated in every record.

A null page text is an empty payload, and a null address leaves out its
header. Line breaks in an address are percent-encoded. A null ``page_id`` is
left out. Rows that share a ``page_id`` are records that share a name; if they
share the payload too, each is a response. Extra columns are ignored, and an
empty table gives an archive without records.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from balancete.session import checkpoint_dir, stored
from balancete.sources.tables import read_table

LEAST_SHARED = 1000
# A file holds about so many bytes at most, before compression, or one record.
FILE_BYTES = 1 << 30
# Larger payloads are written apart, so that they do not make the other files small.
LARGE_PAYLOAD = 1 << 17
BATCH_BYTES = 1 << 24
END = "\r\n\r\n"
RECORD_NAME = "urn:page:"
RECORD_SCHEMA = (
    "page_id long, record_type string, refers_to long, target_uri string, payload_digest string, payload binary"
)


def archive_tables(pages: DataFrame, captured: str = "1970-01-01T00:00:00Z") -> tuple[DataFrame, DataFrame]:
    """(headers, payloads): ``page_id``, ``header``, ``digest`` (null for
    records without a body), and ``digest``, ``payload``."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.where("page_id IS NOT NULL").select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload")
    )
    named = rows.select("*", F.sha2("payload", 256).alias("digest"), F.octet_length("payload").cast("long").alias("size"))
    shared = named.groupBy("digest").agg(F.max("page_id").alias("owner"), F.count(F.lit(1)).alias("n"))
    shared = stored(shared.where("n > 1").drop("n"), "shared-payloads")
    # Only payloads that occur again need a choice.
    owned = named.join(shared, "digest", "left")
    once = owned.where("owner IS NULL").select("digest", "payload")
    chosen = owned.where("page_id = owner").select("digest", "payload").dropDuplicates(["digest"])
    payloads = stored(once.unionByName(chosen), "payloads")

    other = F.coalesce(F.col("page_id") != F.col("owner"), F.lit(False))
    revisit = (F.col("size") >= LEAST_SHARED) & other
    address = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size")
    body = F.length(http) + len(END) + F.when(revisit, 0).otherwise(F.col("size"))

    def line(name: str, *value: Column | str) -> Column:
        return F.concat(F.lit(f"{name}: "), *value)

    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.lit(f"<{RECORD_NAME}"), "page_id", F.lit(">")),
        line("WARC-Date", F.lit(captured)),
        line("WARC-Target-URI", address),
        line("WARC-Payload-Digest", F.lit("sha1:"), "sha1"),
        F.when(revisit, line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        F.when(revisit, line("WARC-Refers-To", F.lit(f"<{RECORD_NAME}"), "owner", F.lit(">"))),
        F.lit("Content-Type: application/http; msgtype=response"),
        line("Content-Length", body),
    )
    small = named.select("page_id", "url", "digest", "size", F.sha1("payload").alias("sha1")).join(shared, "digest", "left")
    headers = small.select(
        "page_id", F.concat(header, F.lit(END), http, F.lit(END)).alias("header"), F.when(~revisit, F.col("digest")).alias("digest")
    )
    return stored(headers, "headers"), payloads


def write_warc(headers: DataFrame, payloads: DataFrame, folder: str) -> None:
    """Join the original records and write them as compressed WARC files. Two
    line ends close a record, so a record is a line of Spark's text writer
    with that separator."""
    size = F.octet_length("payload")
    largest = payloads.agg(F.max(size)).first()[0] or 0

    def write(records: DataFrame, most: int) -> None:
        writer = records.write.mode("append").option("maxRecordsPerFile", max(1, FILE_BYTES // most))
        writer.option("lineSep", END).option("compression", "gzip").text(folder)

    def joined(part: DataFrame) -> DataFrame:
        return headers.join(part, "digest").select(F.concat("header", "payload").alias("record"))

    revisits = headers.where("digest IS NULL").select(F.col("header").alias("record"))
    write(joined(payloads.where(size <= LARGE_PAYLOAD)).unionByName(revisits), LARGE_PAYLOAD)
    if largest > LARGE_PAYLOAD:
        write(joined(payloads.where(size > LARGE_PAYLOAD)), largest)


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple]:
    """The records of one WARC file as rows of ``RECORD_SCHEMA``; a payload
    that does not match its digest is an error."""
    while stream.readline():
        fields = {}
        while line := stream.readline().decode().removesuffix("\r\n"):
            field, value = line.split(": ", 1)
            fields[field] = value
        body = stream.read(int(fields["Content-Length"]))
        payload = body[body.index(END.encode()) + len(END) :]
        stream.read(len(END))
        name, digest = fields["WARC-Record-ID"], fields["WARC-Payload-Digest"].removeprefix("sha1:")
        refers = fields.get("WARC-Refers-To")
        if refers is None and hashlib.sha1(payload).hexdigest() != digest:
            raise ValueError(f"record {name} does not match its payload digest")
        yield (
            int(name[len(RECORD_NAME) + 1 : -1]),
            fields["WARC-Type"],
            None if refers is None else int(refers[len(RECORD_NAME) + 1 : -1]),
            fields.get("WARC-Target-URI"),
            digest,
            None if refers else payload,
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in ``folder``; revisits have no payload."""
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.binary()]

    def packed(rows: list[tuple]) -> pa.RecordBatch:
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
        return pa.RecordBatch.from_arrays(columns, names)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                with gzip.open(pa.BufferReader(content.as_buffer())) as stream:
                    for row in parse_records(stream):
                        rows.append(row)
                        held += len(row[-1] or b"")
                        if held >= BATCH_BYTES:
                            yield packed(rows)
                            rows, held = [], 0
                if rows:
                    yield packed(rows)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(parse, RECORD_SCHEMA)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every stored page, read the WARC files back, and describe
    each record with the size of its full payload."""
    headers, payloads = archive_tables(read_table(spark, source_dir, "pages"))
    folder = f"{checkpoint_dir(spark).rstrip('/')}/warc-{uuid.uuid4().hex}"
    write_warc(headers, payloads, folder)
    records = read_warc(spark, folder).withColumn("size", F.octet_length("payload").cast("long")).drop("payload")
    records = stored(records, "records")
    full = records.where("record_type = 'response'").select(F.col("page_id").alias("refers_to"), F.col("size").alias("full"))
    return records.join(full.dropDuplicates(["refers_to"]), "refers_to", "left").select(
        "page_id",
        F.coalesce("size", "full").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
    )
