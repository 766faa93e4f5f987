"""Quarterly ZIP archives unpacked into statement records on the executors.

ZIP is not a Spark compression codec, so each archive row (``path``,
``content``) is opened by a ``mapInArrow`` task with Python's ``zipfile``. A
member is read once, as a stream of blocks, and its lines leave Python whole:
Spark splits them into fields. What becomes of a member, and its encoding, is
known at its end only, so the lines are written to shared storage beside one
status row per member, and are joined with it when they are read back. Parallelism
is one task per archive: archives are spread by a hash of their path before
unpacking, and adaptive execution merges partitions that are small.

Reading rules for a member: a name ending in ``.csv`` (folders and other
files are skipped); bytes decoded as UTF-8 with an optional byte-order mark
when valid, else as Windows-1252; lines end at LF with a trailing CR
removed; fields split on ``;`` with double-quoted fields that may hold
``;`` and doubled quotes; the first line is the header, and fields are
bound by header name, so column order does not matter.
"""

from __future__ import annotations

import codecs
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balancete.session import stored
from balancete.sources.csv_files import (
    LOADABLE_HEADER,
    STATEMENT_HEADER,
    bound_field,
    header_names,
    missing_fields,
    split_cells,
)

# The unpacking functions run in Python workers. Shipping this module by
# value lets them run where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_BYTES = 1 << 20

# What reading a damaged, encrypted or unsupported archive or member raises.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError)

# A line has its number; a status row has none, and the header as its line.
UNPACKED = pa.schema(
    [
        ("ARCHIVE", pa.string()),
        ("PLACE", pa.int32()),
        ("MEMBER", pa.string()),
        ("RECORD", pa.int64()),
        ("LINE", pa.binary()),
        ("ROWS", pa.int64()),
        ("IS_UTF8", pa.bool_()),
        ("ERROR", pa.string()),
    ]
)
UNPACKED_SCHEMA = (
    "ARCHIVE string, PLACE int, MEMBER string, RECORD bigint, LINE binary, ROWS bigint, IS_UTF8 boolean, ERROR string"
)


def _windows_characters() -> tuple[str, str]:
    """The characters that Windows-1252 has in place of the control characters
    of Latin-1, and those control characters."""
    codes = [c for c in range(0x80, 0xA0) if bytes([c]).decode("cp1252", "replace") != "�"]
    return bytes(codes).decode("cp1252"), bytes(codes).decode("latin-1")


WINDOWS_CHARACTERS, LATIN_CONTROLS = _windows_characters()


def line_blocks(stream) -> Iterator[tuple[bytes, list[bytes]]]:
    """Successive blocks of a member and the lines that end in each."""
    rest = b""
    while block := stream.read(BLOCK_BYTES):
        *lines, rest = (rest + block).split(b"\n")
        yield block, lines
    if rest:
        yield b"", [rest]


def _unpacker(with_lines: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(path: str, place: int | None, member: str | None, count: int, **columns: list) -> pa.RecordBatch:
        whole = {"ARCHIVE": [path] * count, "PLACE": [place] * count, "MEMBER": [member] * count, **columns}
        arrays = [pa.array(whole.get(f.name, [None] * count), f.type) for f in UNPACKED]
        return pa.RecordBatch.from_arrays(arrays, schema=UNPACKED)

    def unpack_member(archive: zipfile.ZipFile, info: zipfile.ZipInfo, path: str, place: int) -> Iterator[pa.RecordBatch]:
        member = info.filename.rsplit("/", 1)[-1]
        header, number, is_utf8, error = b"", 0, True, None
        decoder = codecs.getincrementaldecoder("utf-8")()
        try:
            with archive.open(info) as stream:
                for block, lines in line_blocks(stream):
                    if is_utf8:
                        try:
                            decoder.decode(block, final=not block)
                        except UnicodeDecodeError:
                            is_utf8 = False
                    if lines and number == 0:
                        header, lines, number = lines[0].removeprefix(codecs.BOM_UTF8), lines[1:], 1
                    if lines and with_lines:
                        yield rows(path, place, member, len(lines), RECORD=range(number, number + len(lines)), LINE=lines)
                    number += len(lines)
        except READ_ERRORS as err:
            error = f"member cannot be read: {err}"
        yield rows(
            path, place, member, 1, LINE=[header], ROWS=[max(number - 1, 0)], IS_UTF8=[is_utf8], ERROR=[error]
        )

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content"), strict=True):
                try:
                    archive = zipfile.ZipFile(pa.BufferReader(content.as_buffer()))
                except READ_ERRORS:
                    yield rows(path, None, None, 1, ERROR=["archive cannot be opened as ZIP"])
                    continue
                for place, info in enumerate(archive.infolist()):
                    if not info.is_dir() and info.filename.endswith(".csv"):
                        yield from unpack_member(archive, info, path, place)

    return unpack


def _unpacked(archives: DataFrame, with_lines: bool) -> DataFrame:
    spread = archives.select("path", "content").repartition("path")
    return spread.mapInArrow(_unpacker(with_lines), UNPACKED_SCHEMA)


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Unpack every CSV member once, to shared storage: its lines and a status
    row. ``member_status`` and ``member_records`` read the result."""
    return stored(_unpacked(archives, with_lines=True), "unpacked")


def _cells(line: Column, is_utf8: Column) -> Column:
    latin = F.translate(F.decode(line, "ISO-8859-1"), LATIN_CONTROLS, WINDOWS_CHARACTERS)
    text = F.when(is_utf8, line.cast("string")).otherwise(latin)
    return split_cells(F.regexp_replace(text, "\r$", ""))


def _members(unpacked: DataFrame) -> DataFrame:
    names = header_names(_cells(F.col("LINE"), F.col("IS_UTF8")))
    return unpacked.where("RECORD IS NULL").withColumn("header", names).drop("RECORD", "LINE")


def member_status(unpacked: DataFrame) -> DataFrame:
    """Per archive and CSV member, whether it can be loaded: ``ok`` with
    its record count, ``missing_columns`` or ``unreadable`` with a reason.
    An archive that cannot be opened gives one row with a null member."""
    missing = missing_fields(LOADABLE_HEADER)
    status = F.when(F.col("ERROR").isNotNull(), "unreadable").when(F.size(missing) > 0, "missing_columns").otherwise("ok")
    return _members(unpacked).select(
        "ARCHIVE",
        "MEMBER",
        status.alias("STATUS"),
        F.when(status == "ok", F.col("ROWS")).alias("ROWS"),
        F.when(F.col("ERROR").isNotNull(), F.col("ERROR"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing "), F.concat_ws(", ", missing)))
        .alias("REASON"),
    )


def member_records(unpacked: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """One row per data record of every readable CSV member whose header
    names all ``needed`` fields (default all six statement fields): archive path,
    member base name, 1-based record number and the six fields as text (empty
    fields as null)."""
    usable = _members(unpacked).where(F.col("ERROR").isNull() & (F.size(missing_fields(needed or STATEMENT_HEADER)) == 0))
    lines = unpacked.where("RECORD IS NOT NULL").select("ARCHIVE", "PLACE", "MEMBER", "RECORD", "LINE")
    read = lines.join(usable.select("ARCHIVE", "PLACE", "IS_UTF8", "header"), ["ARCHIVE", "PLACE"])
    cells = read.withColumn("cells", _cells(F.col("LINE"), F.col("IS_UTF8")))
    return cells.select("ARCHIVE", "MEMBER", "RECORD", *map(bound_field, STATEMENT_HEADER))


def expand_zip(archives: DataFrame, needed: list[str] | None = None) -> DataFrame:
    """The records of every readable CSV member, unpacked now; archives that
    cannot be opened give none. See ``member_records``."""
    return member_records(unpack_archives(archives), needed)


def isolate_bad_files(archives: DataFrame) -> DataFrame:
    """The load status of every archive and CSV member, without storing their
    lines. See ``member_status``."""
    return member_status(_unpacked(archives, with_lines=False))


def archive_statements(unpacked: DataFrame) -> DataFrame:
    """Loadable records in the layout of ``statement_rows``: ``file_path``
    is ``<archive>!<member>`` and ``line_no`` the record number."""
    records = member_records(unpacked, LOADABLE_HEADER)
    return records.select(
        F.concat_ws("!", "ARCHIVE", "MEMBER").alias("file_path"),
        F.col("RECORD").alias("line_no"),
        *[F.col(name).alias(name.lower()) for name in STATEMENT_HEADER],
    )
