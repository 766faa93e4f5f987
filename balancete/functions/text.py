"""Text cleaning for account descriptions and operator names.

Every function here maps a Column to a Column with built-in Spark
expressions (``translate``, ``regexp_replace``, ``upper``), so it runs
inside whole-stage code generation and is constant-folded when applied
to a literal.
"""

from __future__ import annotations

import functools
import re
import string
import sys
import unicodedata

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from balancete.functions._cols import ColumnOrName, to_col


@functools.cache
def whitespace_chars() -> str:
    """Every code point that Python's ``str.isspace`` calls white space.

    Java's ``\\s`` is narrower (it misses the no-break space, U+0085 and the
    information separators U+001C..U+001F), so the class is derived from the
    Unicode database at import time instead of being spelled out.
    """
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if chr(cp).isspace())


def _java_class_ranges(chars: str) -> str:
    """Character-class body for a set of code points, consecutive code
    points merged into ranges to keep the class short."""
    points = sorted(ord(c) for c in chars)
    parts, start = [], None
    for i, cp in enumerate(points):
        if start is None:
            start = cp
        if i + 1 == len(points) or points[i + 1] != cp + 1:
            parts.append(f"\\x{{{start:X}}}" if start == cp else f"\\x{{{start:X}}}-\\x{{{cp:X}}}")
            start = None
    return "".join(parts)


@functools.cache
def whitespace_class() -> str:
    """Java regex character-class body matching ``whitespace_chars``."""
    return _java_class_ranges(whitespace_chars())


def _kept_by_strip(ch: str) -> bool:
    return (ch.isascii() and ch.isalnum()) or ch.isspace()


@functools.cache
def accent_fold_table(only_kept: bool = False) -> tuple[str, str]:
    """(source, target) strings for ``translate``: each code point with a
    canonical decomposition maps to the first code point of its full
    canonical decomposition (NFD), e.g. Ç to C, Ã to A, ǖ to u.

    With ``only_kept`` the table holds only the code points whose folding
    can change the result of a later ``strip_special`` (about 500 instead
    of about 13,000): a character that strip_special deletes both before
    and after folding needs no entry. Spark compares the table text on
    every row, so the short table is much cheaper on large tables."""
    src, dst = [], []
    for cp in range(sys.maxunicode + 1):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        if only_kept and not (_kept_by_strip(decomposed[0]) or _kept_by_strip(ch)):
            continue
        src.append(ch)
        dst.append(decomposed[0])
    return "".join(src), "".join(dst)


def fold_accents(col: ColumnOrName) -> Column:
    """Replace each character by the first character of its canonical
    decomposition; characters without one are kept. Null stays null."""
    src, dst = accent_fold_table()
    return F.translate(to_col(col), src, dst)


@functools.cache
def ascii_deleted_chars() -> str:
    """ASCII characters that ``strip_special`` deletes."""
    return "".join(chr(cp) for cp in range(128) if not _kept_by_strip(chr(cp)))


def strip_special(col: ColumnOrName) -> Column:
    """Delete everything except ASCII letters, ASCII digits and white space
    (as ``str.isspace`` defines it). No trimming, collapsing or case change.

    ASCII punctuation is deleted with ``translate``; the regular expression,
    much slower per character, runs only on values that still hold
    non-ASCII characters afterwards.
    """
    ascii_done = F.translate(to_col(col), ascii_deleted_chars(), "")
    pattern = f"[^A-Za-z0-9{whitespace_class()}]+"
    return F.when(
        ascii_done.rlike("[^\\x00-\\x7F]"), F.regexp_replace(ascii_done, pattern, "")
    ).otherwise(ascii_done)


@functools.cache
def normalizing_table() -> tuple[str, str]:
    """(source, target) strings for ``translate`` that fold accents, upper-case
    ASCII letters and delete the other ASCII characters in one pass."""
    src, dst = accent_fold_table(only_kept=True)
    upper = "".join(c.upper() if c.isascii() else c for c in dst)
    return src + string.ascii_lowercase + ascii_deleted_chars(), upper + string.ascii_uppercase


def normalize_description(col: ColumnOrName) -> Column:
    """Account description in the form stored in the ledger.

    Accents are folded first so that ``SAÚDE`` keeps its ``U``, then every
    character but ASCII letters, digits and white space is removed, and the
    remaining ASCII letters are upper-cased. White space is kept as is.
    Idempotent, and composed and decomposed Unicode input agree because
    combining marks are removed too.

    One ``translate`` does this for ASCII and accented letters. The regular
    expression, much slower, runs only on values that still hold other characters:
    those with more bytes than characters.
    """
    plain = F.translate(to_col(col), *normalizing_table())
    other = f"[^\\x00-\\x7F{whitespace_class()}]+"
    return F.when(F.octet_length(plain) > F.length(plain), F.regexp_replace(plain, other, "")).otherwise(plain)


def normalize_repeated(col: ColumnOrName) -> Column:
    """``normalize_description`` for a column of many rows and few spellings.

    Rows pass through Arrow in batches, and each spelling of a batch is normalised
    once. Spark does not fold it for a literal."""
    src, dst = normalizing_table()
    table = {ord(c): dst[i] if i < len(dst) else None for i, c in enumerate(src)}
    other = re.compile(f"[^\\x00-\\x7f{re.escape(whitespace_chars())}]+")

    def normalize(texts: pa.Array) -> pa.Array:
        coded = texts.dictionary_encode()
        spellings = [other.sub("", text.translate(table)) for text in coded.dictionary.to_pylist()]
        return pa.array(spellings, pa.string()).take(coded.indices)

    return F.arrow_udf(normalize, "string")(to_col(col))


def name_key(col: ColumnOrName) -> Column:
    """Grouping key under which two legal names count as the same operator:
    accent-folded and lower-cased, with no trimming."""
    return F.lower(fold_accents(col))


def strip_whitespace(col: ColumnOrName) -> Column:
    """Remove leading and trailing white space (``str.strip`` semantics)."""
    return F.trim(to_col(col), F.lit(whitespace_chars()))
