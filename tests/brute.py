"""Plain-Python version of the cleaning rules, the loads and the reports.

Row-at-a-time and single-process on purpose: it restates each rule in the
most direct way so that the Spark plans can be checked against it on small
tables.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

INT_MAX = 2**31 - 1
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DAY_FIRST = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})")
ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
CATEGORY = "EVENTOS/ SINISTROS DE ATENÇÃO À SAÚDE - REDE HOSPITALAR"


def clean_id(text):
    if text is None:
        return None
    t = text.strip()
    if t and all("0" <= c <= "9" for c in t) and int(t) <= INT_MAX:
        return int(t)
    return None


def fold(text):
    if text is None:
        return None
    return "".join(unicodedata.normalize("NFD", ch)[0] for ch in text)


def strip_special(text):
    if text is None:
        return None
    return "".join(ch for ch in text if (ch.isascii() and ch.isalnum()) or ch.isspace())


def normalize(text):
    if text is None:
        return None
    return strip_special(fold(text)).upper()


def parse_decimal(text):
    if text is None:
        return None
    t = text.strip().replace(",", ".")
    if not NUMBER.fullmatch(t):
        return None
    try:
        d = Decimal(t)
        if d != 0 and d.adjusted() >= 28:
            return None
        q = d.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None
    if abs(q) >= Decimal(10) ** 28:
        return None
    return q


def parse_date(text):
    if text is None:
        return None
    m = DAY_FIRST.fullmatch(text)
    if m:
        d, mo, y = (int(g) for g in m.groups())
    else:
        m = ISO.fullmatch(text)
        if not m:
            return None
        y, mo, d = (int(g) for g in m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def format_money(value):
    if value is None:
        return None
    q = value.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    sign = "-" if q < 0 else ""
    whole, frac = f"{abs(q):.2f}".split(".")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    groups.insert(0, whole)
    return f"{sign}{'.'.join(groups)},{frac}"


def months_back(day: dt.date, months: int) -> dt.date:
    total = day.year * 12 + (day.month - 1) - months
    y, m = divmod(total, 12)
    m += 1
    last = (dt.date(y + (m == 12), m % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(y, m, min(day.day, last))


def registry(rows):
    """rows: dicts with registro_ans, razao_social -> {id: (name, canonical)}."""
    names = {}
    for r in rows:
        rid = clean_id(r["registro_ans"])
        name = r["razao_social"]
        if rid is None or (name is not None and len(name) > 255):
            continue
        names.setdefault(rid, []).append(name)
    chosen = {}
    for rid, ns in names.items():
        non_null = [n for n in ns if n is not None]
        chosen[rid] = min(non_null) if non_null else None
    by_key = {}
    for rid, n in chosen.items():
        if n is not None:
            key = fold(n).lower()
            by_key[key] = min(by_key.get(key, n), n)
    return {rid: (n, None if n is None else by_key[fold(n).lower()]) for rid, n in chosen.items()}


def classify(rows, reg):
    """rows: statement dicts -> {(file_path, line_no): (five-tuple, reason)}."""
    lines = {}
    for r in rows:
        lines.setdefault((r["file_path"], r["line_no"]), r)
    out = {}
    for key, r in lines.items():
        tup = (
            clean_id(r["reg_ans"]),
            normalize(r["descricao"]),
            parse_decimal(r["vl_saldo_final"]),
            parse_decimal(r["vl_saldo_inicial"]),
            parse_date(r["data"]),
        )
        if tup[0] is None:
            reason = "null_id"
        elif tup[0] not in reg:
            reason = "unregistered"
        elif tup[2] is None or tup[3] is None:
            reason = "bad_amount"
        elif tup[1] is not None and len(tup[1]) > 255:
            reason = "long_description"
        else:
            reason = None
        out[key] = (tup, reason)
    first = {}
    for key in sorted(out):
        tup, reason = out[key]
        if reason is None:
            if tup in first:
                out[key] = (tup, "duplicate")
            else:
                first[tup] = key
    return out


def ledger(classified):
    return {tup for tup, reason in classified.values() if reason is None}


def top_report(led, reg, as_of, months, k=10, by_date=True, category=CATEGORY):
    cat = normalize(category)
    cutoff = months_back(as_of, months)
    totals = {}
    for reg_ans, desc, final, _initial, day in led:
        if desc != cat or day is None or day < cutoff:
            continue
        name = reg[reg_ans][1]
        key = (name, day) if by_date else (name,)
        totals[key] = totals.get(key, Decimal(0)) + final

    def order(item):
        key, total = item
        name = key[0]
        parts = [-total, (name is None, name or "")]
        if by_date:
            parts.append(key[1])
        return parts

    ranked = sorted(totals.items(), key=order)[:k]
    out = []
    for rank, (key, total) in enumerate(ranked, start=1):
        row = (rank, key[0], format_money(total), cat)
        out.append(row + (key[1],) if by_date else row)
    return out
