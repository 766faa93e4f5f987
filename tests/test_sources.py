"""Listing pages, ZIP archives and line ordering, on small inputs built here."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile
from decimal import Decimal

import pytest

from balancete.operators.ordering import keep_first_per_chunk, line_ordinal
from balancete.plans import loads
from balancete.plans.warehouse import MissingTableError, Warehouse
from balancete.sources import archives

# Made-up listing page: anchors in every quoting style, case and layout,
# plus anchors hidden in a comment and a script.
PAGE = """<html><head><script>var x = "<a href='hidden.zip'>x</a>";</script></head><body>
<a href="1T2024.zip">a</a> <A HREF=2T2024.zip>b</A> <a class='x' href='3T2024.zip'>c</a>
<a title="t"
   href="4T2024.zip" >d</a> <a href="1T2024.ZIP">e</a> <a href="1T2024.zip.md5">f</a>
<a name="nohref">g</a> <a data-href="no.zip">h</a> <a href="1T2024.zip">again</a>
<!-- <a href="old.zip">old</a> --> <a href="../">up</a> <a href="cad.csv">csv</a>
</body></html>"""


def _zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, data in members.items():
            if name.endswith("/"):
                z.writestr(zipfile.ZipInfo(name), b"")
            else:
                z.writestr(name, data)
    return buf.getvalue()


def test_expand_zip_and_status(spark):
    header = "VL_SALDO_FINAL;DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL"
    utf8 = ("﻿" + header + "\r\n1,5;01/01/2024;123;4111;\"A; \"\"B\"\"\";0\r\n;02/01/2024;;4111;SAÚDE;\n").encode()
    latin = (header + "\n2,0;01/01/2024;7;4111;SAÚDE;1\n").encode("cp1252")
    good = _zip({"pasta/": b"", "pasta/1T2024.csv": utf8, "leia.txt": b"x", "2T2024.csv": latin})
    partial = _zip({"x.csv": b"DATA;REG_ANS\n1;2\n"})
    truncated = good[: len(good) // 2]
    archives_df = spark.createDataFrame(
        [("a/1T2024.zip", good), ("a/x.zip", partial), ("a/bad.zip", truncated)], "path string, content binary"
    )
    rows = sorted(tuple(r) for r in archives.expand_zip(archives_df).collect())
    assert rows == [
        ("a/1T2024.zip", "1T2024.csv", 1, "01/01/2024", "123", "4111", 'A; "B"', "0", "1,5"),
        ("a/1T2024.zip", "1T2024.csv", 2, "02/01/2024", None, "4111", "SAÚDE", None, None),
        ("a/1T2024.zip", "2T2024.csv", 1, "01/01/2024", "7", "4111", "SAÚDE", "1", "2,0"),
    ]
    status = {(r.ARCHIVE, r.MEMBER): (r.STATUS, r.ROWS) for r in archives.isolate_bad_files(archives_df).collect()}
    assert status == {
        ("a/1T2024.zip", "1T2024.csv"): ("ok", 2),
        ("a/1T2024.zip", "2T2024.csv"): ("ok", 1),
        ("a/x.zip", "x.csv"): ("missing_columns", None),
        ("a/bad.zip", None): ("unreadable", None),
    }


def test_line_ordinal_matches_rank(spark):
    rows = [("f1", n) for n in (2, 3, 5, 8, 13, 21, 34)] + [("f2", n) for n in range(2, 40, 3)]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint")
    got = {(r.file_path, r.line_no): r.ordinal for r in line_ordinal(df, block_lines=4).collect()}
    for f in ("f1", "f2"):
        lines = sorted(n for ff, n in rows if ff == f)
        assert [got[(f, n)] for n in lines] == list(range(len(lines)))


def test_keep_first_per_chunk_brute_force(spark):
    # Made-up lines: keys repeat within and across chunks, and null is a key.
    keys = ["a", "b", "a", None, "a", None, "b", "c", "a", "b"]
    rows = [("f", i + 2, k) for i, k in enumerate(keys)] + [("g", 2, "a"), ("g", 3, "a")]
    df = spark.createDataFrame(rows, "file_path string, line_no bigint, k string")
    got = sorted((r.file_path, r.line_no) for r in keep_first_per_chunk(df, ["k"], chunk_rows=4).collect())
    expected, seen = [], set()
    for f in ("f", "g"):
        lines = sorted((n, k) for ff, n, k in rows if ff == f)
        for i, (n, k) in enumerate(lines):
            if (f, i // 4, k) not in seen:
                seen.add((f, i // 4, k))
                expected.append((f, n))
    assert got == sorted(expected)


def test_bad_members_are_reported_and_the_rest_load(spark):
    # Made-up members, damaged on purpose.
    head = b"DATA;REG_ANS;CD_CONTA_CONTABIL;DESCRICAO;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
    line = b"2024-01-01;1;4111;%s;1,00;2,00\n"
    members = {
        "quote.csv": head + line % b'say "so' + line % b'"x;""y"' + line % b"last",
        "inner.csv": head + line % b"one\rtwo" + (line % b"end").replace(b"\n", b"\r\n"),
        "long.csv": head + line % (b"x" * 300_000),
        "broken.csv": head + line % bytes(range(65, 91)) * 400,
        "locked.csv": head + line % b"secret",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as target:
        for name, data in members.items():
            target.writestr(name, data)
        places = {i.filename: i.header_offset for i in target.infolist()}
    content = bytearray(buffer.getvalue())
    data = places["broken.csv"] + 30 + len("broken.csv")
    content[data : data + 20] = b"\xff" * 20
    # The first flag bit, in both headers of the member, says it is encrypted.
    content[places["locked.csv"] + 6] |= 1
    content[content.rindex(b"PK\x01\x02") + 8] |= 1
    table = spark.createDataFrame([("a/1T2024.zip", content)], "path string, content binary")
    status = {r.MEMBER: (r.STATUS, r.ROWS) for r in archives.isolate_bad_files(table).collect()}
    bad = ("unreadable", None)
    assert status == {"quote.csv": ("ok", 3), "inner.csv": ("ok", 2), "long.csv": ("ok", 1), "broken.csv": bad, "locked.csv": bad}
    found = {(r.MEMBER, r.RECORD): r.DESCRICAO for r in archives.expand_zip(table).collect()}
    assert found == {
        ("quote.csv", 1): 'say "so',
        ("quote.csv", 2): 'x;"y',
        ("quote.csv", 3): "last",
        ("inner.csv", 1): "one\rtwo",
        ("inner.csv", 2): "end",
        ("long.csv", 1): "x" * 300_000,
    }


def test_folder_load_binds_any_width_and_reports_bad_files(spark, scratch):
    # A made-up delivery.
    folder = f"{scratch}/delivery"
    filler = ";".join(f"C{i}" for i in range(40))
    files = {
        "Relatorio_Operadoras_Ativas.csv": 'Razao_Social;Registro_ANS\n"ALFA;\nSUL";000007\n',
        "deep/er/1T2024.csv": f"{filler};VL_SALDO_FINAL;DATA;REG_ANS;DESCRICAO;VL_SALDO_INICIAL\n{';' * 40}2,50;01/01/2024;7;Água;1\n",
        "2T2024.csv": "DATA;REG_ANS\n01/04/2024;7\n",
    }
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8") as out:
            out.write(text)
    wh = Warehouse(spark, f"{scratch}/delivery-tables")
    rows = loads.load_csv_folder(spark, folder, wh).collect()
    assert [tuple(r) for r in rows] == [(7, "AGUA", Decimal("2.50"), Decimal("1.00"), dt.date(2024, 1, 1))]
    assert [r.RAZAO_SOCIAL for r in wh.read("registry").collect()] == ["ALFA;\nSUL"]
    status = {r.FILE_PATH: r.MISSING for r in wh.read("file_status").collect()}
    assert status == {"deep/er/1T2024.csv": [], "2T2024.csv": ["DESCRICAO", "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]}
    with pytest.raises(MissingTableError):
        loads.load_csv_folder(spark, f"{folder}/deep", wh)
