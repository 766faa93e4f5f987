"""Nearest neighbours, the web archive and address verdicts."""

from __future__ import annotations

import gzip
import hashlib

import numpy as np

from balancete.llm import neighbours, url_filter, web_archive


def test_neighbours_recall_ties_and_odd_vectors(spark):
    pick = np.random.default_rng(3)
    centres = pick.normal(size=(30, 24))
    vectors = [(i, (centres[i % 30] + 0.6 * pick.normal(size=24)).tolist()) for i in range(1500)]
    vectors += [(2000 + i, vectors[0][1]) for i in range(40)]
    odd = [(3000, None), (3001, [0.0] * 24), (3002, [None] + [1.0] * 23), (3003, [float("nan")] * 24), (3004, [1.0]), (3005, [])]
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors + odd], "vec_id long, embedding array<float>, v string")
    usable = neighbours.usable_vectors(table)
    got = {}
    for r in neighbours.nearest_neighbours(usable, usable.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    ids = np.array([i for i, _ in vectors])
    x = np.array([v for _, v in vectors], np.float32).astype(np.float64)
    x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
    hits = 0
    queries = [i for i in ids if i % 50 == 0]
    assert sorted(got) == sorted(queries)
    for query in queries:
        score = (x * x[ids == query]).sum(axis=1)
        score[ids == query] = -2
        best = ids[np.lexsort((ids, -score))[:5]]
        hits += len({i for i, _ in got[query]} & set(best))
        assert all(abs(s - score[ids == i][0]) < 1e-12 for i, s in got[query])
    assert hits / (5 * len(queries)) >= 0.9
    assert [i for i, _ in got[0]] == [2000, 2001, 2002, 2003, 2004]
    assert neighbours.usable_vectors(table.limit(0)).count() == 0


def test_archive_round_trip(spark, scratch):
    big = "é" + "\r\n\r\nWARC/1.1\r\n" * 90
    pages = [(1, "http://a/", big), (2, "http://b/\r\nx", big), (3, None, big), (4, "http://c/", "small"), (5, "u", "small")]
    pages += [(6, "v", None), (7, "w", ""), (8, "z", "x" * 200_000), (None, "n", "n")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, digest int")
    headers, payloads = web_archive.archive_tables(table)
    assert payloads.count() == 4
    web_archive.write_warc(headers, payloads, f"{scratch}/warc")
    got = {r.page_id: r for r in web_archive.read_warc(spark, f"{scratch}/warc").collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6, 7, 8]
    for page_id, _, html in pages[:8]:
        record, payload = got[page_id], (html or "").encode()
        assert record.payload_digest == hashlib.sha1(payload).hexdigest()
        if page_id in (1, 2):
            assert (record.record_type, record.refers_to, record.payload) == ("revisit", 3, None)
        else:
            assert (record.record_type, record.refers_to, bytes(record.payload)) == ("response", None, payload)
    assert web_archive.archive_tables(table.limit(0))[0].count() == 0


def test_archive_files_are_limited_by_bytes(spark, scratch, monkeypatch):
    """Large and small pages come back, in files and batches of bounded size."""
    monkeypatch.setattr(web_archive, "FILE_BYTES", 1 << 19)
    monkeypatch.setattr(web_archive, "BATCH_BYTES", 1 << 12)
    sizes = [100_000 * i if i % 10 == 9 else 700 * i for i in range(40)]
    html = [f"{i}\r\n\r\né" + "x" * size for i, size in enumerate(sizes)]
    source = f"{scratch}/archived"
    pages = [(i, f"http://h.org/{i}", text) for i, text in enumerate([*html, html[39], None])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{source}/pages.parquet")
    headers, payloads = web_archive.archive_tables(spark.read.parquet(f"{source}/pages.parquet"))
    web_archive.write_warc(headers, payloads, f"{scratch}/warc-sizes")
    files = spark.read.format("binaryFile").load(f"{scratch}/warc-sizes").select("content").collect()
    whole = [len(gzip.decompress(bytes(f.content))) for f in files]
    assert len(whole) > 10 and max(whole) < max(len(h) for h in html) + 1000
    got = web_archive.archived_pages(spark, source).collect()
    want = []
    for page_id, _, text in pages:
        data = (text or "").encode()
        again = page_id == 39
        want.append((page_id, len(data), hashlib.sha1(data).hexdigest(), "revisit" if again else "response", 40 if again else None))
    assert sorted(tuple(r) for r in got) == want


def test_rules_and_link_graph(spark):
    link = '<a class="x" href="{}">'.format
    rows = [
        (1, "http://WWW.Example.com/en/a?x", "", "allow", "www.example.com/en/"),
        (2, "http://m.example.com/en/", "", "block", "example.com/en/"),
        (3, "http://shop.com/x", link("http://friend.org/y"), "allow", "com/"),
        (4, "http://friend.org/y", None, "allow", None),
        (5, "http://spam.net/es/1", "", "block", "net/es/"),
        (6, "http://farm.org/", link("//spam.net/es/1"), "block", None),
        (7, "http://shop.com", "", "allow", None),
        (8, None, "", "allow", None),
        (9, "no address", "", "allow", None),
        (10, "http://notexample.community/en/", "", "allow", None),
    ]
    pages = spark.createDataFrame([(*r[:3], 0.5) for r in rows], "page_id long, url string, html string, rank double")
    got = {r.page_id: (r.verdict, r.rule) for r in url_filter.judged_pages(pages).collect()}
    assert got == {r[0]: r[3:] for r in rows}
    assert url_filter.judged_pages(pages.limit(0)).count() == 0


def test_propagation_equals_power_iteration(spark):
    pick = np.random.default_rng(8)
    weights = pick.integers(0, 3, (9, 9)) * (1 - np.eye(9, dtype=int))
    edges = [("trust", f"h{i}", f"h{j}", int(weights[i, j])) for i in range(9) for j in range(9) if weights[i, j]]
    seeds = [("trust", "h0"), ("trust", "h4")]
    got = url_filter.propagated(
        spark.createDataFrame(edges, "kind string, source string, target string, links long"),
        spark.createDataFrame(seeds, "kind string, host string"),
        settled=1e-13,
    )
    start = np.zeros(9)
    start[[0, 4]] = (1 - url_filter.DAMPING) / 2
    step = weights / np.maximum(weights.sum(axis=1, keepdims=True), 1)
    rank = np.linalg.solve(np.eye(9) - url_filter.DAMPING * step.T, start)
    assert all(abs(r["rank"] - rank[int(r.host[1:])]) < 1e-12 for r in got.collect())


def test_distrust_reaches_the_end_of_a_chain(spark):
    """Each host links to the next one, and the last one is blocked."""
    html = "<a href='http://h{}.org/'>x</a>"
    rows = [(i, f"http://h{i}.org/", html.format(i + 1)) for i in range(40)] + [(40, "http://h40.org/", None)]
    rows += [(50, "http://apart.org/", html.format(51))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    judged = url_filter.judged_pages(pages, (url_filter.Rule("block", "h40.org", "/"),)).collect()
    assert {r.page_id for r in judged if r.verdict == "block"} == set(range(41))
