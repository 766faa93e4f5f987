"""Fill-in-the-middle texts, SimHash components and whitened embeddings against
plain-Python versions, on small tables made up here."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import xxhash
from llm_texts import prose

from balancete.llm import infilling, simhash, whitening

# --- fill in the middle --------------------------------------------------------


def rearranged(doc_id, text, seed=1):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text or "", re.S)
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    n = len(units)
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return n, "plain", None, None, text or ""
    a, b = sorted(d % (n + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_fill_in_middle_equals_plain_python(make_documents, odd_texts):
    texts = odd_texts + [(10, "a<P>b"), (11, "çé\x00漢字 😀a<b>"), (12, "<M>"), (13, "<"), (14, " \n" * 100_000)]
    texts += [(100 + i, prose(i, i) + "<P" * (i % 2)) for i in range(200)]
    made = infilling.fill_in_middle(make_documents(texts, clash=True))
    got = sorted(tuple(r) for r in made.collect())
    want = sorted((i, *rearranged(i, t)) for i, t in texts)
    assert got == want and {w[2] for w in want} == {"plain", "psm", "spm"}
    back = made.select("doc_id", infilling.restored_text().alias("text")).collect()
    assert sorted(tuple(r) for r in back) == sorted((i, t or "") for i, t in texts)


def test_fill_in_middle_keeps_null_ids(make_documents):
    docs = make_documents([(1, "one two three")]).selectExpr("CAST(NULL AS long) AS doc_id", "text")
    assert infilling.fill_in_middle(docs).count() == 1
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


# --- fingerprints --------------------------------------------------------------


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(texts):
    prints = [plain_fingerprint(t) for _, t in texts]
    least = [i for i, _ in texts]
    changed = True
    while changed:
        changed = False
        for i, p in enumerate(prints):
            best = min(least[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2)
            changed |= best < least[i]
            least[i] = min(best, least[i])
    return sorted((i, p - (p >> 63 << 64), c) for (i, _), p, c in zip(texts, prints, least, strict=True))


def test_simhash_components_equal_brute_force(make_documents, odd_texts):
    texts = odd_texts + [(10, "ÀB  c\x0bd"), (11, "àb c d"), (12, "TWO\x0cwords")]
    for i in range(150):
        words = prose(i // 15, 400).split()
        words[7 * (i % 15)] = "edited"
        texts.append((100 + i, " ".join(words)))
    got = simhash.similar_fingerprints(make_documents(texts, clash=True))
    want = plain_components(texts)
    assert sorted(tuple(r) for r in got.collect()) == want
    assert len({w[2] for w in want if w[0] >= 100}) < 150


def test_fingerprint_over_stretches(monkeypatch):
    text = prose(3, 2000) + " " * 90 + "long" * 40 + " end"
    whole = simhash.fingerprint(text.encode())
    assert whole == plain_fingerprint(text)
    for size in (1, 7, 64, 1000):
        monkeypatch.setattr(simhash, "STRETCH_BYTES", size)
        assert simhash.fingerprint(text.encode()) == whole


def test_simhash_of_close_fingerprints(spark):
    """Fingerprints around a few centres: many links in every list."""
    pick = np.random.default_rng(5)
    bits = set()
    for centre in pick.integers(-(2**63), 2**63 - 1, 6):
        for _ in range(150):
            flips = pick.integers(0, 64, pick.integers(0, 5))
            value = np.uint64(np.int64(centre))
            for f in flips:
                value ^= np.uint64(1) << np.uint64(f)
            bits.add(int(np.int64(value)))
    prints = spark.createDataFrame([(b,) for b in bits], "bits long")
    links = simhash.positional_lists(prints).mapInArrow(simhash._list_links(2), "a long, b long").collect()
    bits = sorted(bits)

    def classes(pairs):
        root = {b: b for b in bits}
        changed = True
        while changed:
            changed = False
            for a, b in pairs:
                low = min(root[a], root[b])
                changed |= root[a] != low or root[b] != low
                root[a] = root[b] = low
        return root

    close = [(a, b) for a in bits for b in bits if a < b and ((a ^ b) % 2**64).bit_count() <= 2]
    assert classes(links) == classes(close)


def test_simhash_of_an_empty_table(make_documents):
    assert simhash.similar_fingerprints(make_documents([])).count() == 0


# --- whitened embeddings -------------------------------------------------------


def embeddings(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string, component int")


def made_up_vectors(n=400, size=48, seed=2):
    pick = np.random.default_rng(seed)
    return (pick.standard_normal((n, size)) * np.linspace(3, 1, size)).tolist()


def test_whitening_equals_a_dense_eigenproblem(spark):
    vectors = made_up_vectors()
    odd = [None, [None] * 48, [float("nan")] + [0.0] * 47, [float("inf")] * 48, [1.0, 2.0], []]
    got = whitening.whitened_components(embeddings(spark, vectors + [vectors[0]] * 300 + [[0.0] * 48] + odd)).collect()
    used = vectors + [vectors[0]] * 300 + [[0.0] * 48]
    x = np.floor(256 * np.array(used)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, vectors_ = np.linalg.eigh(centred.T @ centred / n)
    assert len(got) == 4 * len(used) and {r.n for r in got} == {n}
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    assert all(r.deviation == deviation[r.vec_id] for r in got)
    assert max(r.identity_error for r in got) < 1e-9
    for k in range(1, 5):
        rows = sorted((r.vec_id, r.whitened, r.explained) for r in got if r.component == k)
        want = (x - sums / n) @ vectors_[:, -k] / np.sqrt(values[-k])
        have = np.array([w for _, w, _ in rows])
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-8)
        assert np.isclose(rows[0][2], values[-k] / values.sum(), rtol=1e-9)


def test_whitening_of_few_or_equal_vectors(spark):
    def run(vectors):
        return whitening.whitened_components(embeddings(spark, vectors)).collect()

    assert run([]) == [] and run([None]) == [] and run([[1.0, 2.0]] * 5) == []
    line = run([[float(i), 2.0 * i, 0.0] for i in range(5)])
    assert len(line) == 5 and {r.component for r in line} == {1} and abs(line[0].explained - 1) < 1e-12
    wide = run([[float(i == j) for j in range(60)] for i in range(3)])
    assert {r.component for r in wide} == {1, 2}


def test_large_deviations_stay_exact(spark):
    got = whitening.whitened_components(embeddings(spark, [[0.0, 1.0], [2.0**22, 0.0]])).collect()
    assert got[0].deviation == (2**30) ** 2 + 256**2
    got = whitening.whitened_components(embeddings(spark, [[0.0, 1.0], [2.0**40, 0.0]])).collect()
    assert got[0].deviation is None
