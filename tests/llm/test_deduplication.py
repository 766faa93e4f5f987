"""Exact, near, passage and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from balancete.llm import exact_dedup, line_dedup, near_dedup, substring_dedup
from llm_texts import prose


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_groups(make_documents, odd_texts, keep):
    copies = [(100 + i, "same text") for i in range(300)]
    texts = odd_texts + copies + [(1000 + i, prose(i % 40, 12)) for i in range(90)]
    got = exact_dedup.duplicate_groups(make_documents(texts, clash=True).repartition(5), keep).collect()
    groups = defaultdict(list)
    for i, text in texts:
        groups[text or ""].append(i)
    best = min if keep == "smallest" else max
    assert len(got) == len(texts)
    by_id = {i: text or "" for i, text in texts}
    for r in got:
        group = groups[by_id[r.doc_id]]
        assert (r.keep_id, r.group_size) == (best(group), len(group))
        assert r.text_sha256 == hashlib.sha256(by_id[r.doc_id].encode()).hexdigest()
    assert sum(r.kept for r in got) == len(groups)


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, min(len(words), 1)))}


def test_near_duplicates_equal_brute_force(make_documents):
    texts = []
    for base in range(12):
        words = prose(base, 150).split(" ")
        for copy in range(8):
            changed = list(words)
            for place in range(copy):
                changed[(place * 37 + base) % len(words)] = f"new{copy}x{place}"
            texts.append((base * 100 + copy, " ".join(changed)))
    texts += [(5000, prose(3, 150).upper()), (5001, None), (5002, ""), (5003, "one two"), (5004, "one two")]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(make_documents(texts, clash=True)).collect()}
    parent = {i: i for i, _ in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    sets = [(i, shingles(t)) for i, t in texts]
    for n, (i, a) in enumerate(sets):
        for j, b in sets[:n]:
            if (not a and not b) or (a | b and len(a & b) / len(a | b) >= 0.8):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    assert got == {i: root(i) for i, _ in texts}


@pytest.mark.parametrize("part_members", [2048, 16])
def test_pairs_among_many_texts_just_below_the_threshold(make_documents, monkeypatch, part_members):
    monkeypatch.setattr(near_dedup, "PART_MEMBERS", part_members)
    shared = " ".join(f"shared{i}" for i in range(400))
    texts = []
    for pair in range(80):
        # 0.77 alike across pairs and 0.83 within one.
        common = " ".join(f"pair{pair}x{i}" for i in range(18))
        texts += [(2 * pair + n, " ".join([shared, common, *(f"own{pair}x{n}x{i}" for i in range(38))])) for n in (0, 1)]
    sets = [shingles(text) for _, text in texts]
    assert len(sets[0] & sets[1]) / len(sets[0] | sets[1]) > 0.8 > len(sets[0] & sets[2]) / len(sets[0] | sets[2]) > 0.75
    got = near_dedup.near_duplicate_classes(make_documents(texts)).collect()
    assert {r.doc_id: r.class_id for r in got} == {i: i - i % 2 for i, _ in texts}


def test_recall_in_a_crowd_below_the_threshold(make_documents, monkeypatch):
    """Texts that are all about 0.74 alike, among them pairs that are just above
    0.8, in buckets far larger than a part."""
    monkeypatch.setattr(near_dedup, "PART_MEMBERS", 32)
    pick = random.Random(4)
    words = prose(11, 400).split()
    texts = []
    for i in range(150):
        places = pick.sample(range(5, 395, 6), 10)
        for j, own in enumerate((places[:6], places[:2] + places[6:])):
            text = list(words)
            for k, place in enumerate(own):
                text[place] = f"edit{i}of{k if k < 2 else (j, k)}".replace(" ", "")
            texts.append((2 * i + j, " ".join(text)))
    sets = [shingles(t) for _, t in texts]
    alike = [(a, b) for a in range(300) for b in range(a) if 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    got = {r.doc_id: r.class_id for r in near_dedup.near_duplicate_classes(make_documents(texts)).collect()}
    found = sum(got[a] == got[b] for a, b in alike)
    assert len(alike) >= 150 and found >= 0.9 * len(alike)


def test_large_buckets_lose_no_pair(make_documents, monkeypatch):
    """Texts about 0.74 alike, among them pairs above 0.8: the hosts found are the
    same whether a bucket is compared at once or in many parts."""
    pick = random.Random(8)
    words = prose(12, 400).split()
    texts = []
    for i in range(120):
        places = pick.sample(range(5, 395, 6), 10)
        for j, own in enumerate((places[:6], places[:2] + places[6:])):
            text = list(words)
            for k, place in enumerate(own):
                text[place] = f"edit{i}of{k}" if k < 2 else f"edit{i}of{j}x{k}"
            texts.append((2 * i + j, " ".join(text)))
    further, found = near_dedup.further_partners, []

    def kept(*args):
        partners = further(*args)
        found.append(set(rows(partners.selectExpr("node", "explode(hosts) AS host"))))
        return partners

    monkeypatch.setattr(near_dedup, "further_partners", kept)
    for part_members in (2048, 8):
        monkeypatch.setattr(near_dedup, "PART_MEMBERS", part_members)
        near_dedup.near_duplicate_classes(make_documents(texts))
    assert found[0] and found[0] == found[1]


def test_signatures_estimate_weighted_similarity():
    pick = np.random.default_rng(5)
    elements = pick.integers(0, 1 << 62, 400).astype(np.uint64)
    weights = pick.uniform(0.2, 4.0, (2, 400)) * (pick.random((2, 400)) < 0.9)
    document = np.repeat([0, 1], 400)
    signature = near_dedup.dart_signatures(document, np.tile(elements, 2), weights.ravel(), 2, 4096)
    expected = np.minimum(*weights).sum() / np.maximum(*weights).sum()
    assert abs((signature[0] == signature[1]).mean() - expected) < 0.04


def test_passages_are_removed_after_their_first_place(make_documents):
    passage = prose(77, 400)
    texts = [(i, f"{prose(200 + i, 40 + 5 * i)}\n{passage}\n{prose(300 + i, 60)}") for i in range(6)]
    texts += [(50, prose(400, 200)), (51, "one line"), (52, "one line"), (53, None), (54, "")]
    got = {r.doc_id: r for r in line_dedup.remove_repeated_passages(make_documents(texts, clash=True)).collect()}
    lines = passage.split("\n")
    for i, text in texts:
        kept = got[i].text
        if i == 0 or i >= 50:
            assert kept == text and got[i].removed_chunks == 0
        else:
            assert not set(lines) & set(kept.split("\n"))
            assert kept.startswith(text[:100]) and kept.endswith(text[-100:])
            assert got[i].n_lines - got[i].removed_lines == len(kept.split("\n"))
    assert got[3]._order == "x"


def passages_by_brute_force(texts):
    """The texts without the lines that stand earlier too, beside the same
    neighbour or as a long line."""
    seen = set()
    for text in texts:
        lines = text.split("\n")
        full = [i for i, line in enumerate(lines) if line.strip()]
        gone = set()
        for n, i in enumerate(full):
            windows = [full[n : n + 2]] if n + 1 < len(full) else []
            windows += [[i]] if len(lines[i].split()) > 50 else []
            for window in windows:
                body = tuple(lines[j] for j in window)
                gone |= set(window) if body in seen else set()
                seen.add(body)
        # Blank lines share the fate of the line above.
        for i, line in enumerate(lines):
            if not line.strip() and i - 1 in gone:
                gone.add(i)
        yield "\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone)


def test_short_passages_equal_brute_force(make_documents):
    texts = []
    for i in range(60):
        own = prose(500 + i, 60).split("\n")
        lines = prose(i % 7, 200).split("\n")[i % 3 : i % 3 + 1 + i % 5]
        paragraph = prose(900 + i % 4, 45 + 4 * (i % 4)).replace("\n", " ")
        texts.append("\n".join([*own[:2], *lines, "", *own[2:], paragraph, *["", " "][: i % 3]]))
    texts += ["\n\n" + texts[5], "again\n" * 5, "Contents\n\nfirst", "Contents\n\nsecond"]
    got = line_dedup.remove_repeated_passages(make_documents(list(enumerate(texts)))).orderBy("doc_id").collect()
    assert [(r.text, r.removed_lines) for r in got] == list(passages_by_brute_force(texts))
    assert all((r.removed_chunks > 0) == (r.removed_lines > 0) for r in got)


def test_passages_of_documents_without_an_id(make_documents):
    passage = prose(77, 60)
    docs = make_documents([(i, f"{prose(i, 20)}\n{passage}") for i in range(3)]).selectExpr("* EXCEPT (doc_id)", "NULL AS doc_id")
    got = line_dedup.remove_repeated_passages(docs).collect()
    assert sum(passage in r.text for r in got) == 1


def removed_by_brute_force(texts, length):
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = True
        runs = int(np.diff(np.concatenate(([0], gone.astype(int)))).clip(0).sum())
        rest = np.frombuffer(text, np.uint8)[~gone].tobytes()
        yield len(text), int(gone.sum()), runs, hashlib.sha256(rest).hexdigest()


@pytest.mark.parametrize("group_rows", [1 << 16, 2])
def test_repeated_strings_equal_brute_force(make_documents, group_rows):
    shared = prose(9, 200)
    texts = [(i, prose(i, 30 + i) + shared[i * 3 : 700 + i * 11] + prose(60 + i, 40)) for i in range(14)]
    texts += [(50, "ab" * 400), (51, "é" * 300), (52, None), (53, ""), (54, shared), (54, shared)]
    got = rows(substring_dedup.remove_repeated_strings(make_documents(texts, clash=True), group_rows=group_rows))
    assert all("\ufffd" in r[5] or hashlib.sha256(r[5].encode()).hexdigest() == r[4] for r in got)
    got = [r[:5] for r in got]
    expected = removed_by_brute_force([(t or "").encode() for _, t in texts], 400)
    assert sorted(got) == sorted((i, *e) for (i, _), e in zip(texts, expected, strict=True))


def test_empty_tables(make_documents):
    none = make_documents([(1, "a")]).where("doc_id > 5")
    assert exact_dedup.duplicate_groups(none).count() == 0
    assert near_dedup.near_duplicate_classes(none).count() == 0
    assert line_dedup.remove_repeated_passages(none).count() == 0
    assert substring_dedup.remove_repeated_strings(none).count() == 0


def test_odd_rows(make_documents, odd_texts):
    docs = make_documents(odd_texts, clash=True)
    classes = {r.doc_id: r for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert classes[5].class_id == 4 and classes[9].class_id == 1 and classes[7].text_copies == 2
    cut = line_dedup.remove_repeated_passages(docs).collect()
    assert len(cut) == len(odd_texts) and sum(r.text is None for r in cut) == 2
    # Rows that repeat id and text are one document and stay whole.
    assert all(r.removed_chunks == 0 for r in cut if r.doc_id == 7)
    assert substring_dedup.remove_repeated_strings(docs).where("doc_id = 4").first().n_removed > 100_000


@pytest.mark.parametrize("repeats", [False, True])
def test_samples_tell_the_similarity(repeats):
    """Exactly for short texts, and within their slack for long ones."""
    texts = [prose(i % 3, 80 + 900 * (i % 4)) + " again and again and again and again" * (i % 5) for i in range(12)] + ["", "a"]
    array = pa.array([t.encode() for t in texts])
    samples = [np.frombuffer(s, np.uint64) for s in near_dedup.shingle_samples(array, repeats)]
    for own, text in zip(samples, texts, strict=True):
        found, exact = near_dedup.sampled_similarity(own, np.concatenate(samples), np.array([len(s) for s in samples]))
        want = near_dedup.similarity(pa.array([text.encode()] * len(texts)), array, repeats)
        assert np.allclose(found[exact], want[exact]) and np.abs(found - want).max() < near_dedup.SAMPLE_SLACK


def test_chunks_of_a_passage_do_not_depend_on_what_precedes_it(make_documents):
    passage = prose(78, 600)
    texts = [(i, f"{prose(700 + i, 30 + 9 * i)}\n{passage}\n{prose(800 + i, 50)}") for i in range(3)]
    chunks = line_dedup.line_chunks(make_documents(texts), ["doc_id"]).collect()
    contents = [{(r.hash, r.length) for r in chunks if r.doc_id == i} for i, _ in texts]
    shared = set.intersection(*contents)
    assert all(length > 1 for _, length in shared)
    # All but the borders of the passage; neighbouring chunks share a line.
    assert sum(length - 1 for _, length in shared) > 0.8 * len(passage.split("\n"))


def test_columns_take_little_more_room_than_their_text():
    rng = np.random.default_rng(5)
    size, begin = rng.integers(400, 700, 8000), rng.integers(0, 30, 8000)
    offsets = np.concatenate([[0], np.cumsum(size)])
    data = rng.integers(1, 256, offsets[-1]).astype(np.uint8)
    tracemalloc.start()
    columns = substring_dedup.side_by_side(data, offsets, begin)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 5 * len(data)
    for i in (0, 511, 512, 7999):
        text = data[offsets[i] : offsets[i + 1]]
        assert (columns[begin[i] : begin[i] + size[i], i] == text).all() and (columns[:, i] > 0).sum() == size[i]
