"""Quality, mixing, packing and the pipeline."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from balancete.llm import mixing, packing, quality
from llm_texts import prose


def junk(seed: int) -> str:
    """Deliberately spoilt text, made up for the test."""
    return " ".join(f"{w}%%%" if i % 2 else w.upper() + "!!" for i, w in enumerate(prose(seed, 60).split()))


@pytest.fixture(scope="module")
def labelled(spark, make_documents):
    texts = [(i, junk(i) if i % 4 == 0 else prose(i, 20 + i % 90)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(0, 400)], "doc_id long, quality int, toxic int")
    return make_documents(texts + [(1000, None), (1001, "")]), labels


def test_quality_on_held_out_rows(labelled):
    docs, labels = labelled
    got = {r.doc_id: r for r in quality.scored_documents(docs, labels).collect()}
    assert len(got) == 402 and all(0 <= r.score <= 1 for r in got.values())
    held_out = [r for i, r in got.items() if i < 400 and r.held_out]
    assert len(held_out) > 40
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 5 == 0) for i, r in got.items())
    assert np.mean([r.predicted == int(r.doc_id % 4 != 0) for r in held_out]) > 0.97


def test_quality_without_labels_or_rows(labelled):
    docs, labels = labelled
    assert quality.good_documents(docs.limit(0), labels).count() == 0
    scores = quality.scored_documents(docs.limit(5), labels.limit(0)).select("score").distinct().collect()
    assert [r.score for r in scores] == [0.5]


def test_small_sources_beside_large_ones_meet_their_targets(spark):
    sizes = [300_000, 2_000_000, 700_000, *range(10, 210, 10)]
    rows = [(n, size, size * (1.0 + n % 3 / 2)) for n, size in enumerate(sizes)]
    targets = spark.createDataFrame(rows, "source_no long, source_size long, target double")
    slots = mixing.schedule(spark, targets).toPandas()
    assert slots.slot.is_unique
    assert slots.groupby("source_no").words.sum().to_dict() == {n: round(target) for n, _, target in rows}


def test_mix_meets_its_targets(make_documents, odd_texts):
    texts = odd_texts + [(100 + i, prose(i, 30 + i % 200)) for i in range(300)]
    docs = make_documents(texts, clash=True)
    got = mixing.mix_documents(docs).collect()
    again = mixing.mix_documents(docs.repartition(3)).collect()
    assert len(got) == len(texts) and sorted(got) == sorted(again)
    sources = {r.doc_id: r.source for r in docs.collect()}
    size, taken, target = defaultdict(int), defaultdict(int), {}
    for r in got:
        source = sources[r.doc_id]
        size[source] += r["size"]
        taken[source] += r.taken
        target[source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    level = [target[s] / (3, 1, 2)[i % 3] for i, s in enumerate(order) if target[s] < 2 * size[s] - 1e-6]
    assert max(level) == pytest.approx(min(level))
    for source in size:
        assert abs(taken[source] - target[source]) <= mixing.BLOCK_WORDS
    assert mixing.mix_documents(docs.limit(0)).count() == 0


def test_packing_keeps_every_token(make_documents, odd_texts):
    texts = odd_texts + [(100 + i, prose(i, 10 + 7 * (i % 80))) for i in range(400)] + [(900, "a <|endoftext|> b")]
    docs = make_documents(texts, clash=True)
    pieces = packing.pack_documents(docs).collect()
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = defaultdict(list)
    for i, text in texts:
        ids[i].append(np.array([*plain.encode(text or "", add_special_tokens=False).ids, 0], "<u4"))
    covered, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        part = ids[p.doc_id][0][p.start : p.start + p.length]
        assert len(part) == p.length and zlib.crc32(part.tobytes()) == p.ids_crc32
        assert p.doc_tokens == len(ids[p.doc_id][0])
        covered[p.doc_id] += p.length
        sequences[p.sequence_id].append((p.offset, p.length))
    assert covered == {i: sum(map(len, copies)) for i, copies in ids.items()}
    totals = []
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        totals.append(end)
    assert max(totals) <= 1024 and sum(total < 1024 for total in totals) <= 1
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_fillings_are_complete():
    fillings = packing.window_fillings(24)
    expected = {(a, b, 24 - a - b) for a in range(9) for b in range(max(a, 1), 24) if b <= 24 - a - b}
    assert set(map(tuple, fillings)) == expected


def test_pipeline_stages(spark, make_documents, labelled, scratch):
    docs, labels = labelled
    copies = make_documents([(2000 + i, prose(1, 21)) for i in range(5)])
    source = f"{scratch}/corpus"
    docs.unionByName(copies).write.parquet(f"{source}/documents.parquet")
    labels.write.parquet(f"{source}/labels.parquet")
    current = spark.read.parquet(f"{source}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        current = stage(spark, current, source)
        assert current.columns == docs.columns
        kept[name] = [r.doc_id for r in current.collect()]
    assert not any(i % 4 == 0 for i in kept["quality"] if i < 400)
    assert len([i for i in kept["quality"] if i < 400]) >= 297
    assert len(set(kept["near_dedup"])) == len(kept["near_dedup"])
    assert not set(range(2000, 2005)) & set(kept["near_dedup"])
    assert corpus_pipeline.run(spark, source).count() > 0


def test_long_runs_of_white_space_are_packed(make_documents):
    """With the ids of the tokenisers library."""
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    texts = [(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000), (3, "x \t" * 30_000), (4, "a" + " \n" * 9_000 + "b c")]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    rows = packing.tokenised(make_documents(texts), folder).collect()
    for (_, text), row in zip(texts, sorted(rows, key=lambda r: r.doc_id), strict=True):
        data = np.array([*plain.encode(text, add_special_tokens=False).ids, 0], "<u4").tobytes()
        whole = len(row.checksums) * 4 * packing.WINDOW
        assert row.doc_tokens == len(data) // 4 and row.tail == data[whole:]
        assert row.checksums == [zlib.crc32(data[i : i + 4 * packing.WINDOW]) for i in range(0, whole, 4 * packing.WINDOW)]


def test_pipeline_keeps_columns_and_takes_empty_tables(spark, make_documents, scratch):
    """Columns named like those that the jobs add come back unchanged."""
    texts = [(i, f"own line {i} {prose(i, 30)}\n" + prose(99, 120)) for i in range(6)]
    docs = make_documents(texts).selectExpr("*", "doc_id AS n_lines", "'x' AS removed_lines", "-doc_id AS removed_chunks", "'y' AS row")
    cut = corpus_pipeline.drop_repeated_passages(spark, docs, "").orderBy("doc_id").collect()
    assert [(r.n_lines, r.removed_lines, r.removed_chunks, r.row) for r in cut] == [(i, "x", -i, "y") for i in range(6)]
    assert all(r.n_chars == len(r.text) for r in cut) and len(cut[0].text) > 2 * len(cut[5].text)
    source = f"{scratch}/empty-corpus"
    docs.limit(0).write.parquet(f"{source}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{source}/labels.parquet")
    assert corpus_pipeline.run(spark, source).count() == 0
