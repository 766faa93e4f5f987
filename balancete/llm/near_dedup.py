"""Near-duplicate documents by DartMinHash signatures and banded joins.

A document is the weighted set of its word shingles. A shingle weighs 1, so
that a line repeated a hundred times cannot hide different texts around it;
with ``repeats`` it weighs as often as it occurs. Every shingle owns a region as wide as its weight, and
hashed darts fall into the regions at random times, the same darts for the
same shingle in every document. Each dart aims at one coordinate of the
signature, and each coordinate keeps its earliest dart. Two documents agree
in a coordinate with a probability equal to their weighted Jaccard
similarity. Only as many darts are thrown as are needed to hit every
coordinate, whatever the number of shingles.

Signatures are cut into bands; documents that agree in a whole band share a
bucket. Within a bucket every member is compared with one leader, never with
all others, and the similarity is computed from the whole texts. Leaders are
the documents that share most buckets with others, so copies of one original
meet that original. Buckets that still hold several classes then propose more
pairs: each member outside the bucket's largest class looks once for all members of
other classes whose signatures promise enough similarity. It is compared with the
most similar ones first, then with twice as many, and so on, as long as they are in
another class. So two similar texts that share a bucket always end in one class,
however large it is. Buckets of more than ``PART_MEMBERS`` are cut into parts, and
every guest meets the hosts of every part, each pair of parts in a task's memory.

Identical texts are one candidate, and their rows join its class at the end.
Letter case is ignored. Null texts count as empty; texts without words are
alike. A null ``doc_id`` takes no part and is not returned. Extra columns
are ignored, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from balancete.llm.shared import documents
from balancete.llm.shingles import blocks, mixed, shingle_counts, similarity
from balancete.operators.graph import components_of_links
from balancete.session import stored

BANDS = 24
ROWS = 6
THRESHOLD = 0.8
# Partners that a document proposes per part of a bucket in the first round, and
# how far their estimated similarity may lie below the threshold: three standard
# errors.
PROPOSALS = 4
SLACK = 0.1
# Shingle hashes in a sample, and four standard errors of what they tell.
SAMPLE = 512
SAMPLE_SLACK = 0.07
# Guests, and hosts, of a bucket that one group compares.
PART_MEMBERS = 2048
_TO_UNIT = 2.0**-53


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1] from hashes."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1.0) * _TO_UNIT


def dart_signatures(
    document: np.ndarray, element: np.ndarray, weight: np.ndarray, documents: int, coordinates: int
) -> np.ndarray:
    """Earliest dart time per document and coordinate (infinite for a
    document without weight). ``document`` is in ascending order.

    The region of an element is made of cells of width 1. Darts reach a cell
    as a Poisson process, so a cell's next dart needs only its last one, and
    all cells throw their next dart together until the time of their
    document is up. A dart beyond a fractional weight misses."""
    weight = np.asarray(weight, np.float64)
    total = np.bincount(document, weight, documents)
    times = np.full(documents * coordinates, np.inf)
    cells = np.ceil(weight).astype(np.int64)
    owner = np.repeat(np.arange(len(element)), cells)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    seed = mixed(element[owner] + mixed(number.astype(np.uint64) + np.uint64(1)))
    width = weight[owner] - number
    row = document[owner]
    wanted = coordinates * (np.log(coordinates) + 3.0)
    limit = wanted / np.maximum(total, 1e-300)
    todo = total > 0
    while todo.any():
        live = np.flatnonzero(todo[row])
        state, now = seed[live], np.zeros(len(live))
        while len(live):
            state = mixed(state + np.uint64(0x9E3779B97F4A7C15))
            now = now - np.log(_uniform(state))
            inside = now <= limit[row[live]]
            live, state, now = live[inside], state[inside], now[inside]
            aim = mixed(state ^ np.uint64(0xD6E8FEB86659FD93))
            hit = _uniform(mixed(aim)) <= width[live]
            target = row[live] * coordinates + (aim % np.uint64(coordinates)).astype(np.int64)
            np.minimum.at(times, target[hit], now[hit])
        # Rarely a coordinate is still open: give those documents more time.
        todo &= np.isinf(times.reshape(documents, coordinates)).any(axis=1)
        limit = limit * 2
    return times.reshape(documents, coordinates)


def band_keys(
    texts: pa.Array, repeats: bool = False, bands: int = BANDS, rows: int = ROWS
) -> tuple[np.ndarray, np.ndarray]:
    """One 64-bit key per text and band, and 16 bits of every coordinate;
    texts without words get equal keys."""
    keys = np.zeros((len(texts), bands), np.uint64)
    sketches = np.zeros((len(texts), bands * rows), np.uint16)
    for first, data, offsets in blocks(texts):
        text, value, count = shingle_counts(data, offsets)
        n = len(offsets) - 1
        weight = count if repeats else np.ones_like(count)
        signature = dart_signatures(text, value, weight, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
        key = np.zeros((n, bands), np.uint64)
        for j in range(rows):
            key = mixed(key + signature[:, :, j])
        keys[first : first + n] = key
        sketches[first : first + n] = mixed(signature.reshape(n, -1)).astype(np.uint16)
    return keys.view(np.int64), sketches


def _signatures(repeats: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sketches = band_keys(batch.column("text"), repeats)
            ends = np.arange(0, keys.size + 1, keys.shape[1], dtype=np.int32)
            columns = [
                batch.column("node"),
                batch.column("sha"),
                pa.ListArray.from_arrays(ends, keys.ravel()),
                pa.array([row.tobytes() for row in sketches], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["node", "sha", "keys", "sketch"])

    return sign


def shingle_samples(texts: pa.Array, repeats: bool) -> list[bytes]:
    """The ``SAMPLE`` smallest shingle hashes of each text, in order. With
    ``repeats`` each occurrence of a shingle has a hash of its own."""
    samples = []
    for _, data, offsets in blocks(texts):
        text, value, count = shingle_counts(data, offsets)
        if repeats:
            number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
            text, value = np.repeat(text, count), mixed(np.repeat(value, count) + number.astype(np.uint64))
            order = np.lexsort((value, text))
            text, value = text[order], value[order]
        ends = np.searchsorted(text, np.arange(len(offsets)))
        samples += [value[i : min(i + SAMPLE, j)].tobytes() for i, j in zip(ends[:-1], ends[1:], strict=True)]
    return samples


def sampled_similarity(own: np.ndarray, others: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Similarity of one text to others by their samples, which stand one after
    another, and whether it is exact. Both sides are compared up to the largest hash
    that neither of them has cut off."""
    most = np.iinfo(np.uint64).max
    ends = np.cumsum(sizes)
    last = np.where(sizes == SAMPLE, others[np.maximum(ends - 1, 0)] if len(others) else most, most)
    limit = np.minimum(last, own[-1] if len(own) == SAMPLE else most)
    text = np.repeat(np.arange(len(sizes)), sizes)
    inside = others <= limit[text]
    place = np.searchsorted(own, others)
    shared = inside & (own[np.minimum(place, len(own) - 1)] == others) if len(own) else np.zeros(len(others), bool)
    both = np.bincount(text[shared], minlength=len(sizes))
    either = np.searchsorted(own, limit, "right") + np.bincount(text[inside], minlength=len(sizes)) - both
    return np.where(either > 0, both / np.maximum(either, 1), 1.0), limit == most


def promising_hosts(threshold: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The hosts of other classes that each guest of one part may be similar to:
    a row per guest, class and turn, with their ids.

    Signatures tell most others apart, and samples of the shingles nearly all of the
    rest; they are exact for texts of up to ``SAMPLE`` shingles. The best
    ``PROPOSALS`` hosts of a guest belong to turn 0, and each turn after it takes
    twice as many, so no host is left out."""

    def find(members: pd.DataFrame) -> pd.DataFrame:
        is_guest = members.guest.to_numpy()
        node, own = members.node.to_numpy(), members.own.to_numpy()
        sketch = np.frombuffer(b"".join(members.sketch), np.uint16).reshape(len(node), -1)
        samples = [np.frombuffer(sample, np.uint64) for sample in members["sample"]]
        hosts, host_own, host_sketch = node[~is_guest], own[~is_guest], sketch[~is_guest]
        host_samples = [samples[j] for j in np.flatnonzero(~is_guest)]
        least = (threshold - SLACK) * sketch.shape[1]
        rows = []
        for i in np.flatnonzero(is_guest):
            agreement = (host_sketch == sketch[i]).sum(axis=1)
            near = np.flatnonzero((agreement >= least) & (host_own != own[i]))
            if not len(near):
                continue
            others = [host_samples[j] for j in near]
            likeness, exact = sampled_similarity(samples[i], np.concatenate(others), np.array([len(o) for o in others]))
            good = likeness >= threshold - np.where(exact, 1e-9, SAMPLE_SLACK)
            near = near[good][np.lexsort((hosts[near[good]], -likeness[good]))]
            turn = np.log2(np.arange(len(near)) // PROPOSALS + 1).astype(np.int64)
            together = np.lexsort((host_own[near], turn))
            label = np.stack([turn, host_own[near]])[:, together]
            cuts = np.flatnonzero((label[:, 1:] != label[:, :-1]).any(axis=0)) + 1
            for part in np.split(together, cuts) if len(near) else ():
                rows.append((node[i], host_own[near[part[0]]], turn[part[0]], hosts[near[part]]))
        return pd.DataFrame(rows, columns=["node", "own", "turn", "hosts"])

    return find


def shared_buckets(signed: DataFrame) -> DataFrame:
    """Buckets of at least two documents: ``band``, ``key``, ``size``,
    ``node``, and ``reach``, the sum of the sizes of the node's buckets."""
    members = signed.select("node", F.posexplode("keys").alias("band", "key"))
    sizes = members.groupBy("band", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = members.join(stored(sizes, "bucket-sizes"), ["band", "key"])
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    return stored(shared.join(reach, "node"), "buckets")


def leader_pairs(buckets: DataFrame) -> DataFrame:
    """Every member with its bucket's leader: ``leader``, ``node``."""
    best = F.max_by("node", F.struct("reach", -F.col("node"))).alias("leader")
    led = buckets.join(buckets.groupBy("band", "key").agg(best), ["band", "key"])
    return led.where("node != leader").select("leader", "node").distinct()


def outside_largest_class(buckets: DataFrame, classes: DataFrame) -> DataFrame:
    """``band``, ``key`` and ``node`` of the members outside their bucket's
    largest class."""
    members = buckets.join(classes, "node", "left").select("band", "key", "node", F.coalesce("component", "node").alias("own"))
    sizes = members.groupBy("band", "key", "own").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("band", "key").agg(F.max_by("own", F.struct("n", "own")).alias("largest"))
    return members.join(largest, ["band", "key"]).where("own != largest").select("band", "key", "node")


def further_partners(
    buckets: DataFrame,
    asking: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    classes: DataFrame,
    threshold: float,
    repeats: bool,
) -> DataFrame:
    """The hosts that the members in ``asking`` may be similar to, by guest,
    class and turn.

    A large bucket is cut into parts: guests meet every part of their bucket, hosts
    stand in one."""
    sizes = asking.groupBy("band", "key").agg(F.count(F.lit(1)).alias("guests"))
    asked = asking.select("band", "key", "node", F.lit(True).alias("asks"))
    members = buckets.join(sizes, ["band", "key"]).withColumnRenamed("size", "hosts")
    members = members.join(asked, ["band", "key", "node"], "left").join(classes, "node", "left").join(sketches, "node")
    own = F.coalesce("component", "node").alias("own")
    met = stored(members.select("band", "key", "guests", "hosts", "node", own, "asks", "sketch"), "buckets-met")

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column("node"), pa.array(shingle_samples(batch.column("text"), repeats), pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["node", "sample"])

    wanted = texts.join(met.select("node").distinct().hint("merge"), "node", "left_semi")
    samples = stored(wanted.mapInArrow(sample, "node long, sample binary"), "samples")

    def parts(count: str) -> Column:
        return F.ceil(F.col(count) / PART_MEMBERS)

    def each(count: str) -> Column:
        return F.sequence(F.lit(0).cast("long"), parts(count) - 1)

    def own_part(count: str) -> Column:
        return F.pmod(F.xxhash64("node", "band"), parts(count))

    as_host = F.transform(
        each("guests"), lambda g: F.struct(F.lit(False).alias("guest"), own_part("hosts").alias("part"), g.alias("turn"))
    )
    as_guest = F.transform(
        each("hosts"), lambda p: F.struct(F.lit(True).alias("guest"), p.alias("part"), own_part("guests").alias("turn"))
    )
    roles = F.when(F.col("asks"), F.concat(as_host, as_guest)).otherwise(as_host)
    dealt = met.select("band", "key", "node", "own", "sketch", F.explode(roles).alias("role"))
    dealt = dealt.select("band", "key", "node", "own", "sketch", "role.*").join(samples.hint("merge"), "node")
    found = dealt.groupBy("band", "key", "part", "turn").applyInPandas(
        promising_hosts(threshold), "node long, own long, turn long, hosts array<long>"
    )
    return stored(found, "partners")


def open_pairs(partners: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """The pairs of a turn whose members are still in different classes."""
    rows = partners.where(F.col("turn") == turn).drop("turn")
    now = classes.select(F.col("node").alias("_node"), "component")
    for column in ("node", "own"):
        rows = rows.join(now, F.col(column) == F.col("_node"), "left")
        rows = rows.withColumn(f"{column}_class", F.coalesce("component", column)).drop("_node", "component")
    pairs = rows.where("node_class != own_class").select("node", F.explode("hosts").alias("host"))
    return pairs.select(F.least("node", "host").alias("leader"), F.greatest("node", "host").alias("node")).distinct()


def linked_pairs(pairs: DataFrame, texts: DataFrame, threshold: float, repeats: bool) -> DataFrame:
    """The pairs whose whole texts reach the threshold."""

    @F.pandas_udf(DoubleType())
    def text_similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        sides = [pa.array(side, pa.large_binary()) for side in (left, right)]
        return pd.Series(similarity(*sides, repeats))

    left = texts.withColumnRenamed("text", "left_text")
    right = texts.select(F.col("node").alias("leader"), F.col("text").alias("right_text"))
    scored = right.join(pairs.hint("merge"), "leader").join(left.hint("merge"), "node")
    found = scored.where(text_similarity("left_text", "right_text") >= threshold)
    return stored(found.select("leader", "node"), "links")


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, repeats: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` (the smallest id among
    the documents linked to it, directly or in a chain), ``class_size`` and
    ``text_copies``, the number of rows with the same text."""
    spark = docs.sparkSession
    text = F.lower(F.coalesce("text", F.lit(""))).cast("binary")
    plain = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("node"), text.alias("text"))
    signed = plain.select("node", "text", F.sha2("text", 256).alias("sha")).mapInArrow(
        _signatures(repeats), "node long, sha string, keys array<long>, sketch binary"
    )
    signed = stored(signed, "signatures")
    firsts = signed.groupBy("sha").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("copies"))
    firsts = stored(firsts, "texts")

    # Texts and signatures always move by merge joins, so the job behaves
    # alike at every size.
    different = firsts.select(F.col("first").alias("node")).hint("merge")
    buckets = shared_buckets(signed.select("node", "keys").join(different, "node", "left_semi"))
    candidates = buckets.select("node").distinct().hint("merge")
    sketches = stored(signed.select("node", "sketch").join(candidates, "node", "left_semi"), "sketches")
    texts = stored(plain.join(candidates, "node", "left_semi"), "candidates")

    pairs = stored(leader_pairs(buckets), "pairs")
    links = linked_pairs(pairs, texts, threshold, repeats)
    tried = pairs.select(F.least("leader", "node").alias("leader"), F.greatest("leader", "node").alias("node"))
    classes = components_of_links(spark, links.toDF("a", "b"))
    asking = stored(outside_largest_class(buckets, classes), "asking")
    partners = further_partners(buckets, asking, sketches, texts, classes, threshold, repeats)
    last_turn = partners.agg(F.max("turn")).first()[0]
    for turn in range(0 if last_turn is None else last_turn + 1):
        pairs = stored(open_pairs(partners, classes, turn).join(tried, ["leader", "node"], "left_anti"), "pairs")
        found = linked_pairs(pairs, texts, threshold, repeats)
        if not found.isEmpty():
            links = links.unionByName(found)
            classes = components_of_links(spark, links.toDF("a", "b"))
        tried = tried.unionByName(pairs)

    by_text = firsts.join(classes.withColumnRenamed("node", "first"), "first", "left").select(
        "sha", F.col("copies").alias("text_copies"), F.coalesce("component", "first").alias("class_id")
    )
    totals = by_text.groupBy("class_id").agg(F.sum("text_copies").alias("class_size"))
    return (
        signed.select(F.col("node").alias("doc_id"), "sha")
        .join(by_text.join(totals, "class_id"), "sha")
        .select("doc_id", "class_id", "class_size", "text_copies")
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate class of every stored document."""
    return near_duplicate_classes(documents(spark, source_dir))
