"""Approximate nearest neighbours with a permutation index.

A vector is described by its nearest pivots in order: similar vectors see the
same pivots in a similar order. Pivot inverted files list, for each pivot, the
vectors that name it and at which place. A query reads the files of its own
pivots, and the vectors met there are ranked by the footrule distance between
the two orders, the sum of the differences in place. The best of them are
compared again by their exact cosine in double precision.

The pivots are the only thing fitted on a sample: ``PIVOTS`` vectors that lie
far apart, out of eight times as many taken by a hash of their ids. Every vector
is indexed. The index is split into blocks of about ``BLOCK_VECTORS`` vectors,
the queries into blocks of about ``BLOCK_QUERIES``, and each pair of blocks is
one group, so no task grows with the table.

A vector that is null, zero, or holds null or non-finite components takes no
part, neither does one whose length differs from the most common length. Equal
scores rank by the smaller id. Rows that share an id are never neighbours of
each other. Extra columns are ignored, and an empty table gives no neighbours.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from balancete.session import stored
from balancete.sources.tables import read_table

PIVOTS = 128
# Nearest pivots that describe a vector.
PLACES = 96
# Share of a block's vectors, and least number, whose exact cosine is computed.
RERANKED_SHARE = 0.15
RERANKED = 200
BLOCK_VECTORS = 1 << 14
BLOCK_QUERIES = 1 << 12


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` (doubles) of the vectors that can be compared."""
    v = F.col("embedding").cast("array<double>")
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("v").isNotNull())
    finite = F.forall("v", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    rows = rows.where(finite & F.exists("v", lambda x: x != 0))
    usual = rows.agg(F.mode(F.size("v"), deterministic=True)).first()[0]
    return rows.where(F.size("v") == (usual or 0))


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS) -> np.ndarray:
    """Up to ``pivots`` unit vectors from a bounded sample, each the one
    farthest from those before it, so that a crowd of equal or close vectors
    gives one pivot and not many."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * pivots).collect()
    if not sample:
        return np.zeros((0, 0))
    units = unit(np.array([row.v for row in sample]))
    chosen, nearest = [0], units @ units[0]
    while len(chosen) < pivots and nearest.min() < 1 - 1e-9:
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, units @ units[chosen[-1]])
    return units[chosen]


def unit(x: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, also where squares would overflow."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt(np.square(x).sum(axis=1, keepdims=True))


def pivot_orders(units: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """The nearest pivots of each vector, nearest first."""
    return np.argsort(-(units @ pivots.T), axis=1, kind="stable")[:, :places]


def search_block(
    ids: np.ndarray, units: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, pivots: np.ndarray, k: int
) -> pd.DataFrame:
    """The ``k`` nearest found in one block for each query."""
    order = np.argsort(ids, kind="stable")
    ids, units = ids[order], units[order]
    places = min(PLACES, len(pivots))
    orders = pivot_orders(units, pivots, places)
    # Inverted files: the postings of pivot p are posted[begin[p]:begin[p + 1]].
    by_pivot = np.argsort(orders.ravel(), kind="stable")
    posted, place = np.divmod(by_pivot, places)
    begin = np.searchsorted(orders.ravel()[by_pivot], np.arange(len(pivots) + 1))
    reranked = min(len(ids), max(RERANKED, int(RERANKED_SHARE * len(ids))))
    found = []
    for query_id, query, pivot_order in zip(query_ids, queries, pivot_orders(queries, pivots, places), strict=True):
        # Footrule distance is a constant less twice this agreement, when a
        # pivot that a vector does not name stands at place ``places``.
        agreement = np.zeros(len(ids), np.int64)
        for at, pivot in enumerate(pivot_order):
            files = slice(begin[pivot], begin[pivot + 1])
            agreement[posted[files]] += places - np.maximum(place[files], at)
        key = agreement * len(ids) - np.arange(len(ids))
        best = np.argpartition(-key, reranked - 1)[:reranked]
        best = best[ids[best] != query_id]
        # Summed row by row, so equal vectors get equal scores.
        score = np.multiply(units[best], query).sum(axis=1)
        top = np.lexsort((ids[best], -score))[:k]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[best][top], "score": score[top]}))
    return pd.concat(found)


def _block_search(pivots: np.ndarray, k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_block(
            vectors.vec_id.to_numpy(),
            unit(np.stack(vectors.v.to_numpy())),
            queries.vec_id.to_numpy(),
            unit(np.stack(queries.v.to_numpy())),
            pivots,
            k,
        )

    return search


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` nearest vectors found: ``query_id``,
    ``rank`` (from 1), ``vec_id``, ``score``. Both inputs have ``vec_id`` and
    ``v`` as ``usable_vectors`` returns them."""
    pivots = choose_pivots(vectors)
    blocks = max(1, -(-vectors.count() // BLOCK_VECTORS))
    query_blocks = max(1, -(-queries.count() // BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        home = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(own)
        return rows.select("vec_id", "v", home, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias(other))

    indexed = dealt(vectors, "block", blocks, "query_block", query_blocks)
    asked = dealt(queries, "query_block", query_blocks, "block", blocks)
    found = (
        indexed.groupBy("block", "query_block")
        .cogroup(asked.groupBy("block", "query_block"))
        .applyInPandas(_block_search(pivots, k), "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth stored embedding."""
    vectors = stored(usable_vectors(read_table(spark, source_dir, "embeddings")), "vectors")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))
