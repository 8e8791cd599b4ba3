"""Exact top-k search by inner product: tiles of queries and shards, then a tree of merges."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

FOUND = "query_id long, vec_id long, score long, shard int"
#: Rows of a shard that one matrix product takes at a time.
TILE_ROWS = 1024


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids (the first column) in ascending order, and their vectors (the second) as rows."""
    ids = table[0].to_numpy()
    flat = table[1].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    order = np.argsort(ids, kind="stable")
    return ids[order], flat.reshape(len(ids), -1)[order]


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of rows that hold whole numbers; those outside 64 bits are held at the limit."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if most < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    exact = np.dot(whole(a), whole(b).T)
    return np.clip(exact, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_tile(queries: pa.Table, shard: pa.Table, k: int) -> dict[str, np.ndarray]:
    """The ``k`` best rows of the shard for each query: partial selection first, then order among those left."""
    (query_ids, q), (ids, v) = _matrix(queries), _matrix(shard)
    rows = [np.empty((0, 3), np.int64)]
    for at in range(0, len(ids), TILE_ROWS):
        own_ids = ids[at : at + TILE_ROWS]
        scores = inner_products(q, v[at : at + TILE_ROWS])
        keep = query_ids[:, None] != own_ids[None, :]
        if len(own_ids) > k + 1:  # one more, as the query's own row may be among them
            keep &= scores >= np.partition(scores, -(k + 1), axis=1)[:, -(k + 1)][:, None]
        i, j = np.nonzero(keep)
        rows.append(_first_k(np.stack([query_ids[i], own_ids[j], scores[i, j]], axis=1), k))
    best = _first_k(np.concatenate(rows), k)
    return {"query_id": best[:, 0], "vec_id": best[:, 1], "score": best[:, 2]}


def _first_k(rows: np.ndarray, k: int) -> np.ndarray:
    rows = rows[np.lexsort((rows[:, 1], -rows[:, 2], rows[:, 0]))]
    new = np.r_[True, rows[1:, 0] != rows[:-1, 0]][: len(rows)]
    first = np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))
    return rows[np.arange(len(rows)) - first < k]


def top_k(
    vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
    vector_col: str = "embedding", shard_rows: int = 65536, query_rows: int = 4096, fan_in: int = 16,
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each row that ``is_query`` marks, the row itself left out.

    Components count as ``floor(scale * x)``, so scores are exact whole numbers; ties go to the smaller
    id. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. Each block of queries meets each
    shard in a task of its own, and lists of ``k`` merge ``fan_in`` shards at a time. Vectors that are
    null, or hold a null or non-finite component, take no part; nor do rows without an id. Vectors are
    only compared with those of the same length.
    """
    component = F.col(vector_col)
    finite = F.forall(component, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.transform(component, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    rows = vectors.where(F.col(id_col).isNotNull() & component.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("vec_id"), whole.alias("vector"), F.size(component).alias("n"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    n_rows, n_queries = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = max(64, math.ceil(n_rows / shard_rows)), max(1, math.ceil(n_queries / query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    hashed = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # Renamed, as grouping two frames together mixes up columns that come from the same source.
    asked = rows.where("asks").select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), F.col("n").alias("length"),
        hashed(blocks).alias("query_part"), every(shards).alias("query_shard"))
    held = rows.select("vec_id", "vector", "n", hashed(shards).alias("shard"), every(blocks).alias("part"))

    def tile(key: tuple, queries: pa.Table, shard: pa.Table) -> pa.Table:
        best = best_of_tile(queries, shard, k) if len(queries) and len(shard) else dict.fromkeys(
            ("query_id", "vec_id", "score"), np.empty(0, np.int64))
        return pa.table(best | {"shard": np.full(len(best["score"]), key[2].as_py(), np.int32)})

    asked_keys, held_keys = ("length", "query_part", "query_shard"), ("n", "part", "shard")
    found = asked.groupBy(*asked_keys).cogroup(held.groupBy(*held_keys)).applyInArrow(tile, FOUND)
    while True:
        shards = math.ceil(shards / fan_in)
        found = found.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("int"))
        order = Window.partitionBy("query_id", "shard").orderBy(F.desc("score"), "vec_id")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if shards == 1:
            return found.select("query_id", "rank", "vec_id", "score")
