"""Parts that the vector searches share: usable vectors, tiles of queries against candidates, merged top lists."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOP_LIST = "query long, query_id long, shard long, top array<struct<cost: double, vec_id: long>>"


def is_finite_vector(vector: Column) -> Column:
    """True for a vector that is not NULL and holds no NULL, NaN or infinite component."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def each_number_below(n: int) -> Column:
    """One row for each of 0 to n - 1."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))


def matrices(vectors: pa.ChunkedArray) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By vector length: the rows of that length, and their vectors as one double matrix."""
    vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    ends = np.cumsum(lengths)
    flat = np.asarray(vectors.flatten(), np.float64)
    out = {}
    for n in np.unique(lengths):
        rows = np.flatnonzero(lengths == n)
        out[int(n)] = rows, flat[(ends[rows] - n)[:, None] + np.arange(n)]
    return out


def best_columns(scores: np.ndarray, k: int) -> np.ndarray:
    """Per row the columns of its ``k`` highest scores, highest first and equal ones by column."""
    width = scores.shape[1]
    if width > k:
        least = np.partition(scores, width - k, axis=1)[:, width - k, None]
        above, level = scores > least, scores == least
        level &= np.cumsum(level, axis=1) <= k - above.sum(axis=1, keepdims=True)
        columns = np.nonzero(above | level)[1].reshape(len(scores), k)
    else:
        columns = np.broadcast_to(np.arange(width), scores.shape)
    order = np.argsort(-np.take_along_axis(scores, columns, 1), axis=1, kind="stable")
    return np.take_along_axis(columns, order, 1)


def top_lists(query: np.ndarray, query_id: np.ndarray, shard: int, costs: list, ids: list) -> pa.Table:
    """Rows of :data:`TOP_LIST` from each query's costs and vector ids, best first."""
    ends = np.cumsum([0, *map(len, ids)])
    flat = pa.StructArray.from_arrays(
        [pa.array(np.concatenate([np.empty(0), *costs])), pa.array(np.concatenate([np.empty(0, np.int64), *ids]))],
        ["cost", "vec_id"],
    )
    top = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)
    return pa.table({"query": query, "query_id": query_id, "shard": np.full(len(query), shard), "top": top})


def search_tiles(
    queries: DataFrame, entries: DataFrame, blocks: int, score_tile: Callable[[pa.Table, pa.Table], pa.Table]
) -> DataFrame:
    """Score every block of queries against every shard of entries, one task's group a tile.

    ``queries`` has columns ``block`` and ``shard``, one row for each shard that
    a query visits; ``entries`` has ``shard``.  Both sides of a tile are bounded
    by the caller's block and shard sizes.
    """
    spread = entries.withColumn("block", each_number_below(blocks))
    return (
        queries.groupBy("block", "shard").cogroup(spread.groupBy("block", "shard")).applyInArrow(score_tile, TOP_LIST)
    )


def merge_top_lists(lists: DataFrame, k: int, shards: int, fan_in: int = 16) -> DataFrame:
    """Merge each query's lists of all shards as a tree, ``fan_in`` lists at a time.

    Returns ``query_id, rank`` (from 1), ``vec_id, cost``: the ``k`` lowest
    costs per query, equal ones by vector id.
    """
    while True:
        lists = (
            lists.withColumn("shard", F.floor(F.col("shard") / fan_in))
            .groupBy("query", "query_id", "shard")
            .agg(F.slice(F.array_sort(F.flatten(F.collect_list("top"))), 1, k).alias("top"))
        )
        shards = -(-shards // fan_in)
        if shards <= 1:
            break
    ranked = lists.select("query_id", F.posexplode("top").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "hit.vec_id", "hit.cost")
