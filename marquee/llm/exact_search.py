"""Exact top-k search by inner product over quantised vectors.

Queries are cut into blocks and candidates into shards.  Each tile, a block
against a shard, is one series of matrix products that keeps only every
query's best few; the short lists of all shards are then merged as a tree.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import (
    best_columns,
    each_number_below,
    is_finite_vector,
    matrices,
    merge_top_lists,
    search_tiles,
    top_lists,
)


def exact_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    levels: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    block_rows: int = 4096,
    shard_rows: int = 32_768,
) -> DataFrame:
    """Each query's ``k`` candidates with the highest integer inner product.

    Every component x counts as floor(levels * x).  A candidate with the query's
    own id is none; equal scores go to the smaller id.  Vectors that are NULL or
    hold a NULL or non-finite component take no part, and only vectors of equal
    length are compared.  Repeated queries are answered one by one, repeated
    candidates count one by one.  Returns ``query_id, rank, vec_id, score``.
    Scores are exact up to 2**53.
    """
    columns = [F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector")]
    asked = queries.select(*columns).where(is_finite_vector(F.col("vector")))
    known = candidates.select(*columns).where(is_finite_vector(F.col("vector")))
    blocks, shards = (max(1, -(-df.count() // n)) for df, n in ((asked, block_rows), (known, shard_rows)))
    row = F.monotonically_increasing_id()
    asked = asked.withColumn("query", row).withColumn("block", F.pmod("query", F.lit(blocks)))
    asked = asked.withColumn("shard", each_number_below(shards))
    known = known.withColumn("shard", F.pmod(row, F.lit(shards)))

    def score_tile(asked: pa.Table, known: pa.Table) -> pa.Table:
        query, query_id, vec_id = (t[c].to_numpy() for t, c in ((asked, "query"), (asked, "vec_id"), (known, "vec_id")))
        order, costs, ids = [], [], []
        entries = matrices(known["vector"]) if known.num_rows else {}
        for length, (rows, vectors) in matrices(asked["vector"]).items() if asked.num_rows else ():
            if length not in entries:
                continue
            there, matrix = entries[length]
            by_id = np.argsort(vec_id[there], kind="stable")
            there, matrix = vec_id[there[by_id]], np.floor(levels * matrix[by_id]).T
            for start in range(0, len(rows), 128):
                some = rows[start : start + 128]
                scores = np.floor(levels * vectors[start : start + 128]) @ matrix
                scores[query_id[some, None] == there] = -np.inf
                best = best_columns(scores, k)
                found = np.take_along_axis(scores, best, 1)
                for i, (columns, values) in enumerate(zip(best, found, strict=True)):
                    other = values > -np.inf
                    order.append(some[i])
                    costs.append(-values[other])
                    ids.append(there[columns[other]])
        order = np.array(order, np.int64)
        return top_lists(query[order], query_id[order], asked["shard"][0].as_py() if len(order) else 0, costs, ids)

    best = merge_top_lists(search_tiles(asked, known, blocks, score_tile), k, shards)
    return best.select("query_id", "rank", "vec_id", (-F.col("cost")).cast("long").alias("score"))
