"""Approximate nearest neighbours with an inverted multi-index.

Vectors are cut in two halves and each half has its own small codebook, so a
pair of centroids names one of ``centroids ** 2`` cells.  A query sorts the
centroids of each half by its inner product with them and walks the pairs in
order of the summed distance with a heap, until the cells it has met hold the
wanted share of all entries.  The entries in those cells are then ranked by
their exact inner product with the query.

Every row is indexed; only the codebooks are drawn from a bounded sample.
Copies of a vector share one entry, so a cell can't be crowded by copies, and
a cell that outgrows a shard is spread over several.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.vectors import best_columns, is_finite_vector, matrices, merge_top_lists, search_tiles, top_lists
from marquee.operators.topk import top_k_per_group
from marquee.session import materialize


def codebook(vectors: np.ndarray, size: int, rounds: int = 10, seed: int = 0) -> np.ndarray:
    """At most ``size`` centroids of the vectors, by k-means."""
    centres = np.random.default_rng(seed).permutation(np.unique(vectors, axis=0))[:size]
    for _ in range(rounds):
        nearest = closest(vectors, centres)
        members = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(members[:, None] > 0, sums / np.maximum(members, 1)[:, None], centres)
    return centres


def closest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * vectors @ centres.T).argmin(axis=1)


def cells_in_order(query: np.ndarray, halves: tuple[np.ndarray, np.ndarray], entries: np.ndarray, wanted: float) -> list[int]:
    """Cells by falling summed inner product with the query, until they hold ``wanted`` entries."""
    cut = halves[0].shape[1]
    far = [-(half @ part) for half, part in zip(halves, (query[:cut], query[cut:]), strict=True)]
    first, second = (np.argsort(d, kind="stable") for d in far)
    a, b = far[0][first].tolist(), far[1][second].tolist()
    first, second, entries_in = first.tolist(), second.tolist(), entries.tolist()
    heap, met, held = [(a[0] + b[0], 0, 0)], [], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        cell = first[i] * len(b) + second[j]
        if entries_in[cell]:
            met.append(cell)
            held += entries_in[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    return met


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    centroids: int = 64,
    share: float = 0.5,
    sample_rows: int = 20_000,
    block_rows: int = 4096,
    shard_rows: int = 16_384,
) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query.

    ``share`` is the part of all entries whose cells a query visits: more finds
    more of the true neighbours and takes longer.  The score of each neighbour
    found is exact, in double precision.  A candidate with the query's own id is
    none; equal scores go to the smaller id.  Vectors that are NULL, zero or hold
    a NULL or non-finite component take no part; nor do queries and candidates
    whose length differs from that of the first sampled vector.  Repeated queries
    are answered one by one.  Returns ``query_id, rank, vec_id, score``.
    """

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(f"`{id_col}`").cast("long").alias("vec_id"), F.col(f"`{vector_col}`").alias("vector"))
        return df.where(is_finite_vector(F.col("vector")) & F.exists("vector", lambda x: x != 0))

    # Of equal vectors only the k + 1 smallest ids can be among a query's neighbours.
    entries = materialize(
        top_k_per_group(usable(candidates), ["vector"], [F.col("vec_id")], k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
    )
    total, asked = entries.count(), usable(queries)
    sample = entries.select("vector").sample(min(1.0, sample_rows / max(total, 1)), seed=11).limit(sample_rows).toPandas()
    if not total or sample.empty:
        sample = entries.select("vector").limit(1).toPandas()
    if sample.empty:
        return _ranked(asked.limit(0).selectExpr("0L query", "0L query_id", "0L shard", "array(struct(0D cost, 0L vec_id)) top"), k, 1)
    length = len(sample["vector"][0])
    drawn = np.array([v for v in sample["vector"] if len(v) == length], np.float64)
    halves = tuple(codebook(part, centroids) for part in np.split(drawn, [(length + 1) // 2], axis=1))
    width = len(halves[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = matrices(pa.chunked_array([batch["vector"]])).get(length) if batch.num_rows else None
            if vectors is not None:
                near = [closest(p, c) for p, c in zip(np.split(vectors[1], [halves[0].shape[1]], axis=1), halves, strict=True)]
                kept = batch.take(pa.array(vectors[0]))
                yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(near[0] * width + near[1])], ["vector", "ids", "cell"])

    kind = entries.schema["vector"].dataType.simpleString()
    index = materialize(entries.mapInArrow(place, f"vector {kind}, ids array<long>, cell long"))
    held = np.zeros(len(halves[0]) * width, np.int64)
    for row in index.groupBy("cell").count().collect():  # at most centroids ** 2 rows
        held[row["cell"]] = row["count"]
    # Neighbouring cells fill up a shard; a cell larger than a shard gets several of its own.
    parts = np.maximum(1, -(-held // shard_rows))
    first, at, room = np.zeros(len(held), np.int64), 0, shard_rows
    for cell, count in enumerate(held):
        if count > room:
            at, room = at + 1, shard_rows
        first[cell], room = at, room - count
        if parts[cell] > 1:
            at, room = at + int(parts[cell]) - 1, 0
    shards, blocks = at + 1, max(1, -(-asked.count() // block_rows))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = matrices(pa.chunked_array([batch["vector"]])).get(length) if batch.num_rows else None
            for row, vector in zip(*found, strict=True) if found else ():
                cells = np.array(cells_in_order(vector, halves, held, max(share * held.sum(), k + 1)), np.int64)
                there = np.repeat(cells, parts[cells])
                shard = np.repeat(first[cells], parts[cells]) + np.concatenate([np.arange(p) for p in parts[cells]])
                visited = np.unique(shard)
                yield pa.RecordBatch.from_arrays(
                    [
                        *(c.take(pa.array(np.full(len(visited), row))) for c in (batch["query"], batch["vec_id"], batch["vector"])),
                        pa.array(visited),
                        pa.array([np.sort(there[shard == s]) for s in visited], pa.list_(pa.int64())),
                    ],
                    ["query", "vec_id", "vector", "shard", "cells"],
                )

    asked = asked.withColumn("query", F.monotonically_increasing_id()).select("query", "vec_id", "vector")
    visits = asked.mapInArrow(visit, f"query long, vec_id long, vector {kind}, shard long, cells array<long>")
    visits = visits.withColumn("block", F.pmod("query", F.lit(blocks)))
    start = F.element_at(F.lit(first.tolist()), (F.col("cell") + 1).cast("int"))
    pieces = F.element_at(F.lit(parts.tolist()), (F.col("cell") + 1).cast("int"))
    index = index.withColumn("shard", (start + F.pmod(F.xxhash64("vector"), pieces)).cast("long"))

    def score_tile(asked: pa.Table, known: pa.Table) -> pa.Table:
        if not asked.num_rows or not known.num_rows:
            return top_lists(np.empty(0, np.int64), np.empty(0, np.int64), 0, [], [])
        query, query_id, cell = (t[c].to_numpy() for t, c in ((asked, "query"), (asked, "vec_id"), (known, "cell")))
        order = np.argsort(cell, kind="stable")
        cell, ids = cell[order], known["ids"].take(pa.array(order)).to_pylist()
        vectors, entries = matrices(asked["vector"])[length][1], matrices(known["vector"])[length][1][order]
        cells = asked["cells"].to_pylist()
        edges = {c: (np.searchsorted(cell, c), np.searchsorted(cell, c, "right")) for c in np.unique(cell).tolist()}
        costs, found = [], []
        for begin in range(0, len(query), 128):
            some = vectors[begin : begin + 128]
            visitors: dict[int, list[int]] = {}
            for i, visited in enumerate(cells[begin : begin + 128]):
                for c in visited:
                    visitors.setdefault(c, []).append(i)
            scores = np.full((len(some), len(entries)), -np.inf)
            for c, rows in visitors.items():
                if c in edges:
                    low, high = edges[c]
                    scores[rows, low:high] = some[rows] @ entries[low:high].T
            for i, best in enumerate(best_columns(scores, k + 8)):  # a few more, as matrix products round differently
                best = best[scores[i, best] > -np.inf]
                exact = (entries[best] * some[i]).sum(axis=1)
                own = query_id[begin + i]
                hits = sorted((-s, v) for s, b in zip(exact.tolist(), best.tolist(), strict=True) for v in ids[b] if v != own)[:k]
                costs.append(np.array([c for c, _ in hits], np.float64))
                found.append(np.array([v for _, v in hits], np.int64))
        return top_lists(query, query_id, asked["shard"][0].as_py(), costs, found)

    return _ranked(search_tiles(visits, index, blocks, score_tile), k, shards)


def _ranked(lists: DataFrame, k: int, shards: int) -> DataFrame:
    return merge_top_lists(lists, k, shards).select("query_id", "rank", "vec_id", (-F.col("cost")).alias("score"))
