import math

import numpy as np
import pytest

from marquee.llm.exact_search import exact_top_k
from marquee.llm.inverted_index import nearest_neighbours
from marquee.llm.vectors import best_columns

SCHEMA = "vec_id long, embedding array<float>, label int"


def rows(n, dim=8, seed=0):
    """Invented vectors with copies, and some that hold no usable numbers."""
    x = np.random.default_rng(seed).normal(size=(n, dim)).astype("f4")
    x[::7] = x[0]
    out = [(i, [float(c) for c in v], i % 3) for i, v in enumerate(x)]
    return [*out, (1000, None, 1), (1010, [None, *out[1][1][1:]], 1), (1020, [math.nan] * dim, 1), (1030, [math.inf] * dim, None)]


def brute(data, k, step, value):
    good = {i: value(np.array(v, "f8")) for i, v, _ in data if v and all(c is not None and math.isfinite(c) for c in v)}
    out = {}
    for q in (i for i in good if i % step == 0):
        hits = sorted((-float((good[q] * v).sum()), i) for i, v in good.items() if i != q)[:k]
        out |= {(q, rank): (i, -c) for rank, (c, i) in enumerate(hits, 1)}
    return out


@pytest.mark.parametrize("k", [1, 3, 9])
def test_best_columns_with_ties(k):
    scores = np.random.default_rng(k).integers(0, 4, (20, 8)).astype(float)
    want = [sorted(range(8), key=lambda c: (-row[c], c))[:k] for row in scores]
    assert best_columns(scores, k).tolist() == want


@pytest.mark.parametrize("shard_rows,block_rows", [(7, 5), (1000, 1000)])
def test_exact_search_matches_all_pairs(spark, shard_rows, block_rows):
    data = rows(150)
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    got = exact_top_k(df.where("vec_id % 10 = 0"), df, 5, shard_rows=shard_rows, block_rows=block_rows).collect()
    want = brute(data, 5, 10, lambda v: np.floor(256 * v))
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == want
    assert len(got) == len(want)


def test_exact_search_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 1), (50, [0.5, -1.0], 1), (51, [1.0], 1)], SCHEMA)
    got = exact_top_k(df.where("vec_id % 50 = 0"), df, 5).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 50, -98304), (50, 1, 0, -98304)]
    assert exact_top_k(df.limit(0), df.limit(0), 5).collect() == []


@pytest.mark.parametrize("shard_rows,block_rows", [(9, 4), (1000, 1000)])
def test_whole_index_matches_all_pairs(spark, shard_rows, block_rows):
    data = rows(150, seed=2)
    df = spark.createDataFrame(data, SCHEMA).repartition(4)
    got = nearest_neighbours(
        df.where("vec_id % 10 = 0"), df, 6, centroids=4, share=1.0, shard_rows=shard_rows, block_rows=block_rows
    ).collect()
    want = brute(data, 6, 10, lambda v: v)
    assert {(r.query_id, r["rank"]): r.vec_id for r in got} == {q: i for q, (i, _) in want.items()}
    assert all(abs(r.score - want[r.query_id, r["rank"]][1]) < 1e-9 for r in got)


def test_neighbours_found_in_part_of_the_index(spark):
    data = rows(3000, dim=16, seed=3)
    df = spark.createDataFrame(data, SCHEMA)
    got = nearest_neighbours(df.where("vec_id % 20 = 0"), df, 20, centroids=16).select("query_id", "vec_id").collect()
    want = {(q, i) for (q, _), (i, _) in brute(data, 20, 20, lambda v: v).items()}
    assert len({tuple(r) for r in got} & want) >= 0.9 * len(want)


def test_neighbours_of_few_or_no_rows(spark):
    df = spark.createDataFrame([(0, [1.0, 2.0], 1), (20, [0.5, -1.0], 1), (40, [0.0, 0.0], 1)], SCHEMA)
    got = nearest_neighbours(df.where("vec_id % 20 = 0"), df, 20).collect()
    assert sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in got) == [(0, 1, 20, -1.5), (20, 1, 0, -1.5)]
    assert nearest_neighbours(df.limit(0), df.limit(0), 20).collect() == []
