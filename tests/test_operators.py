"""Building blocks checked against brute force on rows built here, with
groups large enough to be split into several buckets."""

import collections
import itertools
import random

import pytest

import numpy as np
from pyspark.sql import functions as F

from marquee.operators.graph import bfs_distances, connected_components, pagerank
from marquee.operators.groups import shared_groups
from marquee.operators.heavy_hitters import frequent_values
from marquee.operators.pairs import member_pairs
from marquee.operators.topk import global_top_k, top_k_per_group
from marquee.session import materialize


def _members(seed=7):
    rnd = random.Random(seed)
    rows = []
    # One group holds a third of the rows; the rest are small.
    rows += [("g0", f"m{i:03d}", rnd.randint(1, 3)) for i in range(120)]
    for g in range(1, 40):
        for m in rnd.sample(range(200), rnd.randint(1, 6)):
            rows.append((f"g{g}", f"m{m:03d}", rnd.randint(1, 3)))
    return rows


def test_member_pairs_match_brute_force_with_split_groups(spark):
    rows = _members()
    df = spark.createDataFrame(rows, "g string, m string, w long")
    got = member_pairs(df, "g", "m", "w", chunk=16).collect()
    expected = collections.Counter()
    by_group = collections.defaultdict(list)
    for g, m, w in rows:
        by_group[g].append((m, w))
    for g, ms in by_group.items():
        for (a, wa), (b, wb) in itertools.combinations(sorted(ms), 2):
            expected[(g, a, b)] += wa * wb
    assert collections.Counter({(r.g, r.member_1, r.member_2): r.weight for r in got}) == expected
    assert len(got) == len(expected)


def test_member_pairs_skip_null_members(spark):
    df = spark.createDataFrame([("g", "a"), ("g", None), ("g", "b")], "g string, m string")
    assert [(r.member_1, r.member_2) for r in member_pairs(df, "g", "m").collect()] == [("a", "b")]


def test_top_k_per_group_breaks_ties_by_order(spark):
    df = spark.createDataFrame([("a", 1, "x3"), ("a", 1, "x1"), ("a", 1, "x2"), ("a", 0, "x0"), ("b", 5, "y")], "g string, v int, id string")
    got = top_k_per_group(df, ["g"], [F.col("v").desc(), F.col("id")], 2).collect()
    assert sorted((r.g, r.rank, r.id) for r in got) == [("a", 1, "x1"), ("a", 2, "x2"), ("b", 1, "y")]
    top = global_top_k(df, [F.col("v").desc(), F.col("id")], 3).collect()
    assert [(r.rank, r.id) for r in top] == [(1, "y"), (2, "x1"), (3, "x2")]


def test_heavy_hitters_bounds(spark):
    rnd = random.Random(3)
    values = ["hot"] * 3000 + ["warm"] * 120 + [f"v{rnd.randint(0, 5000)}" for _ in range(6880)] + [None] * 10
    df = spark.createDataFrame([(v,) for v in values], "v string").repartition(7)
    n = len(values)
    exact = collections.Counter(v for v in values if v is not None)
    got = {r.value: r.rows for r in frequent_values(df, "v", 0.01).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.009 * n for v in got)
    assert all(abs(got[v] - exact[v]) <= 0.001 * n for v in got)


def _graph():
    # Two components plus a lonely member; a chain gives distances up to 4.
    edges = [("t1", "a"), ("t1", "b"), ("t2", "b"), ("t2", "c"), ("t3", "c"), ("t3", "d"), ("t3", "e"),
             ("t4", "e"), ("t4", "f"), ("t5", "x"), ("t5", "y"), ("t6", "z")]
    return edges


def test_bfs_and_components(spark):
    edges = spark.createDataFrame(_graph(), "group_id string, member_id string")
    dist = {r.member_id: r.distance for r in bfs_distances(edges, F.lit("a")).collect()}
    assert dist == {"a": 0, "b": 1, "c": 2, "d": 3, "e": 3, "f": 4}
    assert bfs_distances(edges, F.lit(None).cast("string")).count() == 0
    nodes = edges.select("member_id").distinct().unionByName(spark.createDataFrame([("solo",)], "member_id string"))
    comp = {r.member_id: r.component_id for r in connected_components(nodes, edges).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "a", "f": "a", "x": "x", "y": "x", "z": "z", "solo": "solo"}


def test_pagerank_matches_power_iteration(spark):
    und = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "d"), ("d", "e"), ("x", "y")]
    edges = spark.createDataFrame(und, "src string, dst string")
    got = {r.node: r.score for r in pagerank(edges, tolerance=1e-9).collect()}
    default = {r.node: r.score for r in pagerank(edges).collect()}
    nodes = sorted({n for e in und for n in e})
    ix = {n: i for i, n in enumerate(nodes)}
    adj = collections.defaultdict(set)
    for a, b in und:
        adj[a].add(b)
        adj[b].add(a)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(500):
        nr = np.full(len(nodes), 0.15 / len(nodes))
        for n in nodes:
            for m in adj[n]:
                nr[ix[m]] += 0.85 * r[ix[n]] / len(adj[n])
        r = nr
    assert set(got) == set(nodes)
    assert all(abs(got[n] - r[ix[n]]) <= 1e-6 * r[ix[n]] for n in nodes)
    assert all(abs(default[n] - r[ix[n]]) <= 1e-2 * r[ix[n]] for n in nodes)
    assert abs(sum(got.values()) - 1) < 1e-9


def test_pagerank_settles_in_few_rounds(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "d"), ("d", "e"), ("c", "e")], "src string, dst string")
    assert pagerank(edges, tolerance=1e-4, max_rounds=20).count() == 5


def test_only_pairs_with_several_groups_are_listed(spark):
    casts = {"g1": "abcd", "g2": "ab", "g3": "ab", "g4": "cx", "g5": "y"}
    members = spark.createDataFrame([(g, m) for g, ms in casts.items() for m in ms], "group_id string, member_id string")
    shared = shared_groups(members)
    names = {r.node: r.member_id for r in shared.names.collect()}
    assert [names[n] for n in sorted(names)] == list("abcdxy")
    assert [(names[r.member_1], names[r.member_2], r.groups) for r in shared.repeats.collect()] == [("a", "b", 3)]
    assert shared.by_group.count() == 10


def test_unfinished_searches_are_errors(spark):
    chain = [(f"t{i}", f"n{i + j:02}") for i in range(20) for j in (0, 1)]
    edges = spark.createDataFrame(chain, "group_id string, member_id string")
    for search in (lambda: bfs_distances(edges, F.lit("n00"), max_rounds=3), lambda: connected_components(edges.select("member_id").distinct(), edges, max_rounds=1)):
        with pytest.raises(RuntimeError):
            search()


def test_rows_kept_by_a_column_are_joined_on_it_without_moving(spark):
    kept = materialize(spark.createDataFrame([(i % 7, i) for i in range(50)], "g long, m long"), by="m")
    joined = kept.join(spark.range(5).withColumnRenamed("id", "m").hint("merge"), "m")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.m for r in joined.collect()) == list(range(5))


def test_keeping_a_result_leaves_adaptive_execution_on(spark):
    spark.conf.unset("spark.sql.adaptive.enabled")
    materialize(spark.range(3))
    materialize(spark.range(3), by="id")
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
