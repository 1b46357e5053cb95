"""Iterative graph algorithms over DataFrames.

The collaboration graph joins two people who share a title.  Rather than
materialising that graph (every pair of a title's cast), breadth-first search
and connected components walk the bipartite person-title graph directly:
two people are one collaboration hop apart exactly when they are two
bipartite hops apart.  PageRank does so too, and lists only the pairs that
share several titles (:mod:`marquee.operators.groups`).

Each iteration is a join and an aggregation; state is checkpointed to the
cluster's checkpoint folder every few iterations so lineage stays short and a
lost executor only costs the current iteration.  The driver only sees one
number per iteration (a count or a change), never the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.components import component_of_linked
from marquee.operators.groups import shared_groups
from marquee.session import materialize as _persist_step


def bfs_distances(edges: DataFrame, source: Column, max_rounds: int = 10_000) -> DataFrame:
    """Fewest collaboration hops from ``source`` to every reachable person.

    ``edges`` holds distinct (group_id, member_id) rows of the bipartite graph
    (titles and people).  Returns ``member_id, distance`` with the source at 0.
    ``source`` is a column expression for the source id (a literal or a scalar
    subquery); a NULL source gives no rows.  Raises a RuntimeError if people are
    still being reached after ``max_rounds`` hops.
    """
    spark, by_member = edges.sparkSession, _persist_step(edges, by="member_id")
    by_group = _persist_step(by_member, by="group_id")
    frontier = _persist_step(
        spark.range(1).select(source.alias("member_id")).where(F.col("member_id").isNotNull())
    )
    rounds, seen_groups = [frontier], []
    while not frontier.isEmpty():
        if len(rounds) > max_rounds:
            raise RuntimeError(f"people are still being reached after {max_rounds} hops; raise max_rounds")
        groups = by_member.join(frontier, "member_id", "left_semi").select("group_id").distinct()
        if seen_groups:
            groups = groups.join(reduce(DataFrame.unionByName, seen_groups), "group_id", "left_anti")
        groups = _persist_step(groups)
        seen_groups.append(groups)
        reached = by_group.join(groups, "group_id", "left_semi").select("member_id").distinct()
        frontier = _persist_step(reached.join(reduce(DataFrame.unionByName, rounds), "member_id", "left_anti"))
        rounds.append(frontier)
    return reduce(DataFrame.unionByName, [r.select("member_id", F.lit(d).alias("distance")) for d, r in enumerate(rounds)])


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest member id of each member's component in the bipartite graph.

    ``nodes`` lists every member_id (members without groups are their own
    component); ``edges`` holds (group_id, member_id).  Linking each member to
    the smallest one of its group connects what the group connects, so the
    links are as many as the edges.  Returns ``member_id, component_id``; raises
    a RuntimeError if ``max_rounds`` don't suffice.
    """
    edges = _persist_step(edges)
    first = edges.groupBy("group_id").agg(F.min("member_id").alias("first_id"))
    labels = component_of_linked(edges.join(first, "group_id").select("member_id", "first_id"), max_rounds)
    return nodes.join(labels.withColumnRenamed("node", "member_id"), "member_id", "left").select(
        "member_id", F.coalesce("component_id", "member_id").alias("component_id")
    )


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, max_rounds: int = 200) -> DataFrame:
    """:func:`co_member_rank` of an undirected graph that holds each edge once as (src, dst)."""
    ends = F.array("src", "dst")
    return co_member_rank(edges.select(ends.alias("group_id"), F.explode(ends).alias("member_id")), damping, tolerance, max_rounds)


def co_member_rank(
    members: DataFrame, damping: float = 0.85, tolerance: float = 1e-3, max_rounds: int = 200
) -> DataFrame:
    """Stationary distribution of a random walk between members who share a group.

    ``members`` holds distinct (group_id, member_id) rows.  With probability ``damping``
    the walk moves to a uniformly chosen neighbour, otherwise it jumps to a uniformly
    chosen node.  Two members are neighbours once, however many groups they share, and
    members without neighbours are no nodes, so no rank leaks.

    A round sums the ranks per group and hands the sums back.  Two members of k groups
    would count k times, so they form one more group, of weight 1 - k.

    The walk can be taken back along every edge, so all its eigenvalues are real and lie
    within ``damping`` of 0.  Chebyshev's iteration uses that: a round leaves 0.56 of the
    error for the default damping, not 0.85.  It stops once no score changes by
    ``tolerance`` of itself, which is about the error left.  Returns ``node, score`` summing
    to 1; raises a RuntimeError if scores still change after ``max_rounds``.
    """
    shared = shared_groups(members)
    pair = shared.repeats.select((-1 - F.monotonically_increasing_id()).alias("group"), "member_1", "member_2", (1 - F.col("groups")).alias("weight"))
    pairs = _persist_step(pair.select("group", F.explode(F.array("member_1", "member_2")).alias("node"), F.lit(2).alias("size"), "weight"))
    links = shared.by_node.withColumn("weight", F.lit(1)).unionByName(pairs)
    nodes = _persist_step(
        links.groupBy("node").agg(F.sum(F.col("weight") * (F.col("size") - 1)).alias("degree"), F.sum("weight").alias("weights")), by="node"
    )
    totals = nodes.agg(F.count(F.lit(1)).alias("n"), F.sum("degree").alias("ends")).first()
    if totals["n"] == 0:
        return shared.names.select(F.col("member_id").alias("node"), F.lit(0.0).alias("score")).limit(0)
    by_node = _persist_step(links.join(nodes, "node").select("node", "group", (1 / F.col("degree")).alias("share")), by="node")
    by_group = _persist_step(links.select("group", "node", "weight"), by="group")
    # Without jumps the walk settles at degree / (2 |E|); starting there leaves only
    # the jumps' correction to converge.
    ranks = _persist_step(
        nodes.select("node", (F.col("weights") / F.col("degree")).alias("own"), (F.col("degree") / totals["ends"]).alias("score"), F.lit(0.0).alias("before")),
        by="node",
    )
    jump, step = (1.0 - damping) / totals["n"], 1.0
    for done in range(max_rounds):
        sums = by_node.join(ranks, "node").groupBy("group").agg(F.sum(F.col("score") * F.col("share")).alias("total"))
        received = by_group.join(sums, "group").groupBy("node").agg(F.sum(F.col("weight") * F.col("total")).alias("received"))
        walked = jump + damping * (F.col("received") - F.col("own") * F.col("score"))
        score = F.col("before") + step * (walked - F.col("before"))
        ranks = _persist_step(
            ranks.join(received, "node").select("node", "own", score.alias("score"), F.col("score").alias("before")), by="node"
        )
        step = 1 / (1 - damping**2 / 2) if done == 0 else 1 / (1 - damping**2 * step / 4)
        change = ranks.agg(F.max(F.abs(F.col("score") / F.col("before") - 1))).first()[0]
        if change < tolerance:
            return ranks.join(shared.names, "node").select(F.col("member_id").alias("node"), "score")
    raise RuntimeError(f"scores still change by {change:.2g} after {max_rounds} rounds; raise max_rounds or tolerance")
