"""Connected components of a graph given as a table of links.

Alternates two steps until every component is a star around its smallest
node.  In the *large* step a node hands its larger neighbours over to its
smallest neighbour; in the *small* step it hands its smaller neighbours over
to the smallest of them.  Each step is one pre-aggregated minimum per node and
one equi-join, so a component that holds a large share of all nodes is a
skewed join key, which adaptive execution splits, and never one task's group.
The driver sees two numbers per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import materialize


def component_of_linked(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """The smallest node reachable from every linked node, itself included.

    ``links`` has two columns of one orderable type; direction, repeats, NULLs
    and links of a node to itself don't matter.  Returns ``node,
    component_id`` with one row for each node that has a link to another one;
    the caller knows every other node to be alone.  The number of rounds grows
    with the logarithm of the longest chain; if ``max_rounds`` don't suffice, a
    RuntimeError is raised rather than an unfinished result returned.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct())
    mark = None
    for _ in range(max_rounds):
        edges = materialize(_small_step(_large_step(edges)))
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == mark:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component_id")).unionByName(
                edges.select(F.col("lo").alias("node"), F.col("lo").alias("component_id")).distinct()
            )
        mark = now
    raise RuntimeError(f"components are not complete after {max_rounds} rounds; raise max_rounds")


def _large_step(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        edges.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("low"))
    return (
        both.where(F.col("other") > F.col("node"))
        .join(smallest, "node")
        .select(F.col("other").alias("hi"), F.least("node", "low").alias("lo"))
        .distinct()
    )


def _small_step(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("hi").agg(F.min("lo").alias("low"))
    moved = edges.join(smallest, "hi").where(F.col("lo") != F.col("low")).select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
    return moved.unionByName(smallest.select("hi", F.col("low").alias("lo"))).distinct()
