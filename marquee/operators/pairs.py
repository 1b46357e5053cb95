"""Pairs of members that share a group, for groups of any size.

A plain self-join on the group key sends a whole group to one task, and the
pairs of a group holding a third of the rows would all be made there.  Here
each group is cut into ``b = ceil(size / chunk)`` hash buckets of members and
every pair of buckets (i <= j) becomes its own join key, so one task makes at
most about ``chunk * chunk`` pairs however large the group is.  Small groups
have one bucket and join exactly like the plain self-join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1024


def member_pairs(
    members: DataFrame,
    group: str,
    member: str,
    weight: str | None = None,
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """Every unordered pair of different members of each group.

    ``members`` must hold each (group, member) at most once.  Returns
    ``group, member_1, member_2`` with ``member_1 < member_2`` by code point,
    one row per group and pair, plus ``weight`` = product of the two members'
    weights when ``weight`` is given.
    """
    cols = [F.col(group), F.col(member)] + ([F.col(weight)] if weight else [])
    m = members.select(*cols).where(F.col(member).isNotNull())
    sizes = m.groupBy(group).agg(F.count(F.lit(1)).alias("_size"))
    bucketed = (
        m.join(sizes, group)
        .withColumn("_buckets", F.greatest(F.lit(1), F.ceil(F.col("_size") / chunk)).cast("int"))
        .withColumn("_bucket", F.pmod(F.xxhash64(member), F.col("_buckets")).cast("int"))
    )
    w_l = [F.col(weight).alias("_w_l")] if weight else []
    w_r = [F.col(weight).alias("_w_r")] if weight else []
    left = bucketed.select(
        F.col(group),
        F.col(member).alias("_m_l"),
        *w_l,
        F.col("_bucket").alias("_i"),
        F.explode(F.sequence(F.col("_bucket"), F.col("_buckets") - 1)).alias("_j"),
    )
    right = bucketed.select(
        F.col(group),
        F.col(member).alias("_m_r"),
        *w_r,
        F.explode(F.sequence(F.lit(0), F.col("_bucket"))).alias("_i"),
        F.col("_bucket").alias("_j"),
    )
    joined = left.join(right, [group, "_i", "_j"]).where(
        (F.col("_i") < F.col("_j")) | (F.col("_m_l") < F.col("_m_r"))
    )
    out = [
        F.col(group),
        F.least("_m_l", "_m_r").alias("member_1"),
        F.greatest("_m_l", "_m_r").alias("member_2"),
    ]
    if weight:
        out.append((F.col("_w_l") * F.col("_w_r")).alias("weight"))
    return joined.select(*out)
