"""People linked by the groups they share, without a list of all linked pairs.

A group of ten has 45 pairs but ten memberships.  What everyone gets from all their
partners is therefore summed per group and handed back to its members.  That counts
partners who share several groups several times; only those pairs are listed.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.operators.pairs import member_pairs
from marquee.session import materialize


class SharedGroups(NamedTuple):
    """Groups of two members or more, with numbers in place of ids.

    ``names`` has each ``node`` number with its ``member_id``; numbers sort as the ids do.
    ``by_node`` and ``by_group`` both hold ``group, node, size``, kept by node and by group.
    ``repeats`` has the pairs ``member_1 < member_2`` that share more than one group, and how many ``groups``.
    """

    names: DataFrame
    by_node: DataFrame
    by_group: DataFrame
    repeats: DataFrame


def shared_groups(members: DataFrame) -> SharedGroups:
    """``members`` holds distinct ``group_id, member_id`` rows."""
    members = materialize(members)
    number = F.monotonically_increasing_id()
    names = materialize(members.select("member_id").distinct().orderBy("member_id").select("member_id", number.alias("node")))
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = materialize(sizes.select("group_id", number.alias("group"), "size"))
    by_node = materialize(members.join(groups, "group_id").join(names, "member_id").select("group", "node", "size"), by="node")
    by_group = materialize(by_node, by="group")
    # Only people in several groups can share several.
    several = by_node.groupBy("node").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = member_pairs(materialize(by_node.join(several, "node", "left_semi").select("group", "node"), by="group"), "group", "node")
    repeats = pairs.groupBy("member_1", "member_2").agg(F.count(F.lit(1)).alias("groups")).where("groups > 1")
    return SharedGroups(names, by_node, by_group, materialize(repeats))
