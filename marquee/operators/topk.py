"""Top-k selections.

``top_k_per_group`` is a ``row_number`` window with a filter.  Catalyst turns
that shape into ``WindowGroupLimit``: each task keeps only its k best rows per
group *before* the shuffle, so a group holding a third of all rows still sends
at most k rows per task over the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str | Column],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """At most ``k`` rows per group, numbered 1..k in ``order``.

    ``order`` must be total (end it with a unique column) so ties at the cut
    are broken deterministically rather than by keeping extra rows.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def global_top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table, numbered from 1.

    ``orderBy().limit()`` becomes ``TakeOrderedAndProject`` (a per-task top-k
    merged on one task), and the numbering window then runs over k rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
