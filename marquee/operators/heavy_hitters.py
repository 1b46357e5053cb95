"""Values that hold a large share of a table's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def frequent_values(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Non-NULL values holding at least ``min_share`` of all rows: ``value, rows``.

    A count per value, which each task pre-aggregates before the shuffle, so a
    value that fills a third of the table costs one row per task.
    """
    counts = df.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    total = df.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col("value").isNotNull() & (F.col("rows") >= F.lit(min_share) * total))
