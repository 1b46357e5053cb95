"""Approximate answers for credit tables too large for exact counting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.heavy_hitters import frequent_values


def approx_distinct_titles_per_person(cat: Catalog, *, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct titles per credited person, from a HyperLogLog
    sketch per person (exact for small counts, about 1.6% error for large
    ones with ``lg_config_k`` 12).  Sketches merge across tasks, so a person
    holding a third of all credits never gathers their titles in one place."""
    return (
        cat.credits.where(F.col("person_id").isNotNull())
        .groupBy("person_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("title_id", lg_config_k)).alias("titles_estimate"))
    )


def approx_frequent_people(cat: Catalog, *, min_share: float = 0.01) -> DataFrame:
    """People holding at least ``min_share`` of all credit rows, with their number of rows."""
    return frequent_values(cat.credits, "person_id", min_share).select(
        F.col("value").alias("person_id"), F.col("rows").alias("credits_estimate")
    )
