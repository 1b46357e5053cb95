"""The raw dumps as delivered, before any parsing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.dumps import read_dump
from marquee.sources.schemas import CATALOG_SPECS


def read_raw_dumps(spark: SparkSession, dump_dir: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All eight dumps keyed by dump name, columns named by the fixed layout."""
    return {spec.dump: read_dump(spark, dump_dir, spec, fmt) for spec in CATALOG_SPECS}
