"""The typed catalogue: eight DataFrames loaded once and shared by the analyses."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.dumps import read_dump
from marquee.sources.ingest import normalise
from marquee.sources.schemas import CATALOG_SPECS, SPECS_BY_NAME


class Catalog:
    """The eight typed tables, each built on first use.

    A catalogue over dumps or a staged folder opens only the tables an
    analysis touches, and building an analysis from it starts no Spark job.
    Tables can also be given directly: ``Catalog(titles=df, ...)``.
    """

    TABLES = tuple(spec.name for spec in CATALOG_SPECS)

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(self.TABLES)
        if unknown:
            raise ValueError(f"unknown tables: {sorted(unknown)}")
        self._loader = loader
        self._tables: dict[str, DataFrame] = dict(tables)

    @classmethod
    def from_dumps(cls, spark: SparkSession, dump_dir: str, fmt: str = "parquet") -> "Catalog":
        """Normalise the raw dumps in ``dump_dir`` lazily (no staging)."""

        def load(name: str) -> DataFrame:
            spec = SPECS_BY_NAME[name]
            return normalise(read_dump(spark, dump_dir, spec, fmt), spec)

        return cls(load)

    @classmethod
    def from_stage(cls, spark: SparkSession, stage_dir: str) -> "Catalog":
        """Read a catalogue that :func:`load_catalog_tables` staged as Parquet."""

        def load(name: str) -> DataFrame:
            return spark.read.schema(SPECS_BY_NAME[name].schema).parquet(os.path.join(stage_dir, name))

        return cls(load)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            if name not in self.TABLES or self._loader is None:
                raise KeyError(name)
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in self.TABLES}

    titles = property(lambda self: self.table("titles"))
    ratings = property(lambda self: self.table("ratings"))
    episodes = property(lambda self: self.table("episodes"))
    aliases = property(lambda self: self.table("aliases"))
    crew = property(lambda self: self.table("crew"))
    credits = property(lambda self: self.table("credits"))
    people = property(lambda self: self.table("people"))
    countries = property(lambda self: self.table("countries"))


def load_catalog_tables(
    spark: SparkSession, dump_dir: str, stage_dir: str, fmt: str = "parquet"
) -> DataFrame:
    """Stage the normalised catalogue as Parquet under ``stage_dir``.

    Every table is written with ``overwrite``, so a rerun (also after a stop
    part-way) replaces earlier output and leaves identical tables.  Returns
    one row per table with the staged row count, read back from the files.
    """
    catalog = Catalog.from_dumps(spark, dump_dir, fmt)
    for name, df in catalog.tables().items():
        df.write.mode("overwrite").option("compression", "zstd").parquet(os.path.join(stage_dir, name))
    staged = Catalog.from_stage(spark, stage_dir)
    counts = [
        staged.table(spec.name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(spec.name).alias("table_name"), "row_count")
        for spec in CATALOG_SPECS
    ]
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result

