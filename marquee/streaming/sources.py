"""Streams of raw dump rows from files landing in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.ingest import normalise
from marquee.sources.schemas import TableSpec


def dump_stream(
    spark: SparkSession,
    source_dir: str,
    spec: TableSpec,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Raw rows of ``spec``'s dump from files arriving in ``source_dir``.

    Only files matching ``file_glob`` (default ``<dump>*.<ext>``) are read, so
    several dumps can land in one folder.  The file source records which
    files each micro-batch took in the query's checkpoint, which is what makes
    a restarted query neither skip nor repeat a file.
    """
    ext = "parquet" if fmt == "parquet" else "tsv"
    reader = spark.readStream.schema(spec.raw_schema).option("pathGlobFilter", file_glob or f"{spec.dump}*.{ext}")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.parquet(source_dir)
    return (
        reader.option("header", True)
        .option("sep", spec.delimiter)
        .option("quote", "" if spec.delimiter == "\t" else '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(source_dir)
    )


def typed_stream(spark: SparkSession, source_dir: str, spec: TableSpec, **options) -> DataFrame:
    """:func:`dump_stream` normalised row by row exactly as batch ingest does."""
    return normalise(dump_stream(spark, source_dir, spec, **options), spec)
