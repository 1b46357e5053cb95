"""Readers for the raw dumps.

A dump is read with its column names from the fixed layout, bound by position.
Delimited text keeps every field as written: tab-separated dumps are read with
quoting switched off, so a field opening with an unbalanced ``"`` stays an
ordinary character and never swallows the rest of the line.  Parquet copies of
the dumps hold the same raw text and are read as they are.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from marquee.sources.schemas import TableSpec

#: The file that holds each dump in the dataset as it is delivered.
DELIVERED_FILES = {
    "title_basics": "title.basics.tsv",
    "title_ratings": "title.ratings.tsv",
    "title_episodes": "title.episode.tsv",
    "title_akas": "title.akas.tsv",
    "title_crew": "title.crew.tsv",
    "title_principals": "title.principals.tsv",
    "name_basics": "name.basics.tsv",
    "country_codes": "slim-2.csv",
}


def bind_by_position(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename a raw dump's columns to the layout's names, by position."""
    if len(raw.columns) != len(spec.fields):
        raise ValueError(
            f"{spec.dump}: expected {len(spec.fields)} columns, found {len(raw.columns)}"
        )
    return raw.toDF(*spec.raw_columns)


def read_delimited_dump(
    spark: SparkSession, path: str, spec: TableSpec, delimiter: str | None = None
) -> DataFrame:
    """Read a headed delimited dump with the fixed layout; all columns text.

    Tab-separated dumps are unquoted.  Comma-separated ones (the country
    lookup) use standard CSV quoting with doubled quotes, because names there
    hold commas.
    """
    sep = delimiter or spec.delimiter
    reader = spark.read.schema(spec.raw_schema).option("header", True).option("sep", sep)
    if sep == "\t":
        reader = reader.option("quote", "")
    else:
        reader = reader.option("quote", '"').option("escape", '"')
    return (
        reader.option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_dump(spark: SparkSession, dump_dir: str, spec: TableSpec, fmt: str = "parquet") -> DataFrame:
    """Read one raw dump from ``dump_dir`` as all-text columns named by the layout.

    ``fmt`` is ``parquet`` (``<dump>.parquet``), ``tsv`` (``<dump>.tsv``; the
    country lookup is ``<dump>.csv``) or ``delivered`` (text files under the
    names in :data:`DELIVERED_FILES`).
    """
    if fmt == "parquet":
        return bind_by_position(spark.read.parquet(os.path.join(dump_dir, f"{spec.dump}.parquet")), spec)
    if fmt == "tsv":
        ext = "tsv" if spec.delimiter == "\t" else "csv"
        return read_delimited_dump(spark, os.path.join(dump_dir, f"{spec.dump}.{ext}"), spec)
    if fmt == "delivered":
        return read_delimited_dump(spark, os.path.join(dump_dir, DELIVERED_FILES[spec.dump]), spec)
    raise ValueError(f"unknown dump format {fmt!r}")


def read_tsv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed tab-separated file with the header's names, every column text.

    No type is inferred and no quoting applies: each value is exactly the text
    between tabs, ``\\N`` stays two characters and outer spaces stay; an empty
    field reads as NULL.  The header is read once, from the file's first line,
    so that the scan itself needs no schema inference pass.
    """
    header_line = spark.read.text(path).limit(1).collect()
    if not header_line:
        return spark.createDataFrame([], StructType([]))
    names = header_line[0][0].split("\t")
    schema = StructType([StructField(n, StringType()) for n in names])
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("sep", "\t")
        .option("quote", "")
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
