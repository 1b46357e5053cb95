"""Writing results as folders of headed CSV part files, and reading them back.

Arrays are written as their elements joined by commas, NULL as an empty
field, and text holding commas, quotes or line breaks is quoted with quotes
doubled.  Outer spaces are kept (Spark's CSV writer trims them by default).
An empty string is written as ``""``, but Spark's CSV reader returns both
``""`` and an empty field as NULL, so empty strings read back as NULL.  The
typed catalogue holds no empty strings (ingest makes them NULL), so its
tables read back row for row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def flatten_arrays(df: DataFrame) -> DataFrame:
    """Replace array columns by their elements joined with commas."""
    return df.select(
        *[
            F.array_join(F.col(f"`{f.name}`"), ",").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to the folder ``path`` as headed CSV part files, replacing
    any earlier folder there."""
    (
        flatten_arrays(df)
        .write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("emptyValue", '""')
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv` back into ``schema``;
    array columns are split on commas again."""
    text_schema = StructType(
        [StructField(f.name, StringType() if isinstance(f.dataType, ArrayType) else f.dataType) for f in schema.fields]
    )
    df = (
        spark.read.schema(text_schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(
        *[
            F.split(F.col(f"`{f.name}`"), ",").alias(f.name) if isinstance(f.dataType, ArrayType) else F.col(f"`{f.name}`")
            for f in schema.fields
        ]
    )
