"""Table profiling for any DataFrame: shape, missing values, numeric
statistics and cardinality, returned as DataFrames (one row per column).

Each table is scanned once for all counts and statistics: one global
aggregate with an expression per column, reshaped into rows with ``inline``.
Exact cardinality is one more pass that unpivots the text columns into
(column, value) rows and counts distinct pairs, so a table with many text
columns still needs a single shuffle rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
)

from marquee.catalog import Catalog
from marquee.functions.values import MISSING_MARKER
from marquee.sources.schemas import PROFILED_TABLES

NUMERIC_TYPES = (ByteType, DecimalType, ShortType, IntegerType, LongType, FloatType, DoubleType)


def is_numeric(t: DataType) -> bool:
    return isinstance(t, NUMERIC_TYPES)


def missing_predicate(
    c: Column,
    t: DataType,
    text_markers: Iterable[str] = ("", MISSING_MARKER),
    numeric_marker: float | None = -1,
) -> Column:
    """When a value counts as missing: NULL always; text equal to a marker;
    an array of exactly one element, a marker other than the empty text; a
    number equal to the numeric marker.  Booleans are missing only when NULL."""
    markers = list(text_markers)
    if isinstance(t, StringType) and markers:
        return c.isNull() | c.isin(markers)
    if isinstance(t, ArrayType) and isinstance(t.elementType, StringType) and markers:
        return c.isNull() | ((F.size(c) == 1) & c.getItem(0).isin([m for m in markers if m]))
    if is_numeric(t) and numeric_marker is not None:
        return c.isNull() | (c == F.lit(numeric_marker))
    return c.isNull()


_STAT_FIELDS = (
    ("missing_count", LongType()),
    ("non_null_count", LongType()),
    ("mean", DoubleType()),
    ("stddev", DoubleType()),
    ("min", DoubleType()),
    ("max", DoubleType()),
)


DEFAULT_TEXT_MARKERS = ("", MISSING_MARKER)
DEFAULT_NUMERIC_MARKER = -1


def column_stats(
    df: DataFrame,
    table_name: str,
    text_markers: Iterable[str] = DEFAULT_TEXT_MARKERS,
    numeric_marker: float | None = DEFAULT_NUMERIC_MARKER,
) -> DataFrame:
    """One row per column: type name, table rows, missing values and, for
    numeric columns, non-NULL count, mean, sample standard deviation, min and
    max (NULL statistics for other types).  One scan of ``df``.  The missing
    markers are those of :func:`missing_predicate`."""
    markers = tuple(text_markers)
    fields = df.schema.fields
    aggs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        aggs.append(F.count_if(missing_predicate(c, f.dataType, markers, numeric_marker)).alias(f"_m{i}"))
        if is_numeric(f.dataType):
            aggs += [
                F.count(c).alias(f"_n{i}"),
                F.avg(c).alias(f"_a{i}"),
                F.stddev_samp(c).alias(f"_s{i}"),
                F.min(c).cast("double").alias(f"_lo{i}"),
                F.max(c).cast("double").alias(f"_hi{i}"),
            ]
    if not fields:
        return df.sparkSession.createDataFrame(
            [], "table_name string, column_name string, data_type string, row_count bigint, "
            "missing_count bigint, non_null_count bigint, mean double, stddev double, min double, max double"
        )
    per_column = []
    for i, f in enumerate(fields):
        if is_numeric(f.dataType):
            stats = [F.col(f"_n{i}"), F.col(f"_a{i}"), F.col(f"_s{i}"), F.col(f"_lo{i}"), F.col(f"_hi{i}")]
        else:
            stats = [F.lit(None)] * 5
        values = [F.col(f"_m{i}")] + stats
        per_column.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                *[v.cast(t).alias(n) for v, (n, t) in zip(values, _STAT_FIELDS)],
            )
        )
    return (
        df.agg(*aggs)
        .select(F.col("_rows").alias("row_count"), F.inline(F.array(*per_column)))
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "data_type",
            "row_count",
            *[n for n, _ in _STAT_FIELDS],
        )
    )


def text_cardinality(df: DataFrame, table_name: str) -> DataFrame:
    """Exact distinct values of every string column, NULL counted as one
    value when present.  Values are unpivoted into (column, value) rows; the
    distinct step is pre-aggregated in each task before its shuffle."""
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, distinct_count bigint")
    long = df.select([F.col(f"`{c}`") for c in text_cols]).unpivot([], text_cols, "column_name", "value")
    counts = (
        long.groupBy("column_name", "value")
        .agg(F.lit(1).alias("_one"))
        .groupBy("column_name")
        .agg(F.count(F.lit(1)).alias("distinct_count"))
    )
    return _for_each_column(counts, text_cols, table_name, "distinct_count")


def _for_each_column(counts: DataFrame, columns: list[str], table_name: str, value: str) -> DataFrame:
    """``counts`` with a row for every column; those of a table without rows are 0."""
    every = counts.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return every.join(counts, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", F.coalesce(value, F.lit(0).cast("bigint")).alias(value)
    )


def approx_text_cardinality(df: DataFrame, table_name: str, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values of every string column.

    Each column gets a HyperLogLog sketch (``hll_sketch_agg``) with
    ``2**lg_config_k`` buckets; the sketches are built per task and merged,
    so memory per column is fixed however large the table is.  The relative
    standard error is about ``1.04 / sqrt(2**lg_config_k)`` (0.4% for 16).
    The text columns are unpivoted so that one grouped sketch serves them all.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, distinct_estimate bigint")
    long = df.select([F.col(f"`{c}`") for c in text_cols]).unpivot([], text_cols, "column_name", "value")
    counts = long.groupBy("column_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("value", lg_config_k)).alias("distinct_estimate")
    )
    return _for_each_column(counts, text_cols, table_name, "distinct_estimate")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _profiled(cat: Catalog) -> Mapping[str, DataFrame]:
    return {name: cat.table(name) for name in PROFILED_TABLES}


def profile_shape(cat: Catalog) -> DataFrame:
    """Rows (repeats included) and columns of each profiled table."""
    return _union(
        [
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count")
            )
            for name, df in _profiled(cat).items()
        ]
    )


def profile_numeric(cat: Catalog) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of every numeric column."""
    frames = []
    for name, df in _profiled(cat).items():
        numeric = [f.name for f in df.schema.fields if is_numeric(f.dataType)]
        if numeric:
            frames.append(
                column_stats(df.select(*numeric), name).select(
                    "table_name", "column_name", "non_null_count", "mean", "stddev", "min", "max"
                )
            )
    return _union(frames)


def profile_missing(
    cat: Catalog,
    *,
    text_markers: Iterable[str] = DEFAULT_TEXT_MARKERS,
    numeric_marker: float | None = DEFAULT_NUMERIC_MARKER,
) -> DataFrame:
    """Missing values per column with the type-specific markers."""
    markers = tuple(text_markers)
    frames = []
    for name, df in _profiled(cat).items():
        aggs = [
            F.count_if(missing_predicate(F.col(f"`{f.name}`"), f.dataType, markers, numeric_marker)).alias(f"_m{i}")
            for i, f in enumerate(df.schema.fields)
        ]
        rows = F.array(
            *[
                F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing_count"))
                for i, f in enumerate(df.schema.fields)
            ]
        )
        frames.append(df.agg(*aggs).select(F.lit(name).alias("table_name"), F.inline(rows)))
    return _union(frames)


def profile_cardinality(cat: Catalog) -> DataFrame:
    """Exact distinct values of every text column, NULL counted as a value."""
    return _union([text_cardinality(df, name) for name, df in _profiled(cat).items()])


def approx_profile_cardinality(cat: Catalog, *, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct non-NULL values of every text column."""
    return _union([approx_text_cardinality(df, name, lg_config_k) for name, df in _profiled(cat).items()])


PROFILE_COLUMNS = (
    "table_name",
    "column_name",
    "data_type",
    "row_count",
    "missing_count",
    "distinct_count",
    "non_null_count",
    "mean",
    "stddev",
    "min",
    "max",
)


def profile_catalog(
    cat: Catalog,
    *,
    text_markers: Iterable[str] = DEFAULT_TEXT_MARKERS,
    numeric_marker: float | None = DEFAULT_NUMERIC_MARKER,
) -> DataFrame:
    """Full profile of the seven tables: type, counts, numeric statistics,
    missing values and cardinality, one row per (table, column)."""
    stats = _union(
        [column_stats(df, name, text_markers, numeric_marker) for name, df in _profiled(cat).items()]
    )
    distinct = profile_cardinality(cat)
    return stats.join(distinct, ["table_name", "column_name"], "left").select(*PROFILE_COLUMNS)


def profile_table(df: DataFrame) -> DataFrame:
    """Full profile of any one table, an analysis result included.

    One row per column, in order: ``position`` (from 1), name, type, rows,
    missing values, distinct values (text columns) and numeric statistics.  A
    table without rows gives counts of 0.
    """
    place = F.array_position(F.array(*map(F.lit, df.columns)), F.col("column_name")).cast("int")
    stats = column_stats(df, "").withColumn("position", place)
    full = stats.join(text_cardinality(df, "").drop("table_name"), "column_name", "left")
    return full.select("position", *PROFILE_COLUMNS[1:]).orderBy("position")


def write_profile(cat: Catalog, path: str) -> DataFrame:
    """Compute :func:`profile_catalog`, store it as Parquet at ``path``
    (replacing earlier output) and return the stored table.

    Values and their statistics are separate passes over a table; the typed
    rows are kept in between, so raw dumps are parsed once."""
    kept = {name: df.persist() for name, df in _profiled(cat).items()}
    profile = profile_catalog(Catalog(**kept))
    profile.write.mode("overwrite").parquet(path)
    for df in kept.values():
        df.unpersist()
    return profile.sparkSession.read.parquet(path)


def _sql_missing(column: str, kind: str) -> str:
    if kind == "text":
        return f"{column} IS NULL OR {column} IN ('', '\\N')"
    if kind == "list":
        return f"{column} IS NULL OR (len({column}) = 1 AND {column}[1] = '\\N')"
    if kind in ("int", "double"):
        return f"{column} IS NULL OR {column} = -1"
    return f"{column} IS NULL"


def _profile_sql(select_for_field, kinds=None) -> str:
    from marquee.sources.schemas import SPECS_BY_NAME

    parts = []
    for table in PROFILED_TABLES:
        for f in SPECS_BY_NAME[table].fields:
            if kinds is None or f.kind in kinds:
                parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                             f"{select_for_field(f)} FROM {table}")
    return "\nUNION ALL\n".join(parts)


_SQL_TYPE_NAMES = {"text": "string", "int": "int", "double": "double", "flag": "boolean", "list": "array<string>"}

PROFILE_SHAPE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, {n} AS column_count FROM {t}"
    for t, n in (("titles", 9), ("ratings", 3), ("episodes", 4), ("aliases", 8), ("crew", 3), ("credits", 6), ("people", 6))
)

PROFILE_MISSING_SQL = _profile_sql(lambda f: f"count(*) FILTER (WHERE {_sql_missing(f.name, f.kind)}) AS missing_count")

PROFILE_NUMERIC_SQL = _profile_sql(
    lambda f: f"count({f.name}) AS non_null_count, avg({f.name}) AS mean, stddev_samp({f.name}) AS stddev, "
    f"CAST(min({f.name}) AS DOUBLE) AS min, CAST(max({f.name}) AS DOUBLE) AS max",
    kinds=("int", "double"),
)

PROFILE_CARDINALITY_SQL = _profile_sql(
    lambda f: f"count(DISTINCT {f.name}) + CAST(count(*) FILTER (WHERE {f.name} IS NULL) > 0 AS BIGINT) AS distinct_count",
    kinds=("text",),
)

PROFILE_CATALOG_SQL = _profile_sql(
    lambda f: f"'{_SQL_TYPE_NAMES[f.kind]}' AS data_type, count(*) AS row_count, "
    f"count(*) FILTER (WHERE {_sql_missing(f.name, f.kind)}) AS missing_count, "
    + (
        f"count(DISTINCT {f.name}) + CAST(count(*) FILTER (WHERE {f.name} IS NULL) > 0 AS BIGINT)"
        if f.kind == "text"
        else "CAST(NULL AS BIGINT)"
    )
    + " AS distinct_count, "
    + (
        f"count({f.name}) AS non_null_count, avg({f.name}) AS mean, stddev_samp({f.name}) AS stddev, "
        f"CAST(min({f.name}) AS DOUBLE) AS min, CAST(max({f.name}) AS DOUBLE) AS max"
        if f.kind in ("int", "double")
        else "CAST(NULL AS BIGINT) AS non_null_count, CAST(NULL AS DOUBLE) AS mean, CAST(NULL AS DOUBLE) AS stddev, "
        "CAST(NULL AS DOUBLE) AS min, CAST(NULL AS DOUBLE) AS max"
    )
)
