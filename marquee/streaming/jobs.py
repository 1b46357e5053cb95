"""Streaming catalogue jobs.

Each job reads dump files as they land in ``source_dir`` (Parquet, or
tab-separated text with ``fmt="tsv"``), keeps its progress
and state in ``checkpoint_dir`` and its output under ``table_dir``.  Run with
an ``availableNow`` trigger it processes every file present and stops, so it
can be scheduled like a batch job; a stop at any point followed by a restart
neither loses nor repeats input rows.  Every job returns the current result
as a batch DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from marquee.plans.common import movies
from marquee.sources.schemas import CREDITS, RATINGS
from marquee.streaming.changelog import batch_writer, latest_values, run_to_completion
from marquee.streaming.sources import typed_stream


def ingest_credits_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Append every arriving credit row, normalised, to a Parquet table.

    The file sink commits each micro-batch in its own log next to the data,
    and readers of ``table_dir`` see only committed batches, so every input
    row lands exactly once across restarts; repeated rows stay repeated.
    """
    rows = typed_stream(
        spark, source_dir, CREDITS, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger, fmt=fmt
    )
    run_to_completion(
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", table_dir)
        .outputMode("append")
    )
    return spark.read.schema(CREDITS.schema).parquet(table_dir)


_TITLE_COUNTS = StructType([StructField("title_id", StringType()), StructField("entry_count", LongType())])


def credits_per_title_stream(
    spark: SparkSession,
    source_dir: str,
    titles: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Running credit rows per title while credits stream in.

    The stream keeps one count per title id in its state store; titles are
    attached when the result is read, so the static table is not joined on
    every micro-batch.  Returns ``title_id, title, entry_count`` for known
    titles.
    """
    rows = typed_stream(
        spark, source_dir, CREDITS, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger, fmt=fmt
    )
    counts = rows.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("entry_count")
    )
    run_to_completion(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, ["title_id"]))
    )
    current = latest_values(spark, table_dir, ["title_id"], _TITLE_COUNTS)
    return titles.select("title_id", "title").join(current, "title_id").select("title_id", "title", "entry_count")


_PERSON_TITLES = StructType([StructField("person_id", StringType()), StructField("titles", LongType())])


def titles_per_person_stream(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Running number of distinct titles per person while credits stream in.

    A (person, title) pair is counted the first time it arrives; the
    deduplication state remembers it, so repeated or re-delivered rows never
    raise a count.
    """
    rows = typed_stream(
        spark, source_dir, CREDITS, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger, fmt=fmt
    )
    counts = (
        rows.where(F.col("person_id").isNotNull())
        .select("person_id", "title_id")
        .dropDuplicates(["person_id", "title_id"])
        .groupBy("person_id")
        .agg(F.count("title_id").alias("titles"))
    )
    run_to_completion(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, ["person_id"]))
    )
    return latest_values(spark, table_dir, ["person_id"], _PERSON_TITLES)


_YEAR_COUNTS = StructType([StructField("start_year", IntegerType()), StructField("movie_count", LongType())])


def good_movies_by_year_stream(
    spark: SparkSession,
    source_dir: str,
    titles: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    min_rating: float = 7.0,
    from_year: int = 2000,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Running count of movies rated above ``min_rating`` per year from
    ``from_year`` while ratings stream in; titles are a static table."""
    rows = typed_stream(
        spark, source_dir, RATINGS, file_glob=file_glob, max_files_per_trigger=max_files_per_trigger, fmt=fmt
    )
    years = movies(titles).where(F.col("start_year") >= from_year).select("title_id", "start_year")
    counts = (
        rows.where(F.col("rating") > min_rating)
        .select("title_id")
        .join(years, "title_id")
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("movie_count"))
    )
    run_to_completion(
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(batch_writer(table_dir, ["start_year"]))
    )
    return latest_values(spark, table_dir, ["start_year"], _YEAR_COUNTS).orderBy("start_year")


def stream_paths(root: str) -> tuple[str, str]:
    """Table and checkpoint folders of one streaming job under ``root``."""
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


# The streaming jobs' final results equal their batch counterparts; this one
# has no batch twin in the analyses.
STREAM_TITLES_PER_PERSON_SQL = """
SELECT person_id, count(DISTINCT title_id) AS titles FROM credits
WHERE person_id IS NOT NULL GROUP BY person_id
"""
