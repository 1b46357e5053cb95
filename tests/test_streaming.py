"""Streaming jobs over dump files delivered in several rounds, with a
restart between rounds, must end equal to the batch results."""

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from conftest import data_path, rows_of

from marquee.catalog import Catalog
from marquee.plans import titles as title_plans
from marquee.streaming.jobs import (
    credits_per_title_stream,
    good_movies_by_year_stream,
    ingest_credits_stream,
    stream_paths,
    titles_per_person_stream,
)


def _deliver(dump: str, target: str, parts: range, pieces: int = 4, prefix: str = "") -> None:
    """Copy slices of one dump into ``target`` as separate files."""
    table = pq.read_table(os.path.join(data_path("sf0.001"), f"{dump}.parquet"))
    step = -(-table.num_rows // pieces)
    os.makedirs(target, exist_ok=True)
    for i in parts:
        pq.write_table(table.slice(i * step, step), os.path.join(target, f"{prefix}{dump}-{i}.parquet"))


def test_ingest_stream_lands_each_row_once(spark, scratch):
    source = os.path.join(scratch, "in")
    table, checkpoint = stream_paths(os.path.join(scratch, "job"))
    _deliver("title_principals", source, range(0, 2))
    first = ingest_credits_stream(spark, source, table, checkpoint, max_files_per_trigger=1).count()
    _deliver("title_principals", source, range(2, 4))
    got = ingest_credits_stream(spark, source, table, checkpoint, max_files_per_trigger=1)
    again = ingest_credits_stream(spark, source, table, checkpoint)
    expected = Catalog.from_dumps(spark, data_path("sf0.001")).credits
    assert 0 < first < expected.count()
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())
    assert again.count() == expected.count()


def test_good_movies_by_year_stream(spark, scratch):
    cat = Catalog.from_dumps(spark, data_path("sf0.001"))
    source = os.path.join(scratch, "in")
    table, checkpoint = stream_paths(os.path.join(scratch, "job"))
    _deliver("title_ratings", source, range(0, 1))
    good_movies_by_year_stream(spark, source, cat.titles, table, checkpoint)
    _deliver("title_ratings", source, range(1, 4))
    got = good_movies_by_year_stream(spark, source, cat.titles, table, checkpoint, max_files_per_trigger=1)
    assert rows_of(got.toPandas()) == rows_of(title_plans.good_movies_by_year(cat).toPandas())


def test_replayed_batch_replaces_its_output(spark, scratch):
    """A stream that fails after writing a batch but before committing it
    replays that batch on restart; the changelog must end as if it ran once."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from marquee.streaming.changelog import batch_writer, latest_values
    from marquee.streaming.sources import typed_stream
    from marquee.sources.schemas import CREDITS

    source = os.path.join(scratch, "in")
    table, checkpoint = stream_paths(os.path.join(scratch, "job"))
    _deliver("title_principals", source, range(0, 4))
    write = batch_writer(table, ["title_id"])
    failed = []

    def write_then_fail_once(batch, batch_id):
        write(batch, batch_id)
        if batch_id == 1 and not failed:
            failed.append(batch_id)
            raise RuntimeError("stopped after writing, before the commit")

    def run(writer):
        counts = (
            typed_stream(spark, source, CREDITS, max_files_per_trigger=1)
            .where(F.col("title_id").isNotNull())
            .groupBy("title_id")
            .agg(F.count(F.lit(1)).alias("entry_count"))
        )
        query = (
            counts.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(writer)
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
        except Exception:
            pass
        return query.exception()

    assert run(write_then_fail_once) is not None and failed == [1]
    assert run(write) is None
    schema = StructType([StructField("title_id", StringType()), StructField("entry_count", LongType())])
    got = latest_values(spark, table, ["title_id"], schema)
    cat = Catalog.from_dumps(spark, data_path("sf0.001"))
    expected = cat.credits.where(F.col("title_id").isNotNull()).groupBy("title_id").agg(
        F.count(F.lit(1)).alias("entry_count")
    )
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())


def test_tab_separated_files_stream_in(spark, scratch):
    source = os.path.join(scratch, "in")
    os.makedirs(source)
    table = pq.read_table(os.path.join(data_path("sf0.001"), "title_principals.parquet")).to_pylist()
    columns = ["tconst", "ordering", "nconst", "category", "job", "characters"]
    half = len(table) // 2
    for i, part in enumerate((table[:half], table[half:])):
        with open(os.path.join(source, f"title_principals-{i}.tsv"), "w", encoding="utf-8") as f:
            f.write("\t".join(columns) + "\n")
            for row in part:
                f.write("\t".join("" if row[c] is None else row[c] for c in columns) + "\n")
    out, checkpoint = stream_paths(os.path.join(scratch, "job"))
    got = ingest_credits_stream(spark, source, out, checkpoint, fmt="tsv", max_files_per_trigger=1)
    expected = Catalog.from_dumps(spark, data_path("sf0.001")).credits
    assert rows_of(got.toPandas()) == rows_of(expected.toPandas())
