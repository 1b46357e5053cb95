"""An idempotent sink for running aggregates.

A streaming aggregation in ``update`` mode emits, per micro-batch, the new
value of every key that changed.  Each batch is written to its own
``batch_id=<n>`` folder with overwrite, so when a restarted query replays a
batch it replaces that folder instead of adding to it.  The current value of
a key is the one from its latest batch.  Writing costs only the changed keys,
not the whole table.

Every so many batches the current values of all keys are written too, under
``_full``.  Reading starts from the newest of these and adds the batches since,
so it doesn't slow down as batches add up.  Older batches are never read again,
and whoever runs the stream may delete them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marquee.session import read_parquet_if_any

FULL = "_full"  # Spark skips folders with a leading underscore when it reads the one around them


def batch_writer(path: str, keys: Sequence[str], full_every: int = 50) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes changes, and all current values with every ``full_every``-th batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        batch.write.mode("overwrite").parquet(os.path.join(path, folder))
        if (batch_id + 1) % full_every == 0:
            # A replay must not start from the values that it is about to replace.
            current = latest_values(batch.sparkSession, path, keys, batch.schema, full_before=batch_id)
            current.write.mode("overwrite").parquet(os.path.join(path, FULL, folder))

    return write


def _newest_full(spark: SparkSession, path: str, before: int | None) -> int | None:
    """The latest batch, before the given one if any, with which all current values were written."""
    full = read_parquet_if_any(spark, os.path.join(path, FULL))
    found = () if full is None else (int(re.search(r"/batch_id=(\d+)/", file)[1]) for file in full.inputFiles())
    return max((n for n in found if before is None or n < before), default=None)


def latest_values(
    spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, full_before: int | None = None
) -> DataFrame:
    """Current value per key: the row of each key from its highest batch.

    ``schema`` lists the key and value columns; an empty changelog gives an
    empty table of that schema.  With ``full_before``, only full values written
    before that batch are a starting point.
    """
    log = read_parquet_if_any(spark, path)
    if log is None:
        return spark.createDataFrame([], schema)
    start = _newest_full(spark, path, full_before)
    if start is not None:
        full = spark.read.parquet(os.path.join(path, FULL, f"batch_id={start}")).withColumn("batch_id", F.lit(start))
        log = log.where(F.col("batch_id") > start).unionByName(full)
    values = [f.name for f in schema.fields if f.name not in keys]
    return log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), "batch_id").alias("_v")
    ).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def run_to_completion(writer) -> None:
    """Start a stream writer that processes everything available, and wait."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
