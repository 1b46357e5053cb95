"""Alerts for jumps in ratings, kept right while updates stream in, in any order.

Every micro-batch appends its new updates to a log, compares the alerts of the titles it
touches with and without them, and appends the difference: alerts that are new, and
alerts that a late update proves wrong.  Both go to a folder of the batch's own that a
replay replaces, so a stop and restart changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import read_parquet_if_any
from marquee.streaming.changelog import run_to_completion

UPDATE = ("title_number", "ts", "event_id", "tenths")
ALERT = ("title_number", "event_id", "previous_tenths", "tenths")


def rating_jumps(updates: DataFrame, min_tenths: int) -> DataFrame:
    """Updates that differ from the title's previous one by ``min_tenths`` or more: the columns :data:`ALERT`.

    The updates of a title are compared day by day, and the first of a day with the last of
    the day before it that has any, so a title with very many updates is many small groups.
    """
    place = F.struct("ts", "event_id", "tenths")
    dated = updates.select("title_number", "event_id", "tenths", place.alias("place"), F.to_date("ts").alias("day"))
    days = dated.groupBy("title_number", "day").agg(F.max("place").alias("last"))
    earlier = F.lag("last").over(Window.partitionBy("title_number").orderBy("day"))
    days = days.select("title_number", "day", earlier["tenths"].alias("before"))
    within = F.lag("tenths").over(Window.partitionBy("title_number", "day").orderBy("place"))
    compared = dated.withColumn("within", within).join(days, ["title_number", "day"])
    compared = compared.select("title_number", "event_id", F.coalesce("within", "before").alias("previous_tenths"), "tenths")
    return compared.where(F.abs(F.col("tenths") - F.col("previous_tenths")) >= min_tenths)


def rating_jump_alerts(updates: DataFrame, table_dir: str, checkpoint_dir: str, min_jump: float = 2.0) -> DataFrame:
    """Take in all updates that have arrived, and return the alerts that now hold.

    ``updates`` is a stream of ``title_number``, ``ts``, ``event_id`` and ``rating`` with one
    decimal.  A title's updates are ordered by time, then event, then rating; equal ones
    count once.  An alert is an update whose rating differs from the previous one by
    ``min_jump`` or more.  Returns ``title_number, event_id, previous_rating, rating``.
    """
    spark, min_tenths = updates.sparkSession, round(min_jump * 10)
    log_dir, alert_dir = os.path.join(table_dir, "updates"), os.path.join(table_dir, "alerts")

    def take_in(batch: DataFrame, batch_id: int) -> None:
        folder = f"batch_id={batch_id}"
        new = batch.select("title_number", "ts", "event_id", F.round(F.col("rating") * 10).cast("int").alias("tenths")).distinct()
        log = read_parquet_if_any(spark, log_dir)
        known = new.limit(0) if log is None else log.where(F.col("batch_id") < batch_id).select(*UPDATE)
        new.join(known, [*UPDATE], "left_anti").write.mode("overwrite").parquet(os.path.join(log_dir, folder))
        new = spark.read.schema(new.schema).parquet(os.path.join(log_dir, folder))
        touched = known.join(new.select("title_number").distinct(), "title_number", "left_semi")
        before, after = rating_jumps(touched, min_tenths), rating_jumps(touched.unionByName(new), min_tenths)
        both = after.withColumn("change", F.lit(1)).unionByName(before.withColumn("change", F.lit(-1)))
        changes = both.groupBy(*ALERT).agg(F.sum("change").alias("change")).where("change != 0")
        changes.write.mode("overwrite").parquet(os.path.join(alert_dir, folder))

    run_to_completion(updates.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint_dir))
    log = read_parquet_if_any(spark, alert_dir)
    if log is None:
        return spark.createDataFrame([], "title_number long, event_id long, previous_rating double, rating double")
    alerts = log.groupBy(*ALERT).agg(F.sum("change").alias("times")).where("times > 0")
    return alerts.select(
        "title_number",
        "event_id",
        (F.col("previous_tenths") / 10).alias("previous_rating"),
        (F.col("tenths") / 10).alias("rating"),
        F.explode(F.sequence(F.lit(1), "times")).alias("copy"),
    ).drop("copy")
