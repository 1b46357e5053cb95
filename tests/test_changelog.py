"""Current values of a running aggregate, with all values written out now and then."""

import os

from pyspark.sql.types import LongType, StringType, StructField, StructType

from marquee.streaming.changelog import batch_writer, latest_values

SCHEMA = StructType([StructField("key", StringType()), StructField("n", LongType())])
BATCHES = [[("a", 1), ("b", 1)], [("a", 2)], [("c", 1), (None, 5)], [], [("a", 3), ("d", 1)], [("b", 2)], [("d", 2)]]


def current(spark, path):
    return {r.key: r.n for r in latest_values(spark, path, ["key"], SCHEMA).collect()}


def test_values_stay_right_through_full_batches_and_replays(spark, tmp_path):
    path = str(tmp_path / "log")
    assert current(spark, path) == {}
    write, expected = batch_writer(path, ["key"], full_every=2), {}
    for number, rows in enumerate(BATCHES):
        expected |= dict(rows)
        for _ in range(2):  # the second time replays the batch
            write(spark.createDataFrame(rows, SCHEMA), number)
            assert current(spark, path) == expected
    assert sorted(f for f in os.listdir(f"{path}/_full") if "=" in f) == ["batch_id=1", "batch_id=3", "batch_id=5"]


def test_a_replay_with_other_values_replaces_the_full_ones(spark, tmp_path):
    path = str(tmp_path / "log")
    write = batch_writer(path, ["key"], full_every=2)
    for number, rows in enumerate([[("a", 1)], [("b", 1), ("x", 9)]]):
        write(spark.createDataFrame(rows, SCHEMA), number)
    write(spark.createDataFrame([("b", 1)], SCHEMA), 1)
    assert current(spark, path) == {"a": 1, "b": 1}


def test_batches_before_the_last_full_one_are_not_read(spark, tmp_path):
    path = str(tmp_path / "log")
    write = batch_writer(path, ["key"], full_every=5)
    for number in range(11):
        write(spark.createDataFrame([("a", number)], SCHEMA), number)
    for number in range(10):  # rows that would show up if one of these folders were read
        spark.createDataFrame([("unwanted", 1)], SCHEMA).write.mode("overwrite").parquet(f"{path}/batch_id={number}")
    assert current(spark, path) == {"a": 10}
