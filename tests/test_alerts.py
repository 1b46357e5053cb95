"""Rating jumps from made-up updates that arrive late, twice, and in several runs."""

import os
import random
from datetime import datetime, timedelta

import pytest

from marquee.session import read_parquet_if_any
from marquee.streaming.alerts import rating_jump_alerts

SCHEMA = "title_number long, ts timestamp, event_id long, rating double"


def expected(updates):
    out, previous = [], {}
    for title, ts, event, rating in sorted(set(updates)):
        if title in previous and abs(round(rating * 10) - round(previous[title] * 10)) >= 20:
            out.append((title, event, previous[title], rating))
        previous[title] = rating
    return sorted(out)


def test_alerts_are_right_after_every_run(spark, scratch):
    rng, start, sent = random.Random(3), datetime(2024, 1, 1), []
    updates = [
        (rng.choice([1, 1, 2, 3]), start + timedelta(hours=rng.randrange(0, 200, 5)), rng.randrange(40), rng.randrange(10, 101) / 10)
        for _ in range(120)
    ]
    for run in range(3):
        part = updates[run * 40 : run * 40 + 40] + sent[:5]
        for half in (part[:20], part[20:]):
            spark.createDataFrame(half, SCHEMA).coalesce(1).write.mode("append").parquet(scratch + "/arrived")
        sent += part
        feed = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(scratch + "/arrived")
        got = rating_jump_alerts(feed, scratch + "/table", scratch + "/checkpoint")
        assert sorted(map(tuple, got.collect())) == expected(sent)


def test_only_a_missing_folder_counts_as_no_data(spark, scratch):
    assert read_parquet_if_any(spark, scratch + "/none") is None
    os.mkdir(scratch + "/damaged")
    with open(scratch + "/damaged/part-0.parquet", "w") as file:
        file.write("no table")
    with pytest.raises(Exception):
        read_parquet_if_any(spark, scratch + "/damaged").collect()
