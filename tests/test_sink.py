"""CSV output reads back to the same rows (text below is made up for the test)."""

import os

from conftest import data_path, rows_of

from marquee.catalog import Catalog
from marquee.sources.schemas import TITLES
from marquee.sources.sinks import read_csv, write_csv


def test_round_trip_of_awkward_text(spark, scratch):
    rows = [
        ("tt1", "movie", 'He said "hi", then left', "  padded  ", True, 2001, None, 90, ["Drama", ""]),
        ("tt2", "movie", "line\nbreak", "", None, None, None, None, None),
        ("tt3", "movie", '"unbalanced', "comma, inside", False, 1999, 2001, 1, [" Comedy", "x"]),
        ("tt4", None, "Ünïcødé 東京 Ελλάδα", "\\N", False, 0, 0, 0, ["a", "b"]),
    ]
    df = spark.createDataFrame(rows, TITLES.schema)
    path = os.path.join(scratch, "out")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, TITLES.schema)
    # Spark's CSV reader cannot tell an empty string from NULL.
    expected = [r if r[0] != "tt2" else r[:3] + (None,) + r[4:] for r in rows]
    assert rows_of(back.toPandas()) == rows_of(spark.createDataFrame(expected, TITLES.schema).toPandas())
    part = sorted(p for p in os.listdir(path) if p.endswith(".csv"))[0]
    with open(os.path.join(path, part), encoding="utf-8") as f:
        assert f.readline().strip() == ",".join(TITLES.columns)


def test_titles_round_trip(spark, scratch):
    titles = Catalog.from_dumps(spark, data_path("odd")).titles
    path = os.path.join(scratch, "titles")
    write_csv(titles, path)
    back = read_csv(spark, path, titles.schema)
    assert rows_of(back.toPandas()) == rows_of(titles.toPandas())
