"""Profiling rules on a small table built here."""

from pyspark.sql import functions as F

from marquee.plans.profile import approx_text_cardinality, column_stats, text_cardinality


def test_markers_nulls_and_statistics(spark):
    rows = [("a", -1, ["\\N"], True), ("a", 3, ["x"], None), ("\\N", None, None, False), ("", None, ["\\N", "y"], True), (None, None, [], True)]
    df = spark.createDataFrame(rows, "s string, i int, arr array<string>, b boolean")
    stats = {r.column_name: r for r in column_stats(df, "t").collect()}
    assert stats["s"].missing_count == 3 and stats["s"].data_type == "string" and stats["s"].row_count == 5
    assert stats["i"].missing_count == 4
    assert (stats["i"].non_null_count, stats["i"].mean, stats["i"].min, stats["i"].max) == (2, 1.0, -1.0, 3.0)
    assert abs(stats["i"].stddev - 2.8284271247) < 1e-9
    assert stats["arr"].missing_count == 2 and stats["arr"].data_type == "array<string>"
    assert stats["b"].missing_count == 1 and stats["b"].mean is None
    distinct = {r.column_name: r.distinct_count for r in text_cardinality(df, "t").collect()}
    assert distinct == {"s": 4}


def test_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([(5,)], "i int")
    row = column_stats(df, "t").collect()[0]
    assert row.non_null_count == 1 and row.stddev is None


def test_approx_cardinality_is_close(spark):
    df = spark.range(20000).select((F.col("id") % 5000).cast("string").alias("v"), F.lit(None).cast("string").alias("n"))
    got = {r.column_name: r.distinct_estimate for r in approx_text_cardinality(df, "t").collect()}
    assert abs(got["v"] - 5000) <= 250 and got["n"] == 0


def test_missing_markers_are_parameters(spark):
    df = spark.createDataFrame([("n/a", 0), ("x", -1), (None, None)], "s string, i int")
    stats = {r.column_name: r.missing_count for r in column_stats(df, "t", ("n/a",), 0).collect()}
    assert stats == {"s": 2, "i": 2}
    plain = {r.column_name: r.missing_count for r in column_stats(df, "t", (), None).collect()}
    assert plain == {"s": 1, "i": 1}


def test_profile_of_a_table_without_rows(spark):
    from marquee.plans import profile

    df = spark.createDataFrame([], "name string, n int, tags array<string>")
    got = [(r.position, r.column_name, r.row_count, r.missing_count, r.distinct_count, r.mean) for r in profile.profile_table(df).collect()]
    assert got == [(1, "name", 0, 0, 0, None), (2, "n", 0, 0, None, None), (3, "tags", 0, 0, None, None)]


def test_profile_of_any_table(spark):
    from marquee.plans import profile

    rows = [("a", 1, [""]), ("a", -1, ["\\N"]), (None, 4, ["\\N", "x"]), ("", None, None)]
    got = {r.column_name: r for r in profile.profile_table(spark.createDataFrame(rows, "name string, n int, tags array<string>")).collect()}
    assert [got[c].missing_count for c in ("name", "n", "tags")] == [2, 2, 2]
    assert got["name"].distinct_count == 3 and got["n"].non_null_count == 3 and got["n"].max == 4.0
