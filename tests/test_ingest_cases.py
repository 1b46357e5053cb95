from pyspark.sql import functions as F
"""Parsing rules of ingest on hand-built raw rows (the rows are made up for
the test, including the deliberately malformed ones)."""

from marquee.sources.ingest import normalise
from marquee.sources.schemas import ALIASES, COUNTRIES, RATINGS, TITLES


def _titles(spark, rows):
    return normalise(spark.createDataFrame(rows, TITLES.raw_schema), TITLES).collect()


def test_missing_markers_and_junk_become_null(spark):
    rows = [
        ("tt0000001", "movie", '"Unbalanced', " Spaced ", "1", "2016", "\\N", "121", "Drama,Crime"),
        ("tt0000002", "short", "", "\\N", "1999", "19x5", "", "90 min", "Drama, Comedy"),
        ("tt0000003", "movie", "Cut short", "Cut short", "0", "0042", None, None, None),
        ("tt0000004", "movie", "Empty genres", "x", "-", "1234567890", "2031", "-5", ""),
        ("tt0000005", "movie", "Lower", "y", "0", "2000", "\\N", "Drama", "documentary,comedy,"),
    ]
    got = {r.title_id: r for r in _titles(spark, rows)}
    a = got["tt0000001"]
    assert a.title == '"Unbalanced' and a.original_title == " Spaced "
    assert a.is_adult is True and a.start_year == 2016 and a.end_year is None
    assert a.runtime_minutes == 121 and a.genres == ["Drama", "Crime"]
    b = got["tt0000002"]
    assert b.title is None and b.original_title is None
    assert b.is_adult is None and b.start_year is None and b.end_year is None
    assert b.runtime_minutes is None and b.genres == ["Drama", " Comedy"]
    c = got["tt0000003"]
    assert c.is_adult is False and c.start_year == 42 and c.runtime_minutes is None and c.genres is None
    d = got["tt0000004"]
    assert d.is_adult is None and d.start_year is None and d.end_year == 2031
    assert d.runtime_minutes is None and d.genres is None
    e = got["tt0000005"]
    assert e.runtime_minutes is None and e.genres == ["documentary", "comedy", ""]


def test_ratings_accept_decimal_text_only(spark):
    rows = [("tt1", "7.5", "120"), ("tt2", "10", "\\N"), ("tt3", "7,5", "1e3"), ("tt4", ".5", " 12"), ("tt5", "8.", "")]
    got = {r.title_id: (r.rating, r.votes) for r in normalise(spark.createDataFrame(rows, RATINGS.raw_schema), RATINGS).collect()}
    assert got == {"tt1": (7.5, 120), "tt2": (10.0, None), "tt3": (None, None), "tt4": (0.5, None), "tt5": (8.0, None)}


def test_aliases_flags_and_lists(spark):
    rows = [
        ("tt1", "1", "Title", "\\N", "\\N", "original", "\\N", "1"),
        ("tt1", "2", "Titel", "DE", "de", "festival,working", "short title", "0"),
        ("tt1", "2", "Titel", "DE", "de", "festival,working", "short title", "0"),
        ("tt1", "x", "T", "", "en", "", "a,,b", None),
    ]
    got = normalise(spark.createDataFrame(rows, ALIASES.raw_schema), ALIASES).collect()
    assert len(got) == 4
    assert got[0].region is None and got[0].types == ["original"] and got[0].is_original is True
    assert got[1] == got[2]
    assert got[3].ordering is None and got[3].region is None and got[3].types is None
    assert got[3].attributes == ["a", "", "b"] and got[3].is_original is None


def test_country_codes_drop_leading_zeros(spark):
    rows = [('"Examplia, Republic of"', "QM", "004"), ("Nowhere", "QN", "073"), ("Bad", "QB", "7a")]
    got = normalise(spark.createDataFrame(rows, COUNTRIES.raw_schema), COUNTRIES).collect()
    assert [(r.country_name, r.country_code) for r in got] == [
        ('"Examplia, Republic of"', 4),
        ("Nowhere", 73),
        ("Bad", None),
    ]


def test_rows_are_never_dropped(spark):
    rows = [("tt1",) + (None,) * 8, ("tt1",) + (None,) * 8, (None,) * 9]
    assert len(_titles(spark, rows)) == 3


def test_numbers_followed_by_a_line_break_are_not_numbers(spark):
    from marquee.functions.values import parse_double, parse_int

    row = spark.createDataFrame([("123\n", "7.0\n", "12", "7.5")], "a string, b string, c string, d string").select(
        parse_int(F.col("a")), parse_double(F.col("b")), parse_int(F.col("c")), parse_double(F.col("d"))
    )
    assert tuple(row.first()) == (None, None, 12, 7.5)
