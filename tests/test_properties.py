"""Property tests of the value parsers and the word search against plain
Python definitions, on generated text (each example set is one Spark job)."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from marquee.functions.values import parse_double, parse_flag, parse_int, present, split_list

FIELD = st.one_of(
    st.none(),
    st.text(alphabet="0123456789.-+ e,\\N", max_size=12),
    st.from_regex(r"[0-9]{1,12}", fullmatch=True),
    st.text(max_size=8),
)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _expected_int(s):
    return int(s) if s is not None and re.fullmatch(r"[0-9]{1,9}", s) else None


def _expected_double(s):
    if s is None or not re.fullmatch(r"[0-9]+\.?[0-9]*|\.[0-9]+", s):
        return None
    return float(s)


def _expected_present(s):
    return None if s in (None, "", "\\N") else s


@SETTINGS
@given(st.lists(FIELD, min_size=1, max_size=40))
def test_parsers_match_their_definitions(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    c = F.col("v")
    got = df.select(
        present(c).alias("p"), parse_int(c).alias("i"), parse_double(c).alias("d"), parse_flag(c).alias("f"),
        split_list(c).alias("l"),
    ).collect()
    for v, row in zip(values, got):
        assert row.p == _expected_present(v)
        assert row.i == _expected_int(v)
        assert row.d == _expected_double(v)
        assert row.f == {"1": True, "0": False}.get(v)
        assert row.l == (None if _expected_present(v) is None else v.split(","))


WORDY = st.text(alphabet="manMANé_ -'\"[],1ÉW", max_size=14)


def _expected_word(text, word="man"):
    if text is None:
        return False
    low = text.lower()
    for m in re.finditer(re.escape(word), low):
        before = low[m.start() - 1] if m.start() > 0 else None
        after = low[m.end()] if m.end() < len(low) else None
        ok_before = before is None or not (before.isalpha() or before.isdigit() or before == "_")
        ok_after = after is None or not (after.isalpha() or after.isdigit() or after == "_")
        if ok_before and ok_after:
            return True
    return False
