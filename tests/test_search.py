"""Title matching and ranked search, against brute force, SQL and made-up catalogues."""

import random

import pytest
from helpers import catalog, title

from conftest import data_path, duck, rows_of

from marquee.catalog import Catalog
from marquee.plans import matching, search
from marquee.sources.ingest import with_catalog

SEARCHES = ["Morning Lantern", "episode 12", "the redux"]


def grams(text):
    text = f" {text.lower().strip(' ')} "
    return {text[i : i + 3] for i in range(len(text) - 2)}


def by_comparing_all(entries, rows):
    for entry_id, entry, year in entries:
        best = (0, None, 0)
        for title_id, name, other in sorted(rows):
            a, b = grams(entry) if entry else set(), grams(name)
            if a and b and len(a & b) / len(a | b) >= 0.5 and (year is None or other is None or abs(year - other) <= 1):
                similarity = len(a & b) / len(a | b)
                best = (similarity, title_id, 1) if similarity > best[0] else (*best[:2], best[2] + (similarity == best[0]))
        yield entry_id, entry, best[1], best[0] or None, best[2]


def test_matches_equal_those_of_comparing_all_pairs(spark):
    # Made-up titles of few letters, so that many are alike; one in ten is changed.
    rng = random.Random(5)
    names = ["".join(rng.choices("ab cé", k=rng.randrange(1, 12))) for _ in range(300)] + ["  Outer  ", "outer", "a", "", "long title " * 20]
    rows = [(f"tt{i:04}", name, rng.choice([None, 1999, 2000, 2001, 2005])) for i, name in enumerate(names)]
    entries = [(i, name[:3] + name[4:], year) for i, name, year in rows] + [("none", None, None), ("far", "zzzz", 2000)]
    cat = catalog(spark, titles=[(i, "movie", n, n, False, y, None, None, None) for i, n, y in rows] + [title("tt9", "short", names[0]), ("tt8", "movie", *[None] * 7)])
    got = matching.match_titles(cat, spark.createDataFrame(entries, "entry_id string, entry_title string, entry_year int"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(by_comparing_all(entries, rows), key=str)


def test_entries_with_a_close_match_are_not_compared_widely(spark, monkeypatch):
    alike, asked = matching._alike, []
    monkeypatch.setattr(matching, "_alike", lambda rows, *more: asked.append(rows.count()) or alike(rows, *more))
    cat = catalog(spark, titles=[title(f"tt{i}", name=f"the long voyage number {i}") for i in range(20)] + [title("tt99", name="abcdefgh")])
    entries = [(str(i), f"the long voyage number {i}", None) for i in range(20)] + [("99", "abcdxfgh", None)]
    got = matching.match_titles(cat, spark.createDataFrame(entries, "entry_id string, entry_title string, entry_year int")).collect()
    assert {r.entry_id: r.matched_title_id for r in got} == {str(i): f"tt{i}" for i in range(20)} | {"99": None}
    assert asked == [21, 1, 1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranked_search_matches_sql(spark, scratch, folder):
    got = search.ranked_title_search(Catalog.from_dumps(spark, data_path(folder)), scratch, SEARCHES).toPandas()
    expected = duck(data_path(folder)).execute(with_catalog(search.RANKED_TITLE_SEARCH_SQL)).df()
    assert len(got) and rows_of(got) == rows_of(expected)


def test_words_and_reruns(spark, scratch):
    rows = [title("tt1", name="The Été, the_End"), title("tt2", name="the"), title("tt3", name="The the The"), ("tt4", "movie", *[None] * 7)]
    aliases = [("tt1", i, t, None, None, None, None, None) for i, t in enumerate(["ÉTÉ 2", "ÉTÉ 2", "The Été, the_End", None])]
    cat = catalog(spark, titles=rows, aliases=aliases)
    found = search.ranked_title_search(cat, scratch, ["été!", "nothing", "", "THE the", "été!"]).collect()
    assert sorted((r.search, r["rank"], r.title_id) for r in found) == [("THE the", 1, "tt3"), ("THE the", 2, "tt2"), ("THE the", 3, "tt1"), ("été!", 1, "tt1")]
    # Four documents of 5, 1, 3 and 0 words; the first holds the word twice.
    assert next(r.score for r in found if r.search == "été!") == pytest.approx(1.203973 * 2.2 * 2 / (2 + 0.3 + 0.9 * 5 / 2.25), abs=1e-6)
    search.build_title_index(catalog(spark, titles=rows[1:2]), scratch)
    assert search.search_titles(spark, scratch, ["été", "the"]).count() == 1
