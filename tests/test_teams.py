"""Trios, communities, careers, concurrent series and totals on made-up catalogues."""

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from helpers import catalog, credit, title

from conftest import data_path

from marquee.catalog import Catalog
from marquee.plans import series, teams, titles


def credited(casts):
    return [credit(t, i, p) for t, people in casts.items() for i, p in enumerate(people, 1)]


def test_trios_need_no_common_movie(spark):
    casts = {
        "tt1": "ab", "tt2": "ab", "tt3": "bc", "tt4": "bc", "tt5": "ca", "tt6": "caa", "tt7": "abcd", "tt8": "de",
        "tt9": "xyz", "ttA": "xyz", "ttB": "abe", "short": "abe",
    }
    kinds = [title(t, "short" if t == "short" else "movie") for t in casts]
    found = teams.recurring_trios(catalog(spark, titles=kinds, credits=credited(casts)))
    assert sorted(map(tuple, found.collect())) == [("a", "b", "c", 1), ("x", "y", "z", 2)]
    casts = {"tt1": "ab", "tt2": "ab", "tt3": "bc", "tt4": "bc", "tt5": "ca", "tt6": "ca"}
    found = teams.recurring_trios(catalog(spark, titles=[title(t) for t in casts], credits=credited(casts)))
    assert [tuple(r) for r in found.collect()] == [("a", "b", "c", 0)]


def communities_by_hand(casts, rounds=10):
    """The rounds in plain Python, person by person."""
    links = defaultdict(Counter)
    for people in casts.values():
        for a, b in combinations(sorted(set(people)), 2):
            links[a][b] += 1
            links[b][a] += 1
    now = {p: p for p in links}
    for _ in range(rounds):
        after = {}
        for person, partners in links.items():
            sums = Counter({now[person]: max(partners.values())})
            for partner, movies in partners.items():
                sums[now[partner]] += movies
            after[person] = min(sums, key=lambda c: (-sums[c], c))
        now = after
    sizes = Counter(now.values())
    return {p: (c, sizes[c]) for p, c in now.items()}


def test_communities_follow_the_rounds(spark):
    cat = Catalog.from_dumps(spark, data_path("sf0.001"))
    casts = defaultdict(set)
    for r in cat.credits.join(cat.titles.where("title_type = 'movie'"), "title_id").where("person_id is not null").collect():
        casts[r.title_id].add(r.person_id)
    got = {r.person_id: (r.community_id, r.community_size) for r in teams.collaboration_communities(cat).collect()}
    assert got and got == communities_by_hand(casts)


@pytest.mark.parametrize("rounds", [1, 4])
def test_small_communities(spark, rounds):
    casts = {"tt1": "ab", "tt2": "ab", "tt3": "bc", "tt4": "cd", "tt5": "cdd", "tt6": "e", "tt7": "fg"}
    cat = catalog(spark, titles=[title(t) for t in casts], credits=credited(casts) + [credit("tt9", 1, "a"), credit("tt9", 2, "g")])
    got = {r.person_id: (r.community_id, r.community_size) for r in teams.collaboration_communities(cat, rounds=rounds).collect()}
    assert got == communities_by_hand(casts, rounds)


def test_communities_keep_no_list_of_all_pairs(spark, monkeypatch):
    kept, keep = [], teams.materialize
    monkeypatch.setattr(teams, "materialize", lambda df, **by: kept.append(keep(df, **by)) or kept[-1])
    people = [f"p{i:02}" for i in range(40)]
    cat = catalog(spark, titles=[title("tt1")], credits=credited({"tt1": people}))
    assert {r.community_size for r in teams.collaboration_communities(cat, rounds=1).collect()} == {40}
    assert max(df.count() for df in kept) <= len(people)


def test_first_move_needs_no_sums_over_movies(spark, monkeypatch):
    kept, keep = [], teams.materialize
    monkeypatch.setattr(teams, "materialize", lambda df, **by: kept.append(df) or keep(df, **by))
    casts = {"tt1": "dcb", "tt2": "dc", "tt3": "ba", "tt4": "ea"}
    cat = catalog(spark, titles=[title(t) for t in casts], credits=credited(casts))
    got = {r.person_id: (r.community_id, r.community_size) for r in teams.collaboration_communities(cat, rounds=1).collect()}
    assert got == communities_by_hand(casts, 1)
    assert len(kept) == 1


def test_series_meet_once_in_common_years(spark):
    spans = {"tt1": (1989, 2011), "tt2": (1995, None), "tt3": (2011, 2011), "tt4": (2012, None), "tt5": (2000, 1999), "tt6": (None, 2020), "tt7": (1980, 1989)}
    cat = catalog(
        spark,
        titles=[title(t, "tvMiniSeries" if t == "tt3" else "tvSeries", year=a, end_year=b) for t, (a, b) in spans.items()] + [title("tt8", year=2000)],
        credits=[credit(f"tt{i}", k, p) for i in range(1, 9) for k, p in enumerate(["nm1", "nm1", "nm2" if i < 3 else "nm3", None])],
    )
    found = sorted(map(tuple, series.concurrent_series(cat).collect()))
    assert found == [
        ("tt1", "tt2", 1995, 2011, 2), ("tt1", "tt3", 2011, 2011, 1), ("tt1", "tt7", 1989, 1989, 1),
        ("tt2", "tt3", 2011, 2011, 1), ("tt2", "tt4", 2012, None, 1),
    ]


def test_totals_count_each_title_once(spark):
    cat = catalog(
        spark,
        titles=[title("tt1", year=2001, genres=["A", "B", "A"]), title("tt2", year=2009, genres=["B"]), title("tt3", "short")],
        ratings=[("tt1", 6.0, 1), ("tt2", None, 1), ("tt9", 1.0, 1)],
    )
    found = {tuple(r)[:6]: tuple(r)[6:] for r in titles.catalog_totals_by_level(cat).collect()}
    assert found[False, False, False, None, None, None] == (3, 2, 6.0)
    assert found[False, False, True, None, None, "B"] == (2, 2, 6.0)
    assert found[False, False, True, None, None, None] == (1, 0, None)
    assert found[True, True, True, "movie", 2000, "A"] == (1, 1, 6.0)
    assert found[True, True, False, "short", None, None] == (1, 0, None)
    assert len(found) == 1 + 2 + 2 + 3 + 2 + 3 + 3 + 3
    assert titles.catalog_totals_by_level(catalog(spark)).count() == 0
