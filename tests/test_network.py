"""Network jobs and approximate counts against brute force on real tables."""

import collections

import numpy as np
import pytest

from conftest import data_path

from marquee.catalog import Catalog
from marquee.plans import network, sketches


@pytest.fixture(scope="module")
def setting(spark):
    cat = Catalog.from_dumps(spark, data_path("odd"))
    credits = cat.credits.toPandas()
    edges = credits.dropna(subset=["title_id", "person_id"])[["title_id", "person_id"]].drop_duplicates()
    return cat, credits, edges


def test_distance_is_breadth_first(setting):
    cat, credits, edges = setting
    people = cat.people.toPandas()
    source = people[people.name == "Dorren Valecourt"].person_id.min()
    by_title = edges.groupby("title_id").person_id.apply(list).to_dict()
    by_person = edges.groupby("person_id").title_id.apply(list).to_dict()
    dist, queue = {source: 0}, collections.deque([source])
    while queue:
        p = queue.popleft()
        for t in by_person.get(p, []):
            for q in by_title[t]:
                if q not in dist:
                    dist[q] = dist[p] + 1
                    queue.append(q)
    got = network.collaboration_distance(cat, name="Dorren Valecourt").toPandas()
    assert dict(zip(got.person_id, got.distance)) == dist
    assert network.collaboration_distance(cat, name="Nobody At All").count() == 0


def test_components_match_union_find(setting):
    cat, credits, edges = setting
    parent = {p: p for p in credits.person_id.dropna().unique()}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, group in edges.groupby("title_id"):
        members = list(group.person_id)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = collections.defaultdict(list)
    for p in parent:
        comps[find(p)].append(p)
    expected = {p: (min(ms), len(ms)) for ms in comps.values() for p in ms}
    got = network.collaboration_components(cat).collect()
    assert {r.person_id: (r.component_id, r.component_size) for r in got} == expected


def test_person_rank_matches_power_iteration(setting):
    cat, credits, edges = setting
    movies = set(cat.titles.where("title_type = 'movie'").select("title_id").toPandas().title_id)
    adj = collections.defaultdict(set)
    for _, group in edges[edges.title_id.isin(movies)].groupby("title_id"):
        ps = list(group.person_id)
        for a in ps:
            adj[a].update(b for b in ps if b != a)
    nodes = sorted(p for p in adj if adj[p])
    ix = {p: i for i, p in enumerate(nodes)}
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(200):
        nr = np.full(len(nodes), 0.15 / len(nodes))
        for p in nodes:
            share = 0.85 * r[ix[p]] / len(adj[p])
            for q in adj[p]:
                nr[ix[q]] += share
        r = nr
    got = {row.person_id: row.score for row in network.person_rank(cat).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[p] - r[ix[p]]) / r[ix[p]] for p in nodes) < 0.01


def test_approximate_counts_within_bounds(setting):
    cat, credits, edges = setting
    exact = credits.dropna(subset=["person_id"]).groupby("person_id").title_id.nunique()
    est = sketches.approx_distinct_titles_per_person(cat).toPandas().set_index("person_id").titles_estimate
    err = ((est.reindex(exact.index) - exact).abs() / exact.clip(lower=1))
    assert len(est) == len(exact) and (err <= 0.05).mean() >= 0.95 and err.max() <= 0.15
    n = len(credits)
    counts = credits.person_id.value_counts()
    got = sketches.approx_frequent_people(cat).toPandas().set_index("person_id").credits_estimate
    assert set(counts[counts >= 0.01 * n].index) <= set(got.index)
    assert all(counts[p] >= 0.009 * n and abs(got[p] - counts[p]) <= 0.001 * n for p in got.index)


@pytest.mark.parametrize("k", [1, 10])
def test_recommendations_match_brute_force(spark, k):
    cat = Catalog.from_dumps(spark, data_path("sf0.001"))
    credits = cat.credits.toPandas().dropna(subset=["title_id", "person_id"])
    pt = credits[["title_id", "person_id"]].drop_duplicates()
    shared = collections.Counter()
    for _, group in pt.groupby("title_id"):
        ps = sorted(group.person_id)
        for i, a in enumerate(ps):
            for b in ps[i + 1:]:
                shared[(a, b)] += 1
                shared[(b, a)] += 1
    neighbours = collections.defaultdict(dict)
    for (a, b), s in shared.items():
        neighbours[a][b] = s
    titles = pt.groupby("person_id").size()
    expected = {}
    for a in titles[titles >= 2].index:
        best = {}
        for b, s1 in neighbours.get(a, {}).items():
            for c, s2 in neighbours[b].items():
                if c != a and c not in neighbours[a]:
                    best[c] = min(best.get(c, (0, "")), (-(s1 * s2 / len(neighbours[b])), b))
        for rank, (c, (below, b)) in enumerate(sorted(best.items(), key=lambda x: (x[1][0], x[0]))[:k], 1):
            expected[(a, rank)] = (c, b, -below)
    got = {
        (r.person_id, r.rank): (r.candidate_id, r.via_id, r.score)
        for r in network.collaborator_recommendation(cat, k=k).collect()
    }
    assert max(map(len, neighbours.values())) > 100  # a hub takes part
    assert got == expected


def test_recommendations_leave_out_partners_who_lead_to_nobody_better(spark):
    cat = Catalog.from_dumps(spark, data_path("sf0.01"))
    lists = network.partner_lists(cat).persist()
    everyone = lists.select("person_id").distinct()
    links = lists.selectExpr("sum(size(partners))").first()[0]
    assert network.useful_bridges(lists, everyone, k=10).count() < links / 3
    lists.unpersist()


@pytest.mark.parametrize("threshold", [1, 3])
def test_cast_similarity_is_exact_through_heavy_people(spark, threshold):
    from marquee.sources.ingest import with_catalog

    from conftest import duck, rows_of

    path = data_path("sf0.01")
    cat = Catalog.from_dumps(spark, path)
    expected = duck(path).execute(with_catalog(network.SIMILAR_TITLES_BY_CAST_SQL)).df()
    got = network.similar_titles_by_cast(cat, heavy_movies=threshold).toPandas()
    assert rows_of(got) == rows_of(expected)
