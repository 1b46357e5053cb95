"""Hand-computed cases for the analyses' threshold, tie, NULL and repeat
rules, on small made-up catalogues."""

from helpers import catalog, credit, person, title

from marquee.plans import genres, people, regions, series, titles


def test_threshold_cases(spark):
    cat = catalog(
        spark,
        titles=[
            title("tt01", year=2016, runtime=121, genres=["Drama"]),
            title("tt02", year=2000, runtime=90, genres=["Drama"]),
            title("tt03", "tvEpisode", year=2011),
            title("tt04", "tvEpisode", year=2011),
        ],
        ratings=[("tt01", 7.5, 10), ("tt02", 7.1, 5), ("tt03", 8.0, 1), ("tt04", 8.1, 1)],
        credits=[credit("tt02", 1, "nm1")],
        people=[person("nm1", "Lead")],
    )
    assert [r.title_id for r in titles.long_high_rated_movies(cat).collect()] == ["tt01"]
    assert [r.title_id for r in titles.top_rated_recent_titles(cat).collect()] == ["tt04"]
    assert [(r.start_year, r.movie_count) for r in titles.good_movies_by_year(cat).collect()] == [(2000, 1), (2016, 1)]
    assert people.top_lead_actors(cat).count() == 0
    assert people.actors_by_high_rated_movies(cat).count() == 0


def test_top_k_ties_and_null_votes(spark):
    cat = catalog(
        spark,
        titles=[title(f"tt0{i}", year=2001) for i in range(1, 5)] + [title("tt09", year=2001)],
        ratings=[("tt01", 8.0, 30), ("tt02", 8.0, 20), ("tt03", 8.0, 10), ("tt04", 8.0, 40), ("tt09", 7.1, None)],
    )
    top = titles.top_movies_per_year(cat).collect()
    assert [(r.title_id, r.rank) for r in top] == [("tt01", 1), ("tt02", 2), ("tt03", 3)]
    least = titles.least_voted_good_movies_per_year(cat).collect()
    assert [r.title_id for r in least] == ["tt09", "tt03", "tt02"]


def test_unknown_genre_group(spark):
    cat = catalog(
        spark,
        titles=[title("tt01", year=2020, runtime=100, genres=None), title("tt02", year=2014, runtime=80, genres=["A"]),
                title("tt03", year=2015, runtime=60, genres=["A"]), title("tt04", year=2026, runtime=70, genres=["A"])],
        ratings=[("tt01", 9.0, 1), ("tt02", 5.0, 1), ("tt03", 6.0, 1), ("tt04", 8.0, 1)],
    )
    runtime = {r.genre: r.avg_runtime for r in genres.avg_runtime_by_genre(cat).collect()}
    assert runtime == {None: 100.0, "A": 70.0}
    recent = {r.genre: r.avg_rating for r in genres.recent_genre_ratings(cat, as_of_year=2025).collect()}
    assert recent == {"A": 7.0}
    best = {r.genre: r.title_id for r in genres.best_movie_runtime_per_genre(cat).collect()}
    assert best == {None: "tt01", "A": "tt04"}
    assert {r.genre for r in genres.top_movies_per_genre(cat).collect()} == {None, "A"}


def test_region_counts_alias_rows(spark):
    cat = catalog(
        spark,
        titles=[title("tt01"), title("tt02")],
        ratings=[("tt01", 8.0, 1), ("tt02", 9.5, 1)],
        aliases=[("tt01", 1, "a", "QA", None, None, None, None), ("tt01", 2, "b", "QA", None, None, None, None),
                 ("tt02", 1, "c", "QA", None, None, None, None), ("tt02", 2, "d", "XWW", None, None, None, None)],
        countries=[("Qland", "QA", 1)],
    )
    got = {r.region: (r.country_name, r.movie_count, r.average_rating) for r in regions.high_rated_movies_by_region(cat).collect()}
    assert got == {"QA": ("Qland", 3, 8.5), "XWW": (None, 1, 9.5)}


def test_season_order_and_rounding(spark):
    cat = catalog(
        spark,
        titles=[title("tt00", "tvSeries", name="Show")],
        episodes=[("tt01", "tt00", 10, 1), ("tt02", "tt00", 2, 1), ("tt03", "tt00", None, 1), ("tt04", "tt00", 2, 2),
                  ("tt05", "tt99", 1, 1)],
        ratings=[("tt01", 7.0, 1), ("tt02", 7.0, 1), ("tt04", 7.5, 1), ("tt05", 8.0, 1)],
    )
    rows = series.season_summary(cat).collect()
    assert [(r.series_id, r.season, r.total_episodes, r.avg_season_rating, r.title) for r in rows] == [
        ("tt00", 2, 2, 7.25, "Show"),
        ("tt00", 10, 1, 7.0, "Show"),
        ("tt00", None, 1, None, "Show"),
        ("tt99", 1, 1, 8.0, None),
    ]


def test_subject_rules(spark):
    cat = catalog(
        spark,
        titles=[title("tt01"), title("tt02")],
        crew=[("tt01", ["nm9", "nm9"], None), ("tt02", ["nm9"], None)],
        credits=[credit("tt01", 1, "nm1", "actress"), credit("tt02", 1, "nm2", "actor"), credit("tt02", 2, "nm3", "self"),
                 credit("tt02", 3, "nm4", "writer")],
        people=[person("nm1", "Sam Vale"), person("nm2", "Sam Vale"), person("nm3", "Other"), person("nm4", "Other"),
                person("nm9", "Director")],
    )
    assert people.person_id_by_name(cat, name="Sam Vale").collect()[0].person_id == "nm1"
    assert people.person_id_by_name(cat, name="sam vale").count() == 0
    assert people.directors_of_actor(cat, name="Sam Vale").count() == 0
    assert people.collaborators_of_actor(cat, name="Sam Vale").count() == 0
    assert people.directors_of_actor(cat, name="Nobody").count() == 0
    cat2 = catalog(spark, titles=[title("tt01"), title("tt02")], crew=[("tt01", ["nm9", "nm9"], None), ("tt02", ["nm9"], None)],
                   credits=[credit("tt01", 1, "nm2", "actor"), credit("tt02", 1, "nm2", "actor"),
                            credit("tt02", 2, "nm3", "self"), credit("tt02", 3, "nm4", "writer"), credit("tt02", 4, "nm1", "actor")],
                   people=[person("nm1", "Sam Vale 2"), person("nm2", "Sam Vale"), person("nm3", "Other"), person("nm4", "Other"),
                           person("nm9", "Director")])
    assert [(r.person_id, r.shared_titles) for r in people.directors_of_actor(cat2, name="Sam Vale").collect()] == [("nm9", 3)]
    assert sorted(r.name for r in people.collaborators_of_actor(cat2, name="Sam Vale").collect()) == ["Other", "Sam Vale 2"]


def test_optional_population_and_counting_rules(spark):
    cat = catalog(
        spark,
        titles=[title("tt01", year=2016), title("tt02", "tvEpisode", year=2016)],
        ratings=[("tt01", 9.0, 1), ("tt02", 9.0, 1)],
        aliases=[("tt01", 1, "a", "QA", None, None, None, None), ("tt01", 2, "b", "QA", None, None, None, None)],
        credits=[credit("tt01", 1, "nm1"), credit("tt01", 2, "nm1"), credit("tt01", 3, "nm2", "actress")],
        people=[person("nm1", "A"), person("nm2", "B")],
    )
    assert titles.top_rated_recent_titles(cat, title_types=["movie"]).count() == 1
    assert titles.top_rated_recent_titles(cat).count() == 2
    by_region = regions.high_rated_movies_by_region(cat, distinct_titles=True).collect()
    assert [(r.region, r.movie_count) for r in by_region] == [("QA", 1)]
    assert people.frequent_actor_pairs(cat).first().num_movies_together == 2
    assert people.frequent_actor_pairs(cat, distinct_titles=True).first().num_movies_together == 1
    rows = people.actors_by_high_rated_movies(cat, categories=["actor", "actress"], distinct_titles=True).collect()
    assert sorted((r.person_id, r.total_movie_count) for r in rows) == [("nm1", 1), ("nm2", 1)]
    assert people.actor_filmography(cat, person_id="nm2").count() == 0
    assert people.actor_filmography(cat, person_id="nm2", categories=["actress"]).count() == 1


def test_pairs_can_require_a_character(spark):
    cat = catalog(
        spark,
        titles=[title("tt01")],
        credits=[credit("tt01", 1, "nm1", characters='["A"]'), credit("tt01", 2, "nm2"), credit("tt01", 3, "nm3", characters='["C"]')],
        people=[person("nm1", "A"), person("nm2", "B"), person("nm3", "C")],
    )
    assert people.frequent_actor_pairs(cat).count() == 3
    only = people.frequent_actor_pairs(cat, require_character=True).collect()
    assert [(r.actor_1_id, r.actor_2_id) for r in only] == [("nm1", "nm3")]
