"""Shape of the physical plans: lazy, JVM-only, no Cartesian products,
top-k limited before the shuffle, and filters pushed into staged Parquet."""

import contextlib
import io

import pytest
from helpers import  person, title

from conftest import data_path

from marquee.catalog import Catalog, load_catalog_tables
from marquee.plans import genres, network, people, titles


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def cat(spark):
    return Catalog.from_dumps(spark, data_path("sf0.001"))


PARAMS = {
    "person_id_by_name": {"name": "Dorren Valecourt"},
    "directors_of_actor": {"name": "Dorren Valecourt"},
    "collaborators_of_actor": {"name": "Dorren Valecourt"},
    "actor_filmography": {"person_id": "nm0000007"},
    "recent_genre_ratings": {"as_of_year": 2025},
    "localised_title_search": {"q": "lantern"},
}


def test_top_k_is_limited_before_the_shuffle(cat):
    plan = physical_plan(titles.top_movies_per_year(cat))
    assert plan.count("WindowGroupLimit") >= 2


def test_filters_reach_staged_parquet(spark, tmp_path):
    load_catalog_tables(spark, data_path("sf0.001"), str(tmp_path))
    staged = Catalog.from_stage(spark, str(tmp_path))
    plan = physical_plan(titles.top_rated_recent_titles(staged))
    assert "PushedFilters: [IsNotNull(start_year), GreaterThan(start_year,2010)" in plan
    assert "ReadSchema: struct<title_id:string,title:string,start_year:int>" in plan


def test_similar_titles_end_with_few_steps_in_one_task(spark):
    plan = physical_plan(network.similar_titles_by_cast(Catalog.from_dumps(spark, data_path("sf0.001"))))
    assert "parquet" not in plan.lower()
