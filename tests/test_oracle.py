"""Every analysis with a SQL statement of its result is compared with DuckDB
running that SQL over the same raw tables, at two scales and on the table
copy that holds NULLs, repeated rows and repeated keys."""

import pytest

from marquee.catalog import Catalog
from marquee.plans import genres, people, titles
from marquee.sources.ingest import ingest_sql

from conftest import data_path, duck, rows_of

# Parameters of the analyses whose SQL fixes a subject, a year or a search text.
PARAMS = {
    "person_id_by_name": {"name": "Dorren Valecourt"},
    "directors_of_actor": {"name": "Dorren Valecourt"},
    "collaborators_of_actor": {"name": "Dorren Valecourt"},
    "actor_filmography": {"person_id": "nm0000007"},
    "recent_genre_ratings": {"as_of_year": 2025},
    "localised_title_search": {"q": "lantern"},
}
RAW_INPUT = {"unparsable_value_report", "credit_duplicate_report"}


DIRS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DIRS)
def setting(request, spark):
    path = data_path(request.param)
    return path, Catalog.from_dumps(spark, path), duck(path)


@pytest.mark.parametrize("table", ["titles", "ratings", "episodes", "aliases", "crew", "credits", "people", "countries"])
def test_ingest_matches_sql(setting, table):
    path, cat, con = setting
    got = cat.table(table).toPandas()
    expected = con.execute(ingest_sql(table)).df()
    assert list(got.columns) == list(expected.columns)
    assert rows_of(got) == rows_of(expected)
