"""Published tables and documents, against SQL and on made-up catalogues."""

import contextlib
import io
import json
import math
import os

import pytest
from helpers import catalog, credit, person, title

from conftest import data_path, duck, rows_of

from marquee.catalog import Catalog
from marquee.plans import publishing
from marquee.sources.ingest import with_catalog


def plain(value):
    """A nested value from Spark or DuckDB as tuples, None and numbers."""
    if isinstance(value, dict):
        return tuple(map(plain, value.values()))
    if isinstance(value, (list, tuple)) or hasattr(value, "tolist"):
        value = value.tolist() if hasattr(value, "tolist") else value
        return tuple(map(plain, value)) if isinstance(value, (list, tuple)) else value
    return None if isinstance(value, float) and math.isnan(value) else value


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_faulty_rows_match_sql(spark, scratch, folder):
    cat = Catalog.from_dumps(spark, data_path(folder))
    got = publishing.publish_clean_catalog(cat, scratch).toPandas()
    expected = duck(data_path(folder)).execute(with_catalog(publishing.PUBLISH_CLEAN_CATALOG_SQL)).df()
    assert len(got) and rows_of(got) == rows_of(expected)
    clean = Catalog(countries=cat.countries, **{t: publishing.published_table(spark, scratch, t) for t in Catalog.TABLES if t != "countries"})
    faulty = got.groupby("table_name").size()
    for table in publishing.REFERENCES:
        assert clean.table(table).columns == cat.table(table).columns
        assert clean.table(table).count() + faulty.get(table, 0) == cat.table(table).count()
    assert publishing.publish_clean_catalog(clean, os.path.join(scratch, "again")).count() == 0


def test_repeats_unknown_ids_and_reruns(spark, scratch):
    rows = [credit("tt1", 1, "nm1"), credit("tt1", 1, "nm1"), credit("tt1", 1, "nm1"), credit("tt1", 2, None), credit(None, 3, "nm1")]
    first = catalog(
        spark,
        titles=[title("tt1"), title("tt2", "tvSeries")],
        people=[person("nm1", "One")],
        credits=[*rows, credit("tt9", 1, "nm9"), credit("tt9", 1, "nm9"), credit("TT1", 1, "nm1")],
        episodes=[("tt1", "tt2", 1, 1), ("tt1", "tt8", 1, 1), ("tt1", None, None, None)],
        ratings=[("tt2", None, None), ("tt2", None, None)],
    )
    both = ["unknown_person", "unknown_title"]
    found = sorted((tuple(r) for r in publishing.publish_clean_catalog(first, scratch).collect()), key=repr)
    assert found == sorted(
        [
            ("credits", "tt1", 1, "nm1", ["repeat"]), ("credits", "tt1", 1, "nm1", ["repeat"]), ("credits", "TT1", 1, "nm1", ["unknown_title"]),
            ("credits", "tt9", 1, "nm9", both), ("credits", "tt9", 1, "nm9", ["repeat", *both]),
            ("episodes", "tt1", None, "tt8", ["unknown_series"]), ("ratings", "tt2", None, None, ["repeat"]),
        ],
        key=repr,
    )
    assert publishing.published_table(spark, scratch, "credits").count() == 3
    second = catalog(spark, titles=[title("tt1")], ratings=[("tt7", 5.0, 1)])
    assert [tuple(r) for r in publishing.publish_clean_catalog(second, scratch).collect()] == [("ratings", "tt7", None, None, ["unknown_title"])]
    assert publishing.published_table(spark, scratch, "credits").count() == 0


def test_a_stopped_run_changes_nothing_for_readers(spark, scratch):
    publishing.publish_clean_catalog(catalog(spark, titles=[title("tt1")], ratings=[("tt1", 5.0, 1)]), scratch)
    broken = catalog(spark, titles=[title("tt2")])
    broken._tables["credits"] = broken.credits.selectExpr("title_id", "ordering", "person_id", "category", "job", "raise_error('stop') characters").union(
        spark.createDataFrame([credit("tt2", 1, "nm1")], broken.credits.schema).selectExpr("* except (characters)", "raise_error('stop')")
    )
    with pytest.raises(Exception, match="stop"):
        publishing.publish_clean_catalog(broken, scratch)
    assert [r.title_id for r in publishing.published_table(spark, scratch, "titles").collect()] == ["tt1"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_documents_match_sql(spark, scratch, folder):
    cat = Catalog.from_dumps(spark, data_path(folder))
    got = {r.title_id: tuple(map(plain, r)) for r in publishing.title_documents(cat, scratch + "/documents").collect()}
    expected = duck(data_path(folder)).execute(with_catalog(publishing.NESTED_TITLES_SQL)).fetchall()
    assert len(expected) == len(got)
    for row in expected:
        assert got[row[0]] == tuple(map(plain, row))


def test_lists_of_a_document(spark, scratch):
    cat = catalog(
        spark,
        titles=[title("tt1", name='A "quoted"\nline', year=2001, genres=["Drama"]), title("tt2")],
        people=[person("nm1", "One"), person("nm2", None)],
        crew=[("tt1", ["nm2", "nm1", "nm1", "nm9"], None), ("tt8", ["nm1"], ["nm1"])],
        credits=[credit("tt1", 2, "nm1"), credit("tt1", 2, "nm1"), credit("tt1", None, "nm1", "writer"), credit("tt1", 1, None)],
        aliases=[("tt1", 1, "Eins", "DE", "de", None, None, False), ("tt1", 1, "Eins", "XX", None, None, None, None), ("tt1", 1, "Eins", None, None, None, None, None)],
        countries=[("Germany", "DE", 276)],
    )
    path = scratch + "/documents"
    for _ in range(2):
        one, two = sorted(publishing.title_documents(cat, path).collect())
    assert [tuple(d) for d in one.directors] == [("nm1", "One"), ("nm2", None), ("nm9", None)]
    assert [(c.ordering, c.person_id, c.name) for c in one.credits] == [(None, "nm1", "One"), (1, None, None), (2, "nm1", "One")]
    assert [(a.region, a.country_name) for a in one.local_titles] == [(None, None), ("DE", "Germany"), ("XX", None)]
    assert one.writers == two.directors == two.credits == two.local_titles == []
    lines = [json.loads(line) for name in os.listdir(path) if name.endswith(".json") for line in open(os.path.join(path, name), encoding="utf-8")]
    assert sorted(d["title"] for d in lines) == ['A "quoted"\nline', "Title tt2"]


def test_rows_stay_in_place_when_few_ids_are_unknown(spark):
    # As with tables that are too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        cat = catalog(spark, titles=[title("tt1")], people=[person("nm1", "Ann")], credits=[credit("tt1", 1, "nm1"), credit("tt2", 1, "nm2")])
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            publishing.checked_rows(cat, "credits").explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in plan.getvalue()
