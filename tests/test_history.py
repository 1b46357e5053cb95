"""The versioned catalogue keeps every delivery and replays idempotently
(deliveries below are made up for the test)."""

import os

from conftest import rows_of
from helpers import catalog, credit, person, title

from marquee.sources.history import refresh_catalog, table_as_of


def test_deliveries_are_kept_and_replayable(spark, scratch):
    history = os.path.join(scratch, "history")
    first = catalog(
        spark,
        titles=[title("tt1", runtime=90), title("tt2"), title("tt3")],
        credits=[credit("tt1", 1, "nm1"), credit("tt1", 1, "nm1"), credit("tt2", 1, "nm2")],
        people=[person("nm1", "A"), person("nm2", "B")],
    )
    second = catalog(
        spark,
        titles=[title("tt1", runtime=95), title("tt2"), title("tt4")],
        credits=[credit("tt1", 1, "nm1"), credit("tt2", 1, "nm2"), credit("tt4", 1, "nm3")],
        people=[person("nm1", "A"), person("nm3", "C")],
    )
    refresh_catalog(spark, history, first, 1).collect()
    summary = {r.table_name: r for r in refresh_catalog(spark, history, second, 2).collect()}
    assert (summary["titles"].inserted_rows, summary["titles"].deleted_rows, summary["titles"].updated_keys) == (2, 2, 1)
    assert summary["titles"].current_rows == 3
    assert (summary["credits"].inserted_rows, summary["credits"].deleted_rows, summary["credits"].current_rows) == (1, 1, 3)
    assert summary["people"].deleted_rows == 1 and summary["people"].updated_keys == 0
    for name in ("titles", "credits", "people"):
        assert rows_of(table_as_of(spark, history, name, 1).toPandas()) == rows_of(first.table(name).toPandas())
        assert rows_of(table_as_of(spark, history, name).toPandas()) == rows_of(second.table(name).toPandas())
    again = {r.table_name: r.inserted_rows for r in refresh_catalog(spark, history, second, 2).collect()}
    assert again["titles"] == 2
    assert rows_of(table_as_of(spark, history, "titles").toPandas()) == rows_of(second.titles.toPandas())


def test_summary_needs_only_the_written_changes(spark, scratch):
    first = catalog(spark, titles=[title("tt1"), title("tt2")], credits=[credit("tt1", 1, "nm1"), credit("tt1", 1, "nm1")])
    second = catalog(spark, titles=[title("tt1", runtime=95)], credits=[credit("tt1", 1, "nm1")])
    refresh_catalog(spark, scratch, first, 1).collect()
    summary = refresh_catalog(spark, scratch, second, 2)
    assert "Join" not in summary._jdf.queryExecution().optimizedPlan().toString()
    found = {r.table_name: tuple(r)[2:] for r in summary.collect()}
    assert found["titles"] == (1, 2, 1, 1) and found["credits"] == (0, 1, None, 1)
    # A row that vanished comes back, and one that never changed stays.
    third = catalog(spark, titles=[title("tt1", runtime=95), title("tt2")], credits=[credit("tt1", 1, "nm1")])
    assert refresh_catalog(spark, scratch, third, 3).where("table_name = 'titles'").first()[2:] == (1, 0, 0, 2)
    assert rows_of(table_as_of(spark, scratch, "titles").toPandas()) == rows_of(third.titles.toPandas())
    assert rows_of(table_as_of(spark, scratch, "titles", 2).toPandas()) == rows_of(second.titles.toPandas())
