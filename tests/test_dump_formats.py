"""Dumps delivered as delimited text give the same typed catalogue as their
Parquet copies: tab-separated files are unquoted (a leading quote is text)
and may have lines cut short; the country lookup is quoted CSV."""

import csv
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from conftest import data_path, rows_of

from marquee.catalog import Catalog
from marquee.sources.dumps import DELIVERED_FILES
from marquee.sources.schemas import CATALOG_SPECS


def _write_delimited(source_dir: str, target_dir: str, names: dict[str, str] | None = None) -> None:
    names = names or {s.dump: f"{s.dump}.{'tsv' if s.delimiter == chr(9) else 'csv'}" for s in CATALOG_SPECS}
    for spec in CATALOG_SPECS:
        table = pq.read_table(os.path.join(source_dir, f"{spec.dump}.parquet")).to_pylist()
        if spec.delimiter == "\t":
            with open(os.path.join(target_dir, names[spec.dump]), "w", encoding="utf-8", newline="") as f:
                f.write("\t".join(spec.raw_columns) + "\n")
                for row in table:
                    values = [row[c] for c in spec.raw_columns]
                    while values and values[-1] is None:
                        values.pop()  # a line cut short: trailing fields absent
                    f.write("\t".join("" if v is None else v for v in values) + "\n")
        else:
            with open(os.path.join(target_dir, names[spec.dump]), "w", encoding="utf-8", newline="") as f:
                w = csv.writer(f)
                w.writerow(spec.raw_columns)
                for row in table:
                    w.writerow(["" if row[c] is None else row[c] for c in spec.raw_columns])


@pytest.fixture(scope="module")
def both(spark, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("dumps"))
    _write_delimited(data_path("odd"), target)
    return Catalog.from_dumps(spark, data_path("odd")), Catalog.from_dumps(spark, target, fmt="tsv")


@pytest.mark.parametrize("table", [s.name for s in CATALOG_SPECS])
def test_text_dumps_match_parquet(both, table):
    parquet, text = both
    assert rows_of(text.table(table).toPandas()) == rows_of(parquet.table(table).toPandas())


def test_a_new_delivery_at_the_same_path_is_read_anew(spark, scratch):
    from marquee.sources.dumps import read_dump
    from marquee.sources.schemas import RATINGS

    path = f"{scratch}/{RATINGS.dump}.parquet"
    for names, value in ((("a", "b", "c"), "tt1"), (("x", "y", "z"), "tt2")):
        spark.createDataFrame([(value, "7.0", "5")], list(names)).write.mode("overwrite").parquet(path)
        assert read_dump(spark, scratch, RATINGS).first()[0] == value


def test_main_run_reads_the_delivered_files(spark, scratch, capsys):
    from marquee.__main__ import main

    source, out = f"{scratch}/in", f"{scratch}/out"
    os.mkdir(source)
    _write_delimited(data_path("odd"), source, DELIVERED_FILES)
    for _ in range(2):  # a rerun replaces earlier output
        main([source, out, "director_coverage", "season_summary"])
    assert "season_summary" in capsys.readouterr().out
    cat = Catalog.from_dumps(spark, data_path("odd"))
    assert rows_of(spark.read.parquet(f"{out}/tables/credits").toPandas()) == rows_of(cat.credits.toPandas())
    assert spark.read.option("header", True).csv(f"{out}/director_coverage").count() == 1
    assert spark.read.parquet(f"{out}/catalog_profile").count() > 0
    with pytest.raises(ValueError, match="nothing_such"):
        main([source, f"{scratch}/new", "nothing_such"])
    os.mkdir(f"{scratch}/empty")
    with pytest.raises(AnalysisException):
        main([f"{scratch}/empty", f"{scratch}/new"])
    assert not os.path.exists(f"{scratch}/new")
