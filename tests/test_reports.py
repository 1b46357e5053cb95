"""The main run writes every report and the profile, and a rerun replaces them."""

import os

from conftest import data_path

from marquee.catalog import Catalog, load_catalog_tables
from marquee.plans import reports
from marquee.sources.schemas import CATALOG_SPECS
from marquee.sources.sinks import read_csv


def test_load_catalog_counts_every_dump_row(spark, scratch):
    import pyarrow.parquet as pq

    counts = {r.table_name: r.row_count for r in load_catalog_tables(spark, data_path("odd"), scratch).collect()}
    again = {r.table_name: r.row_count for r in load_catalog_tables(spark, data_path("odd"), scratch).collect()}
    expected = {s.name: pq.ParquetFile(os.path.join(data_path("odd"), f"{s.dump}.parquet")).metadata.num_rows for s in CATALOG_SPECS}
    assert counts == expected == again


def test_report_run_writes_each_report(spark, scratch):
    out = os.path.join(scratch, "out")
    stage = os.path.join(scratch, "stage")
    chosen = reports.standard_reports("Dorren Valecourt", 2025)
    names = ["director_coverage", "top_movies_per_genre", "season_summary", "collaborators_of_actor"]
    result = reports.catalog_report_run(spark, data_path("sf0.001"), out, stage, chosen, names)
    counts = {r.report_name: r.row_count for r in result.collect()}
    assert set(counts) == set(names)
    cat = Catalog.from_stage(spark, stage)
    for name in names:
        df = chosen[name](cat)
        assert counts[name] == df.count()
        assert read_csv(spark, os.path.join(out, name), df.schema).count() == counts[name]
    assert spark.read.parquet(os.path.join(out, "catalog_profile")).count() == 39
    rerun = reports.export_reports(cat, out, chosen, ["director_coverage"]).collect()
    assert rerun[0].row_count == 1
    assert read_csv(spark, os.path.join(out, "director_coverage"), chosen["director_coverage"](cat).schema).count() == 1
