"""Approximate answers stay within their stated error bounds."""

import pytest

from conftest import data_path

from marquee.catalog import Catalog
from marquee.plans import genres, profile
from marquee.sources.schemas import PROFILED_TABLES


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_runtime_quantiles_within_rank_error(spark, folder):
    cat = Catalog.from_dumps(spark, data_path(folder))
    movies = cat.titles.where("title_type = 'movie' AND runtime_minutes IS NOT NULL").toPandas()
    exploded = movies.assign(genre=movies.genres.map(lambda g: list(g) if g is not None else [None])).explode("genre")
    got = genres.approx_runtime_quantiles_by_genre(cat).collect()
    assert len(got) == exploded.genre.nunique(dropna=False)
    for row in got:
        group = exploded[exploded.genre.isna()] if row.genre is None else exploded[exploded.genre == row.genre]
        values = sorted(group.runtime_minutes)
        n = len(values)
        assert row.movies == n
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_cardinality_within_five_percent(spark):
    cat = Catalog.from_dumps(spark, data_path("sf0.1"))
    got = {(r.table_name, r.column_name): r.distinct_estimate for r in profile.approx_profile_cardinality(cat).collect()}
    for table in PROFILED_TABLES:
        df = cat.table(table)
        for f in df.schema.fields:
            if f.dataType.simpleString() == "string":
                exact = df.where(df[f.name].isNotNull()).select(f.name).distinct().count()
                assert abs(got[(table, f.name)] - exact) <= 0.05 * exact
