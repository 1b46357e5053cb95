"""The rating model beats the mean rating on held-out titles and is repeatable."""

import pytest
from pyspark.sql import functions as F

from conftest import data_path

from marquee.catalog import Catalog
from marquee.plans.model import rating_model


def test_model_beats_the_mean_and_repeats(spark):
    cat = Catalog.from_dumps(spark, data_path("sf0.01"))
    out = rating_model(cat)
    rated = cat.ratings.where(F.col("rating").isNotNull()).join(cat.titles.select("title_id"), "title_id")
    held = F.substring("title_id", -1, 1).isin("0", "5")
    mean = rated.where(~held).agg(F.avg("rating")).first()[0]
    assert out.count() == rated.where(held).count()
    m = out.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("base"),
        F.min("predicted").alias("lo"),
        F.max("predicted").alias("hi"),
    ).first()
    assert m.rmse <= 0.95 * m.base
    assert 1.0 <= m.lo and m.hi <= 10.0
    first = {r.title_id: r.predicted for r in out.collect()}
    dealt_anew = Catalog(**{name: df.repartition(5) for name, df in cat.tables().items()})
    second = {r.title_id: r.predicted for r in rating_model(dealt_anew).collect()}
    assert first == pytest.approx(second)


def test_clusters_cover_every_title_and_repeat(spark):
    from marquee.plans.model import title_clustering

    cat = Catalog.from_dumps(spark, data_path("sf0.001"))
    first = {r.title_id: r.cluster for r in title_clustering(cat, k=6).collect()}
    second = {r.title_id: r.cluster for r in title_clustering(cat, k=6).collect()}
    assert len(first) == cat.titles.count()
    assert set(first.values()) <= set(range(6)) and len(set(first.values())) > 1
    assert first == second
