"""Predicting a title's rating from its catalogue data with Spark MLlib.

Rated titles whose id ends in 0 or 5 are held out; the rest train the model.
Features come only from the catalogue (type, genres, years, runtime, adult
flag and credit counts by category); ratings are used as labels of
training titles only.  Training and scoring are distributed MLlib jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    Normalizer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog

CREDIT_CATEGORIES = ("actor", "actress", "self", "director", "writer", "producer")


def rating_features(cat: Catalog) -> DataFrame:
    """One row per title: id, raw feature columns and a held-out flag."""
    per_title = cat.credits.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("credit_rows"),
        F.count_distinct("person_id").alias("people"),
        *[F.count_if(F.col("category") == c).alias(f"n_{c}") for c in CREDIT_CATEGORIES],
    )
    crew = cat.crew.select(
        "title_id",
        F.coalesce(F.size("directors"), F.lit(0)).alias("crew_directors"),
        F.coalesce(F.size("writers"), F.lit(0)).alias("crew_writers"),
    )
    t = cat.titles.select(
        "title_id",
        F.coalesce("title_type", F.lit("unknown")).alias("title_type"),
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("start_year", F.lit(0)).cast("double").alias("start_year"),
        F.col("start_year").isNull().cast("double").alias("year_missing"),
        F.coalesce("runtime_minutes", F.lit(0)).cast("double").alias("runtime"),
        F.col("runtime_minutes").isNull().cast("double").alias("runtime_missing"),
        F.coalesce(F.col("is_adult").cast("double"), F.lit(0.0)).alias("adult"),
        (F.coalesce("end_year", "start_year") - F.col("start_year")).cast("double").alias("span"),
    )
    return (
        t.join(per_title, "title_id", "left")
        .join(crew, "title_id", "left")
        .na.fill(0, subset=["credit_rows", "people", "crew_directors", "crew_writers"] + [f"n_{c}" for c in CREDIT_CATEGORIES])
        .na.fill(0.0, subset=["span"])
        .withColumn("held_out", F.substring("title_id", -1, 1).isin("0", "5"))
    )


NUMERIC_FEATURES = (
    "start_year",
    "year_missing",
    "runtime",
    "runtime_missing",
    "adult",
    "span",
    "credit_rows",
    "people",
    "crew_directors",
    "crew_writers",
) + tuple(f"n_{c}" for c in CREDIT_CATEGORIES)


def rating_model(cat: Catalog, *, seed: int = 42, max_iter: int = 25, max_depth: int = 4) -> DataFrame:
    """Held-out titles with their actual rating and the model's prediction
    (clipped to 1.0..10.0).  The same inputs and seed give the same output,
    in whatever order the input rows come."""
    labelled = rating_features(cat).join(
        cat.ratings.where(F.col("rating").isNotNull()).select("title_id", "rating"), "title_id"
    )
    # Every pipeline stage passes over the training rows; keep them once.  MLlib
    # draws split candidates by a row's position, so positions must not vary.
    parts = int(cat.titles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    train = labelled.where(~F.col("held_out")).repartition(parts, "title_id").sortWithinPartitions("title_id").persist()
    test = labelled.where(F.col("held_out"))
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="title_type", outputCol="type_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["type_ix"], outputCols=["type_vec"], handleInvalid="keep"),
            CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True, minDF=1.0),
            VectorAssembler(
                inputCols=["type_vec", "genre_vec", *NUMERIC_FEATURES], outputCol="features", handleInvalid="keep"
            ),
            GBTRegressor(
                featuresCol="features",
                labelCol="rating",
                maxIter=max_iter,
                maxDepth=max_depth,
                stepSize=0.1,
                seed=seed,
            ),
        ]
    )
    model = pipeline.fit(train)
    train.unpersist()
    return model.transform(test).select(
        "title_id",
        "rating",
        F.least(F.lit(10.0), F.greatest(F.lit(1.0), F.col("prediction"))).alias("predicted"),
    )


def title_clustering(
    cat: Catalog, *, k: int = 12, seed: int = 42, cast_buckets: int = 64, max_iter: int = 30
) -> DataFrame:
    """Group titles into ``k`` clusters of similar genres, runtime, era and cast.

    Features: genre indicators, standardised start year and runtime (with
    missing flags), and a cast signature, the title's credited people hashed
    into ``cast_buckets`` buckets and scaled to unit length, so titles
    sharing people point the same way.  MLlib k-means (k-means|| start,
    fixed seed) trains and assigns in distributed jobs.  Returns
    ``title_id, title_type, cluster``.
    """
    # Cast signature: which of ``cast_buckets`` hash buckets the title's people
    # fall in.  Built by aggregation, so a title with a huge cast still yields
    # at most ``cast_buckets`` values.
    buckets = (
        cat.credits.where(F.col("person_id").isNotNull())
        .select("title_id", F.pmod(F.xxhash64("person_id"), F.lit(cast_buckets)).cast("int").alias("_b"))
        .distinct()
        .groupBy("title_id")
        .agg(F.collect_list("_b").alias("_bs"))
    )
    signature = F.transform(
        F.sequence(F.lit(0), F.lit(cast_buckets - 1)),
        lambda i: F.when(F.array_contains(F.coalesce("_bs", F.array().cast("array<int>")), i), F.lit(1.0)).otherwise(
            F.lit(0.0)
        ),
    )
    t = cat.titles.select(
        "title_id",
        "title_type",
        F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
        F.coalesce("start_year", F.lit(1990)).cast("double").alias("year"),
        F.col("start_year").isNull().cast("double").alias("year_missing"),
        F.coalesce("runtime_minutes", F.lit(0)).cast("double").alias("runtime"),
        F.col("runtime_minutes").isNull().cast("double").alias("runtime_missing"),
    ).join(buckets, "title_id", "left").withColumn("cast_raw", array_to_vector(signature)).drop("_bs")
    pipeline = Pipeline(
        stages=[
            CountVectorizer(inputCol="genres", outputCol="genre_vec", binary=True),
            VectorAssembler(inputCols=["year", "runtime"], outputCol="numeric_raw"),
            StandardScaler(inputCol="numeric_raw", outputCol="numeric", withMean=True, withStd=True),
            Normalizer(inputCol="cast_raw", outputCol="cast_vec", p=2.0),
            VectorAssembler(
                inputCols=["genre_vec", "numeric", "year_missing", "runtime_missing", "cast_vec"],
                outputCol="features",
            ),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
        ]
    )
    model = pipeline.fit(t)
    return model.transform(t).select("title_id", "title_type", F.col("cluster").cast("int").alias("cluster"))
