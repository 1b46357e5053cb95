"""Per-genre statistics.  A movie counts once in each genre of its list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.topk import top_k_per_group
from marquee.plans.common import movies


def _genre_rows(df: DataFrame, keep_unknown: bool) -> DataFrame:
    """One row per (title, genre); with ``keep_unknown`` a title without a
    genre list gives one row with a NULL genre."""
    explode = F.explode_outer if keep_unknown else F.explode
    others = [c for c in df.columns if c != "genres"]
    return df.select(*others, explode("genres").alias("genre"))


def avg_runtime_by_genre(cat: Catalog) -> DataFrame:
    """Mean runtime of movies with a known runtime per genre, rated or not;
    movies without genres form the NULL group."""
    m = movies(cat.titles).where(F.col("runtime_minutes").isNotNull()).select("runtime_minutes", "genres")
    return (
        _genre_rows(m, keep_unknown=True)
        .groupBy("genre")
        .agg(F.avg("runtime_minutes").alias("avg_runtime"))
        .orderBy(F.col("avg_runtime").desc())
    )


AVG_RUNTIME_BY_GENRE_SQL = """
SELECT genre, avg(runtime_minutes) AS avg_runtime FROM (
  SELECT runtime_minutes, unnest(coalesce(genres, [NULL::VARCHAR])) AS genre
  FROM titles WHERE title_type = 'movie' AND runtime_minutes IS NOT NULL)
GROUP BY genre ORDER BY avg_runtime DESC
"""


def recent_genre_ratings(cat: Catalog, *, as_of_year: int | None = None, years: int = 10) -> DataFrame:
    """Mean rating per genre over rated movies from ``as_of_year - years`` on
    (no upper bound); movies without genres are left out.  ``as_of_year``
    defaults to the current year."""
    since = (F.lit(as_of_year) if as_of_year is not None else F.year(F.current_date())) - years
    m = (
        movies(cat.titles)
        .where(F.col("start_year") >= since)
        .select("title_id", "genres")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
    )
    return (
        _genre_rows(m, keep_unknown=False)
        .groupBy("genre")
        .agg(F.avg("rating").alias("avg_rating"))
        .orderBy(F.col("avg_rating").desc())
    )


RECENT_GENRE_RATINGS_SQL = """
SELECT genre, avg(rating) AS avg_rating FROM (
  SELECT r.rating, unnest(t.genres) AS genre
  FROM titles t JOIN ratings r ON t.title_id = r.title_id
  WHERE t.title_type = 'movie' AND t.start_year >= 2015)
GROUP BY genre ORDER BY avg_rating DESC
"""


def top_movies_per_genre(cat: Catalog, *, k: int = 3) -> DataFrame:
    """The ``k`` highest-rated movies of each genre, the NULL genre included."""
    m = (
        movies(cat.titles)
        .select("title_id", "title", "genres")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
    )
    top = top_k_per_group(
        _genre_rows(m, keep_unknown=True),
        ["genre"],
        [F.col("rating").desc_nulls_last(), F.col("title_id")],
        k,
    )
    return top.select("genre", "title_id", "title", "rating", "rank").orderBy("genre", "rank")


TOP_MOVIES_PER_GENRE_SQL = """
SELECT genre, title_id, title, rating, rank FROM (
  SELECT genre, title_id, title, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating DESC NULLS LAST, title_id) AS rank
  FROM (SELECT t.title_id, t.title, r.rating, unnest(coalesce(t.genres, [NULL::VARCHAR])) AS genre
        FROM titles t JOIN ratings r ON t.title_id = r.title_id
        WHERE t.title_type = 'movie'))
WHERE rank <= 3
ORDER BY genre NULLS FIRST, rank
"""


def best_movie_runtime_per_genre(cat: Catalog) -> DataFrame:
    """Runtime of each genre's highest-rated movie among rated movies with a
    known runtime; ties go to the lowest title id."""
    m = (
        movies(cat.titles)
        .where(F.col("runtime_minutes").isNotNull())
        .select("title_id", "runtime_minutes", "genres")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
    )
    best = top_k_per_group(
        _genre_rows(m, keep_unknown=True),
        ["genre"],
        [F.col("rating").desc_nulls_last(), F.col("title_id")],
        1,
    )
    return best.select("genre", "title_id", "runtime_minutes", "rating")


BEST_MOVIE_RUNTIME_PER_GENRE_SQL = """
SELECT genre, title_id, runtime_minutes, rating FROM (
  SELECT genre, title_id, runtime_minutes, rating,
         row_number() OVER (PARTITION BY genre ORDER BY rating DESC NULLS LAST, title_id) AS rn
  FROM (SELECT t.title_id, t.runtime_minutes, r.rating, unnest(coalesce(t.genres, [NULL::VARCHAR])) AS genre
        FROM titles t JOIN ratings r ON t.title_id = r.title_id
        WHERE t.title_type = 'movie' AND t.runtime_minutes IS NOT NULL))
WHERE rn = 1
"""


def genre_year_ratings(cat: Catalog) -> DataFrame:
    """Movie count and mean rating per genre and year over rated movies."""
    m = (
        movies(cat.titles)
        .where(F.col("start_year").isNotNull())
        .select("title_id", "start_year", "genres")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
    )
    return (
        _genre_rows(m, keep_unknown=False)
        .groupBy("genre", "start_year")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("rating").alias("avg_rating"))
    )


GENRE_YEAR_RATINGS_SQL = """
SELECT genre, start_year, count(*) AS movie_count, avg(rating) AS avg_rating FROM (
  SELECT t.start_year, r.rating, unnest(t.genres) AS genre
  FROM titles t JOIN ratings r ON t.title_id = r.title_id
  WHERE t.title_type = 'movie' AND t.start_year IS NOT NULL)
GROUP BY genre, start_year
"""


def genre_pair_cooccurrence(cat: Catalog) -> DataFrame:
    """Number of movies carrying each unordered pair of different genres.

    A movie's genre list is short and lives in one row, so its pairs come from
    two generators over that row, not from a join."""
    m = (
        movies(cat.titles)
        .select(F.array_distinct("genres").alias("g"))
        .where(F.size("g") >= 2)
    )
    pairs = (
        m.select("g", F.explode("g").alias("genre_1"))
        .select("genre_1", F.explode("g").alias("genre_2"))
        .where(F.col("genre_1") < F.col("genre_2"))
    )
    return pairs.groupBy("genre_1", "genre_2").agg(F.count(F.lit(1)).alias("movies"))


GENRE_PAIR_COOCCURRENCE_SQL = """
WITH e AS (
  SELECT DISTINCT title_id, unnest(genres) AS genre
  FROM titles WHERE title_type = 'movie' AND genres IS NOT NULL)
SELECT a.genre AS genre_1, b.genre AS genre_2, count(*) AS movies
FROM e a JOIN e b ON a.title_id = b.title_id AND a.genre < b.genre
GROUP BY 1, 2
"""


def approx_runtime_quantiles_by_genre(cat: Catalog, *, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th-percentile runtime of movies per genre.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank
    error about 1/accuracy), merged across tasks, and returns actual runtimes.
    """
    m = movies(cat.titles).where(F.col("runtime_minutes").isNotNull()).select("runtime_minutes", "genres")
    q = F.percentile_approx("runtime_minutes", [0.5, 0.9], accuracy)
    return (
        _genre_rows(m, keep_unknown=True)
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("movies"), q.alias("_q"))
        .select(
            "genre",
            "movies",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )
