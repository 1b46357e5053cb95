"""Rankings and counts of titles by rating, year and type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.ratings import rating_tenths
from marquee.operators.topk import top_k_per_group
from marquee.plans.common import movies


def top_rated_recent_titles(
    cat: Catalog, *, min_rating: float = 8.0, after_year: int = 2010, title_types: Sequence[str] | None = None
) -> DataFrame:
    """Titles rated above ``min_rating`` that started after ``after_year``,
    best first; of any type unless ``title_types`` names some."""
    t = cat.titles.where(F.col("start_year") > after_year)
    if title_types is not None:
        t = t.where(F.col("title_type").isin(list(title_types)))
    t = t.select("title_id", "title", "start_year")
    r = cat.ratings.where(F.col("rating") > min_rating).select("title_id", "rating")
    return t.join(r, "title_id").orderBy(F.col("rating").desc(), "title_id")


TOP_RATED_RECENT_TITLES_SQL = """
SELECT t.title_id, t.title, t.start_year, r.rating
FROM titles t JOIN ratings r ON t.title_id = r.title_id
WHERE r.rating > 8.0 AND t.start_year > 2010
ORDER BY r.rating DESC
"""


def long_high_rated_movies(
    cat: Catalog, *, min_runtime: int = 120, after_year: int = 2015, min_rating: float = 7.5
) -> DataFrame:
    """Movies longer than ``min_runtime`` minutes, started after ``after_year``,
    rated ``min_rating`` or better; best first."""
    t = movies(cat.titles).where(
        (F.col("runtime_minutes") > min_runtime) & (F.col("start_year") > after_year)
    )
    r = cat.ratings.where(F.col("rating") >= min_rating)
    return (
        t.join(r, "title_id")
        .select("title_id", "title", "start_year", "runtime_minutes", "rating")
        .orderBy(F.col("rating").desc(), "title_id")
    )


LONG_HIGH_RATED_MOVIES_SQL = """
SELECT t.title_id, t.title, t.start_year, t.runtime_minutes, r.rating
FROM titles t JOIN ratings r ON t.title_id = r.title_id
WHERE t.title_type = 'movie' AND t.runtime_minutes > 120 AND t.start_year > 2015 AND r.rating >= 7.5
ORDER BY r.rating DESC
"""


def good_movies_by_year(cat: Catalog, *, min_rating: float = 7.0, from_year: int = 2000) -> DataFrame:
    """Number of movies rated above ``min_rating`` in each year from ``from_year``."""
    t = movies(cat.titles).where(F.col("start_year") >= from_year).select("title_id", "start_year")
    r = cat.ratings.where(F.col("rating") > min_rating).select("title_id")
    return (
        t.join(r, "title_id")
        .groupBy("start_year")
        .agg(F.count(F.lit(1)).alias("movie_count"))
        .orderBy("start_year")
    )


GOOD_MOVIES_BY_YEAR_SQL = """
SELECT t.start_year, count(*) AS movie_count
FROM titles t JOIN ratings r ON t.title_id = r.title_id
WHERE t.title_type = 'movie' AND r.rating > 7.0 AND t.start_year >= 2000
GROUP BY t.start_year
ORDER BY t.start_year
"""


def top_movies_per_year(cat: Catalog, *, k: int = 3) -> DataFrame:
    """The ``k`` highest-rated movies of each known year; ties go to the lower id."""
    candidates = (
        movies(cat.titles)
        .where(F.col("start_year").isNotNull())
        .select("title_id", "title", "start_year")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
    )
    top = top_k_per_group(
        candidates, ["start_year"], [F.col("rating").desc_nulls_last(), F.col("title_id")], k
    )
    return top.select("start_year", "title_id", "title", "rating", "rank").orderBy(
        F.col("start_year").desc(), "rank"
    )


TOP_MOVIES_PER_YEAR_SQL = """
SELECT start_year, title_id, title, rating, rank FROM (
  SELECT t.start_year, t.title_id, t.title, r.rating,
         row_number() OVER (PARTITION BY t.start_year ORDER BY r.rating DESC NULLS LAST, t.title_id) AS rank
  FROM titles t JOIN ratings r ON t.title_id = r.title_id
  WHERE t.title_type = 'movie' AND t.start_year IS NOT NULL)
WHERE rank <= 3
ORDER BY start_year DESC, rank
"""


def least_voted_good_movies_per_year(cat: Catalog, *, min_rating: float = 7.0, k: int = 3) -> DataFrame:
    """Per year, the ``k`` movies rated above ``min_rating`` with the fewest
    votes (unknown vote counts first)."""
    candidates = (
        movies(cat.titles)
        .where(F.col("start_year").isNotNull())
        .select("title_id", "title", "start_year")
        .join(cat.ratings.where(F.col("rating") > min_rating), "title_id")
    )
    top = top_k_per_group(
        candidates, ["start_year"], [F.col("votes").asc_nulls_first(), F.col("title_id")], k
    )
    return top.select("start_year", "title_id", "title", "rating", "votes", "rank").orderBy(
        "start_year", "rank"
    )


LEAST_VOTED_GOOD_MOVIES_PER_YEAR_SQL = """
SELECT start_year, title_id, title, rating, votes, rank FROM (
  SELECT t.start_year, t.title_id, t.title, r.rating, r.votes,
         row_number() OVER (PARTITION BY t.start_year ORDER BY r.votes ASC NULLS FIRST, t.title_id) AS rank
  FROM titles t JOIN ratings r ON t.title_id = r.title_id
  WHERE t.title_type = 'movie' AND t.start_year IS NOT NULL AND r.rating > 7.0)
WHERE rank <= 3
ORDER BY start_year, rank
"""


def movie_ids_after_year(cat: Catalog, *, year: int = 2000) -> DataFrame:
    """Ids of movies that started strictly after ``year``."""
    return movies(cat.titles).where(F.col("start_year") > year).select("title_id")


MOVIE_IDS_AFTER_YEAR_SQL = """
SELECT title_id FROM titles WHERE title_type = 'movie' AND start_year > 2000
"""


def unrated_titles_by_type(cat: Catalog) -> DataFrame:
    """Per title type: titles, how many are rated and not, and their votes."""
    r = cat.ratings.select("title_id", F.lit(True).alias("_rated"), "votes")
    return (
        cat.titles.select("title_id", "title_type")
        .join(r, "title_id", "left")
        .groupBy("title_type")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count("_rated").alias("rated"),
            F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"),
        )
        .select("title_type", "titles", "rated", (F.col("titles") - F.col("rated")).alias("unrated"), "votes")
    )


UNRATED_TITLES_BY_TYPE_SQL = """
SELECT t.title_type, count(*) AS titles, count(r.title_id) AS rated,
       count(*) - count(r.title_id) AS unrated, coalesce(sum(r.votes), 0) AS votes
FROM titles t LEFT JOIN ratings r ON t.title_id = r.title_id
GROUP BY t.title_type
"""


def titles_by_decade_and_type(cat: Catalog) -> DataFrame:
    """Title counts, rated share and mean rating per decade and title type."""
    r = cat.ratings.select("title_id", F.lit(True).alias("_rated"), "rating")
    return (
        cat.titles.select(
            "title_id", "title_type", (F.col("start_year") - F.pmod("start_year", F.lit(10))).alias("decade")
        )
        .join(r, "title_id", "left")
        .groupBy("decade", "title_type")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.count("_rated").alias("rated"),
            F.avg("rating").alias("avg_rating"),
        )
    )


TITLES_BY_DECADE_AND_TYPE_SQL = """
SELECT t.start_year - (t.start_year % 10) AS decade, t.title_type, count(*) AS titles,
       count(r.title_id) AS rated, avg(r.rating) AS avg_rating
FROM titles t LEFT JOIN ratings r ON t.title_id = r.title_id
GROUP BY 1, 2
"""


def rating_histogram(cat: Catalog) -> DataFrame:
    """Rated titles and their votes per title type and whole-point rating band."""
    r = cat.ratings.where(F.col("rating").isNotNull()).select(
        "title_id", F.floor("rating").cast("int").alias("band"), "votes"
    )
    return (
        cat.titles.select("title_id", "title_type")
        .join(r, "title_id")
        .groupBy("title_type", "band")
        .agg(
            F.count(F.lit(1)).alias("titles"),
            F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"),
        )
    )


RATING_HISTOGRAM_SQL = """
SELECT t.title_type, CAST(floor(r.rating) AS INTEGER) AS band, count(*) AS titles,
       coalesce(sum(r.votes), 0) AS votes
FROM titles t JOIN ratings r ON t.title_id = r.title_id
WHERE r.rating IS NOT NULL
GROUP BY 1, 2
"""


def catalog_totals_by_level(cat: Catalog) -> DataFrame:
    """Titles, rated titles and their mean rating for every choice of type, decade and genre to split by.

    ``by_type``, ``by_decade`` and ``by_genre`` tell which columns a row's level is split
    by; of those, NULL is the group of unknown values.  A title counts in each of its
    different genres, but once in levels that aren't split by genre.
    """
    genres = F.coalesce(F.array_distinct("genres"), F.array(F.lit(None).cast("string")))
    ratings = cat.ratings.select("title_id", F.lit(1).alias("is_rated"), rating_tenths(F.col("rating")).alias("tenths"))
    each = cat.titles.select("title_id", "title_type", (F.col("start_year") - F.col("start_year") % 10).alias("decade"), genres.alias("genres"))
    rows = each.join(ratings, "title_id", "left").select("title_type", "decade", "is_rated", "tenths", F.posexplode("genres").alias("place", "genre"))
    by_type, by_decade, by_genre = (F.grouping(c) == 0 for c in ("title_type", "decade", "genre"))
    once = F.col("place") == 0

    def total(amount: Column) -> Column:
        """The sum over titles; each has a row per genre, of which the first stands for it where genres don't matter."""
        return F.coalesce(F.when(by_genre, F.sum(amount)).otherwise(F.sum(F.when(once, amount))), F.lit(0))

    totals = rows.cube("title_type", "decade", "genre").agg(
        by_type.alias("by_type"), by_decade.alias("by_decade"), by_genre.alias("by_genre"),
        total(F.lit(1)).alias("titles"), total(F.col("is_rated")).alias("rated"),
        total(F.col("tenths")).alias("tenths"), total(F.col("tenths").isNotNull().cast("int")).alias("known"),
    )
    mean = F.when(F.col("known") > 0, F.col("tenths") / F.col("known") / 10).alias("avg_rating")
    # Without titles, a cube still has its grand total.
    return totals.where("titles > 0").select("by_type", "by_decade", "by_genre", "title_type", "decade", "genre", "titles", "rated", mean)


CATALOG_TOTALS_BY_LEVEL_SQL = """
WITH t AS (SELECT title_id, title_type, start_year - start_year % 10 AS decade, unnest(coalesce(list_distinct(genres), [NULL])) AS genre FROM titles),
r AS (SELECT title_id, rating, TRUE AS is_rated FROM ratings),
keyed AS (SELECT DISTINCT by_type, by_decade, by_genre, CASE WHEN by_type THEN title_type END AS title_type,
                 CASE WHEN by_decade THEN decade END AS decade, CASE WHEN by_genre THEN genre END AS genre, title_id
          FROM t, (VALUES (TRUE), (FALSE)) a(by_type), (VALUES (TRUE), (FALSE)) b(by_decade), (VALUES (TRUE), (FALSE)) c(by_genre))
SELECT by_type, by_decade, by_genre, title_type, decade, genre, count(*) AS titles, count(is_rated) AS rated,
       sum(round(rating * 10)) / count(rating) / 10 AS avg_rating
FROM keyed LEFT JOIN r USING (title_id) GROUP BY ALL
"""
