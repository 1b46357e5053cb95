"""Localised titles: regions, languages and title search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.text import contains_ignoring_case
from marquee.plans.common import movies


def high_rated_movies_by_region(cat: Catalog, *, min_rating: float = 7.0, distinct_titles: bool = False) -> DataFrame:
    """Per region: localised-title rows of movies rated above ``min_rating``
    (two aliases in one region count twice), their mean rating, and the
    country name (NULL for codes missing from the lookup).  With
    ``distinct_titles`` each movie counts once per region instead.

    Aggregating before the lookup join keeps that join at one row per region.
    """
    good = (
        movies(cat.titles)
        .select("title_id")
        .join(cat.ratings.where(F.col("rating") > min_rating).select("title_id", "rating"), "title_id")
    )
    aliases = cat.aliases.where(F.col("region").isNotNull()).select("title_id", "region")
    if distinct_titles:
        aliases = aliases.distinct()
    per_region = (
        aliases.join(good, "title_id")
        .groupBy("region")
        .agg(F.count(F.lit(1)).alias("movie_count"), F.avg("rating").alias("average_rating"))
    )
    names = cat.countries.select(F.col("alpha_2").alias("region"), "country_name")
    return (
        per_region.join(names, "region", "left")
        .select("region", "country_name", "movie_count", "average_rating")
        .orderBy(F.col("movie_count").desc())
    )


HIGH_RATED_MOVIES_BY_REGION_SQL = """
SELECT a.region, c.country_name, a.movie_count, a.average_rating FROM (
  SELECT al.region, count(*) AS movie_count, avg(r.rating) AS average_rating
  FROM aliases al JOIN titles t ON al.title_id = t.title_id
  JOIN ratings r ON t.title_id = r.title_id
  WHERE t.title_type = 'movie' AND r.rating > 7.0 AND al.region IS NOT NULL
  GROUP BY al.region) a
LEFT JOIN countries c ON c.alpha_2 = a.region
ORDER BY a.movie_count DESC
"""


def region_language_alias_counts(cat: Catalog) -> DataFrame:
    """Localised-title rows and distinct titles per (region, language); NULL is a value."""
    per_title = cat.aliases.groupBy("region", "language", "title_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_title.groupBy("region", "language").agg(
        F.sum("_n").alias("alias_rows"), F.count("title_id").alias("titles")
    )


REGION_LANGUAGE_ALIAS_COUNTS_SQL = """
SELECT region, language, count(*) AS alias_rows, count(DISTINCT title_id) AS titles
FROM aliases GROUP BY region, language
"""


def title_region_reach(cat: Catalog) -> DataFrame:
    """Per known title with localised titles: alias rows, distinct regions and
    the regions that the country lookup knows."""
    known = cat.countries.select(F.col("alpha_2").alias("region"), F.lit(True).alias("_known")).distinct()
    per_region = (
        cat.aliases.groupBy("title_id", "region")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(known, "region", "left")
    )
    per_title = per_region.groupBy("title_id").agg(
        F.sum("_n").alias("alias_rows"),
        F.count("region").alias("regions"),
        F.count(F.when(F.col("_known"), F.lit(1))).alias("known_regions"),
    )
    return cat.titles.select("title_id", "title").join(per_title, "title_id").select(
        "title_id", "title", "alias_rows", "regions", "known_regions"
    )


TITLE_REGION_REACH_SQL = """
SELECT t.title_id, t.title, count(*) AS alias_rows, count(DISTINCT a.region) AS regions,
       count(DISTINCT CASE WHEN a.region IN (SELECT alpha_2 FROM countries) THEN a.region END) AS known_regions
FROM titles t JOIN aliases a ON t.title_id = a.title_id
GROUP BY t.title_id, t.title
"""


def localised_title_search(cat: Catalog, *, q: str) -> DataFrame:
    """Distinct (title_id, matched_text) whose primary or localised title
    contains ``q`` ignoring letter case."""
    texts = cat.titles.select("title_id", F.col("title").alias("matched_text")).unionByName(
        cat.aliases.select("title_id", F.col("local_title").alias("matched_text"))
    )
    return texts.where(contains_ignoring_case(F.col("matched_text"), q)).distinct()


LOCALISED_TITLE_SEARCH_SQL = """
SELECT DISTINCT title_id, matched_text FROM (
  SELECT title_id, title AS matched_text FROM titles
  UNION ALL SELECT title_id, local_title FROM aliases)
WHERE contains(lower(matched_text), lower('lantern'))
"""


def title_language_coverage(cat: Catalog) -> DataFrame:
    """Per known title with localised titles: its distinct languages (sorted),
    how many, and whether one of its localised titles is the original."""
    per_language = cat.aliases.groupBy("title_id", "language").agg(
        F.max(F.coalesce("is_original", F.lit(False))).alias("_orig")
    )
    per_title = per_language.groupBy("title_id").agg(
        F.array_sort(F.collect_list("language")).alias("languages"),
        F.count("language").alias("language_count"),
        F.max("_orig").alias("has_original"),
    )
    return cat.titles.select("title_id", "title").join(per_title, "title_id").select(
        "title_id", "title", "languages", "language_count", "has_original"
    )


TITLE_LANGUAGE_COVERAGE_SQL = """
SELECT t.title_id, t.title,
       list_sort(coalesce(list(DISTINCT a.language) FILTER (WHERE a.language IS NOT NULL), []::VARCHAR[])) AS languages,
       count(DISTINCT a.language) AS language_count,
       bool_or(coalesce(a.is_original, FALSE)) AS has_original
FROM titles t JOIN aliases a ON a.title_id = t.title_id
GROUP BY t.title_id, t.title
"""
