"""Selections shared by several analyses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog

MOVIE = "movie"


def movies(titles: DataFrame) -> DataFrame:
    """Titles whose type is exactly ``movie``."""
    return titles.where(F.col("title_type") == MOVIE)


def movie_ids(titles: DataFrame) -> DataFrame:
    return movies(titles).select("title_id")


def movie_people(cat: Catalog) -> DataFrame:
    """Each person credited on a movie, in any category: ``title_id, person_id``."""
    credited = cat.credits.where("person_id is not null").select("title_id", "person_id")
    # The join has already dealt the rows by title, so repeats are dropped where they lie.
    return credited.join(movie_ids(cat.titles), "title_id", "left_semi").distinct()


def with_category(credits: DataFrame, categories: Iterable[str]) -> DataFrame:
    cats = list(categories)
    if len(cats) == 1:
        return credits.where(F.col("category") == cats[0])
    return credits.where(F.col("category").isin(cats))


def named(df: DataFrame, people: DataFrame, key: str = "person_id") -> DataFrame:
    """Attach ``name`` from people, dropping ids that people does not know."""
    names = people.select(F.col("person_id").alias(key), "name")
    return df.join(names, key)
