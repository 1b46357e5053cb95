"""Publishing the catalogue to others: cleaned tables, and one document per title."""

from __future__ import annotations

import os
import time
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.session import materialize

# Per checked table, the faults of its references: the column, and the table and key it must be in.
REFERENCES = {
    "ratings": {"unknown_title": ("title_id", "titles", "title_id")},
    "episodes": {"unknown_title": ("title_id", "titles", "title_id"), "unknown_series": ("series_id", "titles", "title_id")},
    "aliases": {"unknown_title": ("title_id", "titles", "title_id")},
    "crew": {"unknown_title": ("title_id", "titles", "title_id")},
    "credits": {"unknown_title": ("title_id", "titles", "title_id"), "unknown_person": ("person_id", "people", "person_id")},
}
RELATED_ID = {"episodes": "series_id", "credits": "person_id"}
#: Up to so many unknown ids (some 60 MB) are sent to the rows, rather than all rows to the ids.
FEW_UNKNOWN = 1_000_000


def checked_rows(cat: Catalog, table: str) -> DataFrame:
    """Each different row of a table once, with its ``copies`` and the ``faults`` of its references.

    References are compared as distinct values, so a title or person that holds
    a large share of the rows is looked up once.  Only the unknown ones meet the rows,
    which stay where they are if those are few.
    """
    df, marks = cat.table(table), []
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    for fault, (column, parent, key) in sorted(REFERENCES[table].items()):
        known = cat.table(parent).select(F.col(key).alias(column))
        unknown = materialize(df.select(column).where(F.col(column).isNotNull()).distinct().join(known, column, "left_anti"))
        few = unknown.count() <= FEW_UNKNOWN
        unknown = unknown.withColumn(fault, F.lit(fault))
        rows = rows.join(F.broadcast(unknown) if few else unknown, column, "left")
        marks.append(fault)
    return rows.select(*df.columns, "copies", F.array_compact(F.array(*marks)).alias("faults"))


def publish_clean_catalog(cat: Catalog, path: str) -> DataFrame:
    """Publish the catalogue without faulty rows, and those rows with their faults beside it.

    A row is faulty if it names a title, series or person that the catalogue
    doesn't have, and all but one of equal rows are repeats.  NULL references are
    no fault, and ids inside lists aren't checked.  Titles and people are published whole.

    Every run writes a new edition under ``path``.  An edition becomes the current one in a
    single step after all its tables are complete, so readers never see clean tables of
    one run beside faulty rows of another, and an interrupted run changes nothing for them.
    Read it with :func:`published_table` and :func:`quarantined_rows`, which this returns.
    """
    spark, edition = cat.titles.sparkSession, uuid4().hex
    for table in ("titles", "people"):
        cat.table(table).write.parquet(os.path.join(path, edition, table))
    for table in REFERENCES:
        rows = checked_rows(cat, table).persist()
        sound = F.size("faults") == 0
        rows.where(sound).drop("copies", "faults").write.parquet(os.path.join(path, edition, table))
        repeats = F.explode(F.sequence(F.lit(2), "copies"))
        repeated = rows.where("copies > 1").select("*", repeats.alias("copy")).withColumn("faults", F.array_insert("faults", 1, F.lit("repeat")))
        faulty = rows.where(~sound).unionByName(repeated.drop("copy")).drop("copies")
        faulty.write.parquet(os.path.join(path, edition, "quarantine", table))
        rows.unpersist()
    current = spark.createDataFrame([(edition, time.time_ns())], "edition string, published_at long")
    current.coalesce(1).write.mode("append").parquet(os.path.join(path, "editions"))
    return quarantined_rows(spark, path)


def _current(spark: SparkSession, path: str) -> str:
    editions = spark.read.parquet(os.path.join(path, "editions"))
    return os.path.join(path, editions.agg(F.max_by("edition", "published_at")).first()[0])


def published_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One clean table of the current edition."""
    return spark.read.parquet(os.path.join(_current(spark, path), table))


def quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """The current edition's faulty rows: ``table_name, title_id, ordering, related_id, faults``.

    Whole rows are kept per table in the edition's ``quarantine`` folder.
    """
    folder = os.path.join(_current(spark, path), "quarantine")

    def rows(table: str) -> DataFrame:
        df = spark.read.parquet(os.path.join(folder, table))
        ordering = F.col("ordering") if "ordering" in df.columns else F.lit(None).cast("int").alias("ordering")
        related = F.col(RELATED_ID[table]) if table in RELATED_ID else F.lit(None).cast("string")
        return df.select(F.lit(table).alias("table_name"), "title_id", ordering, related.alias("related_id"), "faults")

    return reduce(DataFrame.unionByName, map(rows, REFERENCES))


PUBLISH_CLEAN_CATALOG_SQL = """
SELECT table_name, title_id, ordering, related_id,
       [fault FOR fault IN [CASE WHEN copy > 1 THEN 'repeat' END,
                    CASE WHEN table_name = 'credits' AND related_id NOT IN (SELECT person_id FROM people WHERE person_id IS NOT NULL) THEN 'unknown_person' END,
                    CASE WHEN table_name = 'episodes' AND related_id NOT IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL) THEN 'unknown_series' END,
                    CASE WHEN title_id NOT IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL) THEN 'unknown_title' END]
        IF fault IS NOT NULL] AS faults
FROM (SELECT 'ratings' AS table_name, title_id, NULL::INTEGER AS ordering, NULL::VARCHAR AS related_id,
             row_number() OVER (PARTITION BY title_id, rating, votes) AS copy FROM ratings
      UNION ALL
      SELECT 'episodes', title_id, NULL, series_id, row_number() OVER (PARTITION BY title_id, series_id, season, episode) FROM episodes
      UNION ALL
      SELECT 'aliases', title_id, ordering, NULL,
             row_number() OVER (PARTITION BY title_id, ordering, local_title, region, language, types, attributes, is_original) FROM aliases
      UNION ALL
      SELECT 'crew', title_id, NULL, NULL, row_number() OVER (PARTITION BY title_id, directors, writers) FROM crew
      UNION ALL
      SELECT 'credits', title_id, ordering, person_id,
             row_number() OVER (PARTITION BY title_id, ordering, person_id, category, job, characters) FROM credits)
WHERE len(faults) > 0
"""


def nested_titles(cat: Catalog) -> DataFrame:
    """One nested row per title, of any type.

    Besides the title's own values, its rating and its place in a series, a row holds
    ``directors``, ``writers``, ``credits`` and ``local_titles``: every different entry
    once, sorted by its fields from left to right, NULL first.  A list without entries is
    empty.  People and countries that the catalogue doesn't know have a NULL name.
    """
    names = cat.people.select("person_id", "name")
    countries = cat.countries.select(F.col("alpha_2").alias("region"), "country_name").where("region is not null")

    def crew(role: str) -> DataFrame:
        ids = cat.crew.select("title_id", F.explode(role).alias("person_id"))
        return ids.join(names, "person_id", "left").select("title_id", F.struct("person_id", "name").alias(role))

    credit = F.struct("ordering", "person_id", "name", "category", "job", "characters")
    local_title = F.struct("ordering", "local_title", "region", "country_name", "language")
    children = [
        crew("directors"),
        crew("writers"),
        cat.credits.join(names, "person_id", "left").select("title_id", credit.alias("credits")),
        cat.aliases.join(countries, "region", "left").select("title_id", local_title.alias("local_titles")),
    ]
    lists = ("directors", "writers", "credits", "local_titles")
    # All lists of a title are built in one grouping: each child row fills one of four columns.
    entries = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), children)
    nested = entries.where("title_id is not null").groupBy("title_id").agg(*(F.sort_array(F.collect_set(c)).alias(c) for c in lists))
    found = cat.titles.select("title_id", "title_type", "title", "start_year", "genres")
    for other in (cat.ratings, cat.episodes, nested):
        found = found.join(other, "title_id", "left")

    def filled(column: str) -> Column:
        return F.coalesce(column, F.array().cast(nested.schema[column].dataType)).alias(column)

    own = ("title_id", "title_type", "title", "start_year", "genres", "rating", "votes", "series_id", "season", "episode")
    return found.select(*own, *map(filled, lists))


def title_documents(cat: Catalog, path: str) -> DataFrame:
    """Write :func:`nested_titles` to the folder ``path`` as JSON, one document per line, and read them back.

    Earlier documents there are replaced.
    """
    documents = nested_titles(cat)
    documents.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return documents.sparkSession.read.schema(documents.schema).json(path)


NESTED_TITLES_SQL = """
WITH director AS (
  SELECT title_id, list(struct_pack(person_id, name) ORDER BY person_id NULLS FIRST, name NULLS FIRST) AS directors
  FROM (SELECT DISTINCT c.title_id, c.person_id, p.name
        FROM (SELECT title_id, unnest(directors) AS person_id FROM crew) c LEFT JOIN people p USING (person_id)) GROUP BY title_id),
writer AS (
  SELECT title_id, list(struct_pack(person_id, name) ORDER BY person_id NULLS FIRST, name NULLS FIRST) AS writers
  FROM (SELECT DISTINCT c.title_id, c.person_id, p.name
        FROM (SELECT title_id, unnest(writers) AS person_id FROM crew) c LEFT JOIN people p USING (person_id)) GROUP BY title_id),
credit AS (
  SELECT title_id, list(struct_pack(ordering, person_id, name, category, job, characters)
                        ORDER BY ordering NULLS FIRST, person_id NULLS FIRST, name NULLS FIRST, category NULLS FIRST, job NULLS FIRST, characters NULLS FIRST) AS credits
  FROM (SELECT DISTINCT c.*, p.name FROM credits c LEFT JOIN people p USING (person_id)) GROUP BY title_id),
alias AS (
  SELECT title_id, list(struct_pack(ordering, local_title, region, country_name, language)
                        ORDER BY ordering NULLS FIRST, local_title NULLS FIRST, region NULLS FIRST, country_name NULLS FIRST, language NULLS FIRST) AS local_titles
  FROM (SELECT DISTINCT a.title_id, a.ordering, a.local_title, a.region, c.country_name, a.language
        FROM aliases a LEFT JOIN countries c ON c.alpha_2 = a.region) GROUP BY title_id)
SELECT t.title_id, t.title_type, t.title, t.start_year, t.genres, r.rating, r.votes, e.series_id, e.season, e.episode,
       coalesce(directors, []) AS directors, coalesce(writers, []) AS writers, coalesce(credits, []) AS credits, coalesce(local_titles, []) AS local_titles
FROM titles t LEFT JOIN ratings r USING (title_id) LEFT JOIN episodes e USING (title_id)
LEFT JOIN director USING (title_id) LEFT JOIN writer USING (title_id) LEFT JOIN credit USING (title_id) LEFT JOIN alias USING (title_id)
"""
