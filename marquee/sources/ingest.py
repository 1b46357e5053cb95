"""Turning raw dumps into the typed catalogue tables.

Normalisation is one projection per table, so it fuses into the scan stage:
no shuffle, no Python, and column pruning still reaches the file reader.
Nothing is dropped, merged or deduplicated; one output row per input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.functions.values import PARSERS
from marquee.sources.schemas import TableSpec


def normalise(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed table from a raw dump whose columns carry the layout's raw names."""
    return raw.select(
        *[PARSERS[f.kind](raw[f.raw]).alias(f.name) for f in spec.fields]
    )


# The same normalisation in DuckDB SQL, as common table expressions over the
# raw dumps registered under their dump names.  Used to check the Spark jobs.
NORMALISED_CATALOG_SQL = r"""
titles AS (
  SELECT NULLIF(NULLIF(tconst, ''), '\N') AS title_id,
         NULLIF(NULLIF(title_type, ''), '\N') AS title_type,
         NULLIF(NULLIF(primary_title, ''), '\N') AS title,
         NULLIF(NULLIF(original_title, ''), '\N') AS original_title,
         CASE is_adult WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS is_adult,
         CASE WHEN regexp_full_match(start_year, '[0-9]{1,9}') THEN CAST(start_year AS INTEGER) END AS start_year,
         CASE WHEN regexp_full_match(end_year, '[0-9]{1,9}') THEN CAST(end_year AS INTEGER) END AS end_year,
         CASE WHEN regexp_full_match(runtime_minutes, '[0-9]{1,9}') THEN CAST(runtime_minutes AS INTEGER) END AS runtime_minutes,
         string_split(NULLIF(NULLIF(genres, ''), '\N'), ',') AS genres
  FROM title_basics),
ratings AS (
  SELECT NULLIF(NULLIF(tconst, ''), '\N') AS title_id,
         CASE WHEN regexp_full_match(average_rating, '([0-9]+\.?[0-9]*|\.[0-9]+)') THEN CAST(average_rating AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(num_votes, '[0-9]{1,9}') THEN CAST(num_votes AS INTEGER) END AS votes
  FROM title_ratings),
episodes AS (
  SELECT NULLIF(NULLIF(tconst, ''), '\N') AS title_id,
         NULLIF(NULLIF(parent_tconst, ''), '\N') AS series_id,
         CASE WHEN regexp_full_match(season_number, '[0-9]{1,9}') THEN CAST(season_number AS INTEGER) END AS season,
         CASE WHEN regexp_full_match(episode_number, '[0-9]{1,9}') THEN CAST(episode_number AS INTEGER) END AS episode
  FROM title_episodes),
aliases AS (
  SELECT NULLIF(NULLIF(title_id, ''), '\N') AS title_id,
         CASE WHEN regexp_full_match(ordering, '[0-9]{1,9}') THEN CAST(ordering AS INTEGER) END AS ordering,
         NULLIF(NULLIF(title, ''), '\N') AS local_title,
         NULLIF(NULLIF(region, ''), '\N') AS region,
         NULLIF(NULLIF(language, ''), '\N') AS language,
         string_split(NULLIF(NULLIF(types, ''), '\N'), ',') AS types,
         string_split(NULLIF(NULLIF(attributes, ''), '\N'), ',') AS attributes,
         CASE is_original_title WHEN '1' THEN TRUE WHEN '0' THEN FALSE END AS is_original
  FROM title_akas),
crew AS (
  SELECT NULLIF(NULLIF(tconst, ''), '\N') AS title_id,
         string_split(NULLIF(NULLIF(directors, ''), '\N'), ',') AS directors,
         string_split(NULLIF(NULLIF(writers, ''), '\N'), ',') AS writers
  FROM title_crew),
credits AS (
  SELECT NULLIF(NULLIF(tconst, ''), '\N') AS title_id,
         CASE WHEN regexp_full_match(ordering, '[0-9]{1,9}') THEN CAST(ordering AS INTEGER) END AS ordering,
         NULLIF(NULLIF(nconst, ''), '\N') AS person_id,
         NULLIF(NULLIF(category, ''), '\N') AS category,
         NULLIF(NULLIF(job, ''), '\N') AS job,
         NULLIF(NULLIF(characters, ''), '\N') AS characters
  FROM title_principals),
people AS (
  SELECT NULLIF(NULLIF(nconst, ''), '\N') AS person_id,
         NULLIF(NULLIF(primary_name, ''), '\N') AS name,
         CASE WHEN regexp_full_match(birth_year, '[0-9]{1,9}') THEN CAST(birth_year AS INTEGER) END AS birth_year,
         CASE WHEN regexp_full_match(death_year, '[0-9]{1,9}') THEN CAST(death_year AS INTEGER) END AS death_year,
         string_split(NULLIF(NULLIF(primary_profession, ''), '\N'), ',') AS professions,
         string_split(NULLIF(NULLIF(known_for_titles, ''), '\N'), ',') AS known_for
  FROM name_basics),
countries AS (
  SELECT NULLIF(NULLIF(country_name, ''), '\N') AS country_name,
         NULLIF(NULLIF(alpha_2, ''), '\N') AS alpha_2,
         CASE WHEN regexp_full_match(country_code, '[0-9]{1,9}') THEN CAST(country_code AS INTEGER) END AS country_code
  FROM country_codes)
"""


def with_catalog(sql: str) -> str:
    """Prefix a DuckDB query over the typed tables with the normalisation CTEs."""
    body = sql.strip()
    if body.upper().startswith("WITH "):
        return "WITH " + NORMALISED_CATALOG_SQL.strip() + ",\n" + body[5:]
    return "WITH " + NORMALISED_CATALOG_SQL.strip() + "\n" + body


def ingest_sql(table: str) -> str:
    """DuckDB query returning one normalised table."""
    return with_catalog(f"SELECT * FROM {table}")
