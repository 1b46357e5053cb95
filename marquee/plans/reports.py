"""The catalogue's main run: stage the dumps, profile the tables, compute
the chosen analyses and write each one to its own CSV folder."""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog, load_catalog_tables
from marquee.plans import credits, genres, people, profile, regions, series, titles
from marquee.sources.sinks import write_csv


def standard_reports(
    subject_name: str, as_of_year: int | None = None
) -> dict[str, Callable[[Catalog], DataFrame]]:
    """The 26 analyses of the main run, in run order, with their parameters."""
    return {
        "top_rated_recent_titles": titles.top_rated_recent_titles,
        "long_high_rated_movies": titles.long_high_rated_movies,
        "good_movies_by_year": titles.good_movies_by_year,
        "top_movies_per_year": titles.top_movies_per_year,
        "least_voted_good_movies_per_year": titles.least_voted_good_movies_per_year,
        "avg_runtime_by_genre": genres.avg_runtime_by_genre,
        "recent_genre_ratings": lambda c: genres.recent_genre_ratings(c, as_of_year=as_of_year),
        "top_movies_per_genre": genres.top_movies_per_genre,
        "best_movie_runtime_per_genre": genres.best_movie_runtime_per_genre,
        "high_rated_movies_by_region": regions.high_rated_movies_by_region,
        "season_summary": series.season_summary,
        "directors_of_actor": lambda c: people.directors_of_actor(c, name=subject_name),
        "collaborators_of_actor": lambda c: people.collaborators_of_actor(c, name=subject_name),
        "frequent_actor_pairs": people.frequent_actor_pairs,
        "top_lead_actors": people.top_lead_actors,
        "most_productive_writers": people.most_productive_writers,
        "directors_of_top_titles": people.directors_of_top_titles,
        "actor_debuts": people.actor_debuts,
        "actors_by_high_rated_movies": people.actors_by_high_rated_movies,
        "titles_per_person": people.titles_per_person,
        "character_word_search": credits.character_word_search,
        "participants_with_title_totals": credits.participants_with_title_totals,
        "credit_rank_in_title": credits.credit_rank_in_title,
        "titles_without_writers": credits.titles_without_writers,
        "director_coverage": credits.director_coverage,
        "credits_per_title": credits.credits_per_title,
    }


def _chosen(reports: dict[str, Callable[[Catalog], DataFrame]], names: Sequence[str] | None) -> list[str]:
    """``names``, or all reports if None; raises a ValueError if one doesn't exist."""
    unknown = [n for n in names or () if n not in reports]
    if unknown:
        raise ValueError(f"unknown reports: {unknown}")
    return list(reports if names is None else names)


def export_reports(
    cat: Catalog,
    output_dir: str,
    reports: dict[str, Callable[[Catalog], DataFrame]],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Compute each named report once and write it to ``<output_dir>/<name>``
    as headed CSV, replacing any earlier folder of that name.

    The written row count is observed during the write itself, so a report is
    never computed a second time just to count it.  Returns one row per
    report: ``report_name``, ``row_count``.
    """
    written = []
    for name in _chosen(reports, names):
        observed = Observation(f"rows_{name}")
        df = reports[name](cat).observe(observed, F.count(F.lit(1)).alias("rows"))
        write_csv(df, os.path.join(output_dir, name))
        written.append((name, int(observed.get["rows"])))
    spark = cat.titles.sparkSession
    return spark.createDataFrame(written, "report_name string, row_count bigint")


def catalog_report_run(
    spark: SparkSession,
    dump_dir: str,
    output_dir: str,
    stage_dir: str,
    reports: dict[str, Callable[[Catalog], DataFrame]],
    names: Sequence[str] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """The main run end to end.

    1. Read the eight dumps with fixed layouts, normalise them and stage the
       typed tables as Parquet in ``stage_dir`` (parsing happens once).
    2. Profile the seven tables and store the profile in
       ``<output_dir>/catalog_profile``.
    3. Compute each chosen report from the staged tables and write it as CSV.

    Every output is written with overwrite, so a rerun after a stop replaces
    all of them completely.
    """
    load_catalog_tables(spark, dump_dir, stage_dir, fmt)
    cat = Catalog.from_stage(spark, stage_dir)
    profile.write_profile(cat, os.path.join(output_dir, "catalog_profile"))
    return export_reports(cat, output_dir, reports, names)


def delivered_dataset_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    reports: dict[str, Callable[[Catalog], DataFrame]],
    names: Sequence[str] | None = None,
) -> DataFrame:
    """The main run over the dataset's text files under their delivered names.

    Writes the typed tables to ``<output_dir>/tables``, the profile to
    ``<output_dir>/catalog_profile`` and each chosen report to
    ``<output_dir>/<report>``; a rerun replaces them.  Returns ``kind`` (table or
    report), ``name`` and ``row_count``.  A missing file or an unknown report is an
    error, raised before anything is written.
    """
    names, tables = _chosen(reports, names), os.path.join(output_dir, "tables")
    loaded = load_catalog_tables(spark, input_dir, tables, fmt="delivered")
    cat = Catalog.from_stage(spark, tables)
    profile.write_profile(cat, os.path.join(output_dir, "catalog_profile"))
    written = export_reports(cat, output_dir, reports, names)
    return loaded.select(F.lit("table").alias("kind"), F.col("table_name").alias("name"), "row_count").unionByName(
        written.select(F.lit("report").alias("kind"), F.col("report_name").alias("name"), "row_count")
    )
