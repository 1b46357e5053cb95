"""Ready-to-run jobs: each takes ``(spark, dump_dir)`` and returns a DataFrame.

``dump_dir`` holds the raw dumps as ``<dump>.parquet`` files (see
``marquee.sources.schemas`` for the dump names).  Each job normalises the
dumps lazily and runs one analysis with the standard run's parameters,
:data:`STANDARD_RUN`; call the analysis functions in ``marquee.plans``
directly to choose other parameters.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from marquee.catalog import Catalog, load_catalog_tables
from marquee.plans import (
    credits,
    genres,
    model,
    network,
    people,
    profile,
    publishing,
    quality,
    regions,
    reports,
    search,
    series,
    sketches,
    teams,
    titles,
)
from marquee.session import run_path, work_path
from marquee.sources.raw import read_raw_dumps
from marquee.sources.sinks import read_csv, write_csv
from marquee.streaming import jobs as streams


@dataclass(frozen=True)
class RunSettings:
    """Parameters of the standard catalogue run.

    ``subject_name`` is the person the actor-centred reports follow,
    ``subject_id`` the person whose filmography is listed, ``as_of_year`` the
    year the recent-genre report counts back from, ``search_text`` the
    text the title search looks for, and ``searches`` the batch that the ranked
    search answers.
    """

    subject_name: str = "Dorren Valecourt"
    subject_id: str = "nm0000007"
    as_of_year: int = 2025
    search_text: str = "lantern"
    searches: tuple[str, ...] = ("Morning Lantern", "episode 12", "the redux")


STANDARD_RUN = RunSettings()

Job = Callable[[SparkSession, str], DataFrame]


def catalog_job(analysis: Callable[..., DataFrame], **params) -> Job:
    """Wrap ``analysis(catalog, **params)`` as a job over a dump folder."""

    def run(spark: SparkSession, dump_dir: str) -> DataFrame:
        return analysis(Catalog.from_dumps(spark, dump_dir), **params)

    run.__name__ = analysis.__name__
    run.__qualname__ = analysis.__name__
    run.__doc__ = analysis.__doc__
    return run


# Titles and years
top_rated_recent_titles = catalog_job(titles.top_rated_recent_titles)
long_high_rated_movies = catalog_job(titles.long_high_rated_movies)
good_movies_by_year = catalog_job(titles.good_movies_by_year)
top_movies_per_year = catalog_job(titles.top_movies_per_year)
least_voted_good_movies_per_year = catalog_job(titles.least_voted_good_movies_per_year)
movie_ids_after_year = catalog_job(titles.movie_ids_after_year)
unrated_titles_by_type = catalog_job(titles.unrated_titles_by_type)
titles_by_decade_and_type = catalog_job(titles.titles_by_decade_and_type)
rating_histogram = catalog_job(titles.rating_histogram)
catalog_totals_by_level = catalog_job(titles.catalog_totals_by_level)

# Genres
avg_runtime_by_genre = catalog_job(genres.avg_runtime_by_genre)
recent_genre_ratings = catalog_job(genres.recent_genre_ratings, as_of_year=STANDARD_RUN.as_of_year)
top_movies_per_genre = catalog_job(genres.top_movies_per_genre)
best_movie_runtime_per_genre = catalog_job(genres.best_movie_runtime_per_genre)
genre_year_ratings = catalog_job(genres.genre_year_ratings)
genre_pair_cooccurrence = catalog_job(genres.genre_pair_cooccurrence)
approx_runtime_quantiles_by_genre = catalog_job(genres.approx_runtime_quantiles_by_genre)

# Regions and localised titles
high_rated_movies_by_region = catalog_job(regions.high_rated_movies_by_region)
region_language_alias_counts = catalog_job(regions.region_language_alias_counts)
title_region_reach = catalog_job(regions.title_region_reach)
localised_title_search = catalog_job(regions.localised_title_search, q=STANDARD_RUN.search_text)
title_language_coverage = catalog_job(regions.title_language_coverage)

# Series
season_summary = catalog_job(series.season_summary)
series_overview = catalog_job(series.series_overview)
season_rating_change = catalog_job(series.season_rating_change)
episode_numbering_issues = catalog_job(series.episode_numbering_issues)
series_cast_regulars = catalog_job(series.series_cast_regulars)
series_airing_gaps = catalog_job(series.series_airing_gaps)
concurrent_series = catalog_job(series.concurrent_series)

# People
person_id_by_name = catalog_job(people.person_id_by_name, name=STANDARD_RUN.subject_name)
actor_filmography = catalog_job(people.actor_filmography, person_id=STANDARD_RUN.subject_id)
directors_of_actor = catalog_job(people.directors_of_actor, name=STANDARD_RUN.subject_name)
collaborators_of_actor = catalog_job(people.collaborators_of_actor, name=STANDARD_RUN.subject_name)
frequent_actor_pairs = catalog_job(people.frequent_actor_pairs)
top_lead_actors = catalog_job(people.top_lead_actors)
most_productive_writers = catalog_job(people.most_productive_writers)
directors_of_top_titles = catalog_job(people.directors_of_top_titles)
actor_debuts = catalog_job(people.actor_debuts)
actors_by_high_rated_movies = catalog_job(people.actors_by_high_rated_movies)
titles_per_person = catalog_job(people.titles_per_person)
top_people_per_category = catalog_job(people.top_people_per_category)
person_decade_activity = catalog_job(people.person_decade_activity)
person_career_summary = catalog_job(people.person_career_summary)
director_track_record = catalog_job(people.director_track_record)
age_at_first_credit = catalog_job(people.age_at_first_credit)
namesake_groups = catalog_job(people.namesake_groups)
known_for_resolved = catalog_job(people.known_for_resolved)
director_writer_pairs = catalog_job(people.director_writer_pairs)
director_actor_pairs = catalog_job(people.director_actor_pairs)
collaborator_counts = catalog_job(people.collaborator_counts)
person_genre_affinity = catalog_job(people.person_genre_affinity)

# Credits
character_word_search = catalog_job(credits.character_word_search)
participants_with_title_totals = catalog_job(credits.participants_with_title_totals)
credit_rank_in_title = catalog_job(credits.credit_rank_in_title)
titles_without_writers = catalog_job(credits.titles_without_writers)
director_coverage = catalog_job(credits.director_coverage)
title_credit_completeness = catalog_job(credits.title_credit_completeness)
movie_team_track_record = catalog_job(credits.movie_team_track_record)
credits_per_title = catalog_job(credits.credits_per_title)
career_rating_changes = catalog_job(credits.career_rating_changes)


# Ingest: the typed tables themselves
def _table_job(table: str) -> Job:
    def run(spark: SparkSession, dump_dir: str) -> DataFrame:
        return Catalog.from_dumps(spark, dump_dir).table(table)

    run.__name__ = f"ingest_{table}"
    run.__qualname__ = run.__name__
    run.__doc__ = f"The typed {table} table normalised from its raw dump."
    return run


ingest_titles = _table_job("titles")
ingest_ratings = _table_job("ratings")
ingest_episodes = _table_job("episodes")
ingest_aliases = _table_job("aliases")
ingest_crew = _table_job("crew")
ingest_credits = _table_job("credits")
ingest_people = _table_job("people")
ingest_countries = _table_job("countries")


# Profiling
profile_shape = catalog_job(profile.profile_shape)
profile_numeric = catalog_job(profile.profile_numeric)
profile_missing = catalog_job(profile.profile_missing)
profile_cardinality = catalog_job(profile.profile_cardinality)
approx_profile_cardinality = catalog_job(profile.approx_profile_cardinality)


def profile_catalog(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Profile all seven tables in one run and store the profile as a table."""
    path = run_path(spark, "profile")
    return profile.write_profile(Catalog.from_dumps(spark, dump_dir), path)


# Data quality
referential_integrity_report = catalog_job(quality.referential_integrity_report)
crew_credit_consistency = catalog_job(quality.crew_credit_consistency)


def profile_table(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Profile of one analysis result, the career summary of every person."""
    return profile.profile_table(people.person_career_summary(Catalog.from_dumps(spark, dump_dir)))


def unparsable_value_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Per typed raw column: missing fields, unparsable fields, smallest bad text."""
    return quality.unparsable_value_report(read_raw_dumps(spark, dump_dir))


def credit_duplicate_report(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Raw credit rows delivered more than once, with their number of copies."""
    return quality.credit_duplicate_report(read_raw_dumps(spark, dump_dir)["title_principals"])


# Staging, sinks and the main run
def load_catalog(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stage the eight typed tables as Parquet; one row per table with its rows."""
    stage = run_path(spark, "catalog")
    return load_catalog_tables(spark, dump_dir, stage)


def sink_csv(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Write the titles table as headed CSV and read the folder back."""
    titles_df = Catalog.from_dumps(spark, dump_dir).titles
    path = run_path(spark, "titles_csv")
    write_csv(titles_df, path)
    return read_csv(spark, path, titles_df.schema)


def export_reports(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Stage the catalogue once, then write all 26 standard reports as CSV."""
    stage = run_path(spark, "catalog")
    load_catalog_tables(spark, dump_dir, stage)
    return reports.export_reports(
        Catalog.from_stage(spark, stage),
        run_path(spark, "reports"),
        reports.standard_reports(STANDARD_RUN.subject_name, STANDARD_RUN.as_of_year),
    )


def catalog_report_run(spark: SparkSession, dump_dir: str) -> DataFrame:
    """The main run: stage, profile and write all 26 standard reports."""
    return reports.catalog_report_run(
        spark,
        dump_dir,
        run_path(spark, "report_run"),
        run_path(spark, "report_run_stage"),
        reports.standard_reports(STANDARD_RUN.subject_name, STANDARD_RUN.as_of_year),
    )


# Publishing and search
def publish_clean_catalog(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Publish the catalogue without repeats and rows with unknown references; returns those rows with their faults."""
    return publishing.publish_clean_catalog(Catalog.from_dumps(spark, dump_dir), run_path(spark, "clean_catalog"))


def title_documents(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Write one nested JSON document per title."""
    return publishing.title_documents(Catalog.from_dumps(spark, dump_dir), run_path(spark, "title_documents"))


def ranked_title_search(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Index all titles and localised titles, and answer the standard run's searches."""
    return search.ranked_title_search(Catalog.from_dumps(spark, dump_dir), run_path(spark, "title_index"), STANDARD_RUN.searches)


# The collaboration network
collaboration_distance = catalog_job(network.collaboration_distance, name=STANDARD_RUN.subject_name)
collaboration_components = catalog_job(network.collaboration_components)
person_rank = catalog_job(network.person_rank)
similar_titles_by_cast = catalog_job(network.similar_titles_by_cast)
collaborator_recommendation = catalog_job(network.collaborator_recommendation)
recurring_trios = catalog_job(teams.recurring_trios)
collaboration_communities = catalog_job(teams.collaboration_communities)

# Learning
rating_model = catalog_job(model.rating_model)
title_clustering = catalog_job(model.title_clustering)

# Approximate answers
approx_distinct_titles_per_person = catalog_job(sketches.approx_distinct_titles_per_person)
approx_frequent_people = catalog_job(sketches.approx_frequent_people)


# Streaming: the dump folder is watched for files of the dump.  Each job keeps
# its table and checkpoint under the shared folder, per application, so a
# rerun within the application resumes where it stopped and a new application
# starts from a clean state.  Call marquee.streaming.jobs directly to choose
# long-lived folders.
def _stream_root(spark: SparkSession, purpose: str, dump_dir: str) -> tuple[str, str]:
    return streams.stream_paths(
        work_path(spark, purpose, os.path.abspath(dump_dir), spark.sparkContext.applicationId)
    )


def stream_ingest_credits(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Append arriving credit rows, normalised, to the staged credits table exactly once."""
    table, checkpoint = _stream_root(spark, "stream_ingest_credits", dump_dir)
    return streams.ingest_credits_stream(spark, dump_dir, table, checkpoint)


def stream_credits_per_title(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Keep credit rows per known title current while credits stream in."""
    table, checkpoint = _stream_root(spark, "stream_credits_per_title", dump_dir)
    titles_df = Catalog.from_dumps(spark, dump_dir).titles
    return streams.credits_per_title_stream(spark, dump_dir, titles_df, table, checkpoint)


def stream_titles_per_person(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Keep each person's distinct credited titles current while credits stream in."""
    table, checkpoint = _stream_root(spark, "stream_titles_per_person", dump_dir)
    return streams.titles_per_person_stream(spark, dump_dir, table, checkpoint)


def stream_good_movies_by_year(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Keep yearly counts of movies rated above 7 current while ratings stream in."""
    table, checkpoint = _stream_root(spark, "stream_good_movies_by_year", dump_dir)
    titles_df = Catalog.from_dumps(spark, dump_dir).titles
    return streams.good_movies_by_year_stream(spark, dump_dir, titles_df, table, checkpoint)


# What the staging and export jobs return, stated in DuckDB SQL over the raw
# dumps (see marquee.sources.ingest.with_catalog for the typed tables).
LOAD_CATALOG_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
    for name in ("titles", "ratings", "episodes", "aliases", "crew", "credits", "people", "countries")
)

SINK_CSV_SQL = "SELECT * FROM titles"


def _report_counts_sql() -> str:
    modules = (titles, genres, regions, series, people, credits)
    parts = []
    for name in reports.standard_reports(STANDARD_RUN.subject_name, STANDARD_RUN.as_of_year):
        sql = next(getattr(m, name.upper() + "_SQL") for m in modules if hasattr(m, name.upper() + "_SQL"))
        parts.append(f"SELECT '{name}' AS report_name, count(*) AS row_count FROM ({sql.strip()})")
    return "\nUNION ALL\n".join(parts)


EXPORT_REPORTS_SQL = _report_counts_sql()
