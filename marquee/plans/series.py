"""Series, seasons and episodes.

A few long-running shows hold most episodes, so every per-series result is
aggregated in two levels: first per (series, season) or per episode, which
Spark pre-aggregates in each task before the shuffle, then per series over
the already small intermediate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.ratings import half_up_two_decimals, rating_tenths
from marquee.operators.pairs import member_pairs
from marquee.operators.topk import top_k_per_group


def season_summary(cat: Catalog) -> DataFrame:
    """Per series and season (NULL season is a group): all episodes, and the
    mean of the rated ones rounded half up to two decimals; the series title
    is attached after aggregating (NULL when the series is unknown)."""
    r = cat.ratings.select("title_id", "rating", rating_tenths(F.col("rating")).alias("_tenths"))
    per_season = (
        cat.episodes.select("title_id", "series_id", "season")
        .join(r, "title_id", "left")
        .groupBy("series_id", "season")
        .agg(
            F.count(F.lit(1)).alias("total_episodes"),
            F.count("rating").alias("_n"),
            F.sum("_tenths").alias("_t"),
        )
    )
    titles = cat.titles.select(F.col("title_id").alias("series_id"), "title")
    return (
        per_season.join(titles, "series_id", "left")
        .select(
            "series_id",
            "title",
            "season",
            "total_episodes",
            half_up_two_decimals(F.col("_t"), F.col("_n")).alias("avg_season_rating"),
        )
        .orderBy(F.col("series_id").asc_nulls_last(), F.col("season").asc_nulls_last())
    )


SEASON_SUMMARY_SQL = """
SELECT s.series_id, t.title, s.season, s.total_episodes,
       CASE WHEN s.n > 0 THEN ((20 * s.tt + s.n) // (2 * s.n)) / 100.0 END AS avg_season_rating
FROM (SELECT e.series_id, e.season, count(*) AS total_episodes, count(r.rating) AS n,
             sum(CAST(round(r.rating * 10) AS BIGINT)) AS tt
      FROM episodes e LEFT JOIN ratings r ON e.title_id = r.title_id
      GROUP BY e.series_id, e.season) s
LEFT JOIN titles t ON t.title_id = s.series_id
ORDER BY s.series_id NULLS LAST, s.season NULLS LAST
"""


def series_overview(cat: Catalog) -> DataFrame:
    """One row per series: seasons, episodes, rated episodes, mean episode
    rating and the span of its episodes' start years."""
    r = cat.ratings.select("title_id", F.lit(True).alias("_rated"), "rating")
    y = cat.titles.select("title_id", F.col("start_year").alias("_year"))
    per_season = (
        cat.episodes.select("title_id", "series_id", "season")
        .join(r, "title_id", "left")
        .join(y, "title_id", "left")
        .groupBy("series_id", "season")
        .agg(
            F.count(F.lit(1)).alias("_episodes"),
            F.count("_rated").alias("_rated_episodes"),
            F.sum("rating").alias("_rating_sum"),
            F.count("rating").alias("_rating_n"),
            F.min("_year").alias("_first"),
            F.max("_year").alias("_last"),
        )
    )
    per_series = per_season.groupBy("series_id").agg(
        F.count("season").alias("seasons"),
        F.sum("_episodes").alias("episodes"),
        F.sum("_rated_episodes").alias("rated_episodes"),
        F.try_divide(F.sum("_rating_sum"), F.sum("_rating_n")).alias("avg_rating"),
        F.min("_first").alias("first_year"),
        F.max("_last").alias("last_year"),
    )
    titles = cat.titles.select(F.col("title_id").alias("series_id"), "title")
    return per_series.join(titles, "series_id", "left").select(
        "series_id", "title", "seasons", "episodes", "rated_episodes", "avg_rating", "first_year", "last_year"
    )


SERIES_OVERVIEW_SQL = """
SELECT e.series_id, s.title, count(DISTINCT e.season) AS seasons, count(*) AS episodes,
       count(r.title_id) AS rated_episodes, avg(r.rating) AS avg_rating,
       min(t.start_year) AS first_year, max(t.start_year) AS last_year
FROM episodes e
LEFT JOIN ratings r ON e.title_id = r.title_id
LEFT JOIN titles t ON e.title_id = t.title_id
LEFT JOIN titles s ON s.title_id = e.series_id
GROUP BY e.series_id, s.title
"""


def season_rating_change(cat: Catalog) -> DataFrame:
    """Mean episode rating per rated season and its change from the series'
    previous rated season.  The window runs over one row per season."""
    per_season = (
        cat.episodes.where(F.col("season").isNotNull())
        .select("title_id", "series_id", "season")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
        .groupBy("series_id", "season")
        .agg(F.avg("rating").alias("avg_rating"))
    )
    w = Window.partitionBy("series_id").orderBy("season")
    return (
        per_season.withColumn("previous_season", F.lag("season").over(w))
        .withColumn("previous_avg", F.lag("avg_rating").over(w))
        .withColumn("change", F.col("avg_rating") - F.col("previous_avg"))
        .select("series_id", "season", "avg_rating", "previous_season", "previous_avg", "change")
    )


SEASON_RATING_CHANGE_SQL = """
SELECT series_id, season, avg_rating,
       lag(season) OVER w AS previous_season, lag(avg_rating) OVER w AS previous_avg,
       avg_rating - lag(avg_rating) OVER w AS change
FROM (SELECT e.series_id, e.season, avg(r.rating) AS avg_rating
      FROM episodes e JOIN ratings r ON e.title_id = r.title_id
      WHERE e.season IS NOT NULL GROUP BY 1, 2)
WINDOW w AS (PARTITION BY series_id ORDER BY season)
"""


def episode_numbering_issues(cat: Catalog) -> DataFrame:
    """Seasons whose episode numbers repeat or leave gaps between 1 and the
    highest number."""
    numbered = cat.episodes.where(F.col("season").isNotNull() & F.col("episode").isNotNull())
    per_number = numbered.groupBy("series_id", "season", "episode").agg(F.count(F.lit(1)).alias("_c"))
    per_season = per_number.groupBy("series_id", "season").agg(
        F.sum("_c").alias("numbered"),
        F.count(F.lit(1)).alias("distinct_numbers"),
        F.max("episode").alias("max_number"),
        F.count_if(F.col("episode") >= 1).alias("_in_range"),
    )
    return (
        per_season.select(
            "series_id",
            "season",
            "numbered",
            "distinct_numbers",
            "max_number",
            (F.col("numbered") - F.col("distinct_numbers")).alias("repeated"),
            F.greatest(F.lit(0), F.col("max_number") - F.col("_in_range")).cast("long").alias("gaps"),
        )
        .where((F.col("repeated") > 0) | (F.col("gaps") > 0))
    )


EPISODE_NUMBERING_ISSUES_SQL = """
SELECT * FROM (
  SELECT series_id, season, count(*) AS numbered, count(DISTINCT episode) AS distinct_numbers,
         max(episode) AS max_number, count(*) - count(DISTINCT episode) AS repeated,
         greatest(0, max(episode) - count(DISTINCT CASE WHEN episode >= 1 THEN episode END)) AS gaps
  FROM episodes WHERE season IS NOT NULL AND episode IS NOT NULL
  GROUP BY series_id, season)
WHERE repeated > 0 OR gaps > 0
"""


def series_cast_regulars(cat: Catalog, *, k: int = 5) -> DataFrame:
    """The ``k`` people credited on the most distinct episodes of each series."""
    ep = cat.episodes.where(F.col("series_id").isNotNull()).select("title_id", "series_id")
    c = cat.credits.where(F.col("person_id").isNotNull()).select("title_id", "person_id")
    per_person = (
        ep.join(c, "title_id")
        .distinct()
        .groupBy("series_id", "person_id")
        .agg(F.count(F.lit(1)).alias("episodes"))
    )
    top = top_k_per_group(
        per_person, ["series_id"], [F.col("episodes").desc(), F.col("person_id")], k
    )
    return top.select("series_id", "rank", "person_id", "episodes")


SERIES_CAST_REGULARS_SQL = """
SELECT series_id, rank, person_id, episodes FROM (
  SELECT series_id, person_id, episodes,
         row_number() OVER (PARTITION BY series_id ORDER BY episodes DESC, person_id) AS rank
  FROM (SELECT e.series_id, c.person_id, count(DISTINCT e.title_id) AS episodes
        FROM episodes e JOIN credits c ON e.title_id = c.title_id
        WHERE e.series_id IS NOT NULL AND c.person_id IS NOT NULL
        GROUP BY 1, 2))
WHERE rank <= 5
"""


def series_airing_gaps(cat: Catalog) -> DataFrame:
    """Per series with dated episodes: first and last episode start year,
    the years in between that have an episode, and the gap years without one.
    Episodes are reduced to distinct (series, year) rows first."""
    years = (
        cat.episodes.where(F.col("series_id").isNotNull())
        .select("title_id", "series_id")
        .join(cat.titles.where(F.col("start_year").isNotNull()).select("title_id", "start_year"), "title_id")
        .select("series_id", "start_year")
        .distinct()
    )
    return (
        years.groupBy("series_id")
        .agg(
            F.min("start_year").alias("first_year"),
            F.max("start_year").alias("last_year"),
            F.count(F.lit(1)).alias("years_with_episodes"),
        )
        .withColumn(
            "gap_years", (F.col("last_year") - F.col("first_year") + 1 - F.col("years_with_episodes")).cast("long")
        )
    )


SERIES_AIRING_GAPS_SQL = """
SELECT e.series_id, min(t.start_year) AS first_year, max(t.start_year) AS last_year,
       count(DISTINCT t.start_year) AS years_with_episodes,
       max(t.start_year) - min(t.start_year) + 1 - count(DISTINCT t.start_year) AS gap_years
FROM episodes e JOIN titles t ON t.title_id = e.title_id
WHERE e.series_id IS NOT NULL AND t.start_year IS NOT NULL
GROUP BY e.series_id
"""


def concurrent_series(cat: Catalog, *, bin_years: int = 10) -> DataFrame:
    """Pairs of series that were on air in a common year and share credited people.

    A series is on air from its start year to its end year, or still if that is
    unknown; one that ends before it starts takes no part.  Returns ``series_1 <
    series_2``, ``first_year`` and ``last_year`` in common (NULL if both still run) and
    ``shared_people``, credited on both themselves rather than on episodes.

    Spans are cut into bins of ``bin_years``, so only series of a person that run in the same
    years meet.  Two that meet in several bins count in the one where the later begins.
    """
    on_air = cat.titles.where(F.col("title_type").isin("tvSeries", "tvMiniSeries") & F.col("start_year").isNotNull())
    on_air = on_air.where("end_year is null or end_year >= start_year").select("title_id", "start_year", "end_year")
    # Nothing begins after the latest start, so a series that still runs needs no later bins.
    latest = on_air.agg(F.max("start_year")).scalar()
    bins = F.sequence(F.floor(F.col("start_year") / bin_years), F.floor(F.least(F.coalesce("end_year", latest), latest) / bin_years))
    credited = cat.credits.where("person_id is not null").select("title_id", "person_id").distinct()
    spans = credited.join(on_air, "title_id").select("person_id", F.struct("title_id", "start_year", "end_year").alias("series"), F.explode(bins).alias("bin"))
    pairs = member_pairs(spans.select(F.struct("person_id", "bin").alias("slot"), "series"), "slot", "series")

    first_year = F.greatest("member_1.start_year", "member_2.start_year")
    last_year = F.least("member_1.end_year", "member_2.end_year")  # NULL only if both are
    common = (F.floor(first_year / bin_years) == F.col("slot.bin")) & (last_year.isNull() | (last_year >= first_year))
    return (
        pairs.where(common)
        .groupBy(
            F.col("member_1.title_id").alias("series_1"), F.col("member_2.title_id").alias("series_2"),
            first_year.alias("first_year"), last_year.alias("last_year"),
        )
        .agg(F.count(F.lit(1)).alias("shared_people"))
    )


CONCURRENT_SERIES_SQL = """
WITH s AS (SELECT DISTINCT title_id, person_id, start_year, coalesce(end_year, 999999999) AS end_year
           FROM titles JOIN credits USING (title_id)
           WHERE title_type IN ('tvSeries', 'tvMiniSeries') AND person_id IS NOT NULL AND start_year <= coalesce(end_year, 999999999))
SELECT a.title_id AS series_1, b.title_id AS series_2, greatest(a.start_year, b.start_year) AS first_year,
       nullif(least(a.end_year, b.end_year), 999999999) AS last_year, count(*) AS shared_people
FROM s a JOIN s b ON a.person_id = b.person_id AND a.title_id < b.title_id AND a.start_year <= b.end_year AND b.start_year <= a.end_year
GROUP BY ALL
"""
