"""People: careers, collaborators, leading roles and writers.

Person ids are strongly skewed (the host of a daily show can hold a large
share of all credits), so people are counted first and names are attached to the aggregates, where
each person is one row.  Where a subject person is chosen by name, the id is
a scalar subquery: the plan stays lazy and the lookup runs once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.lookup import person_by_name
from marquee.operators.pairs import member_pairs
from marquee.operators.topk import global_top_k, top_k_per_group
from marquee.plans.common import movie_ids, movies, named, with_category

ACTING = ("actor", "actress")


def _subject_id(cat: Catalog, name: str) -> Column:
    return person_by_name(cat.people, name).scalar()


def person_id_by_name(cat: Catalog, *, name: str) -> DataFrame:
    """The lowest person_id whose name equals ``name`` exactly; no row when
    nobody has that name."""
    return person_by_name(cat.people, name).where(F.col("subject_id").isNotNull()).select(
        F.col("subject_id").alias("person_id")
    )


PERSON_ID_BY_NAME_SQL = """
SELECT min(person_id) AS person_id FROM people WHERE name = 'Dorren Valecourt' HAVING count(*) > 0
"""


def _filmography_ids(cat: Catalog, person: Column, categories: Sequence[str] = ("actor",)) -> DataFrame:
    """Distinct known titles, any type, where ``person`` has a credit in one
    of ``categories`` (by default exactly ``actor``)."""
    return (
        with_category(cat.credits, categories)
        .where(F.col("person_id") == person)
        .select("title_id")
        .distinct()
        .join(cat.titles.select("title_id"), "title_id", "left_semi")
    )


def actor_filmography(cat: Catalog, *, person_id: str, categories: Sequence[str] = ("actor",)) -> DataFrame:
    """Titles of any type in which ``person_id`` is credited as ``actor``
    (or in one of ``categories``)."""
    return _filmography_ids(cat, F.lit(person_id), categories).join(
        cat.titles.select("title_id", "title"), "title_id"
    )


ACTOR_FILMOGRAPHY_SQL = """
SELECT t.title_id, t.title FROM titles t
WHERE t.title_id IN (SELECT title_id FROM credits WHERE person_id = 'nm0000007' AND category = 'actor')
"""


def directors_of_actor(cat: Catalog, *, name: str, categories: Sequence[str] = ("actor",)) -> DataFrame:
    """For the actor called ``name``: per crew-listed director, how many of
    the actor's titles they directed (a director listed twice counts twice).
    ``categories`` widens which of the subject's credits count."""
    film = _filmography_ids(cat, _subject_id(cat, name), categories)
    directors = (
        cat.crew.join(film, "title_id", "left_semi")
        .select(F.explode("directors").alias("person_id"))
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("shared_titles"))
    )
    return named(directors, cat.people).select("person_id", "name", "shared_titles").orderBy(
        F.col("shared_titles").desc(), "person_id"
    )


DIRECTORS_OF_ACTOR_SQL = """
WITH subject AS (SELECT min(person_id) AS id FROM people WHERE name = 'Dorren Valecourt'),
film AS (SELECT DISTINCT c.title_id FROM credits c JOIN titles t ON c.title_id = t.title_id
         WHERE c.category = 'actor' AND c.person_id = (SELECT id FROM subject)),
d AS (SELECT unnest(directors) AS person_id FROM crew WHERE title_id IN (SELECT title_id FROM film))
SELECT d.person_id, p.name, count(*) AS shared_titles
FROM d JOIN people p ON d.person_id = p.person_id
GROUP BY d.person_id, p.name ORDER BY shared_titles DESC
"""


def collaborators_of_actor(cat: Catalog, *, name: str, categories: Sequence[str] = ("actor",)) -> DataFrame:
    """Distinct names of everyone else credited, in any category, on the
    titles of the actor called ``name``."""
    subject = _subject_id(cat, name)
    film = _filmography_ids(cat, subject, categories)
    others = (
        cat.credits.join(film, "title_id", "left_semi")
        .where(F.col("person_id") != subject)
        .select("person_id")
        .distinct()
    )
    return named(others, cat.people).select("name").distinct()


COLLABORATORS_OF_ACTOR_SQL = """
WITH subject AS (SELECT min(person_id) AS id FROM people WHERE name = 'Dorren Valecourt'),
film AS (SELECT DISTINCT c.title_id FROM credits c JOIN titles t ON c.title_id = t.title_id
         WHERE c.category = 'actor' AND c.person_id = (SELECT id FROM subject))
SELECT DISTINCT p.name FROM credits c JOIN people p ON c.person_id = p.person_id
WHERE c.title_id IN (SELECT title_id FROM film) AND c.person_id <> (SELECT id FROM subject)
"""


def frequent_actor_pairs(
    cat: Catalog, *, distinct_titles: bool = False, require_character: bool = False
) -> DataFrame:
    """Pairs of actors or actresses sharing movies, weighted by credit rows:
    in a movie where p has a rows and q has b rows the pair gains a * b.
    With ``distinct_titles`` every shared movie counts once instead; with
    ``require_character`` only credits that name a character count.

    Credits are first collapsed to one weighted row per (movie, person), then
    paired with the bucketed self-join, so a huge cast is spread over many
    tasks.  Names are joined last; the inner joins drop unknown people.
    """
    acting = with_category(cat.credits, ACTING)
    if require_character:
        acting = acting.where(F.col("characters").isNotNull())
    weighted = (
        acting.join(movie_ids(cat.titles), "title_id", "left_semi")
        .groupBy("title_id", "person_id")
        .agg((F.lit(1) if distinct_titles else F.count(F.lit(1))).cast("long").alias("w"))
    )
    pairs = (
        member_pairs(weighted, "title_id", "person_id", "w")
        .groupBy("member_1", "member_2")
        .agg(F.sum("weight").alias("num_movies_together"))
    )
    n1 = cat.people.select(F.col("person_id").alias("member_1"), F.col("name").alias("actor_1"))
    n2 = cat.people.select(F.col("person_id").alias("member_2"), F.col("name").alias("actor_2"))
    return (
        pairs.join(n1, "member_1")
        .join(n2, "member_2")
        .select(
            F.col("member_1").alias("actor_1_id"),
            F.col("member_2").alias("actor_2_id"),
            "actor_1",
            "actor_2",
            "num_movies_together",
        )
        .orderBy(F.col("num_movies_together").desc(), "actor_1_id", "actor_2_id")
    )


FREQUENT_ACTOR_PAIRS_SQL = """
WITH c AS (
  SELECT c.title_id, c.person_id, count(*) AS w
  FROM credits c JOIN titles t ON c.title_id = t.title_id
  WHERE t.title_type = 'movie' AND c.category IN ('actor', 'actress')
    AND c.person_id IN (SELECT person_id FROM people)
  GROUP BY 1, 2)
SELECT a.person_id AS actor_1_id, b.person_id AS actor_2_id, pa.name AS actor_1, pb.name AS actor_2,
       sum(a.w * b.w) AS num_movies_together
FROM c a JOIN c b ON a.title_id = b.title_id AND a.person_id < b.person_id
JOIN people pa ON pa.person_id = a.person_id
JOIN people pb ON pb.person_id = b.person_id
GROUP BY 1, 2, 3, 4
ORDER BY num_movies_together DESC
"""


def top_lead_actors(cat: Catalog, *, after_year: int = 2000, k: int = 10) -> DataFrame:
    """The ``k`` people with the most lead acting credits (ordering 1) in
    movies started after ``after_year``; names are joined before the cut."""
    recent = movies(cat.titles).where(F.col("start_year") > after_year).select("title_id")
    counts = (
        with_category(cat.credits, ACTING)
        .where(F.col("ordering") == 1)
        .join(recent, "title_id", "left_semi")
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("lead_roles_count"))
    )
    top = global_top_k(
        named(counts, cat.people), [F.col("lead_roles_count").desc(), F.col("person_id")], k
    )
    return top.select("rank", "person_id", "name", "lead_roles_count").orderBy("rank")


TOP_LEAD_ACTORS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, person_id) AS rank, person_id, name, n AS lead_roles_count
FROM (SELECT c.person_id, p.name, count(*) AS n
      FROM credits c JOIN titles t ON c.title_id = t.title_id JOIN people p ON p.person_id = c.person_id
      WHERE c.ordering = 1 AND c.category IN ('actor', 'actress') AND t.title_type = 'movie' AND t.start_year > 2000
      GROUP BY 1, 2)
ORDER BY rank LIMIT 10
"""


def most_productive_writers(cat: Catalog) -> DataFrame:
    """Movies per crew-listed writer (a writer listed twice counts twice)."""
    writers = (
        cat.crew.join(movie_ids(cat.titles), "title_id", "left_semi")
        .select(F.explode("writers").alias("person_id"))
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("num_movies"))
    )
    return named(writers, cat.people).select("person_id", "name", "num_movies").orderBy(
        F.col("num_movies").desc(), "person_id"
    )


MOST_PRODUCTIVE_WRITERS_SQL = """
SELECT w.person_id, p.name, count(*) AS num_movies
FROM (SELECT unnest(c.writers) AS person_id FROM crew c JOIN titles t ON c.title_id = t.title_id
      WHERE t.title_type = 'movie') w
JOIN people p ON p.person_id = w.person_id
GROUP BY 1, 2 ORDER BY num_movies DESC
"""


def directors_of_top_titles(cat: Catalog, *, min_rating: float = 8.0, after_year: int = 2010) -> DataFrame:
    """One row per crew-listed director and title of any type rated above
    ``min_rating`` that started after ``after_year``."""
    top = (
        cat.titles.where(F.col("start_year") > after_year)
        .select("title_id", "title", "start_year")
        .join(cat.ratings.where(F.col("rating") > min_rating).select("title_id", "rating"), "title_id")
    )
    rows = top.join(cat.crew.select("title_id", "directors"), "title_id").select(
        "title_id", "title", "start_year", "rating", F.explode("directors").alias("person_id")
    )
    return named(rows, cat.people).select(
        "person_id", "name", "title_id", "title", "start_year", "rating"
    ).orderBy(F.col("rating").desc(), "title_id", "person_id")


DIRECTORS_OF_TOP_TITLES_SQL = """
SELECT d.person_id, p.name, d.title_id, d.title, d.start_year, d.rating
FROM (SELECT t.title_id, t.title, t.start_year, r.rating, unnest(c.directors) AS person_id
      FROM titles t JOIN ratings r ON t.title_id = r.title_id JOIN crew c ON c.title_id = t.title_id
      WHERE r.rating > 8.0 AND t.start_year > 2010) d
JOIN people p ON p.person_id = d.person_id
ORDER BY d.rating DESC
"""


def actor_debuts(cat: Catalog) -> DataFrame:
    """Each actor's or actress's earliest rated movie with a known year;
    ties go to the lowest title id."""
    rated_movies = (
        movies(cat.titles)
        .where(F.col("start_year").isNotNull())
        .select("title_id", "title", "start_year")
        .join(cat.ratings.select("title_id", "rating"), "title_id")
    )
    acting = with_category(cat.credits, ACTING).select("title_id", "person_id").where(F.col("person_id").isNotNull())
    first = top_k_per_group(
        acting.join(rated_movies, "title_id"),
        ["person_id"],
        [F.col("start_year"), F.col("title_id")],
        1,
    )
    return named(first, cat.people).select(
        "person_id", "name", "title_id", "title", "start_year", "rating"
    ).orderBy(F.col("rating").desc(), "person_id")


ACTOR_DEBUTS_SQL = """
SELECT person_id, name, title_id, title, start_year, rating FROM (
  SELECT c.person_id, p.name, t.title_id, t.title, t.start_year, r.rating,
         row_number() OVER (PARTITION BY c.person_id ORDER BY t.start_year, t.title_id) AS rn
  FROM credits c JOIN titles t ON c.title_id = t.title_id JOIN ratings r ON r.title_id = t.title_id
  JOIN people p ON p.person_id = c.person_id
  WHERE c.category IN ('actor', 'actress') AND t.title_type = 'movie' AND t.start_year IS NOT NULL)
WHERE rn = 1 ORDER BY rating DESC
"""


def actors_by_high_rated_movies(
    cat: Catalog, *, min_rating: float = 7.5, categories: Sequence[str] = ("actor",), distinct_titles: bool = False
) -> DataFrame:
    """Per actor (category ``actor`` only, unless ``categories`` says
    otherwise): credits in rated movies rated above ``min_rating``, all
    rated-movie credits and their mean rating, for actors with at least one
    such credit.  With ``distinct_titles`` a movie counts once per person
    however many credits they hold in it.  One pass with conditional counts."""
    rated_movies = movie_ids(cat.titles).join(cat.ratings.select("title_id", "rating"), "title_id")
    acting = with_category(cat.credits, categories).select("title_id", "person_id")
    if distinct_titles:
        acting = acting.distinct()
    per_actor = (
        acting
        .join(rated_movies, "title_id")
        .groupBy("person_id")
        .agg(
            F.count_if(F.col("rating") > min_rating).alias("high_rated_movie_count"),
            F.count(F.lit(1)).alias("total_movie_count"),
            F.avg("rating").alias("avg_total_movie_rating"),
        )
        .where(F.col("high_rated_movie_count") >= 1)
    )
    return named(per_actor, cat.people).select(
        "person_id", "name", "high_rated_movie_count", "total_movie_count", "avg_total_movie_rating"
    ).orderBy(F.col("high_rated_movie_count").desc(), "person_id")


ACTORS_BY_HIGH_RATED_MOVIES_SQL = """
SELECT c.person_id, p.name, count(*) FILTER (WHERE r.rating > 7.5) AS high_rated_movie_count,
       count(*) AS total_movie_count, avg(r.rating) AS avg_total_movie_rating
FROM credits c JOIN titles t ON c.title_id = t.title_id JOIN ratings r ON r.title_id = t.title_id
JOIN people p ON p.person_id = c.person_id
WHERE c.category = 'actor' AND t.title_type = 'movie'
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE r.rating > 7.5) >= 1
ORDER BY high_rated_movie_count DESC
"""

COUNTED_TITLE_TYPES = ("movie", "tvMovie", "tvSeries", "tvMiniSeries")


def titles_per_person(cat: Catalog, *, title_types=COUNTED_TITLE_TYPES) -> DataFrame:
    """Distinct films and series per person, any credit category."""
    counted = cat.titles.where(F.col("title_type").isin(list(title_types))).select("title_id")
    per_person = (
        cat.credits.select("title_id", "person_id")
        .join(counted, "title_id", "left_semi")
        .distinct()
        .groupBy("person_id")
        .agg(F.count(F.lit(1)).alias("film_count"))
    )
    return named(per_person, cat.people).select("person_id", "name", "film_count").orderBy(
        F.col("film_count").desc(), "person_id"
    )


TITLES_PER_PERSON_SQL = """
SELECT c.person_id, p.name, count(DISTINCT c.title_id) AS film_count
FROM credits c JOIN titles t ON c.title_id = t.title_id JOIN people p ON p.person_id = c.person_id
WHERE t.title_type IN ('movie', 'tvMovie', 'tvSeries', 'tvMiniSeries')
GROUP BY 1, 2 ORDER BY film_count DESC
"""


def top_people_per_category(cat: Catalog, *, k: int = 10) -> DataFrame:
    """The ``k`` known people with the most credit rows in each category."""
    counts = (
        cat.credits.where(F.col("category").isNotNull())
        .groupBy("category", "person_id")
        .agg(F.count(F.lit(1)).alias("credits"))
    )
    top = top_k_per_group(
        named(counts, cat.people), ["category"], [F.col("credits").desc(), F.col("person_id")], k
    )
    return top.select("category", "rank", "person_id", "name", "credits")


TOP_PEOPLE_PER_CATEGORY_SQL = """
SELECT category, rank, person_id, name, credits FROM (
  SELECT category, person_id, name, credits,
         row_number() OVER (PARTITION BY category ORDER BY credits DESC, person_id) AS rank
  FROM (SELECT c.category, c.person_id, p.name, count(*) AS credits
        FROM credits c JOIN people p ON p.person_id = c.person_id
        WHERE c.category IS NOT NULL GROUP BY 1, 2, 3))
WHERE rank <= 10
"""


def person_career_summary(cat: Catalog) -> DataFrame:
    """Per credited person: credit rows, distinct titles, sorted distinct
    categories, span of start years, and rated titles with their mean rating.

    Credits are collapsed to one row per (person, title) before titles and
    ratings are attached, so each title's rating counts once per person.
    """
    per_title = cat.credits.groupBy("person_id", "title_id").agg(F.count(F.lit(1)).alias("_rows"))
    enriched = per_title.join(cat.titles.select("title_id", "start_year"), "title_id", "left").join(
        cat.ratings.select("title_id", F.lit(True).alias("_rated"), "rating"), "title_id", "left"
    )
    per_person = enriched.groupBy("person_id").agg(
        F.sum("_rows").alias("credits"),
        F.count("title_id").alias("titles"),
        F.min("start_year").alias("first_year"),
        F.max("start_year").alias("last_year"),
        F.count("_rated").alias("rated_titles"),
        F.avg("rating").alias("avg_rating"),
    )
    categories = (
        cat.credits.where(F.col("category").isNotNull())
        .select("person_id", "category")
        .distinct()
        .groupBy("person_id")
        .agg(F.array_sort(F.collect_list("category")).alias("categories"))
    )
    return (
        named(per_person, cat.people)
        .join(categories, "person_id", "left")
        .select(
            "person_id",
            "name",
            "credits",
            "titles",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
            "first_year",
            "last_year",
            "rated_titles",
            "avg_rating",
        )
    )


PERSON_CAREER_SUMMARY_SQL = """
WITH pt AS (SELECT person_id, title_id, count(*) AS n FROM credits GROUP BY 1, 2),
cats AS (SELECT person_id, list_sort(list(DISTINCT category)) AS categories FROM credits
         WHERE category IS NOT NULL GROUP BY 1)
SELECT p.person_id, p.name, sum(pt.n) AS credits, count(pt.title_id) AS titles,
       coalesce(any_value(cats.categories), []::VARCHAR[]) AS categories,
       min(t.start_year) AS first_year, max(t.start_year) AS last_year,
       count(r.title_id) AS rated_titles, avg(r.rating) AS avg_rating
FROM pt JOIN people p ON p.person_id = pt.person_id
LEFT JOIN titles t ON t.title_id = pt.title_id
LEFT JOIN ratings r ON r.title_id = pt.title_id
LEFT JOIN cats ON cats.person_id = pt.person_id
GROUP BY p.person_id, p.name
"""


def director_track_record(cat: Catalog) -> DataFrame:
    """Per crew-listed director: distinct movies, rated movies, their mean
    rating and the best one (highest rating, then lowest title id)."""
    directed = (
        cat.crew.select("title_id", F.explode("directors").alias("person_id"))
        .join(movie_ids(cat.titles), "title_id", "left_semi")
        .distinct()
        .join(cat.ratings.select("title_id", F.lit(True).alias("_rated"), "rating"), "title_id", "left")
    )
    best_key = F.when(
        F.col("_rated"),
        F.struct(F.col("rating").isNull().alias("_k0"), (-F.col("rating")).alias("_k1"), F.col("title_id").alias("_k2")),
    )
    per_director = directed.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("movies"),
        F.count("_rated").alias("rated_movies"),
        F.avg("rating").alias("avg_rating"),
        F.min(best_key).alias("_best"),
    )
    return named(per_director, cat.people).select(
        "person_id", "name", "movies", "rated_movies", "avg_rating", F.col("_best._k2").alias("best_title_id")
    )


DIRECTOR_TRACK_RECORD_SQL = """
WITH d AS (SELECT DISTINCT c.title_id, unnest(c.directors) AS person_id
           FROM crew c JOIN titles t ON c.title_id = t.title_id WHERE t.title_type = 'movie'),
dr AS (SELECT d.person_id, d.title_id, r.rating, r.title_id IS NOT NULL AS rated
       FROM d LEFT JOIN ratings r ON r.title_id = d.title_id)
SELECT dr.person_id, p.name, count(*) AS movies, count(*) FILTER (WHERE rated) AS rated_movies,
       avg(rating) AS avg_rating,
       (SELECT title_id FROM dr b WHERE b.person_id = dr.person_id AND b.rated
        ORDER BY b.rating DESC NULLS LAST, b.title_id LIMIT 1) AS best_title_id
FROM dr JOIN people p ON p.person_id = dr.person_id
GROUP BY dr.person_id, p.name
"""


def age_at_first_credit(cat: Catalog) -> DataFrame:
    """Each person's age in the start year of their earliest credited title
    (reported as computed, even when negative)."""
    first = (
        cat.credits.select("person_id", "title_id")
        .join(cat.titles.where(F.col("start_year").isNotNull()).select("title_id", "start_year"), "title_id")
        .groupBy("person_id")
        .agg(F.min("start_year").alias("first_year"))
    )
    people = cat.people.where(F.col("birth_year").isNotNull()).select("person_id", "name", "birth_year")
    return people.join(first, "person_id").select(
        "person_id", "name", "birth_year", "first_year", (F.col("first_year") - F.col("birth_year")).alias("age")
    )


AGE_AT_FIRST_CREDIT_SQL = """
SELECT p.person_id, p.name, p.birth_year, min(t.start_year) AS first_year,
       min(t.start_year) - p.birth_year AS age
FROM people p JOIN credits c ON c.person_id = p.person_id JOIN titles t ON t.title_id = c.title_id
WHERE p.birth_year IS NOT NULL AND t.start_year IS NOT NULL
GROUP BY 1, 2, 3
"""


def namesake_groups(cat: Catalog) -> DataFrame:
    """Names held by two or more people rows, with their sorted ids."""
    return (
        cat.people.where(F.col("name").isNotNull())
        .groupBy("name")
        .agg(F.count(F.lit(1)).alias("people_count"), F.array_sort(F.collect_list("person_id")).alias("person_ids"))
        .where(F.col("people_count") >= 2)
    )


NAMESAKE_GROUPS_SQL = """
SELECT name, count(*) AS people_count, list_sort(list(person_id)) AS person_ids
FROM people WHERE name IS NOT NULL GROUP BY name HAVING count(*) >= 2
"""


def known_for_resolved(cat: Catalog) -> DataFrame:
    """One row per element of each person's known-for list, with the title's
    name, type and year (NULL when the id matches no title)."""
    elements = cat.people.select("person_id", "name", F.explode("known_for").alias("title_id"))
    return elements.join(
        cat.titles.select("title_id", "title", "title_type", "start_year"), "title_id", "left"
    ).select("person_id", "name", "title_id", "title", "title_type", "start_year")


KNOWN_FOR_RESOLVED_SQL = """
SELECT k.person_id, k.name, k.title_id, t.title, t.title_type, t.start_year
FROM (SELECT person_id, name, unnest(known_for) AS title_id FROM people) k
LEFT JOIN titles t ON t.title_id = k.title_id
"""


def director_writer_pairs(cat: Catalog) -> DataFrame:
    """Distinct titles per (crew director, crew writer) pair of different ids.

    Both lists live in one crew row, so the pairs come from two generators
    over that row; no join is needed."""
    d = cat.crew.select("title_id", "writers", F.explode("directors").alias("director_id"))
    pairs = (
        d.select("title_id", "director_id", F.explode("writers").alias("writer_id"))
        .where(F.col("director_id") != F.col("writer_id"))
        .distinct()
    )
    return pairs.groupBy("director_id", "writer_id").agg(F.count(F.lit(1)).alias("shared_titles"))


DIRECTOR_WRITER_PAIRS_SQL = """
SELECT director_id, writer_id, count(DISTINCT title_id) AS shared_titles FROM (
  SELECT title_id, director_id, unnest(writers) AS writer_id
  FROM (SELECT title_id, writers, unnest(directors) AS director_id FROM crew))
WHERE director_id <> writer_id
GROUP BY 1, 2
"""


def director_actor_pairs(cat: Catalog) -> DataFrame:
    """Distinct movies per (crew director, actor or actress) pair of
    different ids."""
    mids = movie_ids(cat.titles)
    directors = (
        cat.crew.select("title_id", F.explode("directors").alias("director_id"))
        .join(mids, "title_id", "left_semi")
        .distinct()
    )
    actors = (
        with_category(cat.credits, ACTING)
        .where(F.col("person_id").isNotNull())
        .select("title_id", F.col("person_id").alias("actor_id"))
        .join(mids, "title_id", "left_semi")
        .distinct()
    )
    return (
        directors.join(actors, "title_id")
        .where(F.col("director_id") != F.col("actor_id"))
        .groupBy("director_id", "actor_id")
        .agg(F.count(F.lit(1)).alias("shared_movies"))
    )


DIRECTOR_ACTOR_PAIRS_SQL = """
WITH m AS (SELECT title_id FROM titles WHERE title_type = 'movie'),
d AS (SELECT DISTINCT title_id, unnest(directors) AS director_id FROM crew WHERE title_id IN (SELECT title_id FROM m)),
a AS (SELECT DISTINCT title_id, person_id AS actor_id FROM credits
      WHERE category IN ('actor', 'actress') AND person_id IS NOT NULL AND title_id IN (SELECT title_id FROM m))
SELECT d.director_id, a.actor_id, count(DISTINCT d.title_id) AS shared_movies
FROM d JOIN a ON d.title_id = a.title_id WHERE d.director_id <> a.actor_id
GROUP BY 1, 2
"""


def collaborator_counts(cat: Catalog) -> DataFrame:
    """Per credited person: distinct titles, and distinct other people
    credited on at least one of them (0 for someone always alone)."""
    pt = cat.credits.where(F.col("person_id").isNotNull()).select("title_id", "person_id").distinct()
    titles = pt.groupBy("person_id").agg(F.count("title_id").alias("titles"))
    pairs = member_pairs(pt.where(F.col("title_id").isNotNull()), "title_id", "person_id").select(
        "member_1", "member_2"
    ).distinct()
    both_ways = pairs.select(F.col("member_1").alias("person_id")).unionAll(
        pairs.select(F.col("member_2").alias("person_id"))
    )
    collaborators = both_ways.groupBy("person_id").agg(F.count(F.lit(1)).alias("collaborators"))
    return titles.join(collaborators, "person_id", "left").select(
        "person_id", "titles", F.coalesce("collaborators", F.lit(0)).cast("long").alias("collaborators")
    )


COLLABORATOR_COUNTS_SQL = """
WITH pt AS (SELECT DISTINCT title_id, person_id FROM credits WHERE person_id IS NOT NULL)
SELECT a.person_id, count(DISTINCT a.title_id) AS titles,
       count(DISTINCT b.person_id) FILTER (WHERE b.person_id <> a.person_id) AS collaborators
FROM pt a LEFT JOIN pt b ON a.title_id = b.title_id
GROUP BY a.person_id
"""


def person_genre_affinity(cat: Catalog) -> DataFrame:
    """Per credited person and genre: the person's distinct titles in that
    genre and their share of the person's titles that have a genre list.

    Counts are made per (person, genre), which is small per person, and the
    per-person total is joined back on those few rows.
    """
    pt = cat.credits.where(F.col("person_id").isNotNull()).select("person_id", "title_id").distinct()
    with_genres = pt.join(
        cat.titles.where(F.col("genres").isNotNull()).select("title_id", F.array_distinct("genres").alias("g")), "title_id"
    )
    per_genre = (
        with_genres.select("person_id", F.explode("g").alias("genre"))
        .groupBy("person_id", "genre")
        .agg(F.count(F.lit(1)).alias("titles"))
    )
    totals = with_genres.groupBy("person_id").agg(F.count(F.lit(1)).alias("_total"))
    return per_genre.join(totals, "person_id").select(
        "person_id", "genre", "titles", (F.col("titles") / F.col("_total")).alias("share")
    )


PERSON_GENRE_AFFINITY_SQL = """
WITH pt AS (SELECT DISTINCT c.person_id, c.title_id, list_distinct(t.genres) AS g
            FROM credits c JOIN titles t ON t.title_id = c.title_id
            WHERE c.person_id IS NOT NULL AND t.genres IS NOT NULL),
totals AS (SELECT person_id, count(*) AS total FROM pt GROUP BY person_id),
per_genre AS (SELECT person_id, genre, count(*) AS titles
              FROM (SELECT person_id, unnest(g) AS genre FROM pt) GROUP BY 1, 2)
SELECT p.person_id, p.genre, p.titles, p.titles / t.total AS share
FROM per_genre p JOIN totals t ON t.person_id = p.person_id
"""


def person_decade_activity(cat: Catalog) -> DataFrame:
    """Distinct credited titles per person and decade of start year; titles without a known year form a group of their own."""
    decade = F.col("start_year") - F.col("start_year") % 10
    pairs = cat.credits.where(F.col("person_id").isNotNull()).select("person_id", "title_id").distinct()
    return (
        pairs.join(cat.titles.select("title_id", decade.cast("int").alias("decade")), "title_id", "left")
        .groupBy("person_id", "decade")
        .agg(F.count("title_id").alias("titles"))
    )


PERSON_DECADE_ACTIVITY_SQL = """
SELECT c.person_id, t.start_year - t.start_year % 10 AS decade, count(DISTINCT c.title_id) AS titles
FROM credits c LEFT JOIN titles t ON t.title_id = c.title_id WHERE c.person_id IS NOT NULL GROUP BY 1, 2
"""
