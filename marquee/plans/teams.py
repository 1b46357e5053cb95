"""People who make movies together: close trios and communities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.groups import shared_groups
from marquee.operators.pairs import member_pairs
from marquee.plans.common import movie_people
from marquee.session import materialize


def recurring_trios(cat: Catalog, *, min_movies: int = 2) -> DataFrame:
    """Sets of three people of whom every two have made at least ``min_movies`` movies together.

    Returns ``person_1 < person_2 < person_3`` and ``movies_together``, the movies that credit
    all three; there may be none.

    Partners are searched from the person who has fewer of them, so the partners of
    someone who works with everybody are never paired with each other.
    """
    people = materialize(movie_people(cat))
    shared = member_pairs(people, "title_id", "person_id").select(F.col("member_1").alias("a"), F.col("member_2").alias("b"), "title_id")
    partners = materialize(shared.groupBy("a", "b").agg(F.count(F.lit(1)).alias("movies")).where(F.col("movies") >= min_movies).select("a", "b"))
    ends = partners.select(F.col("a").alias("person")).unionByName(partners.select(F.col("b").alias("person")))
    degrees = ends.groupBy("person").agg(F.count(F.lit(1)).alias("degree"))
    a, b = (degrees.select(F.col("person").alias(c), F.struct("degree", "person").alias(f"{c}_rank")) for c in ("a", "b"))
    ranked = partners.join(a, "a").join(b, "b").select(F.least("a_rank", "b_rank")["person"].alias("low"), F.greatest("a_rank", "b_rank")["person"].alias("high"))
    open_trios = member_pairs(ranked, "low", "high").select("low", F.col("member_1").alias("a"), F.col("member_2").alias("b"))
    trio = F.array_sort(F.array("low", "a", "b"))
    trios = materialize(open_trios.join(partners, ["a", "b"]).select(*(trio[i].alias(f"person_{i + 1}") for i in range(3))))

    pair = shared.select(F.col("a").alias("person_1"), F.col("b").alias("person_2"), "title_id")
    third = people.withColumnRenamed("person_id", "person_3")
    keys = ["person_1", "person_2", "person_3"]
    together = trios.join(pair, keys[:2]).join(third, ["title_id", "person_3"], "left_semi").groupBy(*keys).agg(F.count(F.lit(1)).alias("movies_together"))
    return trios.join(together, keys, "left").select(*keys, F.coalesce("movies_together", F.lit(0)).cast("long").alias("movies_together"))


RECURRING_TRIOS_SQL = """
WITH p AS (SELECT DISTINCT title_id, person_id FROM credits JOIN titles USING (title_id) WHERE title_type = 'movie' AND person_id IS NOT NULL),
pair AS (SELECT a.person_id AS a, b.person_id AS b FROM p a JOIN p b ON a.title_id = b.title_id AND a.person_id < b.person_id
         GROUP BY 1, 2 HAVING count(*) > 1),
trio AS (SELECT x.a AS person_1, x.b AS person_2, y.b AS person_3 FROM pair x JOIN pair y ON x.b = y.a JOIN pair z ON z.a = x.a AND z.b = y.b),
together AS (SELECT person_1, person_2, person_3, count(*) AS n
             FROM trio JOIN p a ON a.person_id = person_1 JOIN p b ON b.person_id = person_2 AND b.title_id = a.title_id
             JOIN p c ON c.person_id = person_3 AND c.title_id = a.title_id GROUP BY ALL)
SELECT person_1, person_2, person_3, coalesce(n, 0) AS movies_together FROM trio LEFT JOIN together USING (person_1, person_2, person_3)
"""


def collaboration_communities(cat: Catalog, *, rounds: int = 10) -> DataFrame:
    """Communities of people who make movies mostly with each other.

    Everyone who shares a movie with somebody starts as a community of their own.  In
    each round all of them move at once to the community they share most movies with,
    counted per partner; their own strongest partnership speaks for staying.  Ties go to
    the smallest name by code point.

    Returns ``person_id``, ``community_id`` and ``community_size``.
    """
    people = movie_people(cat).select(F.col("title_id").alias("group_id"), F.col("person_id").alias("member_id"))
    names, by_node, by_group, repeats = shared_groups(people)
    ends = F.array(*(F.struct(F.col(a).alias("node"), F.col(b).alias("partner")) for a, b in (("member_1", "member_2"), ("member_2", "member_1"))))
    strong = repeats.select(F.inline(ends), "groups").groupBy("node").agg(F.min(F.struct((-F.col("groups")).alias("less"), "partner")).alias("best"))
    strong = strong.select("node", (-F.col("best.less")).alias("strongest"), "best.partner")
    first = by_group.groupBy("group").agg(F.min("node").alias("first"))
    movies = by_group.join(first, "group").groupBy("node").agg(F.count(F.lit(1)).alias("movies"), F.min("first").alias("first"))
    # In each of their movies, people also count themselves for their own community.
    stay = F.coalesce("strongest", F.lit(1)) - F.col("movies")
    # While everyone is alone, the strongest partners tie with staying; without repeated partners, all partners do.
    joined = F.least("node", F.coalesce("partner", "first")) if rounds else F.col("node")
    members = materialize(movies.join(strong, "node", "left").select("node", joined.alias("community"), stay.alias("stay")), by="node")
    for _ in range(1, rounds):
        present = by_node.join(members, "node").select("group", "community").repartition("group")
        present = present.groupBy("group", "community").agg(F.count(F.lit(1)).alias("people"))
        calls = by_group.join(present, "group").select("node", "community", "people")
        calls = calls.unionByName(members.select("node", "community", F.col("stay").alias("people"))).repartition("node")
        sums = calls.groupBy("node", "community").agg(F.sum("people").alias("movies"))
        best = sums.groupBy("node").agg(F.min(F.struct(-F.col("movies"), "community"))["community"].alias("community"))
        members = materialize(best.join(members.select("node", "stay"), "node"), by="node")
    sizes = members.groupBy("community").agg(F.count(F.lit(1)).alias("community_size"))
    named = sizes.join(names.select(F.col("node").alias("community"), F.col("member_id").alias("community_id")), "community")
    return members.join(names, "node").join(named, "community").select(F.col("member_id").alias("person_id"), "community_id", "community_size")
