"""The collaboration network: people linked by shared titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.graph import bfs_distances, co_member_rank, connected_components
from marquee.operators.lookup import person_by_name
from marquee.operators.pairs import member_pairs
from marquee.operators.topk import top_k_per_group
from marquee.plans.common import movie_ids, movie_people, with_category
from marquee.session import materialize


def _person_title_edges(cat: Catalog) -> DataFrame:
    return (
        cat.credits.where(F.col("title_id").isNotNull() & F.col("person_id").isNotNull())
        .select(F.col("title_id").alias("group_id"), F.col("person_id").alias("member_id"))
        .distinct()
    )


def collaboration_distance(cat: Catalog, *, name: str) -> DataFrame:
    """Fewest shared-title hops from the person called ``name`` (lowest id
    among namesakes) to everyone reachable, the source at distance 0."""
    source = person_by_name(cat.people, name).scalar()
    return bfs_distances(_person_title_edges(cat), source).select(
        F.col("member_id").alias("person_id"), F.col("distance").cast("int").alias("distance")
    )


def collaboration_components(cat: Catalog) -> DataFrame:
    """Every credited person's group of people connected by chains of shared
    titles: the smallest person id in it and its size."""
    nodes = (
        cat.credits.where(F.col("person_id").isNotNull())
        .select(F.col("person_id").alias("member_id"))
        .distinct()
    )
    labels = connected_components(nodes, _person_title_edges(cat))
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(
        F.col("member_id").alias("person_id"), "component_id", "component_size"
    )


def person_rank(cat: Catalog, *, damping: float = 0.85) -> DataFrame:
    """PageRank of people in the movie co-credit network: an edge joins two
    people credited on a common movie, once however many they share."""
    members = movie_people(cat).select(F.col("title_id").alias("group_id"), F.col("person_id").alias("member_id"))
    return co_member_rank(members, damping=damping).select(F.col("node").alias("person_id"), "score")


def similar_titles_by_cast(cat: Catalog, *, k: int = 5, heavy_movies: int = 200) -> DataFrame:
    """For each movie, the ``k`` other movies whose casts (actors, actresses
    and self credits) overlap it most by Jaccard similarity, ties to the
    lower title id.

    Pairing the movies of every person would cost the square of the busiest
    person's movie count.  Instead people with more than ``heavy_movies``
    movies are *heavy*:

    * movies are paired only through light people (bucketed pair join);
    * each movie keeps the sorted list of its heavy people, so the heavy part
      of any candidate's overlap is an array intersection;
    * a heavy person also offers each of their movies their ``k + 1`` movies
      with the smallest casts (then lowest ids).  For a movie with one heavy
      person this is exact: any movie sharing only that person scores
      1 / (a + b - 1), which falls with its cast size b;
    * a movie with several heavy people is certified when its k-th score
      beats the best any unseen candidate could reach; the few that are not
      are compared with every movie of their heavy people.

    Exact for every threshold; the threshold only moves work between the
    paths.
    """
    cast = materialize(
        with_category(cat.credits, ("actor", "actress", "self"))
        .where(F.col("person_id").isNotNull())
        .select("title_id", "person_id")
        .join(movie_ids(cat.titles), "title_id", "left_semi")
        .distinct()
    )
    sizes = cast.groupBy("title_id").agg(F.count(F.lit(1)).alias("size"))
    degree = cast.groupBy("person_id").agg(F.count(F.lit(1)).alias("_deg"))
    # Results that several steps use are kept: made anew in each, they would all be held in one task's memory at once.
    with_degree = materialize(cast.join(degree, "person_id"))
    light = with_degree.where(F.col("_deg") <= heavy_movies).select("title_id", "person_id")
    heavy = with_degree.where(F.col("_deg") > heavy_movies).select("title_id", "person_id")
    hubs = heavy.groupBy("title_id").agg(F.array_sort(F.collect_list("person_id")).alias("hubs"))
    movies = materialize(
        sizes.join(hubs, "title_id", "left").select(
            "title_id", "size", F.coalesce("hubs", F.array().cast("array<string>")).alias("hubs")
        )
    )

    light_pairs = materialize(
        member_pairs(light, "person_id", "title_id")
        .groupBy("member_1", "member_2")
        .agg(F.count(F.lit(1)).alias("_light"))
    )
    light_both = light_pairs.select(
        F.col("member_1").alias("title_id"), F.col("member_2").alias("similar_title_id"), "_light"
    ).unionByName(
        light_pairs.select(F.col("member_2").alias("title_id"), F.col("member_1").alias("similar_title_id"), "_light")
    )

    by_hub = heavy.join(movies, "title_id").select(F.col("person_id").alias("hub"), "title_id", "size")
    prefix = materialize(top_k_per_group(by_hub, ["hub"], [F.col("size"), F.col("title_id")], k + 1, rank_col="_r"))
    offered = (
        heavy.select("title_id", F.col("person_id").alias("hub"))
        .join(prefix.select("hub", F.col("title_id").alias("similar_title_id")), "hub")
        .where(F.col("title_id") != F.col("similar_title_id"))
        .select("title_id", "similar_title_id")
    )

    m = movies.select("title_id", F.col("size").alias("_a"), F.col("hubs").alias("_ha"))
    c = movies.select(F.col("title_id").alias("similar_title_id"), F.col("size").alias("_b"), F.col("hubs").alias("_hb"))

    def score(pairs: DataFrame) -> DataFrame:
        """Exact overlap and similarity of (title_id, similar_title_id, _light)."""
        shared = F.col("_light") + F.size(F.array_intersect("_ha", "_hb"))
        return pairs.join(m, "title_id").join(c, "similar_title_id").select(
            "title_id",
            "similar_title_id",
            shared.cast("long").alias("shared"),
            (shared / (F.col("_a") + F.col("_b") - shared)).alias("similarity"),
        )

    def candidates(light_part: DataFrame, other: DataFrame) -> DataFrame:
        """Union of light pairs and other pairs, one row each with the light
        overlap (0 for pairs that share no light person)."""
        return (
            light_part.unionByName(other.select("title_id", "similar_title_id", F.lit(0).cast("long").alias("_light")))
            .groupBy("title_id", "similar_title_id")
            .agg(F.max("_light").alias("_light"))
        )

    order = [F.col("similarity").desc(), F.col("similar_title_id")]
    # Scored once for every movie and again for the uncertain ones: keep it.
    enumerated_pairs = materialize(candidates(light_both, offered))
    top = materialize(top_k_per_group(score(enumerated_pairs), ["title_id"], order, k))

    # Certify movies with several heavy people: an unseen candidate shares at
    # most h of them and has a cast at least as large as the k+1-th offered
    # movie of each, so it scores at most h / (a + b_min - h).
    kth = top.where(F.col("rank") == k).select("title_id", F.col("similarity").alias("_kth"))
    cut = (
        prefix.where(F.col("_r") == k + 1)
        .select("hub", F.col("size").alias("_b_cut"))
    )
    bounds = (
        heavy.select("title_id", F.col("person_id").alias("hub"))
        .join(cut, "hub")
        .groupBy("title_id")
        .agg(F.min("_b_cut").alias("_b_min"))
        .join(movies, "title_id")
        .where(F.size("hubs") >= 2)
        .select(
            "title_id",
            (F.size("hubs") / (F.col("size") + F.col("_b_min") - F.size("hubs"))).alias("_bound"),
        )
    )
    uncertain = materialize(
        bounds.join(kth, "title_id", "left")
        .where(F.col("_kth").isNull() | (F.col("_kth") <= F.col("_bound")))
        .select("title_id")
    )
    full = (
        heavy.join(uncertain, "title_id", "left_semi")
        .select("title_id", F.col("person_id").alias("hub"))
        .join(by_hub.select("hub", F.col("title_id").alias("similar_title_id")), "hub")
        .where(F.col("title_id") != F.col("similar_title_id"))
        .select("title_id", "similar_title_id")
    )
    rescored = score(candidates(enumerated_pairs.join(uncertain, "title_id", "left_semi"), full))
    settled = top.join(uncertain, "title_id", "left_anti")
    redone = top_k_per_group(rescored, ["title_id"], order, k)
    return settled.unionByName(redone).select("title_id", "rank", "similar_title_id", "shared", "similarity")


SIMILAR_TITLES_BY_CAST_SQL = """
WITH cast_ AS (SELECT DISTINCT c.title_id, c.person_id FROM credits c JOIN titles t ON t.title_id = c.title_id
               WHERE t.title_type = 'movie' AND c.category IN ('actor', 'actress', 'self') AND c.person_id IS NOT NULL),
sizes AS (SELECT title_id, count(*) AS n FROM cast_ GROUP BY title_id),
shared AS (SELECT a.title_id AS t1, b.title_id AS t2, count(*) AS shared
           FROM cast_ a JOIN cast_ b ON a.person_id = b.person_id AND a.title_id <> b.title_id GROUP BY 1, 2)
SELECT title_id, rank, similar_title_id, shared, similarity FROM (
  SELECT s.t1 AS title_id, s.t2 AS similar_title_id, s.shared,
         s.shared / (x.n + y.n - s.shared) AS similarity,
         row_number() OVER (PARTITION BY s.t1 ORDER BY s.shared / (x.n + y.n - s.shared) DESC, s.t2) AS rank
  FROM shared s JOIN sizes x ON x.title_id = s.t1 JOIN sizes y ON y.title_id = s.t2)
WHERE rank <= 5
"""


#: Partners per row of :func:`partner_lists`.
PARTNERS_PER_BLOCK = 32


def partner_lists(cat: Catalog) -> DataFrame:
    """Everyone's partners, people they share titles with, in blocks from the strongest on.

    Returns ``person_id, block`` (from 0) and ``partners``, a list of ``other_id``, the
    number of titles ``shared``, and ``met``, the places that those titles have for others.
    """
    pt = (
        cat.credits.where(F.col("title_id").isNotNull() & F.col("person_id").isNotNull())
        .select("title_id", "person_id")
        .distinct()
    )
    sizes = pt.groupBy("title_id").agg(F.count(F.lit(1)).alias("size"))
    # Both members of a pair weigh as much as their title has people, so the root of their product is that number.
    pairs = member_pairs(pt.join(sizes, "title_id"), "title_id", "person_id", "size").groupBy("member_1", "member_2").agg(
        F.count(F.lit(1)).alias("shared"), F.sum(F.sqrt("weight") - 2).cast("long").alias("met")
    )
    strengths = pairs.select(F.col("member_1").alias("person_id"), F.col("member_2").alias("other_id"), "shared", "met").unionByName(
        pairs.select(F.col("member_2").alias("person_id"), F.col("member_1").alias("other_id"), "shared", "met")
    )
    strongest = Window.partitionBy("person_id").orderBy(F.col("shared").desc(), "other_id")
    block = F.floor((F.row_number().over(strongest) - 1) / PARTNERS_PER_BLOCK).cast("int")
    return strengths.withColumn("block", block).groupBy("person_id", "block").agg(
        F.collect_list(F.struct("other_id", "shared", "met")).alias("partners")
    )


def _new_candidates(bridges: DataFrame, lists: DataFrame, k: int) -> DataFrame:
    """The strongest chain from each person over the given bridges to each new candidate,
    as far as it is worth at least the bridge's ``least``: any ``k`` best are among them."""
    blocks = F.sequence(F.lit(0), F.floor((F.least(F.col("known") + k, "partner_count") - 1) / PARTNERS_PER_BLOCK).cast("int"))
    worth = F.col("shared") * F.col("onward") / F.col("partner_count")
    return (
        bridges.select("person_id", "via_id", "shared", "partner_count", "least", F.explode(blocks).alias("block"))
        .join(lists.withColumnRenamed("person_id", "via_id"), ["via_id", "block"])
        .select("person_id", "via_id", "shared", "partner_count", "least", F.inline("partners").alias("candidate_id", "onward", "met"))
        .where((F.col("candidate_id") != F.col("person_id")) & (worth >= F.col("least")))
        .groupBy("person_id", "candidate_id")
        .agg(F.min(F.struct((-worth).alias("below"), "via_id")).alias("best"))
        .join(lists.select("person_id", F.explode("partners.other_id").alias("candidate_id")), ["person_id", "candidate_id"], "left_anti")
        .select("person_id", "candidate_id", F.col("best.via_id").alias("via_id"), (-F.col("best.below")).alias("score"))
    )


def useful_bridges(lists: DataFrame, active: DataFrame, k: int) -> DataFrame:
    """The partners over whom one of an active person's ``k`` best new candidates can be reached.

    First come a few partners who know many people the person has not met, relative to
    all they know.  The k-th best candidate found through them is worth no more than the
    final k-th best, so a partner whose best chain is worth less is no use.

    Returns ``person_id, via_id, shared, known`` and ``partner_count`` (the partners of
    the two) and ``least``, the worth that a chain needs.
    """
    people = lists.groupBy("person_id").agg(
        F.sum(F.size("partners")).cast("int").alias("known"), F.max(F.array_max("partners.shared")).alias("strongest")
    )
    via = people.select(F.col("person_id").alias("via_id"), F.col("known").alias("partner_count"), "strongest")
    bridges = (
        lists.select("person_id", F.inline("partners").alias("via_id", "shared", "met"))
        .join(via, "via_id")
        .join(people.select("person_id", "known").join(active, "person_id", "left_semi"), "person_id")
    )
    nearest = Window.partitionBy("person_id").orderBy((F.col("shared") / F.col("partner_count")).desc(), "via_id")
    first = (
        bridges.withColumn("unmet", F.col("partner_count") - 1 - F.col("met"))
        .where("unmet > 0")
        .withColumn("so_far", F.sum("unmet").over(nearest.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .where(F.col("so_far") - F.col("unmet") < 2 * k)
        .withColumn("least", F.lit(0.0))
    )
    found = top_k_per_group(_new_candidates(first, lists, k), ["person_id"], [F.col("score").desc(), F.col("candidate_id")], k)
    least = materialize(found.where(F.col("rank") == k).select("person_id", F.col("score").alias("least")))
    return (
        bridges.join(least, "person_id", "left")
        .withColumn("least", F.coalesce("least", F.lit(0.0)))
        .where(F.col("shared") * F.col("strongest") / F.col("partner_count") >= F.col("least"))
        .select("person_id", "via_id", "shared", "known", "partner_count", "least")
    )


def collaborator_recommendation(
    cat: Catalog, *, k: int = 10, min_titles: int = 2, since_year: int | None = None
) -> DataFrame:
    """For each active person, the ``k`` people they have not shared a title
    with to whom the strongest chain through one common collaborator leads.

    The chain from a over b to c is worth shared(a, b) * shared(b, c) divided
    by the number of b's collaborators, so someone who works with everybody
    says little about whom a will meet.  Every common collaborator and every
    candidate is considered.  Ties go to the lower candidate id, then the
    lower ``via_id``.

    Of b's collaborators, strongest first, at most as many as a has can be a
    or known to a, so that many and ``k`` more always hold the best ``k`` new
    ones.  Collaborators who can't lead to any of a's best ``k`` are left out
    before chains are made (:func:`useful_bridges`).  A person is active with at
    least ``min_titles`` credited titles (started in or after ``since_year``
    when given).  Returns ``person_id, rank, candidate_id, via_id, score``.
    """
    lists = materialize(partner_lists(cat))
    pt = cat.credits.where(F.col("title_id").isNotNull() & F.col("person_id").isNotNull()).select(
        "title_id", "person_id"
    ).distinct()
    if since_year is not None:
        pt = pt.join(cat.titles.where(F.col("start_year") >= since_year).select("title_id"), "title_id", "left_semi")
    active = pt.groupBy("person_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_titles).select(
        "person_id"
    )
    best = _new_candidates(useful_bridges(lists, active, k), lists, k)
    top = top_k_per_group(best, ["person_id"], [F.col("score").desc(), F.col("candidate_id")], k)
    return top.select("person_id", "rank", "candidate_id", "via_id", "score")
