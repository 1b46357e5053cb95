"""Matching misspelt titles to the catalogue without comparing all pairs.

Two titles are alike if they share many three-letter substrings (grams).  A title whose
similarity to another is at least ``t`` shares one of its first few grams with the
first few of the other, if both are sorted alike; how many is given by both numbers of
grams and ``t``.  Rare grams come first, so few titles meet.  The closer the match, the
fewer grams have to be tried: close matches are looked for first, and only entries without
one are compared more widely.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.plans.common import movies
from marquee.session import materialize

FREQUENT_GRAMS = 20_000
CLOSE = (0.8, 0.65)  # similarities to look for before the least one that counts
MARKS = 3  # 64-bit words of a text's marks


def comparable(title: Column) -> Column:
    """Lower case, without outer spaces but for one at each end."""
    return F.concat(F.lit(" "), F.trim(F.lower(title)), F.lit(" "))


def grams(text: Column) -> Column:
    """The different three-character substrings of a text, each as one number that holds the three code points."""
    code = lambda i: F.ascii(F.substring(text, i, F.lit(1))).cast("long")
    starts = F.sequence(F.lit(1), F.greatest(F.char_length(text) - 2, F.lit(1)))
    found = F.array_distinct(F.transform(starts, lambda i: (code(i) * (1 << 21) + code(i + 1)) * (1 << 21) + code(i + 2)))
    return F.when(F.char_length(text) >= 3, found).otherwise(F.array().cast("array<long>"))


def _profiles(texts: DataFrame) -> DataFrame:
    """Each different ``text`` that has grams, with a number ``id``, its ``grams`` in one order for all texts, rare ones first,
    their number ``size``, and ``marks``: bits that differ between two texts in at most as many places as their grams do."""
    each = materialize(texts.where("text is not null").distinct().select(F.monotonically_increasing_id().alias("id"), "text"))
    each = each.select("id", "text", F.explode(grams(F.col("text"))).alias("gram"))
    # The order only has to be the same for all texts; a table of bounded size does.
    frequent = each.groupBy("gram").agg(F.count(F.lit(1)).alias("texts")).orderBy(F.col("texts").desc(), "gram").limit(FREQUENT_GRAMS)
    place = F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "gram")
    bit = F.pmod(F.xxhash64("gram"), F.lit(64 * MARKS))
    marks = [F.bit_xor(F.when(F.floor(bit / 64) == i, F.expr("shiftleft(1L, cast(pmod(xxhash64(gram), 64) as int))")).otherwise(F.lit(0))) for i in range(MARKS)]
    return materialize(
        each.join(F.broadcast(frequent), "gram", "left")
        .groupBy("id", "text")
        .agg(F.sort_array(F.collect_list(place))["gram"].alias("grams"), F.count(F.lit(1)).cast("int").alias("size"), F.array(*marks).alias("marks"))
    )


def _alike(asked: DataFrame, known: DataFrame, profiles: DataFrame, min_similarity: float, max_years_apart: int) -> DataFrame:
    """Pairs of an ``asked`` and a ``known`` text (``id, year``) that are similar enough and at most so many years apart.

    Returns ``asked_id, asked_year, known_id, known_year, similarity``, each pair once; an unknown year fits any.
    """
    share, span = min_similarity / (1 + min_similarity), max_years_apart + 1
    # Texts meet by size too: of 16 to 31 grams in steps of 4, of 32 to 63 in steps of 8, and so on.
    step = F.greatest(F.lit(1), F.expr("shiftleft(1, cast(floor(log2(size)) as int) - 2)"))
    band = (F.col("size") - F.col("size") % step).alias("band")

    def side(rows: DataFrame, name: str, others: DataFrame, years: Column) -> DataFrame:
        bands = others.join(profiles.select("id", "size"), "id").groupBy(band.alias("other")).agg(F.min("size").alias("least"), F.max("size").alias("most"))
        common = F.greatest(F.lit(1), F.ceil((F.col("size") + F.col("least")) * share - 1e-9))
        first = F.slice("grams", F.lit(1), (F.col("size") - common + 1).cast("int"))
        near = (F.col("most") >= F.col("size") * min_similarity - 1e-9) & (F.col("least") * min_similarity <= F.col("size") + 1e-9) & (common <= F.col("size"))
        return (
            rows.join(profiles.drop("text"), "id")
            .join(F.broadcast(bands), near)
            .select("*", band, F.explode(first).alias("gram"))
            .select("*", F.explode(years).alias("period"))
            .select(
                F.xxhash64("gram", "period", *(("band", "other") if name == "asked" else ("other", "band"))).alias("meeting"),
                F.col("id").alias(f"{name}_id"),
                F.col("year").alias(f"{name}_year"),
                F.col("size").alias(f"{name}_size"),
                *(F.col("marks")[i].alias(f"{name}_{i}") for i in range(MARKS)),
            )
        )

    # An asked row meets each known row that fits in one period: that of its year, or -1 or -2 if a year is unknown.
    period = lambda year: F.floor(year / span).cast("long")
    of_asked = F.when(F.col("year").isNull(), F.array(F.lit(-1), F.lit(-2))).otherwise(F.array(period(F.col("year")), F.lit(-2)))
    around = F.sequence(F.greatest(period(F.col("year") - max_years_apart), F.lit(0)), period(F.col("year") + max_years_apart))
    of_known = F.when(F.col("year").isNull(), F.array(F.lit(-2))).otherwise(F.concat(around, F.array(F.lit(-1))))
    differing = sum((F.bit_count(F.col(f"asked_{i}").bitwiseXOR(F.col(f"known_{i}"))) for i in range(MARKS)), F.lit(0))
    possible = differing <= (F.col("asked_size") + F.col("known_size")) * (1 - 2 * share) + 1e-9
    fits = F.coalesce(F.abs(F.col("asked_year") - F.col("known_year")) <= max_years_apart, F.lit(True))
    # The work is in the pairs; a fixed number of partitions keeps Spark from merging them for having few bytes.
    tasks = int(profiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = side(asked, "asked", known, of_asked).repartition(tasks, "meeting").join(side(known, "known", asked, of_known).repartition(tasks, "meeting"), "meeting")
    pairs = met.where(possible & fits).select("asked_id", "asked_year", "known_id", "known_year").distinct()
    for name in ("asked", "known"):
        pairs = pairs.join(profiles.select(F.col("id").alias(f"{name}_id"), F.col("grams").alias(f"{name}_grams")), f"{name}_id")
    both = F.size(F.array_intersect("asked_grams", "known_grams"))
    similarity = both / (F.size("asked_grams") + F.size("known_grams") - both)
    return pairs.select("asked_id", "asked_year", "known_id", "known_year", similarity.alias("similarity")).where(F.col("similarity") >= min_similarity)


def match_titles(cat: Catalog, entries: DataFrame, *, min_similarity: float = 0.5, max_years_apart: int = 1) -> DataFrame:
    """The movie that each entry of an outside list most likely means.

    ``entries`` has ``entry_id``, ``entry_title`` and ``entry_year``, which may be NULL.
    Candidates are movies whose titles are similar enough and whose start year is at most
    ``max_years_apart`` from the entry's; an unknown year fits any.

    Returns one row per entry: ``entry_id``, ``entry_title``, ``matched_title_id`` (the
    most similar candidate, of several the lowest id), ``similarity``, and
    ``equally_good``, the number of candidates that are as similar.  An entry without
    candidates has NULL, NULL and 0.
    """
    named = movies(cat.titles).where("title is not null").select(comparable(F.col("title")).alias("text"), F.col("start_year").alias("year"), "title_id")
    # Remakes and namesakes of a year are one text, whatever their number.
    named = named.groupBy("text", "year").agg(F.min("title_id").alias("title_id"), F.count(F.lit(1)).alias("movies"))
    asked = entries.select("entry_id", "entry_title", "entry_year", comparable(F.col("entry_title")).alias("text"))
    wanted = asked.select("text", F.col("entry_year").alias("year")).distinct()
    profiles = _profiles(named.select("text").unionByName(wanted.select("text")))
    ids = profiles.select("id", "text")
    known = materialize(named.join(ids, "text").select("id", "year", "title_id", "movies"))
    still_open = materialize(wanted.join(ids, "text").select("id", "year"))

    found = []
    for similarity in (*(s for s in CLOSE if s > min_similarity), min_similarity):
        pairs = _alike(still_open, known.select("id", "year"), profiles, similarity, max_years_apart)
        same = (F.col("known_id") == known.id) & F.col("known_year").eqNullSafe(known.year)
        best = (
            pairs.join(known, same)
            .groupBy("asked_id", "asked_year", "similarity")
            .agg(F.min("title_id").alias("matched_title_id"), F.sum("movies").alias("equally_good"))
            .groupBy("asked_id", "asked_year")
            .agg(F.max_by(F.struct("matched_title_id", "similarity", "equally_good"), "similarity").alias("best"))
        )
        found.append(materialize(best))
        # Whatever is as good as a match found here has been found with it.
        settled = (still_open.id == found[-1].asked_id) & still_open.year.eqNullSafe(found[-1].asked_year)
        still_open = materialize(still_open.join(found[-1], settled, "left_anti"))
    best = reduce(DataFrame.unionByName, found).join(ids.withColumnRenamed("id", "asked_id"), "asked_id")
    same = (asked.text == best.text) & asked.entry_year.eqNullSafe(best.asked_year)
    return asked.join(best, same, "left").select(
        "entry_id",
        "entry_title",
        "best.matched_title_id",
        "best.similarity",
        F.coalesce("best.equally_good", F.lit(0)).cast("long").alias("equally_good"),
    )
