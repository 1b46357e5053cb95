"""A search index over titles and localised titles, and ranked answers from it.

The index is a table of words with the titles that hold them, sorted by word, so that
a search reads only the parts of it that can hold its words.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.operators.topk import top_k_per_group

REPEATS, LENGTH = 1.2, 0.75  # how fast repeats of a word lose weight, and how much a long document counts against it


def words(text: Column) -> Column:
    """The runs of letters, numbers and underscores in a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"([\p{L}\p{N}_]+)"), F.lit(1)), F.lower)


def build_title_index(cat: Catalog, path: str) -> None:
    """Write the search index of all titles to the folder ``path``, replacing an earlier one.

    A title's document is its own title and every different localised title that isn't
    the same.  ``postings`` holds, for each word and title, how often it occurs and the
    document's length; ``summary`` the number of documents and their mean length.
    """
    own = cat.titles.select("title_id", "title")
    local = cat.aliases.where("local_title is not null").select("title_id", "local_title").distinct().join(own, "title_id")
    texts = own.select("title_id", "title", F.col("title").alias("text")).unionByName(
        local.where(~F.col("local_title").eqNullSafe(F.col("title"))).select("title_id", "title", F.col("local_title").alias("text"))
    )
    documents = texts.groupBy("title_id", "title").agg(F.flatten(F.collect_list(words(F.col("text")))).alias("words"))
    documents = documents.withColumn("length", F.size("words")).persist()
    postings = documents.select("title_id", "title", "length", F.explode("words").alias("word")).groupBy("word", "title_id", "title", "length")
    postings = postings.agg(F.count(F.lit(1)).alias("occurrences")).repartitionByRange("word", "title_id").sortWithinPartitions("word", "title_id")
    postings.write.mode("overwrite").parquet(os.path.join(path, "postings"))
    summary = documents.agg(F.count(F.lit(1)).alias("documents"), F.avg("length").alias("mean_length"))
    summary.write.mode("overwrite").parquet(os.path.join(path, "summary"))
    documents.unpersist()


def search_titles(spark: SparkSession, path: str, searches: Sequence[str], *, k: int = 10) -> DataFrame:
    """The ``k`` most relevant titles for each search, from the index in ``path``.

    Relevance is BM25: rare words weigh more, repeats and long documents less; scores are
    rounded to six decimals and ties go to the lowest title id.  Returns ``search, rank,
    title_id, title, score``.
    """
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(F.array_distinct(words(F.col("search")))).alias("word"))
    # The words of a batch of searches are few; as literals they let the reader skip parts of the index.
    wanted = sorted({r.word for r in asked.select("word").collect()})
    postings = spark.read.parquet(os.path.join(path, "postings")).where(F.col("word").isin(wanted))
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("holders"))
    asked = asked.join(holders, "word")
    documents, mean_length = spark.read.parquet(os.path.join(path, "summary")).select("documents", "mean_length").first()
    rarity = F.log(1 + (documents - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    damping = REPEATS * (1 - LENGTH + LENGTH * F.col("length") / F.lit(mean_length))
    score = rarity * (REPEATS + 1) * F.col("occurrences") / (F.col("occurrences") + damping)
    scored = postings.join(F.broadcast(asked), "word").groupBy("search", "title_id", "title").agg(F.round(F.sum(score), 6).alias("score"))
    best = top_k_per_group(scored, ["search"], [F.col("score").desc(), F.col("title_id")], k)
    return best.select("search", "rank", "title_id", "title", "score")


def ranked_title_search(cat: Catalog, path: str, searches: Sequence[str], *, k: int = 10) -> DataFrame:
    """Build the index of all titles in ``path`` and answer ``searches`` from it."""
    build_title_index(cat, path)
    return search_titles(cat.titles.sparkSession, path, searches, k=k)


# The same results for three searches, from the tables themselves.
RANKED_TITLE_SEARCH_SQL = r"""
WITH texts AS (
  SELECT title_id, title AS text FROM titles
  UNION ALL
  SELECT DISTINCT a.title_id, a.local_title FROM aliases a JOIN titles t USING (title_id) WHERE a.local_title IS DISTINCT FROM t.title),
words AS (SELECT title_id, lower(unnest(regexp_extract_all(text, '[\p{L}\p{N}_]+'))) AS word FROM texts),
lengths AS (SELECT title_id, count(w.word) AS length FROM titles LEFT JOIN words w USING (title_id) GROUP BY title_id),
summary AS (SELECT count(*) AS documents, avg(length) AS mean_length FROM lengths),
postings AS (SELECT word, title_id, count(*) AS f, count(*) OVER (PARTITION BY word) AS holders FROM words GROUP BY word, title_id),
searches AS (SELECT search, unnest(list_distinct(string_split(lower(search), ' '))) AS word
             FROM (VALUES ('Morning Lantern'), ('episode 12'), ('the redux')) s(search)),
scored AS (
  SELECT search, title_id, round(sum(ln(1 + (documents - holders + 0.5) / (holders + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * length / mean_length)), 6) AS score
  FROM searches JOIN postings USING (word) JOIN lengths USING (title_id), summary GROUP BY search, title_id)
SELECT search, CAST(row_number() OVER (PARTITION BY search ORDER BY score DESC, title_id) AS INTEGER) AS rank, title_id, title, score
FROM scored JOIN titles USING (title_id) QUALIFY rank <= 10
"""
