"""Data-quality reports: dangling references, unparsable fields, duplicate
deliveries and disagreements between the two sources of directors."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.functions.values import PARSERS, is_missing_text
from marquee.sources.schemas import CATALOG_SPECS, CREDITS


def _values(df: DataFrame, column: str, is_array: bool) -> DataFrame:
    v = F.explode(column) if is_array else F.col(column)
    return df.select(v.alias("value")).where(F.col("value").isNotNull())


def referential_integrity_report(cat: Catalog) -> DataFrame:
    """Per relation: non-NULL references checked (array elements one by one),
    those without an exactly equal parent key, and their distinct values.

    Child values are counted per distinct value first, so a hot value costs
    one row; the parent side is then an anti-join on those distinct values.
    """
    relations = [
        ("ratings.title_id", cat.ratings, "title_id", False, "titles"),
        ("episodes.title_id", cat.episodes, "title_id", False, "titles"),
        ("episodes.series_id", cat.episodes, "series_id", False, "titles"),
        ("aliases.title_id", cat.aliases, "title_id", False, "titles"),
        ("crew.title_id", cat.crew, "title_id", False, "titles"),
        ("credits.title_id", cat.credits, "title_id", False, "titles"),
        ("crew.directors", cat.crew, "directors", True, "people"),
        ("crew.writers", cat.crew, "writers", True, "people"),
        ("credits.person_id", cat.credits, "person_id", False, "people"),
        ("people.known_for", cat.people, "known_for", True, "titles"),
        ("aliases.region", cat.aliases, "region", False, "countries"),
    ]
    parents = {
        "titles": cat.titles.select(F.col("title_id").alias("value")),
        "people": cat.people.select(F.col("person_id").alias("value")),
        "countries": cat.countries.select(F.col("alpha_2").alias("value")),
    }
    per_parent: dict[str, list[DataFrame]] = {}
    for relation, df, column, is_array, parent in relations:
        per_parent.setdefault(parent, []).append(
            _values(df, column, is_array).withColumn("relation", F.lit(relation))
        )
    checked, dangling = [], []
    for parent, children in per_parent.items():
        values = children[0]
        for c in children[1:]:
            values = values.unionByName(c)
        counted = values.groupBy("relation", "value").agg(F.count(F.lit(1)).alias("_n"))
        checked.append(counted.groupBy("relation").agg(F.sum("_n").alias("checked")))
        dangling.append(
            counted.join(parents[parent], "value", "left_anti")
            .groupBy("relation")
            .agg(F.sum("_n").alias("dangling"), F.count(F.lit(1)).alias("dangling_distinct"))
        )
    all_checked = checked[0]
    for c in checked[1:]:
        all_checked = all_checked.unionByName(c)
    all_dangling = dangling[0]
    for d in dangling[1:]:
        all_dangling = all_dangling.unionByName(d)
    names = cat.titles.sparkSession.createDataFrame([(r[0],) for r in relations], "relation string")
    return (
        names.join(all_checked, "relation", "left")
        .join(all_dangling, "relation", "left")
        .select(
            "relation",
            F.coalesce("checked", F.lit(0)).cast("long").alias("checked"),
            F.coalesce("dangling", F.lit(0)).cast("long").alias("dangling"),
            F.coalesce("dangling_distinct", F.lit(0)).cast("long").alias("dangling_distinct"),
        )
    )


REFERENTIAL_INTEGRITY_REPORT_SQL = """
WITH v AS (
  SELECT 'ratings.title_id' AS relation, title_id AS value, 't' AS parent FROM ratings
  UNION ALL SELECT 'episodes.title_id', title_id, 't' FROM episodes
  UNION ALL SELECT 'episodes.series_id', series_id, 't' FROM episodes
  UNION ALL SELECT 'aliases.title_id', title_id, 't' FROM aliases
  UNION ALL SELECT 'crew.title_id', title_id, 't' FROM crew
  UNION ALL SELECT 'credits.title_id', title_id, 't' FROM credits
  UNION ALL SELECT 'crew.directors', unnest(directors), 'p' FROM crew
  UNION ALL SELECT 'crew.writers', unnest(writers), 'p' FROM crew
  UNION ALL SELECT 'credits.person_id', person_id, 'p' FROM credits
  UNION ALL SELECT 'people.known_for', unnest(known_for), 't' FROM people
  UNION ALL SELECT 'aliases.region', region, 'c' FROM aliases),
f AS (
  SELECT relation, value,
         CASE parent WHEN 't' THEN value IN (SELECT title_id FROM titles WHERE title_id IS NOT NULL)
                     WHEN 'p' THEN value IN (SELECT person_id FROM people WHERE person_id IS NOT NULL)
                     ELSE value IN (SELECT alpha_2 FROM countries WHERE alpha_2 IS NOT NULL) END AS found
  FROM v WHERE value IS NOT NULL)
SELECT relation, count(*) AS checked, count(*) FILTER (WHERE NOT found) AS dangling,
       count(DISTINCT CASE WHEN NOT found THEN value END) AS dangling_distinct
FROM f GROUP BY relation
"""


def _typed_fields():
    for spec in CATALOG_SPECS:
        for f in spec.fields:
            if f.kind in ("int", "double", "flag"):
                yield spec.dump, f


def unparsable_value_report(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw column that ingest parses into a number or flag: fields that
    are missing, fields that are present but unparsable ("bad"), and the
    smallest bad text.  One aggregate pass per dump."""
    frames = []
    by_dump: dict[str, list] = {}
    for dump, f in _typed_fields():
        by_dump.setdefault(dump, []).append(f)
    for dump, fields in by_dump.items():
        df = raw[dump]
        aggs: list[Column] = []
        rows = []
        for i, f in enumerate(fields):
            c = F.col(f.raw)
            missing = is_missing_text(c)
            bad = ~missing & PARSERS[f.kind](c).isNull()
            aggs += [
                F.count_if(missing).alias(f"_m{i}"),
                F.count_if(bad).alias(f"_b{i}"),
                F.min(F.when(bad, c)).alias(f"_x{i}"),
            ]
            rows.append(
                F.struct(
                    F.lit(f.raw).alias("column_name"),
                    F.col(f"_m{i}").alias("missing"),
                    F.col(f"_b{i}").alias("bad"),
                    F.col(f"_x{i}").alias("min_bad"),
                )
            )
        frames.append(df.agg(*aggs).select(F.lit(dump).alias("table_name"), F.inline(F.array(*rows))))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def _unparsable_sql() -> str:
    checks = {
        "int": "regexp_full_match({c}, '[0-9]{{1,9}}')",
        "double": "regexp_full_match({c}, '([0-9]+\\.?[0-9]*|\\.[0-9]+)')",
        "flag": "{c} IN ('0', '1')",
    }
    parts = []
    for dump, f in _typed_fields():
        c = f.raw
        missing = f"({c} IS NULL OR {c} IN ('', '\\N'))"
        bad = f"(NOT {missing} AND NOT {checks[f.kind].format(c=c)})"
        parts.append(
            f"SELECT '{dump}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {missing}) AS missing, "
            f"count(*) FILTER (WHERE {bad}) AS bad, min(CASE WHEN {bad} THEN {c} END) AS min_bad FROM {dump}"
        )
    return "\nUNION ALL\n".join(parts)


UNPARSABLE_VALUE_REPORT_SQL = _unparsable_sql()


def credit_duplicate_report(raw_credits: DataFrame) -> DataFrame:
    """Raw credit rows delivered two or more times, compared on all six
    columns (NULL equal to NULL), with the number of copies."""
    cols = CREDITS.raw_columns
    return raw_credits.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


CREDIT_DUPLICATE_REPORT_SQL = """
SELECT tconst, ordering, nconst, category, job, characters, count(*) AS copies
FROM title_principals GROUP BY ALL HAVING count(*) >= 2
"""


def crew_credit_consistency(cat: Catalog) -> DataFrame:
    """Titles whose crew-listed directors differ from their ``director``
    credits, with the ids found only on each side (sorted).

    Both sources become (title, person, side-bit) rows, OR-ed per pair and
    then gathered per title: aggregations only, no join.
    """
    crew_side = cat.crew.select("title_id", F.explode("directors").alias("person_id"), F.lit(1).alias("_side"))
    credit_side = (
        cat.credits.where((F.col("category") == "director") & F.col("person_id").isNotNull())
        .select("title_id", "person_id", F.lit(2).alias("_side"))
    )
    per_pair = (
        crew_side.unionByName(credit_side)
        .where(F.col("title_id").isNotNull())
        .groupBy("title_id", "person_id")
        .agg(F.bit_or("_side").alias("_sides"))
        .where(F.col("_sides") != 3)
    )
    return per_pair.groupBy("title_id").agg(
        F.array_sort(F.collect_list(F.when(F.col("_sides") == 1, F.col("person_id")))).alias("crew_only"),
        F.array_sort(F.collect_list(F.when(F.col("_sides") == 2, F.col("person_id")))).alias("credits_only"),
    )


CREW_CREDIT_CONSISTENCY_SQL = """
WITH a AS (SELECT DISTINCT title_id, unnest(directors) AS person_id FROM crew),
b AS (SELECT DISTINCT title_id, person_id FROM credits WHERE category = 'director' AND person_id IS NOT NULL),
x AS (SELECT coalesce(a.title_id, b.title_id) AS title_id, coalesce(a.person_id, b.person_id) AS person_id,
             a.person_id IS NOT NULL AS in_a, b.person_id IS NOT NULL AS in_b
      FROM a FULL OUTER JOIN b ON a.title_id = b.title_id AND a.person_id = b.person_id)
SELECT title_id,
       list_sort(coalesce(list(person_id) FILTER (WHERE in_a AND NOT in_b), []::VARCHAR[])) AS crew_only,
       list_sort(coalesce(list(person_id) FILTER (WHERE in_b AND NOT in_a), []::VARCHAR[])) AS credits_only
FROM x WHERE title_id IS NOT NULL AND in_a <> in_b GROUP BY title_id
"""
