"""A versioned staged catalogue: one append-only change log per table.

Each delivery of the dumps is compared with the catalogue as of the previous
delivery.  Rows are identified by a fingerprint of all their columns and
carry a multiplicity (``copies``), so tables whose rows repeat (credits,
localised titles) are handled exactly like keyed ones.  A delivery writes only
its changes, a row's new number of copies, to its own folder
``<history>/<table>/delivery=<n>``:

* a new row gets its copies, a vanished row gets 0 copies, and a row whose
  number of copies changed gets the new number;
* a changed row of a keyed table (new runtime, new rating) is one vanished
  and one new row under the same key, and counts as one updated key.

Any past state is kept: the table as of delivery d is, per fingerprint, the
latest change up to d, expanded to its copies.  Writing a delivery again
replaces its folder, so a rerun after a stop gives the same history.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.catalog import Catalog
from marquee.session import read_parquet_if_any
from marquee.sources.schemas import SPECS_BY_NAME

# Key columns of the tables whose rows have one identity each; the others
# (localised titles, credits) are compared as whole rows only.
TABLE_KEYS: Mapping[str, Sequence[str]] = {
    "titles": ("title_id",),
    "ratings": ("title_id",),
    "episodes": ("title_id",),
    "crew": ("title_id",),
    "people": ("person_id",),
    "countries": ("country_name",),
}

_ROW = "_row"
_FP = "_fingerprint"


def _short(digest: Column) -> Column:
    """The first 128 bits of a hexadecimal SHA-256 as bytes: enough to tell all rows apart, and a quarter of the text to move."""
    return F.unhex(F.substring(digest, 1, 32))


def _fingerprint(row: Column) -> Column:
    return _short(F.sha2(F.to_json(row), 256))


def _state(
    log: DataFrame, before: int | None = None, upto: int | None = None, columns: Sequence[str] | None = None
) -> DataFrame:
    """Fingerprint, row and copies per row of the table in a range of deliveries.

    With ``columns`` the rows hold only those values, the others being NULL."""
    if before is not None:
        log = log.where(F.col("delivery") < before)
    if upto is not None:
        log = log.where(F.col("delivery") <= upto)
    row = F.col(_ROW)
    if columns is not None:
        fields = log.schema[_ROW].dataType.fields
        row = F.struct(*[(row[f.name] if f.name in columns else F.lit(None).cast(f.dataType)).alias(f.name) for f in fields])
    fingerprint = F.coalesce(_short(F.col(_FP)), _fingerprint(F.col(_ROW)))
    latest = (
        log.select(fingerprint.alias(_FP), row.alias(_ROW), "copies", "delivery")
        .groupBy(_FP)
        .agg(F.max_by(F.struct(_ROW, "copies"), "delivery").alias("_v"))
    )
    return latest.select(_FP, F.col(f"_v.{_ROW}").alias(_ROW), F.col("_v.copies").alias("copies")).where(
        F.col("copies") > 0
    )


def table_as_of(spark: SparkSession, history_dir: str, table: str, delivery: int | None = None) -> DataFrame:
    """The table as it was after ``delivery`` (the latest when None)."""
    spec = SPECS_BY_NAME[table]
    log = read_parquet_if_any(spark, os.path.join(history_dir, table))
    if log is None:
        return spark.createDataFrame([], spec.schema)
    state = _state(log, upto=delivery)
    return state.select(F.explode(F.array_repeat(F.col(_ROW), F.col("copies").cast("int"))).alias("_r")).select("_r.*")


def refresh_table(
    spark: SparkSession, history_dir: str, table: str, new_rows: DataFrame, delivery: int
) -> DataFrame:
    """Record ``new_rows`` as delivery ``delivery`` of ``table``; returns one
    summary row: inserted, deleted and current rows, and updated keys."""
    spec = SPECS_BY_NAME[table]
    keys = TABLE_KEYS.get(table)
    incoming = (
        new_rows.select(F.struct(*spec.columns).alias(_ROW))
        .withColumn(_FP, _fingerprint(F.col(_ROW)))
        .groupBy(_FP)
        .agg(F.first(_ROW).alias(_ROW), F.count(F.lit(1)).alias("copies"))
    )
    log = read_parquet_if_any(spark, os.path.join(history_dir, table))
    current = spark.createDataFrame([], incoming.schema) if log is None else _state(log, before=delivery, columns=keys or ())
    old = current.select(_FP, F.col(_ROW).alias("_old_row"), F.col("copies").alias("_old"))
    new = incoming.select(_FP, F.col(_ROW).alias("_new_row"), F.col("copies").alias("_new"))
    diff = old.join(new, _FP, "full_outer").select(
        _FP,
        F.coalesce("_new_row", "_old_row").alias(_ROW),
        F.coalesce("_old", F.lit(0)).alias("_old"),
        F.coalesce("_new", F.lit(0)).alias("_new"),
    )
    changes = diff.where(F.col("_old") != F.col("_new"))
    path = os.path.join(history_dir, table, f"delivery={delivery}")
    # A vanished row is known by its fingerprint and keeps only its key; other fingerprints follow from the rows.
    # The earlier copies are written too, so that the summary needs no second look at the old state.
    vanished = F.when(F.col("_new") == 0, F.lower(F.hex(_FP)))
    changes.select(vanished.alias(_FP), _ROW, F.col("_new").alias("copies"), F.col("_old").alias("copies_before")).write.mode(
        "overwrite"
    ).parquet(path)
    written = spark.read.parquet(path).select(_ROW, F.col("copies_before").alias("_old"), F.col("copies").alias("_new"))
    if keys:
        key = F.struct(*[F.col(f"{_ROW}.{k}") for k in keys])
        updated = (
            written.select(key.alias("_key"), (F.col("_new") > F.col("_old")).cast("int").alias("_up"))
            .groupBy("_key")
            .agg(F.max("_up").alias("_in"), F.min("_up").alias("_out"))
            .agg(F.count_if((F.col("_in") == 1) & (F.col("_out") == 0)))
            .scalar()
        )
    else:
        updated = F.lit(None).cast("long")
    current_rows = new_rows.agg(F.count(F.lit(1))).scalar()
    inserted = F.coalesce(F.sum(F.greatest(F.col("_new") - F.col("_old"), F.lit(0))), F.lit(0)).cast("long")
    deleted = F.coalesce(F.sum(F.greatest(F.col("_old") - F.col("_new"), F.lit(0))), F.lit(0)).cast("long")
    return written.agg(inserted.alias("inserted_rows"), deleted.alias("deleted_rows")).select(
        F.lit(table).alias("table_name"),
        F.lit(delivery).alias("delivery"),
        "inserted_rows",
        "deleted_rows",
        updated.alias("updated_keys"),
        current_rows.alias("current_rows"),
    )


def refresh_catalog(spark: SparkSession, history_dir: str, catalog: Catalog, delivery: int) -> DataFrame:
    """Record every table of ``catalog`` as delivery ``delivery``; one summary
    row per table."""
    summaries = [refresh_table(spark, history_dir, name, catalog.table(name), delivery) for name in Catalog.TABLES]
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out
