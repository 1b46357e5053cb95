"""Single-row selections used as join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def person_by_name(people: DataFrame, name: str) -> DataFrame:
    """Exactly one row, ``subject_id``: the lowest person_id whose name equals
    ``name`` exactly (case, accents and outer spaces count), or NULL when no
    one has that name.

    Being a global aggregate it has one row by construction, so it is always
    safe to broadcast; a NULL id matches nothing in an equi-join.
    """
    return people.where(F.col("name") == F.lit(name)).agg(
        F.min("person_id").alias("subject_id")
    )
