"""Building small typed catalogues for hand-computed cases."""

from pyspark.sql import SparkSession

from marquee.catalog import Catalog
from marquee.sources.schemas import CATALOG_SPECS


def catalog(spark: SparkSession, **rows) -> Catalog:
    """A catalogue whose tables hold the given rows (empty when not given)."""
    return Catalog(
        **{spec.name: spark.createDataFrame(rows.get(spec.name, []), spec.schema) for spec in CATALOG_SPECS}
    )


def title(title_id, title_type="movie", name=None, year=None, runtime=None, genres=None, end_year=None):
    return (title_id, title_type, name or f"Title {title_id}", name or f"Title {title_id}", False, year, end_year, runtime, genres)


def credit(title_id, ordering, person_id, category="actor", characters=None):
    return (title_id, ordering, person_id, category, None, characters)


def person(person_id, name, birth_year=None, known_for=None):
    return (person_id, name, birth_year, None, None, known_for)
