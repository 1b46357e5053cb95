"""Fixed layouts of the eight catalogue dumps and of the typed tables made from them.

Each dump column is bound by position to one typed column.  The kind says how
its raw text is parsed:

* ``text``  kept as written; NULL, empty and the ``\\N`` marker become NULL
* ``int``   one to nine ASCII digits become an int, anything else NULL
* ``double`` digits with at most one decimal point become a double
* ``flag``  ``1`` is true, ``0`` false, anything else NULL
* ``list``  split on every comma into ``array<string>``; a missing field is NULL
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

KIND_TYPES: dict[str, DataType] = {
    "text": StringType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "flag": BooleanType(),
    "list": ArrayType(StringType()),
}


@dataclass(frozen=True)
class Field:
    raw: str
    name: str
    kind: str = "text"

    @property
    def data_type(self) -> DataType:
        return KIND_TYPES[self.kind]


@dataclass(frozen=True)
class TableSpec:
    """One catalogue table: its dump name, typed name and column layout."""

    name: str
    dump: str
    fields: tuple[Field, ...]
    delimiter: str = "\t"

    @property
    def raw_columns(self) -> list[str]:
        return [f.raw for f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def raw_schema(self) -> StructType:
        return StructType([StructField(f.raw, StringType()) for f in self.fields])

    @property
    def schema(self) -> StructType:
        return StructType([StructField(f.name, f.data_type) for f in self.fields])


TITLES = TableSpec(
    "titles",
    "title_basics",
    (
        Field("tconst", "title_id"),
        Field("title_type", "title_type"),
        Field("primary_title", "title"),
        Field("original_title", "original_title"),
        Field("is_adult", "is_adult", "flag"),
        Field("start_year", "start_year", "int"),
        Field("end_year", "end_year", "int"),
        Field("runtime_minutes", "runtime_minutes", "int"),
        Field("genres", "genres", "list"),
    ),
)

RATINGS = TableSpec(
    "ratings",
    "title_ratings",
    (
        Field("tconst", "title_id"),
        Field("average_rating", "rating", "double"),
        Field("num_votes", "votes", "int"),
    ),
)

EPISODES = TableSpec(
    "episodes",
    "title_episodes",
    (
        Field("tconst", "title_id"),
        Field("parent_tconst", "series_id"),
        Field("season_number", "season", "int"),
        Field("episode_number", "episode", "int"),
    ),
)

ALIASES = TableSpec(
    "aliases",
    "title_akas",
    (
        Field("title_id", "title_id"),
        Field("ordering", "ordering", "int"),
        Field("title", "local_title"),
        Field("region", "region"),
        Field("language", "language"),
        Field("types", "types", "list"),
        Field("attributes", "attributes", "list"),
        Field("is_original_title", "is_original", "flag"),
    ),
)

CREW = TableSpec(
    "crew",
    "title_crew",
    (
        Field("tconst", "title_id"),
        Field("directors", "directors", "list"),
        Field("writers", "writers", "list"),
    ),
)

CREDITS = TableSpec(
    "credits",
    "title_principals",
    (
        Field("tconst", "title_id"),
        Field("ordering", "ordering", "int"),
        Field("nconst", "person_id"),
        Field("category", "category"),
        Field("job", "job"),
        Field("characters", "characters"),
    ),
)

PEOPLE = TableSpec(
    "people",
    "name_basics",
    (
        Field("nconst", "person_id"),
        Field("primary_name", "name"),
        Field("birth_year", "birth_year", "int"),
        Field("death_year", "death_year", "int"),
        Field("primary_profession", "professions", "list"),
        Field("known_for_titles", "known_for", "list"),
    ),
)

COUNTRIES = TableSpec(
    "countries",
    "country_codes",
    (
        Field("country_name", "country_name"),
        Field("alpha_2", "alpha_2"),
        Field("country_code", "country_code", "int"),
    ),
    delimiter=",",
)

CATALOG_SPECS: tuple[TableSpec, ...] = (
    TITLES,
    RATINGS,
    EPISODES,
    ALIASES,
    CREW,
    CREDITS,
    PEOPLE,
    COUNTRIES,
)

SPECS_BY_NAME: dict[str, TableSpec] = {s.name: s for s in CATALOG_SPECS}

# The seven tables that table profiling covers (the country lookup is not profiled).
PROFILED_TABLES: tuple[str, ...] = (
    "titles",
    "ratings",
    "episodes",
    "aliases",
    "crew",
    "credits",
    "people",
)
