import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_DIR = os.environ["TEST_DATA_DIR"]
DUMPS = (
    "title_basics",
    "title_ratings",
    "title_episodes",
    "title_akas",
    "title_crew",
    "title_principals",
    "name_basics",
    "country_codes",
)


def data_path(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("marquee-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="marquee-test-ckpt-"))
    yield session


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="marquee-test-")


def duck(dump_dir: str):
    con = duckdb.connect()
    for t in DUMPS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{dump_dir}/{t}.parquet')")
    return con


def _conv(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_conv(x) for x in v)
    return v


def rows_of(pdf):
    """Rows of a pandas frame as comparable tuples, sorted (order ignored)."""
    rows = pdf.astype(object).where(pdf.notna(), None).values.tolist()
    return sorted((tuple(_conv(v) for v in r) for r in rows), key=repr)
