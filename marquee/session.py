"""Session helpers: where jobs keep shared intermediate output."""

from __future__ import annotations

import hashlib
import os
import tempfile
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

_LOCAL_SCRATCH: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """The folder this cluster shares between executors for checkpoints and staging.

    It is read from the session (``spark.checkpoint.dir`` or the checkpoint
    folder set on the context).  Only a local-mode session without one gets a
    fresh private folder, which then also becomes its checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors"
        )
    key = spark.sparkContext.applicationId
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="marquee-")
        spark.sparkContext.setCheckpointDir(_LOCAL_SCRATCH[key])
    return _LOCAL_SCRATCH[key]


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: point the context at the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def work_path(spark: SparkSession, purpose: str, *parts: str) -> str:
    """A stable folder under the shared folder for one job's output.

    The same purpose and parts always give the same folder, so a rerun of a
    job replaces what an earlier (possibly interrupted) run wrote.
    """
    digest = hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]
    return os.path.join(shared_dir(spark), "marquee", purpose, digest)


def run_path(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of a job, so that results of earlier runs stay readable."""
    return os.path.join(shared_dir(spark), "marquee", purpose, uuid4().hex)


def materialize(df: DataFrame, by: str | None = None) -> DataFrame:
    """Write ``df`` once to the checkpoint folder and read it back, cutting its
    lineage; for results that several branches of one job reuse.

    The shuffle files it was made from are deleted at once rather than at the end
    of the application, so the steps of a long job don't add up on disk.  With ``by``
    the rows are kept dealt and sorted by that column, so that joining them on it again
    and again doesn't move them."""
    spark, cleanup, adaptive = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "spark.sql.adaptive.enabled"
    ensure_checkpoint_dir(spark)
    before = {key: spark.conf.get(key) for key in (cleanup, adaptive)}
    if by is not None:
        df = df.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), by).sortWithinPartitions(by)
        # Adaptive plans don't tell how their rows are dealt.
        spark.conf.set(adaptive, "false")
    spark.conf.set(cleanup, "true")
    try:
        return df.select("*").checkpoint(eager=True)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def read_parquet_if_any(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table in a folder, or None if there is no such folder; a damaged one raises an error."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
