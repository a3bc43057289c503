"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "spark.segwise.output.dir"
# Private folders of local sessions started without a shared folder, per application.
_LOCAL_DIRS: dict[str, str] = {}


def local_session(
    app_name: str = "segwise", cores: int | str = "*", shuffle_partitions: int = 8, driver_memory: str = "16g"
) -> SparkSession:
    """A local session configured the way the library expects (UTC, AQE on, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh private folder; a cluster session without it is
    an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_CONF, None) or _LOCAL_DIRS.get(sc.applicationId) or sc.getCheckpointDir()
    if path:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(path)
        return path.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running segwise jobs")
    path = tempfile.mkdtemp(prefix="segwise-")
    sc.setCheckpointDir(path)
    _LOCAL_DIRS[sc.applicationId] = path
    return path


def output_dir(spark: SparkSession, name: str) -> str:
    """Where jobs put a table that is meant to last, unless they are given a path.

    Set ``spark.segwise.output.dir`` on clusters that clean their checkpoint folder.
    """
    return os.path.join(spark.conf.get(OUTPUT_CONF, None) or shared_dir(spark), name)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back.

    Later steps start from the files, so plans stay short and a lost executor costs a re-read.
    """
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class EmptyResultError(ValueError):
    """A step that has to keep some rows kept none."""


def stored_rows(spark: SparkSession, df: DataFrame, name: str, problem: str) -> DataFrame:
    """Like ``stored``, but without any row it raises ``EmptyResultError(problem)``.

    Rows are counted while they are written, so the check costs no pass of its own.
    """
    written = Observation()
    out = stored(spark, df.observe(written, F.count("*").alias("rows")), name)
    if not written.get["rows"]:
        raise EmptyResultError(problem)
    return out


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark context).

    Steps that run Python on the executors (``mapInPandas``, ``applyInPandas``)
    need the package there.  It is zipped on the driver and added with
    ``addPyFile``, which serves the file to every executor itself; an
    installed package makes this a no-op for workers.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = tempfile.mkdtemp(prefix="segwise-pyfiles-")
    archive = shutil.make_archive(os.path.join(out, "segwise"), "zip", os.path.dirname(pkg_dir), "segwise")
    sc.addPyFile(archive)
    _SHIPPED.add(key)
