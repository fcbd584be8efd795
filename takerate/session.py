"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from takerate import files

SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rerunning both reports is faster when all their generated classes fit in the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Intermediate tables may have multi-megabyte rows, so use small row groups and frequent size checks.
INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Resource sizing is left to ``spark-submit`` and cluster defaults."""
    builder = SparkSession.builder.appName("takerate").config(
        map={**SPARK_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may fall back on a temporary folder: on a cluster, files on one machine
    would be invisible to the others and lost with it. That folder goes when the application ends.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="takerate-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for output with no explicit destination."""
    return f"{get_shared_dir(spark).rstrip('/')}/takerate/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a Parquet table that lasts until the application exits and read it back.

    A ``checkpoint`` inherits the optimizer's size estimate, which every join multiplies. A table
    reports its actual size, so a small one is broadcast before the other side of a join is
    shuffled, and estimates cannot grow across loop iterations until planning stalls. Readers also
    benefit from column pruning. Upstream shuffle files are cleaned up immediately, as they are no
    longer needed.
    """
    return _write_intermediate(rows, make_scratch_path(rows.sparkSession, "step"))


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the ``with`` block exits.

    Use this for large tables that later steps do not read.
    """
    path = make_scratch_path(rows.sparkSession, "step")
    try:
        yield _write_intermediate(rows, path)
    finally:
        fs, hadoop_path = files.get_fs_and_path(rows.sparkSession, path)
        fs.delete(hadoop_path, True)


def _write_intermediate(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    with setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        rows.write.options(**INTERMEDIATE_WRITE_OPTIONS).parquet(path)
    fs, hadoop_path = files.get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value within a ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
