"""File helpers for jobs. They work on any file system that Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it can never be partially written."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def list_markers(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """List the names that start with ``prefix``, without it. Empty if the folder is missing."""
    fs, hadoop_path = get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(f"{prefix}*")
    entries = fs.listStatus(hadoop_path, glob_filter)
    return [entry.getPath().getName().removeprefix(prefix) for entry in entries]


def list_nested_markers(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the combined ``list_markers`` results of all immediate subfolders."""
    subfolders = list_markers(spark, folder, "")
    return [
        marker
        for name in subfolders
        for marker in list_markers(spark, f"{folder}/{name}", prefix)
    ]


def sizes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count and total size in bytes at or under a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def claim_output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return an output path in a folder, raising if it exists but was not written by takerate.

    A marker file next to the output records ownership, so a mistyped target cannot overwrite a
    source table.
    """
    path = f"{folder}/{name}"
    marker = f"{folder}/_takerate_{name}"
    if not exists(spark, marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by takerate and is left as it is"
            )
        touch(spark, marker)
    return path
