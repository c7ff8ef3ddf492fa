"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path, using the session's credentials."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_completed_outputs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of subfolders that contain a ``_SUCCESS`` marker."""
    return sorted(
        marker.split("/")[-2] for marker in matching(spark, f"{folder}/*/_SUCCESS")
    )


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names of the entries in ``folder`` that match a glob pattern."""
    return sorted(
        path.split("/")[-1] for path in matching(spark, f"{folder}/{pattern}")
    )


def get_data_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the file count (excluding marker files) and total bytes at or below ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return (
        summary.getFileCount() - len(matching(spark, f"{path}/_*")),
        summary.getLength(),
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()
