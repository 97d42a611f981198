"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession


class PathSize(NamedTuple):
    """File count and total size of a file or directory tree."""

    num_files: int
    num_bytes: int


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def full_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI that PyArrow can resolve on any node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return re.sub("^s3a:", "s3:", fs.makeQualified(hadoop_path).toUri().toASCIIString())


def first_existing(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return the first path or glob pattern that has a match, or raise ``FileNotFoundError``."""
    for path in paths:
        fs, hadoop_path = resolve_hadoop_path(spark, path)
        if fs.globStatus(hadoop_path):
            return path
    raise FileNotFoundError(f"none of these paths exists: {list(paths)}")


def measure(spark: SparkSession, path: str) -> PathSize:
    """Return the file count and total size of a file or directory tree."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return PathSize(summary.getFileCount(), summary.getLength())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries)


def list_numbered_paths(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Return the paths in ``folder`` named ``prefix`` followed by six digits, in ascending order."""
    return [
        f"{folder}/{name}"
        for name in list_names(spark, folder)
        if re.fullmatch(rf"{prefix}\d{{6}}", name)
    ]


def next_numbered_path(spark: SparkSession, folder: str, prefix: str) -> str:
    """Return the next path in the sequence listed by :func:`list_numbered_paths`."""
    max_number = max(
        (int(path[-6:]) for path in list_numbered_paths(spark, folder, prefix)),
        default=0,
    )
    return f"{folder}/{prefix}{max_number + 1:06d}"


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or directory to ``target``, which must not already exist."""
    (fs, source), (_, destination) = resolve_hadoop_path(
        spark, path
    ), resolve_hadoop_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} exists already")
    fs.mkdirs(fs.makeQualified(destination).getParent())
    if not fs.rename(source, destination):
        raise OSError(f"can't rename {path} to {target}")


def remove(spark: SparkSession, folder: str) -> None:
    """Recursively delete ``folder``. Use only on directories that the caller created in the current run."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single UTF-8 file, overwriting it if it exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
