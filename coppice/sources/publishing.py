"""Atomic publishing of output directories, with previous outputs archived rather than deleted.

Output is written to a hidden staging directory and then renamed. Like streaming checkpoints, this requires a file
system with atomic renames.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

from coppice.sources import files

SUPERSEDED = "_superseded"

_PUBLISHED_MARKER = "_PUBLISHED"


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory committed by :func:`publish`."""
    return files.exists(spark, f"{path}/{_PUBLISHED_MARKER}")


def publish(spark: SparkSession, path: str, write_fn: Callable[[str], None]) -> None:
    """Call ``write_fn`` to populate a staging directory, then rename that directory to ``path``.

    Previously published output stays readable during the write and is then archived under the parent directory,
    e.g. as ``_superseded/<name>/v000001``. Anything else at ``path`` is left untouched and raises ``FileExistsError``.
    """
    if files.exists(spark, path) and not is_published(spark, path):
        raise FileExistsError(
            f"{path} holds something that is not an earlier result; choose another place"
        )
    parent, name = posixpath.split(path.rstrip("/"))
    staging_dir = posixpath.join(parent, f"_pending-{uuid.uuid4().hex}")
    try:
        write_fn(staging_dir)
    except Exception:
        files.remove(spark, staging_dir)
        raise
    files.write_text(spark, f"{staging_dir}/{_PUBLISHED_MARKER}", "")
    if is_published(spark, path):
        files.move(
            spark,
            path,
            files.next_numbered_path(
                spark, posixpath.join(parent, SUPERSEDED, name), "v"
            ),
        )
    files.move(spark, staging_dir, path)
    spark.catalog.refreshByPath(path)
