"""Named, versioned datasets.

Storing a dataset never deletes anything: each store writes a new version
folder, then adds one empty file to the dataset's commits.  Readers take the
version with the highest commit number, so a second store under a name
replaces the first for every reader, whatever the clocks of the machines say,
and a store that dies before its commit leaves the previous version in place.
Old versions stay on disk until an operator prunes them.

Layout under ``location``::

    versions/<version>/part-*             data of one store
    commits/<number>_<mark>_<version>     one empty file for each store

``mark`` is an optional number a writer attaches to a version, such as the
last stream batch folded into it.  The newest commit is found from file names
alone.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_COMMIT = re.compile(r"(\d{12})_(-?\d+|none)_([0-9a-f]{32})")


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path``, and the path as it knows it."""
    context = spark.sparkContext
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it."""
    files, hadoop_path = _file_system(spark, path)
    return bool(files.exists(hadoop_path))


def _newest(spark: SparkSession, location: str) -> tuple[int, str, str] | None:
    """(number, mark, version) of the newest commit, or None."""
    files, folder = _file_system(spark, f"{location.rstrip('/')}/commits")
    if not files.exists(folder):
        return None
    names = (_COMMIT.fullmatch(status.getPath().getName()) for status in files.listStatus(folder))
    return max(((int(m[1]), m[2], m[3]) for m in names if m), key=lambda c: (c[0], c[2]), default=None)


def publish(df: DataFrame, location: str, fmt: str = "parquet",
            options: dict[str, str] | None = None, mark: int | None = None,
            partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as a new version of the dataset at ``location``; return its path."""
    spark, version, location = df.sparkSession, uuid.uuid4().hex, location.rstrip("/")
    path = f"{location}/versions/{version}"
    df.write.format(fmt).options(**(options or {})).partitionBy(*partition_by).save(path)
    before = _newest(spark, location)
    number = before[0] + 1 if before else 0
    files, commit = _file_system(spark, f"{location}/commits/{number:012d}_{'none' if mark is None else mark}_{version}")
    files.create(commit, False).close()
    return path


def current_commit(spark: SparkSession, location: str) -> tuple[str, int | None] | None:
    """(path, mark) of the newest committed version, or None if nothing was stored."""
    newest = _newest(spark, location)
    if newest is None:
        return None
    _, mark, version = newest
    return f"{location.rstrip('/')}/versions/{version}", None if mark == "none" else int(mark)


def current_path(spark: SparkSession, location: str) -> str | None:
    """Path of the newest committed version, or None if nothing was stored."""
    commit = current_commit(spark, location)
    return None if commit is None else commit[0]


def read_published(spark: SparkSession, location: str, fmt: str = "parquet",
                   schema=None, options: dict[str, str] | None = None) -> DataFrame:
    """Read the newest committed version of the dataset at ``location``."""
    path = current_path(spark, location)
    if path is None:
        raise FileNotFoundError(f"nothing stored at {location}")
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_report(df: DataFrame, root: str, name: str) -> str:
    """Store a report under ``name`` in ``root``, replacing the earlier one for readers."""
    return publish(df, f"{root.rstrip('/')}/{name}")


def read_report(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the report stored under ``name``: its columns only, no added index."""
    return read_published(spark, f"{root.rstrip('/')}/{name}")
