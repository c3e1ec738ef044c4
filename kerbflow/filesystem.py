"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import posixpath
from collections.abc import Iterator
from functools import lru_cache
from typing import Any

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_handles(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path, context._jsc.hadoopConfiguration()


def _resolve(spark: SparkSession, location: str):
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    path = path_class(location)
    return path.getFileSystem(hadoop_conf), path


def exists(spark: SparkSession, location: str) -> bool:
    """Check whether a file or directory exists at ``location``."""
    fs, path = _resolve(spark, location)
    return fs.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Check whether ``location`` is a single file rather than a directory or glob."""
    fs, path = _resolve(spark, location)
    return fs.isFile(path)


def qualify_uri(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified URI so it resolves the same way outside Spark."""
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def write_bytes(spark: SparkSession, location: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    fs, path = _resolve(spark, location)
    stream = fs.create(path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def _list_visible_entries(
    spark: SparkSession, folder: str
) -> Iterator[tuple[str, Any]]:
    """Yield each directory entry's name and status, skipping those Spark treats as hidden."""
    fs, path = _resolve(spark, folder)
    for status in fs.listStatus(path) if fs.exists(path) else ():
        if not (name := status.getPath().getName()).startswith(("_", ".")):
            yield name, status


def first_data_entry(spark: SparkSession, folder: str) -> str | None:
    """Return the name of any visible entry, or None if the directory is empty or missing."""
    return next((name for name, _ in _list_visible_entries(spark, folder)), None)


def list_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the visible subdirectories."""
    return sorted(
        name
        for name, status in _list_visible_entries(spark, folder)
        if status.isDirectory()
    )


def list_data_files(spark: SparkSession, folder: str) -> dict[str, int]:
    """Recursively list visible files as ``{relative path: size in bytes}``, sorted by path."""
    file_sizes = {}
    for name, status in _list_visible_entries(spark, folder):
        if status.isDirectory():
            nested_sizes = list_data_files(spark, f"{folder}/{name}")
            file_sizes |= {
                f"{name}/{file}": size for file, size in nested_sizes.items()
            }
        else:
            file_sizes[name] = status.getLen()
    return dict(sorted(file_sizes.items()))


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, path = _resolve(spark, location)
    fs.mkdirs(path)


def rename(spark: SparkSession, location: str, target: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, path = _resolve(spark, location)
    if not fs.rename(path, _resolve(spark, target)[1]):
        raise OSError(f"could not rename {location} to {target}")


def move_file(spark: SparkSession, location: str, target: str) -> None:
    """Move a file to ``target``, creating the parent directory if needed."""
    make_folder(spark, posixpath.dirname(target))
    rename(spark, location, target)


def set_modification_time(
    spark: SparkSession, location: str, epoch_millis: int
) -> None:
    """Set a file's modification time. Object stores ignore this and use its last move time."""
    fs, path = _resolve(spark, location)
    fs.setTimes(path, epoch_millis, -1)


def remove(spark: SparkSession, location: str) -> None:
    """Recursively delete a file or directory. Only use on paths the caller created in this run."""
    fs, path = _resolve(spark, location)
    fs.delete(path, True)
