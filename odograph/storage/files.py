"""Hadoop FileSystem operations that PySpark does not expose. This is the only module that accesses the JVM directly."""

import re
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def iter_hidden_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Recursively yield ``(path, is_directory)`` for entries that Spark ignores because of a '.' or '_' prefix."""
    fs, level_glob = _resolve(spark, folder)
    while fs.globStatus(level_glob.suffix("/*")):
        for status in fs.globStatus(level_glob.suffix("/[._]*")):
            yield status.getPath().toString(), status.isDirectory()
        level_glob = level_glob.suffix("/*")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so Spark readers match ``path`` literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``, on the file system that the path resolves to."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if it exists. Empty files appear atomically, even on object stores."""
    fs, hadoop_path = _resolve(spark, path)
    overwrite = False
    fs.create(hadoop_path, overwrite).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory within the same file system."""
    fs, destination_path = _resolve(spark, destination)
    if not fs.rename(_resolve(spark, source)[1], destination_path):
        raise OSError(f"could not move {source} to {destination}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories that this application named and wrote."""
    fs, hadoop_path = _resolve(spark, path)
    recursive = True
    fs.delete(hadoop_path, recursive)


def _resolve(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
