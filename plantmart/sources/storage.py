"""Folder listings and marker files on every store that the Spark session can open.

These are metadata calls through the file system layer that Spark reads and
writes with, under the session's own credentials; table data never passes
through the driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _open(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    store, target = _open(spark, path)
    return store.exists(target)


def names(spark: SparkSession, path: str, folders: bool = True) -> list[str]:
    """Names of the folders (or else of the files) directly in a folder, in order; none if it is absent."""
    store, target = _open(spark, path)
    if not store.exists(target):
        return []
    return sorted(e.getPath().getName() for e in store.listStatus(target) if e.isDirectory() == folders)


def content(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    store, target = _open(spark, path)
    source = store.open(target)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()


def mark(spark: SparkSession, path: str, content: str = "") -> None:
    """Write a small marker file, with its folders."""
    store, target = _open(spark, path)
    out = store.create(target, True)
    try:
        out.write(content.encode())
    finally:
        out.close()
