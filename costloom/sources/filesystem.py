"""Helpers for small files and directories on any Hadoop file system available to the session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def _get_hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(_get_hadoop_conf(spark)), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, resolved against the working directory."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, path: str) -> set[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return {entry.getPath().getName() for entry in entries}


def size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files at or below a path."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new temporary directory under ``parent`` and delete it on exit."""
    path = f"{parent}/staged-{uuid.uuid4().hex}"
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small UTF-8 file, or None if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a small UTF-8 file."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        fs.getUri(), _get_hadoop_conf(spark)
    )
    file_context.rename(temp_path, hadoop_path, options)
