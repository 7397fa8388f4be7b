"""File listing and metadata I/O via the Hadoop FileSystem API, for any URI that Spark supports."""

import json
from collections.abc import Iterable
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

SUCCESS_MARKER = "_SUCCESS"
_CORRUPT_FILE_ERRORS = ("ChecksumException", "EOFException")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, directory: str) -> bool:
    """Return whether the directory has the success marker of a completed Spark write."""
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def fingerprint(spark: SparkSession, paths: Iterable[str]) -> int | None:
    """Hash the path, size and modification time of all files under ``paths`` without reading them.

    Directories are excluded because object stores report the current time for them.
    """
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def remove_at_exit(spark: SparkSession, path: str) -> None:
    """Mark a directory created by this run for deletion when the application exits."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short string to a single file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return None if it is missing or partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() not in _CORRUPT_FILE_ERRORS:
            raise
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Write a small value as JSON."""
    write_text(spark, path, json.dumps(value))


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a file from ``write_json``, or return None if it is missing or partially written."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except json.JSONDecodeError:
        return None
