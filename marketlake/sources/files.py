"""File system operations missing from the DataFrame API, for any Hadoop-compatible storage."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import closing
from functools import lru_cache
from urllib.parse import unquote

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    path_class, hadoop_conf = _get_hadoop_handles(spark.sparkContext)
    hadoop_path = path_class(path)
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


@lru_cache(1)
def _get_hadoop_handles(context: SparkContext):
    """Return the Hadoop `Path` class and configuration.

    Cached because a load resolves hundreds of paths and each lookup is a JVM call.
    """
    return (
        getattr(context._jvm, "org.apache.hadoop.fs.Path"),
        context._jsc.hadoopConfiguration(),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified `path`, including its scheme, as file scans report it."""
    fs, hadoop_path = resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def literally(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat `path` literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def uri_to_path(spark: SparkSession, uri: str) -> str:
    return qualify_path(spark, unquote(uri))


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names directly under `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """List the values of the `column=value` partition directories, including empty ones."""
    prefix = f"{column}="
    names = list_names(spark, folder)
    return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]


def list_hidden_paths(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield paths under `folder` that Spark skips as hidden (`_` or `.` prefix)."""

    def glob_status(pattern: str):
        fs, hadoop_path = resolve_path(spark, pattern)
        return fs.globStatus(hadoop_path) or ()

    parent_glob = literally(folder)
    while len(glob_status(f"{parent_glob}/*")):
        yield from (
            status.getPath().toString()
            for status in glob_status(f"{parent_glob}/[_.]*")
        )
        parent_glob += "/*"


def input_uris(df: DataFrame) -> DataFrame:
    """Return `df.inputFiles()` as a DataFrame without transferring the list to Python."""
    spark = df.sparkSession
    array_seq_class = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq_class.unsafeWrapArray(df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, or return an empty string if it doesn't exist."""
    fs, hadoop_path = resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def read_tail(spark: SparkSession, path: str, n_bytes: int) -> bytes:
    """Read the last `n_bytes` of a file, or return empty bytes if the file is shorter."""
    fs, hadoop_path = resolve_path(spark, path)
    file_size = fs.getFileStatus(hadoop_path).getLen()
    if not 0 < n_bytes <= file_size:
        return b""
    with closing(fs.open(hadoop_path)) as stream:
        stream.seek(file_size - n_bytes)
        return bytes(stream.readAllBytes())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = resolve_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(text.encode()))


def modified_ms(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = resolve_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file if it doesn't already exist."""
    fs, hadoop_path = resolve_path(spark, path)
    fs.createNewFile(hadoop_path)
