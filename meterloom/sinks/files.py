"""Read and write small control files on HDFS, object stores or local disk via the Hadoop API."""

import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at the path."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_file_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the names of the files that match a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return [status.getPath().getName() for status in matches if status.isFile()]


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing one."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a new file atomically by writing a temporary file and renaming it."""
    if exists(spark, path):
        raise FileExistsError(path)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    fs, target_path = resolve_hadoop_path(spark, path)
    if not fs.rename(resolve_hadoop_path(spark, temp_path)[1], target_path):
        raise OSError(f"could not publish {path}")
