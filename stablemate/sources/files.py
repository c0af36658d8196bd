"""Helpers for small marker files on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def list_names(spark: SparkSession, directory: str, pattern: str) -> list[str]:
    """List the paths under a directory that match a glob pattern, relative to that directory."""
    file_system, hadoop_path = resolve_hadoop_path(spark, f"{directory}/{pattern}")
    depth = pattern.count("/") + 1
    paths = (
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    )
    return ["/".join(path.split("/")[-depth:]) for path in paths]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a file as text, or return None if it does not exist."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write text to a file, overwriting any existing content."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
