"""Small files on whatever file system Spark uses for a path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def file_system(spark: SparkSession, path: str):
    """Hadoop's file system of ``path`` and the path as its object."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether Spark's file systems have the path."""
    fs, found = file_system(spark, path)
    return fs.exists(found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a short text to a new file; an existing one is an error."""
    fs, found = file_system(spark, path)
    out = fs.create(found, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """A short file's text; None if there is no such file."""
    fs, found = file_system(spark, path)
    if not fs.exists(found):
        return None
    stream = fs.open(found)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
