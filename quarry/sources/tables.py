"""Named parquet tables below a root folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


class MissingSourceError(FileNotFoundError):
    """A job's input table or file does not exist."""


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``MissingSourceError`` naming every path that does not exist."""
    missing = [p for p in paths if not _exists(spark, p)]
    if missing:
        raise MissingSourceError("missing source(s): " + ", ".join(missing))


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    columns: Iterable[str] | None = None,
) -> DataFrame:
    """Read ``<root>/<name>.parquet``; selecting ``columns`` up front keeps the scan pruned."""
    path = table_path(root, name)
    require_paths(spark, [path])
    df = spark.read.parquet(path)
    return df.select(*columns) if columns is not None else df
