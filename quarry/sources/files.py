"""File listings of any Hadoop-compatible folder, as a distributed table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def list_files(spark: SparkSession, root: str, glob: str = "*", recursive: bool = True) -> DataFrame:
    """(path, length, modificationTime) of files below ``root`` whose name matches ``glob``.

    Uses the binary-file source with only metadata columns selected, so file contents are not read.
    """
    reader = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", str(recursive).lower())
    return reader.load(root).select("path", "length", "modificationTime")
