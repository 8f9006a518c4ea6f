"""Part tables written by streaming micro-batches.

Each micro-batch writes its output to ``<table>/batch=<id>``, overwriting only that part. A batch
replayed after a failure rewrites the same part with the same rows, so the table is exactly-once
together with the stream checkpoint. Readers fold the parts: either the latest batch of each key
wins (upserts of current values), or the parts are summed (deltas).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_part(df: DataFrame, table: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table.rstrip('/')}/batch={batch_id}")


def has_parts(spark: SparkSession, table: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path) and any(s.getPath().getName().startswith("batch=") for s in fs.listStatus(path))


def read_parts(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame | None:
    """All parts with their ``batch`` column, or None when nothing was written yet."""
    if not has_parts(spark, table):
        return None
    return spark.read.option("basePath", table).parquet(table)


def latest_per_key(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of the latest batch that wrote each key (all of that batch's rows for the key)."""
    last = parts.groupBy(*keys).agg(F.max("batch").alias("_last")).select(*[F.col(k).alias(f"_k_{k}") for k in keys], "_last")
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys] + [F.col("batch") == F.col("_last")]
    return parts.join(last, cond, "inner").drop("_last", "batch", *[f"_k_{k}" for k in keys])
