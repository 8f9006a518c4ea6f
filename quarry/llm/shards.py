"""Put records into shards in random order, by an external shuffle in two passes.

The first pass scatters records over buckets that fit into memory, by a seeded hash; the second
shuffles every bucket (Fisher-Yates) and writes it. The buckets, laid end to end, are then a random
order of all records, and dealing that order out in turn fills the shards evenly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import work_path
from quarry.sources.tables import read_table


def record_size(text_col: str = "text"):
    """Bytes that a record counts for: its text in UTF-8 and 16 for the rest."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 16


def with_ties(docs: DataFrame, text_col: str, seed: int, bucket_bytes: int) -> DataFrame:
    """Rows (tie, record) with a seeded hash that also differs between the copies of a row.

    Copies are counted, not moved: one of each row is made into all of them again, by many tasks.
    """
    spark = docs.sparkSession
    rows = docs.select(F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns]).alias("tie"), F.struct("*").alias("record"))
    path = work_path(spark, "repeated-rows")  # stored, so that Spark knows how few there are
    rows.groupBy("tie").agg(F.count("*").alias("n")).where("n > 1").select("tie").write.parquet(path)
    repeated = spark.read.schema("tie long").parquet(path)

    counted = rows.join(repeated, "tie", "left_semi").groupBy("tie", "record").agg(F.count("*").alias("n"))
    step = F.floor(F.lit(bucket_bytes) / record_size(f"record.`{text_col}`")).cast("long") + 1  # about a bucket for each task
    parts = counted.withColumn("step", step).withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.col("step"))))
    parts = parts.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "tie", "start")
    last = F.least(F.col("start") + F.col("step"), F.col("n")) - 1
    copies = parts.select("tie", "record", F.explode(F.sequence("start", last, F.lit(1).cast("long"))).alias("copy"))
    copies = copies.select(F.xxhash64("tie", "copy").alias("tie"), "record")
    return rows.join(repeated, "tie", "left_anti").select("tie", "record").union(copies)


def write_shuffled(docs: DataFrame, path: str, text_col: str = "text", seed: int = 17, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Write the records to ``path`` in random order and return them as (bucket, position, record).

    ``position`` counts from 0 in each bucket. Equal rows spread over the buckets like others.
    The order depends on the rows and the seed only, not on partitions or retries.
    """
    total = docs.agg(F.sum(record_size(text_col))).first()[0] or 0
    buckets = int(total // bucket_bytes) + 1
    bucket = F.pmod(F.xxhash64("tie"), F.lit(buckets)).cast("int")
    rows = with_ties(docs, text_col, seed, bucket_bytes).select(bucket.alias("bucket"), "tie", "record")

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.take(pc.sort_indices(table, [("tie", "ascending")]))  # the same start after a retry
        bucket = table["bucket"][0].as_py()
        order = np.random.default_rng([seed, bucket]).permutation(table.num_rows)  # NumPy's is a Fisher-Yates shuffle
        table = table.take(order)
        position = pa.array(np.arange(table.num_rows), pa.int64())
        return pa.table({"bucket": table["bucket"], "position": position, "record": table["record"]})

    rows = rows.repartitionById(buckets, F.col("bucket"))  # a task for each bucket
    record = rows.schema["record"].dataType
    schema = T.StructType().add("bucket", "integer").add("position", "long").add("record", record)
    rows.groupBy("bucket").applyInArrow(shuffle, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def assign_shards(docs: DataFrame, path: str, shards: int = 40, text_col: str = "text", seed: int = 17, bucket_bytes: int = 32 << 20) -> DataFrame:
    """Shuffle the records into ``path`` and add ``shard`` and ``slot``, the place in the shard.

    Shards differ by one record at most, and slots count from 0 without gaps. Returns (record,
    shard, slot), so that a record's own columns can have any name. An empty table gives no rows.
    """
    shuffled = write_shuffled(docs, path, text_col, seed, bucket_bytes)
    sizes = shuffled.groupBy("bucket").agg(F.count("*").alias("n"))  # a row for each bucket of data
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.col("start") + F.col("position")
    return shuffled.join(F.broadcast(starts), "bucket").select(
        "record", (place % shards).cast("int").alias("shard"), F.floor(place / F.lit(shards)).cast("long").alias("slot")
    )


def run_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and place of every document, dealt out evenly by count (law ``rows``)."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    placed = assign_shards(docs, work_path(spark, "shards"))
    return placed.select(
        "record.doc_id",
        record_size("record.text").alias("size"),
        F.crc32(F.coalesce("record.text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
