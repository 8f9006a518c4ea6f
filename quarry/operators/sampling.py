"""Seeded splits and batch numbering that depend only on keys, never on row order or partitioning.

Each key gets a 64-bit hash of (seed, key); ranks come from ``positions`` (range-partitioned), so
exact split sizes and batch numbers need no single-task global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import positions


def seeded_hash(key: str, *salt: int) -> F.Column:
    """Deterministic 64-bit hash of the salt values and the key."""
    return F.xxhash64(*[F.lit(s) for s in salt], F.col(key))


def split_train_valid(df: DataFrame, key: str, fraction: float = 0.2, seed: int = 2020) -> DataFrame:
    """(key, split): exactly round(fraction * n) distinct keys are 'valid', the rest 'train'.

    The valid keys are those with the smallest (hash(seed, key), key), so membership depends only
    on the seed and the key.
    """
    keys = df.select(key).distinct().withColumn("_h", seeded_hash(key, seed))
    n = keys.agg(F.count(F.lit(1)).alias("n"))
    ranked = positions(keys, [], ["_h", key], name="_r")
    cut = n.select(F.round(F.col("n") * F.lit(fraction)).cast("long").alias("_cut"))
    return ranked.join(F.broadcast(cut), how="inner").select(
        key, F.when(F.col("_r") < F.col("_cut"), F.lit("valid")).otherwise(F.lit("train")).alias("split")
    )


def assign_batches(splits: DataFrame, key: str, size: int = 32, seed: int = 2020, epoch: int = 0) -> DataFrame:
    """(key, split, batch, position): validation keys numbered in key order, training keys in an
    order fixed by (seed, epoch, key); batch = rank div size, position = rank mod size."""
    order = F.when(F.col("split") == "train", seeded_hash(key, seed, epoch)).otherwise(F.lit(0).cast("long"))
    ranked = positions(splits.withColumn("_o", order), ["split"], ["_o", key], name="_r")
    return ranked.select(
        key,
        "split",
        F.floor(F.col("_r") / size).cast("int").alias("batch"),
        F.pmod(F.col("_r"), F.lit(size)).cast("int").alias("position"),
    )
