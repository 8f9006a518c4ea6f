"""Zero-based positions of rows inside groups without gathering a group in one task.

``row_number()`` over ``Window.partitionBy(group)`` sends a whole group to one task, which fails
when one machine or one episode holds a large share of the table. Here rows are range-partitioned
on (group, order) instead, so a large group spans many partitions; each partition numbers its
rows, and a small table of per-(partition, group) counts gives every partition its starting
offset inside each group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: zero-based position of each row inside its ``by`` group, ascending ``order``.

    Rows tied on every order key receive consecutive positions in an unspecified order.
    """
    keys = [F.col(c) for c in by] + [_as_col(c) for c in order]
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_group", F.struct(*[F.col(c) for c in by]))
    )
    # Both readers below must see the same partitions, and planning them twice may give others.
    checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint()
    # Inside a partition the rows of one group are contiguous, so min(_mid) marks the group's first
    # row there and _mid - first is the local position; both are unaffected by the order of ties.
    # The table has at most (partitions + groups) rows.
    starts = tagged.groupBy("_pid", "_group").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    before = Window.partitionBy("_group").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = starts.select(
        F.col("_pid").alias("_o_pid"),
        F.col("_group").alias("_o_group"),
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    # Struct equality treats NULL fields as equal, so groups with NULL keys match too.
    cond = (F.col("_pid") == F.col("_o_pid")) & (F.col("_group") == F.col("_o_group"))
    return (
        tagged.join(offsets, cond, "inner")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first")).cast("long"))
        .drop("_pid", "_mid", "_group", "_first", "_offset", "_o_pid", "_o_group")
    )
