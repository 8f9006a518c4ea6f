"""Ordered-row helpers: positions, trailing observation windows and stacked bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.ranking import positions


def with_position(df: DataFrame, order: Sequence[str], by: Sequence[str] = (), name: str = "position") -> DataFrame:
    """Zero-based position in sorted order (per ``by``), computed without gathering a group in one task."""
    return positions(df, list(by), list(order), name=name)


def trailing_windows(df: DataFrame, order: str, cols: Sequence[str], size: int = 5, by: Sequence[str] = (), block: int = 100_000) -> DataFrame:
    """For each column, ``<col>_window``: the last ``size`` values up to this row (oldest first) and
    ``<col>_change``: the difference from the previous row (0 for the first).

    A ``by`` group is cut into blocks of ``block`` rows in order, and each block also receives the rows
    before it that its windows reach, so that many tasks share a large group."""
    place, number = F.col("_place"), F.floor(F.col("_place") / F.lit(block))
    reached = F.sequence(number, F.floor((place + max(size - 1, 1)) / F.lit(block)))
    out = positions(df, list(by), [order], name="_place").withColumn("_block", F.explode(reached))
    w = Window.partitionBy(*by, "_block").orderBy("_place")
    for c in cols:
        out = out.withColumn(f"{c}_change", F.coalesce(F.col(c) - F.lag(c).over(w), F.lit(0.0)))
        out = out.withColumn(f"{c}_window", F.collect_list(c).over(w.rowsBetween(1 - size, 0)))
    return out.where(F.col("_block") == number).drop("_place", "_block")


def stack_bands(df: DataFrame, t: str, key: str, value: str) -> DataFrame:
    """Lower and upper edge of each series stacked in ascending ``key`` order at each ``t``
    (NULL values count as 0). A window partition holds the series of one ``t``."""
    w = Window.partitionBy(t).orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    v = F.coalesce(F.col(value), F.lit(0)).cast("bigint")
    return (
        df.withColumn("value", v)
        .withColumn("lower", F.coalesce(F.sum("value").over(w), F.lit(0)).cast("bigint"))
        .withColumn("upper", (F.col("lower") + F.col("value")).cast("bigint"))
    )
