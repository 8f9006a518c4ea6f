"""Distribution summaries per group: equal-width histograms, kernel densities and label-path counts.

Values come as a long table with a ``value`` column; group statistics (min, max, n, standard
deviation) are one small row per group, joined back to the values.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def histograms(values: DataFrame, by: list[str], bins: int = 20) -> DataFrame:
    """Equal-width bins between each group's min and max; empty bins included.

    Value x goes to floor((x - min) / w) + 1 with the maximum in the last bin; a group whose
    min equals its max gets one bin holding all its values. Bin counts are partial-aggregated.
    """
    stats = values.groupBy(*by).agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = values.join(stats, by, "inner").select(
        *by,
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(F.least(F.floor((F.col("value") - F.col("lo")) / width) + 1, F.lit(bins)))
        .cast("int")
        .alias("bin"),
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select(
        *by,
        "lo",
        "hi",
        F.explode(F.when(F.col("hi") == F.col("lo"), F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins)))).alias("bin"),
    )
    return grid.join(counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(F.col("lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def densities(values: DataFrame, by: list[str], points: int = 50) -> DataFrame:
    """Gaussian kernel density on ``points`` equally spaced x from min to max, Silverman-style
    bandwidth h = s * n^(-1/5) with s the sample standard deviation. Groups with n < 2 or s = 0
    give no rows. Each value contributes to every grid point inside its own task (map-side sums).
    """
    stats = (
        values.groupBy(*by)
        .agg(F.min("value").alias("lo"), F.max("value").alias("hi"), F.count(F.lit(1)).alias("n"), F.stddev_samp("value").alias("s"))
        .filter((F.col("n") >= 2) & (F.col("s") > 0))
        .withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    )
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)

    def kernel(point: int) -> Column:
        z = (F.col("lo") + point * step - F.col("value")) / F.col("h")
        return F.sum(F.exp(-0.5 * z * z) / F.lit(math.sqrt(2 * math.pi)))

    # One aggregation with a sum for each grid point; no row is multiplied.
    grid = [F.struct(F.lit(i).alias("point"), kernel(i).alias("k")) for i in range(points)]
    sums = values.join(stats, by, "inner").groupBy(*by, "lo", "hi", "n", "h").agg(F.array(*grid).alias("grid"))
    return sums.select("*", F.inline("grid")).select(
        *by,
        F.col("point").cast("int").alias("point"),
        (F.col("lo") + F.col("point") * step).alias("x"),
        (F.col("k") / (F.col("n") * F.col("h"))).alias("density"),
        F.col("h").alias("bandwidth"),
    )


def hierarchy_counts(df: DataFrame, path: Sequence[str]) -> DataFrame:
    """Row counts at every level of a label path (as behind a sunburst chart).

    Level k counts rows per value of the first k path columns; columns below the level are NULL.
    One ``rollup`` computes all levels in a single aggregation; the grand total is left out.
    """
    n = len(path)
    gid = F.grouping_id(*path)
    rolled = df.rollup(*path).agg(F.count(F.lit(1)).alias("rows"), gid.alias("_gid"))
    # grouping_id sets one bit per rolled-up column, last column lowest; level = columns kept.
    level = F.lit(n) - F.expr("bit_count(_gid)")
    return rolled.withColumn("level", level.cast("int")).filter(F.col("level") > 0).select("level", *path, F.col("rows").cast("bigint"))


def long_values(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), extra: Sequence[str] = ()) -> DataFrame:
    """Unpivot value columns to (by..., extra..., column, value), dropping NULL and NaN values."""
    items = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value")) for c in cols]))
    out = df.select(*by, *extra, items.alias("_v")).select(*by, *extra, "_v.column", "_v.value")
    return out.filter(F.col("value").isNotNull() & ~F.isnan("value"))


def quartiles(values: DataFrame, by: Sequence[str]) -> DataFrame:
    """n, q1, q3 (linear interpolation) and iqr of ``value`` per group (exact, distributed)."""
    from quarry.operators.quantiles import order_statistics

    q = order_statistics(values, list(by), "value", {"q1": 0.25, "q3": 0.75})
    return q.select(*by, "n", "q1", "q3", (F.col("q3") - F.col("q1")).alias("iqr"))


def with_fences(values: DataFrame, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Values joined to their group's fences q1 - k*iqr and q3 + k*iqr (one small row per group)."""
    q = quartiles(values, by).select(
        *by, "n", (F.col("q1") - k * F.col("iqr")).alias("low_fence"), (F.col("q3") + k * F.col("iqr")).alias("high_fence")
    )
    return values.join(q, list(by), "inner")


def iqr_outliers(values: DataFrame, by: Sequence[str], k: float = 1.5, inclusive: bool = True) -> DataFrame:
    """Values on or beyond a fence (strictly beyond with ``inclusive=False``), with side 'low' or
    'high'; a value on both fences is 'low'. An IQR of 0 with inclusive fences flags every value."""
    f = with_fences(values, by, k)
    low = F.col("value") <= F.col("low_fence") if inclusive else F.col("value") < F.col("low_fence")
    high = F.col("value") >= F.col("high_fence") if inclusive else F.col("value") > F.col("high_fence")
    keep = [c for c in values.columns if c != "value"]
    return f.filter(low | high).select(*keep, "value", F.when(low, F.lit("low")).otherwise(F.lit("high")).alias("side"))


def outlier_counts(values: DataFrame, by: Sequence[str], k: float = 1.5) -> DataFrame:
    f = with_fences(values, by, k)
    is_out = (F.col("value") <= F.col("low_fence")) | (F.col("value") >= F.col("high_fence"))
    return (
        f.groupBy(*by)
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(is_out, 1)).alias("outliers"))
        .withColumn("share", F.col("outliers") / F.col("n"))
    )


def box_stats(values: DataFrame, by: Sequence[str], k: float = 1.5) -> DataFrame:
    """Quartiles, median, whiskers (extreme values inside the fences) and the count beyond them."""
    from quarry.operators.quantiles import order_statistics

    q = order_statistics(values, list(by), "value", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumn("lf", F.col("q1") - k * F.col("iqr")).withColumn(
        "hf", F.col("q3") + k * F.col("iqr")
    )
    per = values.join(fences.select(*by, "lf", "hf"), list(by), "inner").groupBy(*by).agg(
        F.min(F.when(F.col("value") >= F.col("lf"), F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= F.col("hf"), F.col("value"))).alias("high_whisker"),
        F.count(F.when((F.col("value") < F.col("lf")) | (F.col("value") > F.col("hf")), 1)).alias("beyond"),
    )
    return fences.join(per, list(by), "inner").select(*by, "n", "q1", "median", "q3", "low_whisker", "high_whisker", "beyond")
