"""Exact and approximate quantiles per group.

Exact quantiles are selected, not sorted out. A mergeable sketch of each group gives two values that
surely enclose a quantile. One more pass counts the values below them and keeps only those in between,
a few in ten thousand of a large group, and these are put in order. No task holds or sorts a group's values, unlike with the
``percentile`` aggregate. The approximate variant uses ``percentile_approx`` (bounded sketches).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join with NULL-safe equality on ``keys``; keeps left's key columns."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    return left.join(r, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in keys], "inner").drop(*[f"_r_{c}" for c in keys])


def order_statistics(values: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Linear-interpolated quantiles per group, plus n: one row per group.

    For probability p and n values, the quantile sits at zero-based rank h = p * (n - 1) and equals
    v[floor(h)] + (h - floor(h)) * (v[ceil(h)] - v[floor(h)]), as NumPy's default and SQL's
    ``quantile_cont`` define it. ``values`` must hold only non-NULL, non-NaN values.

    Sketches miss a rank by n / ``accuracy`` at most, so bounds four times as far off enclose it; small groups
    have wider ones. Both passes read ``values``; callers store values that are costly to derive.
    """
    margins = {accuracy: 4 / accuracy, 200: 0.02, 0: 1.0}  # by the least n for which they span whole ranks
    asked = [min(max(p + side * m, 0.0), 1.0) for p in probs.values() for side in (-1, 1) for m in margins.values()]
    sketches = values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, asked, accuracy).alias("_q"))

    def bound(place: int, p: float, side: int) -> Column:
        """The sketch's value a margin away from the quantile, NULL where that is beyond all values."""
        chosen = F.lit(None).cast("double")
        for i, (least, margin) in reversed(list(enumerate(margins.items()))):
            inside = 0 < p + side * margin < 1
            chosen = F.when(F.col("n") >= least, F.col("_q")[place + i] if inside else F.lit(None)).otherwise(chosen)
        return chosen.cast("double")

    spans = []
    for i, (name, p) in enumerate(probs.items()):
        low, high = bound(2 * i * len(margins), p, -1), bound((2 * i + 1) * len(margins), p, 1)
        spans.append(F.struct(F.lit(name).alias("q"), (F.lit(p) * (F.col("n") - 1)).alias("h"), low.alias("low"), high.alias("high")))
    bounded = _null_safe_join(values.select(*by, F.col(value).alias("_v")), sketches.select(*by, "n", F.array(*spans).alias("_s")), by)

    # Values below the bounds are counted under NULL, and those above them not at all.
    near = F.filter("_s", lambda s: s.high.isNull() | (F.col("_v") <= s.high))
    counted = bounded.select(*by, "n", "_v", F.explode(near).alias("s")).groupBy(
        *by, "n", "s.q", "s.h", F.when(F.col("s.low").isNull() | (F.col("_v") >= F.col("s.low")), F.col("_v")).alias("v")
    )
    upto = Window.partitionBy(*by, "q").orderBy(F.asc_nulls_first("v")).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counted.agg(F.count(F.lit(1)).alias("_c")).withColumn("_upto", F.sum("_c").over(upto))
    ends = ranked.groupBy(*by, "n", "q", "h").agg(
        *[F.min(F.when(F.col("_upto") > rank, F.col("v"))).alias(end) for end, rank in (("lo", F.floor("h")), ("hi", F.ceil("h")))],
        F.coalesce(F.max(F.when(F.col("v").isNull(), F.col("_upto"))), F.lit(0)).alias("_below"),
    )
    enclosed = (F.col("_below") <= F.floor("h")) & F.col("hi").isNotNull()
    between = F.col("lo") + (F.col("h") - F.floor("h")) * (F.col("hi") - F.col("lo"))
    exact = F.when(enclosed, between).otherwise(F.raise_error(F.lit("a quantile lies outside its bounds")).cast("double"))
    return ends.select(*by, "n", "q", exact.alias("_x")).groupBy(*by, "n").pivot("q", list(probs.keys())).agg(F.first("_x"))


def approx_quantiles(values: DataFrame, by: Sequence[str], value: str, probs: Mapping[str, float], accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (each an actual value; rank error about n / accuracy)."""
    ps = list(probs.values())
    q = F.percentile_approx(value, ps, accuracy)
    return values.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        *by, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(probs.keys())]
    )
