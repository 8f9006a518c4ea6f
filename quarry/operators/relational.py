"""Projection, filter, join, aggregation and ordering helpers with explicit NULL rules.

Thin by design: each names one rule (a NULL-keeping prefix filter, a non-missing
count, a sum that gives 0 for an all-NULL group) so jobs read as the data work they do.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.times import truncate_time
from quarry.operators.ranking import positions


def where_equal(df: DataFrame, **conds) -> DataFrame:
    """Rows where every named column equals its value (a NULL never matches)."""
    cond = F.lit(True)
    for name, value in conds.items():
        cond = cond & (F.col(name) == F.lit(value))
    return df.filter(cond)


def exclude_prefix(df: DataFrame, col: str, prefix: str) -> DataFrame:
    """Drop rows whose text starts with ``prefix``; rows with a NULL value are kept."""
    return df.filter(F.col(col).isNull() | ~F.col(col).startswith(prefix))


def exclude_values(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Drop rows whose value is in a literal deny-list; NULL values are kept."""
    values = list(values)
    if not values:
        return df
    return df.filter(F.col(col).isNull() | ~F.col(col).isin(values))


def facet_filter(df: DataFrame, facets: Mapping[str, Sequence | None]) -> DataFrame:
    """AND of IN-lists; ``None`` keeps every value, an empty list keeps nothing."""
    for name, values in facets.items():
        if values is None:
            continue
        df = df.filter(F.col(name).isin(list(values))) if values else df.filter(F.lit(False))
    return df


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL (or NaN, for floating columns) in any of ``subset`` (default all columns)."""
    cols = list(subset) if subset is not None else df.columns
    floating = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if c in floating:
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)


def fill_missing(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    return df.fillna(value, subset=list(subset) if subset is not None else None)


def fill_from(df: DataFrame, col: str, fallback: str) -> DataFrame:
    """Replace NULLs of ``col`` by ``fallback``."""
    return df.withColumn(col, F.coalesce(F.col(col), F.col(fallback)))


def drop_sentinel(df: DataFrame, col: str, sentinel: str) -> DataFrame:
    """Drop rows whose value is NULL or the sentinel text."""
    return df.filter(F.nullif(F.col(col), F.lit(sentinel)).isNotNull())


def semi_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Left rows with at least one match; duplicates on the right never multiply rows."""
    return left.join(right.select(*on), list(on), "left_semi")


def anti_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    return left.join(right.select(*on), list(on), "left_anti")


def append(*dfs: DataFrame) -> DataFrame:
    """Union by column name keeping duplicates; missing columns become NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def sum_or_zero(c: str | Column) -> Column:
    """Sum ignoring NULLs, 0 when a group has no non-NULL value, as bigint."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def count_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Non-missing count of each column per group (count(col), not count(*)); NULL keys are dropped."""
    return df.dropna(subset=list(keys)).groupBy(*keys).agg(*[F.count(c).alias(c) for c in cols])


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct().orderBy(col)


def first_keys(df: DataFrame, col: str, k: int = 100) -> DataFrame:
    """The ``k`` smallest distinct values, without NULL. Bounded: top-k keeps k rows per partition."""
    return df.select(col).dropna().distinct().orderBy(col).limit(k)


def head(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    return df.orderBy(*order).limit(n)


def tail(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    return df.orderBy(*[F.col(c).desc() for c in order]).limit(n)


def slice_rows(df: DataFrame, order: Sequence[str], start: int, stop: int) -> DataFrame:
    """Rows at zero-based positions start..stop-1 of the sorted table."""
    return df.orderBy(*order).offset(start).limit(max(stop - start, 0))


def series_by(df: DataFrame, key: str, t: str, value: str, points: int = 10_000) -> DataFrame:
    """Each key's (t, value) points sorted by t, in chunks numbered from 0 that hold ``points`` of them at
    most, so that no row grows with the length of a series."""
    placed = positions(df.select(key, t, value), [key], [t, value], name="_place")
    chunk = F.floor(F.col("_place") / F.lit(points)).alias("chunk")
    series = F.array_sort(F.collect_list(F.struct(F.col(t).alias("t"), F.col(value).alias("v"))))
    return placed.groupBy(key, chunk).agg(series.alias("series"))


def wide_series(df: DataFrame, key: str, t: str, value: str, keys: Sequence) -> DataFrame:
    """One row per ``t`` with a column for each of ``keys``: its value then, the largest if it has several
    and NULL if it has none. Times are kept even if none of ``keys`` has a value."""
    return df.groupBy(t).pivot(key, list(keys)).agg(F.max(value))


def rank_within(df: DataFrame, by: Sequence[str], order: Sequence[Column]) -> Column:
    """Zero-based row number inside each ``by`` group (for bounded groups only)."""
    return (F.row_number().over(Window.partitionBy(*by).orderBy(*order)) - 1).cast("int")


def sum_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Grouped sums (NULLs ignored, 0 for an all-NULL group); rows with a NULL key are dropped."""
    kept = df
    for k in keys:
        kept = kept.filter(F.col(k).isNotNull())
    return kept.groupBy(*keys).agg(*[sum_or_zero(c).alias(c) for c in cols])


def count_distinct_by(df: DataFrame, keys: Sequence[str], cols: Sequence[str], name: str = "n_distinct", approx_rsd: float | None = None) -> DataFrame:
    """Distinct combinations of ``cols`` without a NULL per group, 0 for a group that has none; rows with a
    NULL key are dropped. Exact (dedup shuffle on keys + cols, then a
    partial-aggregated count) or, with ``approx_rsd``, a HyperLogLog++ sketch per group."""
    df = df.dropna(subset=list(keys))
    present = reduce(and_, [F.col(c).isNotNull() for c in cols])
    if approx_rsd is not None:
        target = F.when(present, F.struct(*cols))
        return df.groupBy(*keys).agg(F.approx_count_distinct(target, approx_rsd).alias(name))
    return df.select(*keys, *cols).distinct().groupBy(*keys).agg(F.count_if(present).alias(name))


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.select(*cols).distinct()


def outer_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Full outer join that merges the key columns (the value from either side)."""
    return left.join(right, list(on), "full")


def left_join(left: DataFrame, right: DataFrame, on: Sequence[str], null_safe: bool = False) -> DataFrame:
    """Left join on key columns; ``null_safe`` makes NULL keys match each other."""
    if not null_safe:
        return left.join(right, list(on), "left")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in on], *[c for c in right.columns if c not in on])
    cond = F.struct(*[F.col(c) for c in on]) == F.struct(*[F.col(f"_r_{c}") for c in on])
    return left.join(r, cond, "left").drop(*[f"_r_{c}" for c in on])


def lookup(fact: DataFrame, dim: DataFrame, left_on: str, right_on: str, columns: Sequence[str]) -> DataFrame:
    """Add dimension columns by key. The dimension is not forced into a broadcast: adaptive
    execution broadcasts it after measuring it, and keeps a shuffle join when it is large."""
    d = dim.select(F.col(right_on).alias("_dim_key"), *columns).dropDuplicates(["_dim_key"])
    return fact.join(d, F.col(left_on) == F.col("_dim_key"), "left").drop("_dim_key")


def join_on_time_grain(fine: DataFrame, coarse: DataFrame, fine_ts: str, coarse_ts: str, grain: str = "second", by: Sequence[str] = (), how: str = "full") -> DataFrame:
    """Join rows whose timestamps fall in the same ``grain`` (e.g. a reading to its second)."""
    f = fine.withColumn("_grain", truncate_time(fine_ts, grain))
    c = coarse.select(*[F.col(k).alias(f"_c_{k}") for k in by], *[x for x in coarse.columns if x not in by]).withColumn(
        "_c_grain", truncate_time(coarse_ts, grain)
    )
    cond = F.col("_grain") == F.col("_c_grain")
    for k in by:
        cond = cond & (F.col(k) == F.col(f"_c_{k}"))
    return f.join(c, cond, how)
