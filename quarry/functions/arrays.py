"""Array expressions over score vectors: softmax, first argmax, spreading into columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def softmax(arr: Column | str) -> Column:
    """Probabilities exp(x_i - max) / sum_j exp(x_j - max), computed in the JVM with higher-order functions."""
    a = _col(arr).cast("array<double>")
    shifted = F.transform(a, lambda x: F.exp(x - F.array_max(a)))
    total = F.aggregate(shifted, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(shifted, lambda x: x / total)


def argmax(arr: Column | str) -> Column:
    """Zero-based index of the first largest element (NULL for NULL or empty arrays)."""
    a = _col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def array_to_columns(arr: Column | str, names: Sequence[str]) -> list[Column]:
    """One column per position, named by ``names``; missing positions give NULL."""
    a = _col(arr)
    return [F.get(a, i).alias(n) for i, n in enumerate(names)]
