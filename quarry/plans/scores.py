"""Model score tables: probabilities from logits, agreement between models and true labels,
score distributions over label facets, and accuracy and cross-entropy per split.

Scores arrive as array columns (one value per class); everything is computed with JVM
higher-order functions and aggregations, with no Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import argmax, binarize, softmax
from quarry.operators.distributions import hierarchy_counts, histograms
from quarry.operators.relational import facet_filter


def complete_prefix(arr: str, k: int) -> F.Column:
    """The first ``k`` values of an array when all exist and are non-NULL, else NULL."""
    head = F.slice(F.col(arr), 1, k).cast("array<double>")
    ok = (F.size(head) == k) & F.forall(head, lambda x: x.isNotNull())
    return F.when(ok, head)


def score_probabilities(df: DataFrame, key: str, logits: str, classes: int = 3) -> DataFrame:
    """Per row: p0..p{k-1} (softmax), predicted (first largest logit) and positive (first logit > 0)."""
    x = complete_prefix(logits, classes)
    p = softmax(x)
    return df.select(
        key,
        *[F.get(p, i).alias(f"p{i}") for i in range(classes)],
        argmax(x).alias("predicted"),
        binarize(F.get(x, 0)).alias("positive"),
    )


def compare_models(df: DataFrame, truth: str = "truth", model_a: str = "model_a", model_b: str = "model_b") -> DataFrame:
    """Row counts at each level of the path truth -> model A -> model B."""
    return hierarchy_counts(df, [truth, model_a, model_b])


def score_distributions(df: DataFrame, scores: Sequence[str], facets: dict[str, Sequence | None] | None = None, bins: int = 20) -> DataFrame:
    """Equal-width histograms of each score over rows kept by the label facets."""
    kept = facet_filter(df, facets or {})
    long = kept.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("score"), F.col(s).cast("double").alias("value")) for s in scores])).alias("s")
    ).select("s.score", "s.value")
    long = long.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    return histograms(long, ["score"], bins)


def classification_metrics(df: DataFrame, split: str, logits: str, target: str) -> DataFrame:
    """Rows, accuracy (first largest logit at the target) and mean -ln p[target] per split.

    The logarithm comes from the logits, so it stays finite where a probability rounds to 0.
    """
    x = F.col(logits).cast("array<double>")
    total = F.aggregate(x, F.lit(0.0), lambda acc, v: acc + F.exp(v - F.array_max(x)))
    surprise = F.log(total) + F.array_max(x) - F.get(x, F.col(target).cast("int"))
    return df.groupBy(split).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((argmax(logits) == F.col(target)).cast("double")).alias("accuracy"),
        F.avg(surprise).alias("cross_entropy"),
    )
