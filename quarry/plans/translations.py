"""Sentence pairs with English text: stored translations unwrapped, originals as fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions import unwrap_dict_value


def attach_translations(pairs: DataFrame, translations: DataFrame, key: str = "id") -> DataFrame:
    """Left join of stored translations (key, translated_premise, translated_hypothesis) to pairs."""
    return pairs.join(translations, key, "left")


def backfill_translations(
    pairs: DataFrame,
    premise: str = "premise",
    hypothesis: str = "hypothesis",
    translated_premise: str = "translated_premise",
    translated_hypothesis: str = "translated_hypothesis",
    key: str = "id",
) -> DataFrame:
    """en_premise / en_hypothesis: the unwrapped stored translation, else the original text."""
    return pairs.select(
        key,
        premise,
        hypothesis,
        F.coalesce(unwrap_dict_value(translated_premise), F.col(premise)).alias("en_premise"),
        F.coalesce(unwrap_dict_value(translated_hypothesis), F.col(hypothesis)).alias("en_hypothesis"),
    )
