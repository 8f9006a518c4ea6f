"""Caller-supplied text models run as Spark jobs: scoring, encoding, generation, summaries,
translations, and a pair classifier on Spark ML.

Models are passed as loaders: a function returning a predictor. ``predict_batch_udf`` calls the
loader once per Python worker and feeds the predictor Arrow batches of ``batch_size`` rows (never
an empty batch), so a model is loaded once and reused across many rows. Everything around the
model (softmax, column spreading, joins, padding) stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, StringType

from quarry.functions import argmax, softmax

Predictor = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class TextModel:
    """A classifier: its name, its ordered class labels and a loader returning a predictor.

    The predictor maps an array of n texts to an n x k array of logits, k = len(labels).
    """

    name: str
    labels: tuple[str, ...]
    loader: Callable[[], Predictor]


def _text(col: str) -> Column:
    return F.coalesce(F.col(col), F.lit(""))


def score_text(df: DataFrame, text: str, models: Sequence[TextModel], batch_size: int = 4) -> DataFrame:
    """Add ``{model}_logit_{label}`` and ``{model}_prob_{label}`` for every model (NULL text gives NULLs)."""
    out = df
    for m in models:
        udf = predict_batch_udf(m.loader, return_type=ArrayType(FloatType()), batch_size=batch_size)
        logits = F.when(F.col(text).isNotNull(), udf(_text(text)).cast("array<double>"))
        out = out.withColumn(f"_{m.name}_logits", logits)
        probs = softmax(f"_{m.name}_logits")
        out = out.select(
            "*",
            *[F.get(F.col(f"_{m.name}_logits"), i).alias(f"{m.name}_logit_{lab}") for i, lab in enumerate(m.labels)],
            *[F.get(probs, i).alias(f"{m.name}_prob_{lab}") for i, lab in enumerate(m.labels)],
            F.get(F.array(*[F.lit(x) for x in m.labels]), argmax(f"_{m.name}_logits")).alias(f"{m.name}_label"),
        ).drop(f"_{m.name}_logits")
    return out


def generate_text(
    df: DataFrame,
    prompt: str,
    loader: Callable[[], Callable[[np.ndarray], np.ndarray]],
    output: str = "generated",
    batch_size: int = 4,
) -> DataFrame:
    """Add ``output``: the caller's generator applied to each prompt (NULL prompt gives NULL).

    The generator maps an array of texts to an array of texts; generation settings (beams,
    repeated n-gram blocking, maximum length) belong to the loader.
    """
    udf = predict_batch_udf(loader, return_type=StringType(), batch_size=batch_size)
    return df.withColumn(output, F.when(F.col(prompt).isNotNull(), udf(_text(prompt))))


def write_texts(df: DataFrame, col: str, path: str, separator: str = "\u001e") -> None:
    """Write one text per record to text files; records are separated by ``separator`` (ASCII
    record separator by default) so texts may contain newlines."""
    df.select(F.coalesce(F.col(col), F.lit("")).alias("value")).write.mode("overwrite").option("lineSep", separator).text(path)


def translate_columns(
    df: DataFrame,
    columns: dict[str, str],
    needs_translation: Callable[[Column], Column],
    loader: Callable[[], Callable[[np.ndarray], np.ndarray]],
    batch_size: int = 8,
) -> DataFrame:
    """For each (source column -> stored column), the translation of texts that need one, stored
    as ``[{'translation_text': '...'}]``; other texts give NULL."""
    udf = predict_batch_udf(loader, return_type=StringType(), batch_size=batch_size)
    out = df
    for src, dest in columns.items():
        translated = udf(_text(src))
        wrapped = F.concat(F.lit("[{'translation_text': '"), translated, F.lit("'}]"))
        out = out.withColumn(dest, F.when(F.col(src).isNotNull() & needs_translation(F.col(src)), wrapped))
    return out


# --------------------------------------------------------------------------------------------
# Encoding to fixed-length token ids
# --------------------------------------------------------------------------------------------

PAD_ID, START_ID, SEP_ID, FIRST_WORD_ID = 0, 1, 2, 3


def hashed_tokens(text: str | Column, vocab_size: int = 30000) -> Column:
    """Lower-cased Unicode word tokens mapped to ids by a 64-bit hash (no vocabulary to ship)."""
    c = F.col(text) if isinstance(text, str) else text
    words = F.filter(F.split(F.lower(F.coalesce(c, F.lit(""))), r"(?U)[^\w]+"), lambda w: w != "")
    return F.transform(words, lambda w: (F.pmod(F.xxhash64(w), F.lit(vocab_size)) + FIRST_WORD_ID).cast("int"))


def _pad(ids: Column, max_length: int) -> tuple[Column, Column]:
    n = F.size(ids)
    pad = F.greatest(F.lit(max_length) - n, F.lit(0))
    return (
        F.concat(ids, F.array_repeat(F.lit(PAD_ID), pad)),
        F.concat(F.array_repeat(F.lit(1), n), F.array_repeat(F.lit(0), pad)),
    )


def kept_words(first: Column, second: Column, room: int) -> tuple[Column, Column]:
    """Lengths left of two word lists after the longer one (of equals the second) has lost its last
    word until both fit into ``room``."""
    a = F.least(first, F.greatest(F.lit(room) - F.least(second, F.lit(room // 2)), F.lit(0)))
    return a, F.least(second, F.lit(room) - a)


def encode_texts(
    df: DataFrame,
    first: str,
    second: str | None = None,
    max_length: int = 100,
    tokens: Callable[[str], Column] = hashed_tokens,
    start_id: int = START_ID,
    sep_id: int = SEP_ID,
) -> DataFrame:
    """Add input_ids, attention_mask and token_type_ids of exactly ``max_length`` entries.

    A text becomes [start] ids [sep]; a pair [start] a [sep] b [sep]. Longer inputs are cut
    longest-first (a pair keeps at most half of the room for its shorter side's excess), and
    shorter ones are padded with 0 and a 0 mask.
    """
    a = tokens(first)
    start, sep = F.array(F.lit(start_id)), F.array(F.lit(sep_id))
    if second is None:
        ids = F.concat(start, F.slice(a, 1, max_length - 2), sep)
        types = F.array_repeat(F.lit(0), F.size(ids))
    else:
        b = tokens(second)
        a_len, b_len = kept_words(F.size(a), F.size(b), max_length - 3)
        head = F.concat(start, F.slice(a, F.lit(1), a_len), sep)
        tail = F.concat(F.slice(b, F.lit(1), b_len), sep)
        ids = F.concat(head, tail)
        types = F.concat(F.array_repeat(F.lit(0), F.size(head)), F.array_repeat(F.lit(1), F.size(tail)))
    padded, mask = _pad(ids, max_length)
    type_ids = F.concat(types, F.array_repeat(F.lit(0), F.greatest(F.lit(max_length) - F.size(types), F.lit(0))))
    return df.withColumn("input_ids", padded).withColumn("attention_mask", mask).withColumn("token_type_ids", type_ids)


# --------------------------------------------------------------------------------------------
# Pair classifier
# --------------------------------------------------------------------------------------------


def pair_classifier(premise: str = "premise", hypothesis: str = "hypothesis", label: str = "label") -> Pipeline:
    """Multinomial logistic regression over hashed, IDF-weighted words of both sides; hypothesis
    words are marked so the two sides stay distinct features."""
    return Pipeline(
        stages=[
            RegexTokenizer(inputCol="_pair_text", outputCol="_tokens", pattern=r"(?U)\s+", toLowercase=True),
            HashingTF(inputCol="_tokens", outputCol="_tf", numFeatures=1 << 18),
            IDF(inputCol="_tf", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=label, family="multinomial", maxIter=50, regParam=0.01),
        ]
    )


def pair_text(premise: str = "premise", hypothesis: str = "hypothesis") -> Column:
    words = F.split(F.lower(F.coalesce(F.col(hypothesis), F.lit(""))), r"(?U)[^\w]+")
    marked = F.array_join(F.transform(F.filter(words, lambda w: w != ""), lambda w: F.concat(F.lit("h_"), w)), " ")
    return F.concat_ws(" ", F.coalesce(F.col(premise), F.lit("")), marked)


def fit_pair_classifier(pairs: DataFrame, label: str = "label") -> PipelineModel:
    return pair_classifier(label=label).fit(pairs.withColumn("_pair_text", pair_text()))


def predict_pairs(model: PipelineModel, pairs: DataFrame, key: str = "id") -> DataFrame:
    """One predicted class per pair id (the class of the first largest probability)."""
    scored = model.transform(pairs.withColumn("_pair_text", pair_text()))
    return scored.select(key, F.col("prediction").cast("int").alias("prediction"))


def run_encode_text(spark, root: str, max_length: int = 100) -> DataFrame:
    """Every conversation turn encoded to ``max_length`` token ids with the hashed tokenizer."""
    from quarry.sources import read_table

    turns = read_table(spark, root, "conversations", ["conv_id", "turn", "text"])
    return encode_texts(turns, "text", max_length=max_length).select("conv_id", "turn", "input_ids", "attention_mask", "token_type_ids")
