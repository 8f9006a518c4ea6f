"""Premise-hypothesis pairs encoded for a text-pair classifier, by a vocabulary or a tokenizer object.

The default vocabulary numbers all words of a corpus by how often they occur. It grows with the corpus and
so stays a table: pairs are cut to the words that fit, and these are joined to their numbers. A tokenizer
object is loaded once for each Python worker instead and encodes texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ranking import positions
from quarry.plans.text_models import encode_texts, kept_words
from quarry.session import work_path
from quarry.sources import read_table

START_ID, SEP_ID, FIRST_WORD_ID = 101, 102, 103
MAX_LENGTH = 100
ENCODED = ("input_ids", "attention_mask", "token_type_ids")


class Tokenizer(Protocol):
    """What ``encode_pairs`` takes in place of a vocabulary."""

    def encode(self, text: str) -> Sequence[int]:
        """Ids of the tokens of a text, without start, separator or padding; they use 101, 102 and 0."""


def words_of(text: str) -> Column:
    """Lower-cased words between Unicode white space, no-break spaces included; a NULL text has none."""
    return F.filter(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"(?U)\s+"), lambda w: w != "")


def turn_pairs(turns: DataFrame) -> DataFrame:
    """Each turn (conv_id, turn) with the next one of its conversation: ``premise`` and ``hypothesis``.

    Rows that share a turn count as one with the greatest text; rows without a turn are left out.
    """
    one = single_turns(turns)
    following = one.select("conv_id", (F.col("turn") - 1).alias("turn"), F.col("text").alias("hypothesis"))
    return one.withColumnRenamed("text", "premise").join(following, ["conv_id", "turn"])


def single_turns(turns: DataFrame) -> DataFrame:
    return turns.where("turn IS NOT NULL").groupBy("conv_id", "turn").agg(F.max("text").alias("text"))


def build_vocabulary(texts: DataFrame, text: str = "text") -> DataFrame:
    """word, id and occurrences of every word, numbered from 103 by falling occurrences, ties in code-point order."""
    counts = texts.select(F.explode(words_of(text)).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
    numbered = positions(counts, [], [F.desc("occurrences"), F.asc("word")], name="place")
    return numbered.select("word", (F.col("place") + FIRST_WORD_ID).cast("int").alias("id"), "occurrences")


def encode_pairs(pairs: DataFrame, key: Sequence[str], vocabulary: DataFrame, max_length: int = MAX_LENGTH) -> DataFrame:
    """Key columns and the inputs of a pair classifier for each pair, with the ids of ``vocabulary``.

    ``key`` names the columns that identify a pair. Words that the vocabulary lacks are left out.
    """
    words = pairs.select(*key, words_of("premise").alias("a"), words_of("hypothesis").alias("b"))
    a, b = kept_words(F.size("a"), F.size("b"), max_length - 3)
    words = words.select(*key, F.slice("a", F.lit(1), a).alias("a"), F.slice("b", F.lit(1), b).alias("b"))
    both = F.concat(F.col("a"), F.array(F.lit(None).cast("string")), F.col("b"))  # NULL parts them, also without words
    placed = words.select(*key, F.size("a").alias("n"), F.posexplode(both).alias("place", "word"))
    found = placed.join(vocabulary.select("word", "id"), "word", "left")
    one = F.when(F.col("id").isNotNull(), F.struct("place", "id"))
    found = found.groupBy(*key, "n").agg(F.sort_array(F.collect_list(one)).alias("ids"))
    sides = {
        "_a": F.transform(F.filter("ids", lambda x: x.place < F.col("n")), lambda x: x.id),
        "_b": F.transform(F.filter("ids", lambda x: x.place > F.col("n")), lambda x: x.id),
    }
    return encoded(found.select(*key, *[ids.alias(name) for name, ids in sides.items()]), key, max_length)


def encode_pairs_with(pairs: DataFrame, key: Sequence[str], load: Callable[[], Tokenizer], max_length: int = MAX_LENGTH) -> DataFrame:
    """As ``encode_pairs``, with the tokenizer object that ``load`` returns; it runs once for each task of a worker.

    A NULL text has no tokens.
    """

    @F.pandas_udf("array<int>")
    def ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = load()
        for texts in batches:
            yield texts.map(lambda text: [] if text is None else [int(i) for i in tokenizer.encode(text)])

    return encoded(pairs.select(*key, ids("premise").alias("_a"), ids("hypothesis").alias("_b")), key, max_length)


def encoded(pairs: DataFrame, key: Sequence[str], max_length: int) -> DataFrame:
    out = encode_texts(pairs, "_a", "_b", max_length, tokens=F.col, start_id=START_ID, sep_id=SEP_ID)
    return out.select(*key, *ENCODED)


def run_encode_pairs(spark: SparkSession, root: str, load: Callable[[], Tokenizer] | None = None, out: str | None = None) -> DataFrame:
    """Successive conversation turns encoded as pairs.

    By default the vocabulary of all turns is built and saved to ``out/vocabulary``; ``load`` can give
    another tokenizer.
    """
    turns = read_table(spark, root, "conversations", ["conv_id", "turn", "text"])
    if load is not None:
        return encode_pairs_with(turn_pairs(turns), ["conv_id", "turn"], load)
    path = f"{out or work_path(spark, 'encoded_pairs')}/vocabulary"
    build_vocabulary(single_turns(turns)).write.mode("overwrite").parquet(path)
    return encode_pairs(turn_pairs(turns), ["conv_id", "turn"], spark.read.parquet(path))
