"""Quality rules: plain counts of each text, and how far it diverges from its language's profile.

A profile has two histograms: character classes, and the commonest words of the languages. A text is
held against every language's profile by the Jensen-Shannon distance, and its nearest one counts, so
that no language label is needed to judge it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, slices
from quarry.session import work_path
from quarry.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
WINDOW = 5
CHUNK = 1 << 20
SUMMED_WORDS = 250_000  # some 50 MB
SUMMED_CHARS = 64 << 20
CLASSES = ["white space", "lower case", "upper case", "other letter", "digit", "punctuation", "symbol or other"]


def character_class(c: str) -> int:
    if c.isspace():
        return 0
    if c.isalpha():
        return 1 if c.islower() else 2 if c.isupper() else 3
    return 4 if c.isdigit() else 5 if c in ".,;:!?'\"()-¿¡«»’“”" else 6


CLASS_OF = np.array([character_class(chr(i)) for i in range(0x110000)], np.uint8)


def words_of(text: str) -> list[bytes]:
    """Words between ASCII white space, in UTF-8."""
    return text.encode().split()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of five words found twice or more, by 64-bit hashes of the windows."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = hashes[:n].copy()
    for k in range(1, WINDOW):
        windows = (windows ^ (windows >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k : n + k]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.isin(windows, twice)
    covered = np.zeros(len(words), bool)
    for k in range(WINDOW):
        covered[k : k + n] |= starts
    return int(covered.sum())


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines with a word, and repeated words."""
    words = words_of(text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    chars = len(text) - sum(map(text.count, " \t\n\x0b\x0c\r"))
    return len(words), chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words)


def class_counts(text: str) -> np.ndarray:
    classes = np.zeros(len(CLASSES), np.int64)
    for start in range(0, len(text), CHUNK):
        codes = np.frombuffer(text[start : start + CHUNK].encode("utf-32-le"), np.uint32)
        classes += np.bincount(CLASS_OF[codes], minlength=len(CLASSES))
    return classes


def histograms(text: str, common: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of character classes, and of the common words with all other words in the last place."""
    counts = Counter(words_of(text.lower()))
    words = np.fromiter(map(counts.get, common, repeat(0)), np.int64, len(common))
    return class_counts(text), np.append(words, counts.total() - words.sum())


def jensen_shannon(counts: np.ndarray, profiles: np.ndarray) -> np.ndarray:
    """Distance of a histogram to each row of ``profiles``, 0 (equal shares) to 1 (nothing in common)."""
    p, q = counts / max(counts.sum(), 1), profiles / np.maximum(profiles.sum(axis=1, keepdims=True), 1)
    m = np.maximum((p + q) / 2, 1e-300)
    terms = p * np.log2(np.maximum(p, 1e-300) / m) + q * np.log2(np.maximum(q, 1e-300) / m)
    return np.sqrt(np.maximum(terms.sum(axis=1) / 2, 0))


@dataclass
class Profiles:
    """The common words, and each language's histograms in a row."""

    common: list[bytes]
    classes: np.ndarray
    words: np.ndarray

    def distances(self, text: str) -> tuple[float, float]:
        """Distance of the classes and of the words to the language that is nearest by their sum."""
        if not len(self.classes):
            return 0.0, 0.0
        classes, words = histograms(text, self.common)
        each = np.stack([jensen_shannon(classes, self.classes), jensen_shannon(words, self.words)])
        return tuple(each[:, each.sum(axis=0).argmin()].tolist())


def language_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (lang, class, word, n) with how often each class or word occurs in the texts of a language.

    Sums are passed on whenever they hold many words or come from much text, so that memory is bounded.
    """
    classes: dict[str, np.ndarray] = {}
    words: dict[str, Counter] = {}
    chars = 0

    def passed_on() -> Iterator[pa.RecordBatch]:
        for lang, counts in words.items():
            places, n = range(len(CLASSES)), len(CLASSES) + len(counts)
            columns = [[lang] * n, [*places, *repeat(None, len(counts))], [*repeat(None, len(CLASSES)), *counts], [*classes[lang].tolist(), *counts.values()]]
            kinds = [pa.string(), pa.int32(), pa.binary(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["lang", "class", "word", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            for lang, text in zip(part["lang"].to_pylist(), part["text"].to_pylist()):
                classes[lang] = classes.get(lang, 0) + class_counts(text)
                words.setdefault(lang, Counter()).update(words_of(text.lower()))
                chars += len(text)
            if chars > SUMMED_CHARS or sum(map(len, words.values())) > SUMMED_WORDS:
                yield from passed_on()
                classes, words, chars = {}, {}, 0
    yield from passed_on()


def language_profiles(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = 50) -> Profiles:
    """Histograms of all texts of each language, with the ``per_language`` commonest words of each.

    Rows without a text or language are left out.
    """
    spark = docs.sparkSession
    known = docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    path, schema = work_path(spark, "word-counts"), "lang string, class int, word binary, n long"
    known.mapInArrow(language_sums, schema).where("n > 0").groupBy("lang", "class", "word").agg(F.sum("n").alias("n")).write.parquet(path)
    sums = spark.read.schema(schema).parquet(path)

    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    top = sums.where("word IS NOT NULL").withColumn("rank", rank).where(F.col("rank") <= per_language).select("word").distinct()
    common = sorted(bytes(row["word"]) for row in top.collect())  # at most languages x per_language
    totals = sums.groupBy("lang", "class").agg(F.sum("n").alias("n")).collect()  # without a class: all words
    chosen = spark.createDataFrame([(word,) for word in common], "word binary")
    cells = sums.join(F.broadcast(chosen), "word").select("lang", "word", "n").collect()  # languages x common words

    languages = {lang: i for i, lang in enumerate(sorted({row["lang"] for row in totals}))}
    places = {word: i for i, word in enumerate(common)}
    classes, words = np.zeros((len(languages), len(CLASSES))), np.zeros((len(languages), len(common) + 1))
    for row in cells:
        words[languages[row["lang"]], places[bytes(row["word"])]] = row["n"]
    for row in totals:
        i = languages[row["lang"]]
        if row["class"] is None:
            words[i, -1] = row["n"] - words[i].sum()
        else:
            classes[i, row["class"]] = row["n"]
    return Profiles(common, classes, words)


def add_quality(
    docs: DataFrame,
    profiles: Profiles,
    text_col: str = "text",
    max_class_distance: float = 0.25,
    max_word_distance: float = 0.45,
    min_class_chars: int = 200,
    min_words: int = 50,
) -> DataFrame:
    """Add counts, distances and verdicts to every whole text; a null text counts as empty.

    ``base_failed``: fewer than ten words, or more than a fifth of them in repeated windows. ``kept``:
    neither that nor too far from every language. Texts under ``min_class_chars`` code points aren't
    judged by their character classes, nor those under ``min_words`` words by their common words,
    because short texts stray by chance.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)

    def make():
        return lambda texts: list(zip(*((*base_counts(text or ""), *shared.value.distances(text or "")) for text in texts)))

    fields = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, class_distance double, word_distance double"
    counted = add_columns(docs, text_col, fields, make)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    strange = ((F.col("word_chars") >= min_class_chars) & (F.col("class_distance") > max_class_distance)) | (
        (F.col("n_words") >= min_words) & (F.col("word_distance") > max_word_distance)
    )
    return counted.withColumn("base_failed", failed).withColumn("kept", ~failed & ~strange)


def run_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdicts of every document against the profiles of all documents' languages."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    return add_quality(docs.drop("lang"), language_profiles(docs)).drop("text")
