"""Language identification by bit-sliced Bloom filters of character n-grams.

All languages share one table of bit masks. An n-gram reads a few places of the table, and the AND of
their masks has a bit for every language whose filter holds it. A text's count of n-grams per language,
less the false positives to expect from how full that filter is, decides the language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns
from quarry.sources.tables import read_table

N = 4
CHUNK = 1 << 18  # characters of a long text at a time
UNDETERMINED = "und"
LETTERS = np.array([chr(i).isalpha() for i in range(0x110000)])
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def is_held_out(id_col: str = "doc_id") -> Column:
    """The fifth of the documents that no model learns from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def ngrams(text: str) -> np.ndarray:
    """Hash of each run of N characters in lower case, where all but letters count as spaces.

    Runs of spaces count as one, and the text gets a space at both ends.
    """
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = LETTERS[codes]
    codes = np.where(letter, codes, 32)[letter | np.append(True, letter[:-1])].astype(np.uint64)
    codes = np.pad(codes, (0, max(N - len(codes), 0)), constant_values=32)  # a single letter has an n-gram, too
    grams = codes[: max(len(codes) - N + 1, 0)].copy()
    for k in range(1, N):
        grams = grams * np.uint64(0x110000 + 3) + codes[k : len(codes) - N + 1 + k]
    return grams


@dataclass
class LanguageFilters:
    """``masks[i, place]`` has a bit for each of 64 languages; ``false_rate`` is that of each filter."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray

    @staticmethod
    def places(grams: np.ndarray, size: int) -> list[np.ndarray]:
        shift = np.uint64(64 - (size.bit_length() - 1))
        return [((grams ^ (grams >> np.uint64(29))) * m) >> shift for m in MULTIPLIERS]

    @classmethod
    def fit(cls, texts: dict[str, list[str]], size: int = 1 << 18, coverage: float = 0.9) -> LanguageFilters:
        """A filter for each language with its commonest n-grams, up to ``coverage`` of all it uses.

        The rest are names, passages in other languages and the like.
        """
        languages = sorted(texts)
        masks = np.zeros((-(-len(languages) // 64), size), np.uint64)
        for bit, language in enumerate(languages):
            grams, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *map(ngrams, texts[language])]), return_counts=True)
            order = np.argsort(-counts, kind="stable")
            covered = np.cumsum(counts[order]) - counts[order] < coverage * counts.sum()
            for place in cls.places(grams[order][covered], size):
                masks[bit // 64, place] |= np.uint64(1 << bit % 64)
        fill = np.array([np.mean((masks[bit // 64] >> np.uint64(bit % 64)) & np.uint64(1)) for bit in range(len(languages))])
        return cls(languages, masks, fill ** len(MULTIPLIERS))

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language and its share of the text's n-grams, or ``und`` and 0 without letters."""
        bits = np.arange(64, dtype=np.uint64)[:, None]
        found, total = np.zeros((len(self.masks), 64)), 0
        for start in range(0, len(text or ""), CHUNK):
            grams = ngrams(text[start : start + CHUNK + N - 1])
            places = self.places(grams, self.masks.shape[1])
            for i, masks in enumerate(self.masks):
                first, *rest = (masks[place] for place in places)
                for mask in rest:
                    first &= mask
                values, counts = np.unique(first, return_counts=True)  # few: sets of languages
                found[i] += ((values >> bits) & np.uint64(1)) @ counts
            total += len(grams)
        if not total or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        share = np.clip((found.ravel()[: len(self.languages)] / total - self.false_rate) / (1 - self.false_rate), 0, 1)
        best = int(share.argmax()) if len(share) else 0
        return (self.languages[best], float(share[best])) if len(share) else (UNDETERMINED, 0.0)


def fit_language_filters(labelled: DataFrame, per_language: int = 1000, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Learn from at most ``per_language`` different texts of each language, chosen by a hash.

    Copies of a text count once. Rows without a text or language are left out.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash")
    )
    texts: dict[str, list[str]] = {row["lang"]: [] for row in rows.select("lang").distinct().collect()}
    chosen = rows.select("lang", "hash").distinct()
    for group in (["lang", F.pmod("hash", F.lit(1024))], ["lang"]):  # first in parts, as one language may have most texts
        rank = F.row_number().over(Window.partitionBy(*group).orderBy("hash"))
        chosen = chosen.withColumn("rank", rank).where(F.col("rank") <= per_language)
    sample = rows.join(F.broadcast(chosen), ["lang", "hash"], "left_semi").select("lang", "text").distinct()
    for row in sample.toLocalIterator():
        texts[row["lang"]].append(row["text"])
    return LanguageFilters.fit(texts)


def add_language(docs: DataFrame, filters: LanguageFilters, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) for every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def make():
        return lambda texts: list(zip(*map(shared.value.predict, texts)))

    return add_columns(docs, text_col, "lang_pred string, score double", make)


def run_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the documents that name theirs."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    filters = fit_language_filters(docs.where(~is_held_out()))
    return add_language(docs.select("doc_id", "text"), filters).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
