"""Find benchmark passages in documents by spaced seeds.

A seed is a fixed mask over a few words that reads some of them and ignores the others, so that a hit
survives changed words. Seeds of documents and benchmark items are joined by hash, and around every
hit the item is laid over the document and compared word by word. Items shorter than a mask have one
seed of all their words.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, list_array
from quarry.llm.words import WordHashes, combined
from quarry.session import checkpoint_dir
from quarry.sources.tables import read_table

# With these, any three changes in fifteen words leave a seed intact.
MASKS = [(0, 1, 3, 4, 7), (0, 3, 4, 7, 8), (0, 2, 3, 5, 7), (0, 2, 3, 7, 8)]
SPACES = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))
SPAN = max(map(max, MASKS)) + 1
FILTER_BITS = 24
KEY = ["key_1", "key_2"]


def words_of(text: str | None) -> list[bytes]:
    """Words in lower case without ASCII punctuation."""
    return (text or "").lower().encode().translate(SPACES).split()


def seeds_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seed hashes of a text and the places where they start."""
    seeds = [combined(hashes, mask) * np.uint64(2 * i + 3) for i, mask in enumerate(MASKS)]
    return np.concatenate(seeds), np.concatenate([np.arange(len(s)) for s in seeds])


def run_seeds(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` words."""
    return combined(hashes, tuple(range(length))) * np.uint64(2 * (len(MASKS) + length) + 3)


def item_seeds_of(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Seeds and places of a benchmark item: one seed of all words if it is shorter than a mask."""
    if 0 < len(hashes) < SPAN:
        return run_seeds(hashes, len(hashes)), np.zeros(1, np.int64)
    return seeds_of(hashes)


def probes(seeds: np.ndarray) -> list[np.ndarray]:
    """Two places of a seed in the filter."""
    return [seeds >> np.uint64(64 - FILTER_BITS), (seeds >> np.uint64(8)) & np.uint64((1 << FILTER_BITS) - 1)]


def in_filter(seeds: np.ndarray, places: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    first, second = probes(seeds)
    hit = np.flatnonzero(table[first])
    hit = hit[table[second[hit]]]
    return seeds[hit], places[hit]


def with_seeds(texts: DataFrame, text_col: str, wanted: np.ndarray | None = None, lengths: Sequence[int] = ()) -> DataFrame:
    """Add ``words``, ``seeds`` and ``places`` of benchmark items; with the filter ``wanted``, those of
    documents: only seeds that may be in the benchmark, and no words for texts without one.

    ``lengths`` are those of the items shorter than a mask. The first place of such an item is enough.
    """
    shared = None if wanted is None else texts.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def make():
        known = WordHashes()
        table = None if shared is None else np.unpackbits(shared.value).astype(bool)

        def compute(values: list[str | None]) -> list[pa.Array]:
            rows = []
            for text in values:
                hashes = known.array(words_of(text))
                if table is None:
                    seeds, places = item_seeds_of(hashes)
                else:
                    found = [in_filter(*seeds_of(hashes), table)]
                    for length in lengths:
                        runs = run_seeds(hashes, length)
                        runs, starts = in_filter(runs, np.arange(len(runs)), table)
                        runs, first = np.unique(runs, return_index=True)
                        found.append((runs, starts[first]))
                    seeds, places = map(np.concatenate, zip(*found))
                    hashes = hashes if len(seeds) else hashes[:0]
                rows.append((hashes.view(np.int64), seeds.view(np.int64), places))
            words, seeds, places = zip(*rows)
            return [list_array(words, pa.int64()), list_array(seeds, pa.int64()), list_array(places, pa.int32())]

        return compute

    return add_columns(texts, text_col, "words array<long>, seeds array<long>, places array<int>", make)


def seed_filter(seeds: DataFrame) -> np.ndarray:
    """A Bloom filter of fixed size over all benchmark seeds; a full one costs time, not hits."""
    table = np.zeros(1 << FILTER_BITS, bool)
    high = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    low = F.shiftrightunsigned("seed", 8).bitwiseAND((1 << FILTER_BITS) - 1)
    places = seeds.select(F.explode(F.array(high, low)).alias("place")).distinct()  # at most one for each bit
    table[places.toPandas()["place"].to_numpy(np.int64)] = True
    return table


def text_key(text: str):
    return [F.xxhash64(text).alias(KEY[0]), F.xxhash64(F.lit(1), text).alias(KEY[1])]


def longest_share(stretch: int, exact: int):
    """Function from lists of matches to the largest share of matches in a stretch of an item, and
    whether ``exact`` words in a row match."""

    def share(values: list[list[bool]]) -> tuple[list[float], list[bool]]:
        shares, runs = [], []
        for matches in values:
            sums = np.cumsum([0, *matches])
            n = min(stretch, len(matches))
            shares.append(float((sums[n:] - sums[:-n]).max() / n))
            runs.append(bool((sums[exact:] - sums[:-exact] == exact).any()))
        return shares, runs

    return share


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
    min_share: float = 0.8, stretch: int = 30, exact: int = 13,
) -> DataFrame:
    """One row for each distinct text and benchmark item found in it: the text's key, item and share.

    An item is found if, in some stretch of ``stretch`` words of it (all of it if it is shorter), at
    least ``min_share`` of the words are in the document at the same distances, or if ``exact`` words
    in a row are. Items of fewer than nine words are found where all their words follow each other, so
    an item of one common word is in most documents. Texts without words are never found.
    """
    checkpoint_dir(docs.sparkSession)
    items = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col).alias("item_id"), F.col(item_text_col).alias("text"))
    items = with_seeds(items.distinct(), "text").drop("text").where(F.size("words") > 0).checkpoint()
    lengths = [row["n"] for row in items.select(F.size("words").alias("n")).where(F.col("n") < SPAN).distinct().collect()]
    item_seeds = items.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("at")).select(
        "item_id", F.col("at.seeds").alias("seed"), F.col("at.places").alias("item_place")
    )
    texts = docs.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    hits = with_seeds(texts, "text", seed_filter(item_seeds), lengths).where(F.size("seeds") > 0)
    hits = hits.select(*text_key("text"), "words", "seeds", "places").dropDuplicates(KEY).checkpoint()

    doc_seeds = hits.select(*KEY, F.explode(F.arrays_zip("seeds", "places")).alias("at"))
    doc_seeds = doc_seeds.select(*KEY, F.col("at.seeds").alias("seed"), F.col("at.places").alias("place"))
    shifts = doc_seeds.join(item_seeds, "seed").select(*KEY, "item_id", (F.col("place") - F.col("item_place")).alias("shift")).distinct()
    laid = shifts.join(items.select("item_id", F.col("words").alias("item_words")), "item_id").join(hits.select(*KEY, "words"), KEY)
    matches = F.transform("item_words", lambda word, i: F.coalesce(F.get("words", i + F.col("shift")) == word, F.lit(False)))
    shares = add_columns(laid.select(*KEY, "item_id", matches.alias("matches")), F.col("matches"), "share double, run boolean", lambda: longest_share(stretch, exact))
    return shares.where((F.col("share") >= min_share) | F.col("run")).groupBy(*KEY, "item_id").agg(F.max("share").alias("share"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows without a benchmark passage."""
    found = find_passages(docs, benchmark, text_col).select(*KEY).distinct()
    first, second = text_key(text_col)
    rows = docs.select(F.struct("*").alias("row"), first, second)
    return rows.join(found, KEY, "left_anti").select("row.*")


def run_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and the share of it that matches."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    found = find_passages(docs, read_table(spark, root, "benchmark", ["item_id", "text"]))
    return docs.select("doc_id", *text_key("text")).join(found, KEY).select("doc_id", "item_id", "share")
