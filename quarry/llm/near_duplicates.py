"""Groups of near-duplicate texts by MinHash bands, odd sketches and exact confirmation.

A text is the set of its word shingles. Bands of MinHash samples propose pairs of sets. Odd sketches are
bitmaps in which every member of a set flips one bit. Two of them differ in at most as many bits as the
sets have unshared members, and in hardly fewer if the sets are similar. Proposed pairs whose sketches
differ too much are therefore surely no duplicates. The others are confirmed on their full sets.

Large groups don't need all their pairs. First, all sets in a band's bucket are held against two of
them. Only sets that share a bucket and are in different components after that are compared with each
other, by their sketches and in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, list_array
from quarry.llm.components import connected_components, stored
from quarry.llm.contamination import KEY, text_key
from quarry.llm.words import MIX, WordHashes, combined
from quarry.sources.tables import read_table

BANDS, ROWS = 24, 4  # a pair at 0.8 shares no band with a chance of 3 in a million
SKETCH_BITS = 2048
SAMPLES = BANDS * ROWS
MULTIPLIERS = np.random.default_rng(5).integers(0, 2**64, SAMPLES, np.uint64) | np.uint64(1)
CHUNK = 4096
SET = ["set_1", "set_2"]
BLOCK = 1024  # rows of a bucket that are compared at a time


def shingles(known: WordHashes, text: str | None, size: int) -> np.ndarray:
    """Distinct shingles of ``size`` words; a shorter text is one shingle, one without words has none."""
    words = known.array((text or "").encode().lower().split())  # bytes.lower() changes A-Z only
    return np.unique(combined(words, tuple(range(min(size, len(words)))))) if len(words) else words


def samples(hashes: np.ndarray) -> np.ndarray:
    """The least value of every hash function over a set."""
    least = np.full(SAMPLES, 2**64 - 1, np.uint64)
    for start in range(0, len(hashes), CHUNK):
        least = np.minimum(least, (MULTIPLIERS[:, None] * hashes[start : start + CHUNK]).min(axis=1))
    return least


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """Parity of how many members of the set fall on each bit."""
    bits = (hashes * MIX) >> np.uint64(64 - SKETCH_BITS.bit_length() + 1)
    return np.packbits(np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1 == 1).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, size: int) -> DataFrame:
    """Set size, two hashes of the whole set, sketch and bands of every text."""

    def make():
        known = WordHashes()

        def compute(texts: list[str | None]) -> list:
            columns = [[] for _ in range(5)]
            for text in texts:
                found = shingles(known, text, size)
                least = samples(found)
                mixed = (found ^ (found >> np.uint64(31))) * MIX
                bands = (least.reshape(BANDS, ROWS) * MULTIPLIERS[:ROWS]).sum(axis=1, dtype=np.uint64) * MIX + MULTIPLIERS[:BANDS]
                values = (len(found), found.sum(dtype=np.uint64).view(np.int64), mixed.sum(dtype=np.uint64).view(np.int64), odd_sketch(found), bands.view(np.int64))
                for column, value in zip(columns, values):
                    column.append(value)
            return [*columns[:3], list_array(columns[3], pa.int64()), list_array(columns[4], pa.int64())]

        return compute

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"), *text_key(text_col))
    fields = f"n_shingles long, {SET[0]} long, {SET[1]} long, sketch array<long>, bands array<long>"
    return add_columns(rows, "text", fields, make, without=["text"])


def confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, id_col: str, text_col: str, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar enough."""
    shape = sets.select("id", "n_shingles", "sketch")
    for end in "ab":
        pairs = pairs.join(shape.select([F.col(c).alias(f"{c}_{end}") for c in shape.columns]).withColumnRenamed(f"id_{end}", end), end)
    bits = F.aggregate(F.zip_with("sketch_a", "sketch_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    # Of sets with a + b members, similar ones share so many that at most this share of a + b is unshared.
    likely = (100 + percent) * bits <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))
    pairs = stored(pairs.where(likely).select("a", "b").distinct(), "pairs")

    ends = pairs.select("a").union(pairs.select("b")).distinct().withColumnRenamed("a", "id")
    wanted = sets.join(ends, "id").select("id", "doc_id", *KEY)
    texts = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"), *text_key(text_col))
    same = [texts["doc_id"].eqNullSafe(wanted["doc_id"]), *(texts[k] == wanted[k] for k in KEY)]
    texts = texts.join(wanted, same).select("id", "text")

    def make():
        known = WordHashes()

        def compute(both: list[list[str]]) -> list[list[bool]]:
            return [[similar(shingles(known, a, size), shingles(known, b, size), percent) for a, b in both]]

        return compute

    both = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    both = both.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
    return add_columns(both.select("a", "b", F.array("text_a", "text_b").alias("both")), F.col("both"), "linked boolean", make).where("linked").select("a", "b")


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def first_pairs(members: DataFrame) -> DataFrame:
    """Every set of a bucket with the smallest id in it, and with another that differs by bucket."""
    other = F.min(F.col("id").bitwiseXOR(F.col("bucket"))).bitwiseXOR(F.col("bucket"))
    chosen = members.groupBy("bucket").agg(F.array(F.min("id"), other).alias("chosen"))
    pairs = members.join(chosen, "bucket").select("id", F.explode("chosen").alias("other")).where("id <> other")
    return pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def pairs_across(members: DataFrame, roots: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of sets that share a bucket, aren't in one component yet, and have sketches close enough."""
    rooted = members.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = rooted.groupBy("bucket").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("id"), blocks).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.struct(F.least(k, block).alias("i"), F.greatest(k, block).alias("j")))
    rows = rooted.join(mixed, "bucket").select("bucket", "id", "root", F.explode(meetings).alias("m")).select("bucket", "m.*", "id", "root")
    rows = rows.join(sets.select("id", "n_shingles", "sketch"), "id")
    group = ["bucket", "i", "j"]

    def compare(ids: np.ndarray, roots: np.ndarray, sizes: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for k in range(len(ids) - 1):
            rest = k + 1 + np.flatnonzero(roots[k + 1 :] != roots[k])
            bits = np.bitwise_count(sketches[rest] ^ sketches[k]).sum(axis=1)
            near = rest[(100 + percent) * bits <= (100 - percent) * (sizes[rest] + sizes[k])]
            yield np.minimum(ids[near], ids[k]), np.maximum(ids[near], ids[k])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def pairs(table: pa.Table, starts: np.ndarray) -> pa.RecordBatch:
            columns = [table[c].to_numpy() for c in ("id", "root", "n_shingles")]
            columns.append(table["sketch"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1))
            found = [pair for start, end in zip(starts, starts[1:]) for pair in compare(*(c[start:end] for c in columns))]
            a, b = (np.concatenate([np.empty(0, np.int64), *ends]) for ends in (zip(*found) if found else ((), ())))
            return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

        kept = None  # the last group of a batch may go on in the next
        for batch in batches:
            table = pa.Table.from_batches([batch]) if kept is None else pa.concat_tables([kept, pa.Table.from_batches([batch])])
            keys = np.stack([table[c].to_numpy().astype(np.int64) for c in group])
            starts = np.append(0, np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1)
            yield pairs(table.slice(0, starts[-1]), starts)
            kept = table.slice(starts[-1])
        if kept is not None:
            yield pairs(kept, np.array([0, kept.num_rows]))

    return rows.repartition(*group).sortWithinPartitions(*group).mapInArrow(run, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The component of every document by links of at least ``percent`` percent Jaccard similarity.

    Texts are sets of ``size``-word shingles, with A-Z in lower case. Returns doc_id, two hashes of the
    text, n_shingles, component_id (the smallest id that links reach) and kept (whether that is the
    document itself). A text without words has no links. Rows that share an id count as one document.
    Rows without an id link as others do; they have no component_id where no id is in reach, and are
    kept only there, all of them.
    """
    unnamed = F.lit(2**62) + F.col(SET[0]).bitwiseAND(2**62 - 1)  # above all ids
    signed = stored(signatures(docs, id_col, text_col, size).withColumn("id", F.coalesce("doc_id", unnamed)), "signatures")
    one = F.min(F.struct("id", "doc_id", "n_shingles", *KEY, "sketch", "bands")).alias("one")
    sets = stored(signed.where("n_shingles > 0").groupBy(*SET).agg(one).select(*SET, "one.*"), "sets")

    members = sets.select("id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    members = stored(members.join(crowded, "bucket"), "buckets")
    links = confirmed(first_pairs(members), sets, docs, id_col, text_col, size, percent)
    # Documents with equal sets are linked too; rows that share an id connect their sets.
    equal = signed.join(sets.select(*SET, F.col("id").alias("b")), SET).select(F.col("id").alias("a"), "b").where("a <> b")
    links = stored(links.union(equal), "links")
    roots = connected_components(links)
    more = confirmed(pairs_across(members, roots, sets, percent), sets, docs, id_col, text_col, size, percent)
    roots = stored(connected_components(links.union(more)), "roots")

    root = F.coalesce("root", "id")
    component = F.when(root < 2**62, root)
    kept = (F.col("id") == root) | component.isNull()
    return signed.join(roots, "id", "left").select("doc_id", *KEY, "n_shingles", component.alias("component_id"), kept.alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    gone = near_duplicates(docs, id_col, text_col, size, percent).where("NOT kept").select("doc_id", *KEY).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), *text_key(text_col))
    same = [rows["doc_id"].eqNullSafe(gone["doc_id"]), *(rows[k].eqNullSafe(gone[k]) for k in KEY)]
    return rows.join(gone, same, "left_anti").select("row.*")


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by two-word shingles."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return near_duplicates(docs, size=2).select("doc_id", "n_shingles", "component_id", "kept")
