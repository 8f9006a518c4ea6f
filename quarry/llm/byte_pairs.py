"""Byte-level BPE encoding and decoding as a reduction over a tree.

A piece of text is encoded by halves, and two encoded neighbours are joined by encoding a window
around their border again. The window grows until the tokens beside it can't change: a sequence of
tokens is the encoding of its bytes exactly if every two adjacent tokens are the encoding of theirs.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns, list_array
from quarry.sources.tables import read_table

# The split pattern that belongs to the vocabulary files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BYTES = 4
SHORT_BYTES = 24  # pieces up to here have halves that recur in other pieces
CACHED_PIECES = 250_000


class BytePairs:
    """Encoder and decoder for the ranks of a vocabulary file (base64 token and rank per line)."""

    def __init__(self, ranks: bytes, split: str = SPLIT):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.by_rank = pa.array(map(self.tokens.get, range(max(self.tokens, default=-1) + 1)), pa.binary())
        self.pieces = regex.compile(split).findall
        self.known: dict[str, tuple[int, ...]] = {}
        self.short = lru_cache(150_000)(self._halves)
        self.merged = lru_cache(50_000)(self._merge)  # leaves and windows recur in many pieces
        self.stable = lru_cache(100_000)(self._stable)

    def encode(self, text: str) -> list[int]:
        known, pieces = self.known, self.pieces(text)
        for piece in set(pieces).difference(known):
            known[piece] = self.encode_piece(piece.encode())
        ids = list(chain.from_iterable(map(known.__getitem__, pieces)))
        if len(known) > CACHED_PIECES:
            known.clear()
        return ids

    def decode(self, ids) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))

    def decode_lists(self, lists: pa.ListArray) -> pa.Array:
        """The bytes of each list of ids, without a Python object for every id; a null list has none."""
        tokens = self.by_rank.take(lists.flatten())
        if tokens.null_count:
            raise ValueError("some ids are not in the vocabulary")
        ends = np.cumsum([0, *pc.fill_null(lists.value_lengths(), 0).to_pylist()])
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), tokens), pa.scalar(b"", pa.binary()))

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        return (self.ranks[piece],) if piece in self.ranks else self._halves(piece)

    def _halves(self, piece: bytes) -> tuple[int, ...]:
        if len(piece) <= LEAF_BYTES:
            return self.merged(piece)
        middle = len(piece) // 2
        halves = self.short if len(piece) <= SHORT_BYTES else self._halves
        return self._join(halves(piece[:middle]), halves(piece[middle:]))

    def _join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        if self.stable(left[-1], right[0]):
            return left + right
        before, after = 1, 1  # tokens of either side in the window
        while True:
            before, after = min(before, len(left)), min(after, len(right))
            window = self.decode(left[-before:] + right[:after])
            inner = self.merged(window) if len(window) < 64 else self._merge(window)
            left_holds = before == len(left) or self.stable(left[-before - 1], inner[0])
            right_holds = after == len(right) or self.stable(inner[-1], right[after])
            if left_holds and right_holds:
                return left[:-before] + inner + right[after:]
            before, after = before * (1 if left_holds else 2), after * (1 if right_holds else 2)

    def _stable(self, left: int, right: int) -> bool:
        return self._merge(self.tokens[left] + self.tokens[right]) == (left, right)

    def _merge(self, piece: bytes) -> tuple[int, ...]:
        """Merge the adjacent pair of the lowest rank, the leftmost first, until none is left.

        A heap holds the pairs, so that a wide window (long runs of one letter need them) takes
        n log n steps. ``ends[i]`` is where the part that starts at i ends, 0 if none starts there.
        """
        n, rank = len(piece), self.ranks.get
        ends, starts = list(range(1, n + 1)), list(range(-1, n))  # starts[i]: of the part that ends at i
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := rank(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, end = heappop(heap)
            middle = ends[i]
            if not middle or middle >= end or ends[middle] != end:
                continue  # one of its parts has grown since
            ends[i], ends[middle], starts[end] = end, 0, i
            if end < n and (r := rank(piece[i : ends[end]])) is not None:
                heappush(heap, (r, i, ends[end]))
            if i and (r := rank(piece[starts[i] : end])) is not None:
                heappush(heap, (r, starts[i], end))
        return tuple(self.ranks[piece[i:end]] for i, end in enumerate(ends) if end)


def read_ranks(spark: SparkSession, path: str) -> bytes:
    """The vocabulary file, a megabyte or so, by any path that Spark reads or a path on this machine."""
    if os.path.exists(path):
        with open(path, "rb") as file:
            return file.read()
    return bytes(spark.read.format("binaryFile").load(path).first()["content"])


def add_token_ids(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """Add the token ids of every whole text; a null or empty text has none.

    Ids equal those of other encoders for the same vocabulary, special tokens aside.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def make():
        coder = BytePairs(ranks.value)  # goes with the task, as workers stay for other jobs
        return lambda texts: [list_array([np.array(coder.encode(text or ""), np.int32) for text in texts], pa.int32())]

    return add_columns(docs, text_col, f"`{ids_col}` array<int>", make)


def add_decoded(coded: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give no bytes."""
    ranks = coded.sparkSession.sparkContext.broadcast(read_ranks(coded.sparkSession, ranks_path))

    def make():
        coder = BytePairs(ranks.value)  # goes with the task, as workers stay for other jobs
        return lambda lists: [coder.decode_lists(lists)]

    return add_columns(coded, F.col(ids_col), f"`{bytes_col}` binary", make, as_arrow=True)


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of what they decode to."""
    coded = add_decoded(add_token_ids(docs.select("doc_id", "text"), ranks_path).drop("text"), ranks_path)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def multilingual_ranks() -> str:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def run_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's encoding with the multilingual vocabulary."""
    return token_digests(read_table(spark, root, "documents", ["doc_id", "text"]), multilingual_ranks())
