"""Pack documents into token windows of one size, in order, with little padding and few broken sentences.

The documents of a task form one stream of tokens. A dynamic program chooses where to cut it: windows end
at document ends for free, at sentence ends for a small penalty and elsewhere for a larger one, and the
sum of padding and penalties is least. The best start of a window is the front of a monotone queue.
"""

from __future__ import annotations

import base64
import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.llm.batches import list_array, slices
from quarry.llm.byte_pairs import SPLIT, BytePairs, read_ranks
from quarry.session import work_path
from quarry.sources.tables import read_table

WINDOW = 2048
END = 1  # the id that closes every document
END_OF_TEXT = "<|endoftext|>"
SENTENCE, ELSEWHERE = 4, 16  # penalties of a cut, in tokens of padding
STRIDE = 32  # longest way between two places where a cut is allowed
BLOCK = 1 << 18  # tokens that are planned together

SENTENCE_END = re.compile(rb"""[.!?]["')\]]*$""")


class Coder:
    """Encodes texts by a byte-pair rank file and knows where sentences end. ``END_OF_TEXT`` in a text is one token."""

    def __init__(self, file: bytes):
        self.slow = lru_cache(1)(lambda: BytePairs(file))
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})
        tokens = [*sorted(ranks, key=ranks.get), END_OF_TEXT.encode()]
        self.closes = np.array([SENTENCE_END.search(token) is not None for token in tokens])
        self.space = np.array([token[:1].isspace() for token in tokens])
        self.new_line = np.array([token[:1] == b"\n" for token in tokens])

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text, and the places in them where a sentence or line ends."""
        try:
            ids = self.coder.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # hundreds of thousands of spaces in a row exceed its pattern matcher
            parts = [[*self.slow().encode(part), self.coder.max_token_value] for part in text.split(END_OF_TEXT)]
            ids = np.array(sum(parts, [])[:-1], np.uint32)
        before, after = ids[:-1], ids[1:]
        return ids, 1 + np.flatnonzero(self.closes[before] & self.space[after] | self.new_line[after])


@lru_cache(1)
def shared_coder(ranks: bytes) -> Coder:
    return Coder(ranks)


def best_cuts(places: Sequence[int], penalties: Sequence[int], window: int) -> list[int]:
    """Indexes into ``places`` that cut a stream with the least padding and penalties.

    The first and last place are the ends of the stream, and neighbours are at most a window apart. A
    window whose length is a power of two needs no padding; short ones (under an eighth) don't count.
    """
    exact = [window >> k for k in (1, 2, 3)] if window & (window - 1) == 0 else []
    cost, start = [0] * len(places), [0] * len(places)
    index = {place: i for i, place in enumerate(places)}
    queue = deque([(0, 0, places[0])])  # cost plus place, index, place
    for i in range(1, len(places)):
        place = places[i]
        while queue[0][2] < place - window:
            queue.popleft()
        key, best, _ = queue[0]
        least = key + window - place
        for length in exact:
            j = index.get(place - length)
            if j is not None and cost[j] < least:
                least, best = cost[j], j
        cost[i], start[i] = least + penalties[i], best
        key = cost[i] + place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, i, place))
    cuts = [len(places) - 1]
    while cuts[-1]:
        cuts.append(start[cuts[-1]])
    return cuts[::-1]


def allowed_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Places where the stream may be cut, no further apart than the stride, and their penalties."""
    known = np.unique(np.concatenate([[0], doc_ends, sentence_ends]))
    gaps = np.diff(known)
    more = (gaps - 1) // STRIDE
    nth = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    places = np.union1d(known, np.repeat(known[:-1], more) + nth * STRIDE)
    penalties = np.full(len(places), ELSEWHERE)
    penalties[np.searchsorted(places, sentence_ends)] = SENTENCE
    penalties[np.searchsorted(places, doc_ends)] = 0
    return places.tolist(), penalties.tolist()


class Packer:
    """Packs a stream of documents block by block; the last window of a block waits for the next one."""

    def __init__(self, window: int, first_sequence: int):
        self.window, self.sequence = window, first_sequence
        self.docs: list[tuple] = []  # id, ids, sentence ends, where ids starts in the document, tokens of the document
        self.size = 0

    def add(self, doc_id: object, ids: np.ndarray, sentence_ends: np.ndarray) -> Iterator[dict[str, object]]:
        self.docs.append((doc_id, ids, sentence_ends, 0, len(ids)))
        self.size += len(ids)
        if self.size >= BLOCK:
            yield self.pack(last=False)

    def pack(self, last: bool) -> dict[str, object]:
        """Columns of the pieces of all finished windows."""
        doc_ids, ids, sentence_ends, skipped, doc_tokens = zip(*self.docs)
        doc_ends = np.cumsum([*map(len, ids)])
        doc_starts = np.concatenate([[0], doc_ends[:-1]])
        places, penalties = allowed_cuts(doc_ends, np.concatenate([e + s for e, s in zip(sentence_ends, doc_starts)]))
        cuts = np.array(places)[best_cuts(places, penalties, self.window)]
        stop = cuts[-1] if last else cuts[-2]
        starts = np.union1d(cuts, doc_starts)
        starts = starts[starts < stop]
        lengths = np.diff(np.append(starts, stop))
        doc, sequence = (np.searchsorted(s, starts, "right") - 1 for s in (doc_starts, cuts))
        pieces = np.split(np.concatenate(ids)[:stop].astype("<i4"), starts[1:])
        rest = int(np.searchsorted(doc_ends, stop, "right"))
        self.docs = [
            (doc_ids[k], ids[k][cut:], sentence_ends[k][sentence_ends[k] > cut] - cut, skipped[k] + cut, doc_tokens[k])
            for k in range(rest, len(ids))
            for cut in [max(int(stop - doc_starts[k]), 0)]
        ]
        self.size = int(doc_ends[-1] - stop)
        first, self.sequence = self.sequence, self.sequence + len(cuts) - (1 if last else 2)
        return {
            "doc_id": [doc_ids[k] for k in doc],
            "start": starts - doc_starts[doc] + np.array(skipped)[doc],
            "length": lengths,
            "doc_tokens": np.array(doc_tokens)[doc],
            "sequence_id": first + sequence,
            "offset": starts - cuts[sequence],
            "ids_crc32": np.array([crc32(piece) for piece in pieces], np.int64),
            "ids": list_array(pieces, pa.int32()),
        }


def pack_documents(
    docs: DataFrame, path: str, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW, part_bytes: int = 64 << 20
) -> DataFrame:
    """Write the pieces of all documents to ``path`` and return them.

    A piece is a run of tokens of one document in one window: doc_id, start (tokens of the document
    before it), length, doc_tokens, sequence_id, offset (tokens of the window before it), ids, and ids_crc32, the
    checksum of their little-endian 32-bit form. Documents stay in the order of their ids, also where they
    share one; ``part_bytes`` of text go to a task. A null or empty text is only the closing id. No documents
    give no pieces. Other columns are left out.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = int((rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // part_bytes) + 1
    rows = rows.withColumn("row", F.monotonically_increasing_id())  # parts equal rows from each other
    rows = rows.repartitionByRange(parts, "doc_id", "row").sortWithinPartitions("doc_id", "row").select("doc_id", "text")
    schema = T.StructType([rows.schema["doc_id"]])
    for name in ("start", "length", "doc_tokens", "sequence_id", "offset", "ids_crc32"):
        schema.add(name, "long")
    schema.add("ids", T.ArrayType(T.IntegerType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, packer = shared_coder(ranks.value), Packer(window, TaskContext.get().partitionId() << 32)
        kind = None

        def batch_of(columns: dict[str, object]) -> pa.RecordBatch:
            arrays = [pa.array(columns["doc_id"], kind), *(c if isinstance(c, pa.Array) else pa.array(c, pa.int64()) for c in list(columns.values())[1:])]
            return pa.RecordBatch.from_arrays(arrays, list(columns))

        for batch in batches:
            kind = batch["doc_id"].type
            for part in slices(batch, "text"):
                for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist()):
                    ids, ends = coder.tokens(text)
                    yield from map(batch_of, packer.add(doc_id, np.append(ids, np.uint32(END)).astype(np.int32), ends))
        if packer.docs:
            yield batch_of(packer.pack(last=True))

    rows.mapInArrow(run, schema).write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def english_ranks() -> str:
    """The English vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    """All documents in windows of 2048 tokens."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    pieces = pack_documents(docs, work_path(spark, "packed"), english_ranks())
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
