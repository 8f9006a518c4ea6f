"""Token counts under a unigram model, with dynamic programming shared along a trie.

The distinct pieces of many texts form a trie. The best score of a prefix is the same for every piece
below it, and so a depth-first walk computes it once; what a piece ends with is its token count.
"""

from __future__ import annotations

import base64
import math
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import add_columns
from quarry.llm.byte_pairs import SPLIT, multilingual_ranks, read_ranks
from quarry.sources.tables import read_table

COUNT_BITS = 24
KNOWN_PIECES = 250_000


class UnigramCounter:
    """Counts tokens by the likeliest split of each piece into tokens of a rank file.

    A token's probability follows its rank by the Zipf-Mandelbrot law, 1 / (rank + 256) before
    scaling. Costs are whole numbers with a count of tokens in the low bits, so that sums are exact
    and the split with the fewest tokens wins among equals.
    """

    def __init__(self, ranks: bytes, split: str = SPLIT):
        rows = (line.split() for line in ranks.splitlines())
        self.costs = {base64.b64decode(t): (round(1e6 * math.log(int(r) + 256)) << COUNT_BITS) + 1 for t, r in rows}
        self.longest = max(map(len, self.costs))
        self.pieces = regex.compile(split).findall
        self.known: dict[str, int] = {}

    def learn(self, pieces: list[str]) -> None:
        """Store the token counts of new pieces, by a walk of their trie in sorted order."""
        costs, longest = self.costs.get, self.longest
        path, best = b"", [0]  # best[i]: cost of the first i bytes of the path
        for piece, text in sorted((text.encode(), text) for text in pieces):
            shared = 0
            for a, b in zip(path, piece):
                if a != b:
                    break
                shared += 1
            del best[shared + 1 :]
            for end in range(shared + 1, len(piece) + 1):
                start = max(end - longest, 0)
                best.append(min([best[i] + cost for i in range(start, end) if (cost := costs(piece[i:end]))]))
            path = piece
            self.known[text] = best[-1] & ((1 << COUNT_BITS) - 1)

    def count(self, texts: list[str | None]) -> list[int]:
        split = [self.pieces(text or "") for text in texts]
        self.learn(list(set().union(*split).difference(self.known)))
        counts = [sum(map(self.known.__getitem__, pieces)) for pieces in split]
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        return counts


@lru_cache(1)
def shared_counter(ranks: bytes) -> UnigramCounter:
    """One counter for all tasks of a worker process, which then share the pieces it knows."""
    return UnigramCounter(ranks)


def add_token_counts(docs: DataFrame, ranks_path: str, text_col: str = "text", count_col: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of every whole text; null and empty texts have none."""
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(docs.sparkSession, ranks_path))

    def make():
        counter = shared_counter(ranks.value)
        return lambda texts: [counter.count(texts)]

    return add_columns(docs, text_col, f"`{count_col}` long", make)


def run_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document under the multilingual vocabulary."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    return add_token_counts(docs, multilingual_ranks()).select("doc_id", "n_tokens")
