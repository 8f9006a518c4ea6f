import random
from functools import lru_cache

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quarry.llm import byte_pairs, token_counts


coder_of = lru_cache(1)(byte_pairs.BytePairs)


@pytest.fixture(scope="module")
def ranks():
    with open(byte_pairs.multilingual_ranks(), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def other(ranks):
    known = byte_pairs.BytePairs(ranks).ranks
    return tiktoken.Encoding("other", pat_str=byte_pairs.SPLIT, mergeable_ranks=known, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=80) | st.text("abcdeé 'st01\n中", max_size=200))
def test_encoding_equals_another_encoder_and_decodes_to_the_text(ranks, other, text):
    coder = coder_of(ranks)
    assert coder.encode(text) == other.encode_ordinary(text)
    assert coder.decode(coder.encode(text)) == text.encode()


@pytest.mark.parametrize("text", ["a" * 5001, "ab" * 3000, " " * 4000 + "x", "é" * 999, "abcab" * 700, "<|endoftext|>"])
def test_long_pieces(ranks, other, text):
    assert coder_of(ranks).encode(text) == other.encode_ordinary(text)


def test_token_counts_equal_a_search_over_all_splits(ranks):
    counter = token_counts.UnigramCounter(ranks)

    @lru_cache(None)
    def best(piece: bytes) -> tuple[int, int]:
        if not piece:
            return 0, 0
        options = ((best(piece[i:]), counter.costs.get(piece[:i])) for i in range(1, len(piece) + 1))
        return min((rest[0] + (cost >> token_counts.COUNT_BITS), rest[1] + 1) for rest, cost in options if cost)

    pick = random.Random(4)
    texts = ["".join(pick.choice("theaning s1é.") for _ in range(60)) for _ in range(200)]
    assert counter.count(texts) == [sum(best(p.encode())[1] for p in counter.pieces(t)) for t in texts]


def test_lists_of_ids_decode_like_single_ones(ranks):
    coder = coder_of(ranks)
    lists = pa.array([[1], coder.encode("héllo wörld"), None, [], coder.encode("x  y\n")], pa.list_(pa.int32()))[1:]
    assert coder.decode_lists(lists).to_pylist() == ["héllo wörld".encode(), b"", b"", b"x  y\n"]
    assert coder.decode_lists(lists[:0]).to_pylist() == []
    with pytest.raises((ValueError, IndexError)):
        coder.decode_lists(pa.array([[10**6]], pa.list_(pa.int32())))
