import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from quarry.llm import packing


def least_cost(places, penalties, window):
    cost = [0] * len(places)
    for i in range(1, len(places)):
        lengths = [(places[i] - places[j], cost[j]) for j in range(i) if places[i] - places[j] <= window]
        cost[i] = penalties[i] + min(before + (0 if n in (window // 2, window // 4, window // 8) else window - n) for n, before in lengths)
    return cost[-1]


def cost_of(cuts, places, penalties, window):
    lengths = [places[b] - places[a] for a, b in zip(cuts, cuts[1:])]
    return sum(0 if n in (window // 2, window // 4, window // 8) else window - n for n in lengths) + sum(penalties[c] for c in cuts[1:])


def test_cuts_cost_as_little_as_those_of_all_choices():
    pick = random.Random(3)
    for _ in range(200):
        places = np.cumsum([0, *(pick.randrange(1, 17) for _ in range(pick.randrange(1, 60)))]).tolist()
        penalties = [pick.choice([0, 4, 16]) for _ in places]
        cuts = packing.best_cuts(places, penalties, 32)
        assert cuts[0] == 0 and cuts[-1] == len(places) - 1
        assert cost_of(cuts, places, penalties, 32) == least_cost(places, penalties, 32)


def test_every_token_lies_in_one_piece(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK", 500)
    pick = random.Random(1)
    texts = [" ".join(pick.choice(["One.", "two", "three\n", "é!", "<|endoftext|>", "  x"]) for _ in range(pick.randrange(300))) for _ in range(40)]
    rows = [*enumerate(texts), (50, None), (51, ""), (52, " " * 400_000 + "x"), (53, "y" * 9000), (54, "same"), (54, "same")]
    docs = spark.createDataFrame([(*row, "own") for row in rows], "doc_id long, text string, ids string")
    ranks = packing.english_ranks()
    pieces = packing.pack_documents(docs, f"{scratch_dir}/packed", ranks, window=256, part_bytes=100_000).collect()

    coder = Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    for doc_id, text in dict(rows).items():
        ids = []
        for piece in sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: (p.start, p.sequence_id)):
            assert piece.length == len(piece.ids) and piece.ids_crc32 == zlib.crc32(np.array(piece.ids, "<u4"))
            ids += piece.ids
        expected = [*coder.encode(text or "", add_special_tokens=False).ids, packing.END]
        assert ids == expected * (2 if doc_id == 54 else 1)
    windows = {}
    for piece in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert piece.offset == windows.get(piece.sequence_id, 0)
        windows[piece.sequence_id] = piece.offset + piece.length
    assert max(windows.values()) <= 256


def test_no_documents_give_no_pieces(spark, scratch_dir):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs, f"{scratch_dir}/none", packing.english_ranks()).collect() == []


def test_windows_hold_little_padding(spark, data_dir):
    found = packing.run_packing(spark, f"{data_dir}/sf0.01").groupBy("sequence_id").sum("length").collect()
    lengths = [row[1] for row in found]
    assert sum(packing.WINDOW - n for n in lengths if n & (n - 1)) < 0.01 * sum(lengths)
