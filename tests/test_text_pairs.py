"""Conversation turns in these tests are made up."""

from collections import Counter

from quarry.plans import text_pairs


def brute_encodings(rows):
    """Encodings by plain Python over all (conv_id, turn, text)."""
    turns = {}
    for conv, turn, text in rows:
        if turn is not None:
            old = turns.get((conv, turn))
            turns[conv, turn] = text if old is None else old if text is None else max(old, text)
    split = {key: (text or "").lower().split() for key, text in turns.items()}
    counts = Counter(word for words in split.values() for word in words)
    ids = {word: 103 + i for i, word in enumerate(sorted(counts, key=lambda w: (-counts[w], w)))}
    found = {}
    for (conv, turn), words in split.items():
        if (conv, turn + 1) in split:
            a, b = list(words), list(split[conv, turn + 1])
            while len(a) + len(b) > 97:
                (a if len(a) > len(b) else b).pop()
            used = [101, *map(ids.get, a), 102, *map(ids.get, b), 102]
            rest = [0] * (100 - len(used))
            found[conv, turn] = (used + rest, [1] * len(used) + rest, [0] * (len(a) + 2) + [1] * (len(b) + 1) + rest)
    return found, ids


def collected(df):
    return {(r.conv_id, r.turn): (r.input_ids, r.attention_mask, r.token_type_ids) for r in df.collect()}


def test_pairs_equal_plain_encodings(spark, data_dir, scratch_dir):
    for folder in ("sf0.01", "odd"):
        rows = spark.read.parquet(f"{data_dir}/{folder}/conversations.parquet").select("conv_id", "turn", "text").collect()
        expected, ids = brute_encodings(rows)
        assert collected(text_pairs.run_encode_pairs(spark, f"{data_dir}/{folder}", out=scratch_dir)) == expected
        saved = spark.read.parquet(f"{scratch_dir}/vocabulary").collect()
        assert {row.word: row.id for row in saved} == ids and len(saved) == len(ids)


def test_long_empty_and_missing_texts(spark):
    long, other = " ".join(f"w{i % 60}" for i in range(150)), "Two words here "
    rows = [(1, 0, long), (1, 1, long), (1, 2, other), (1, 3, None), (1, 4, " "), (1, 6, "alone"), (2, None, "x"), (2, 0, "a"), (2, 0, None), (2, 1, long)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, text string")
    vocabulary = text_pairs.build_vocabulary(text_pairs.single_turns(turns))
    found = collected(text_pairs.encode_pairs(text_pairs.turn_pairs(turns), ["conv_id", "turn"], vocabulary))
    assert found == brute_encodings(rows)[0] and set(found) == {(1, 0), (1, 1), (1, 2), (1, 3), (2, 0)}
    assert collected(text_pairs.encode_pairs(text_pairs.turn_pairs(turns.limit(0)), ["conv_id", "turn"], vocabulary)) == {}


class Letters:
    """A tokenizer with a token for each letter."""

    def encode(self, text):
        return [1000 + ord(letter) for letter in text]


def test_any_object_with_an_encode_method_works(spark):
    turns = spark.createDataFrame([(1, 0, "ab"), (1, 1, None), (1, 2, "c" * 200)], "conv_id long, turn long, text string")
    found = collected(text_pairs.encode_pairs_with(text_pairs.turn_pairs(turns), ["conv_id", "turn"], Letters))
    assert found[1, 0][0][:6] == [101, 1097, 1098, 102, 102, 0]
    assert found[1, 1][0] == [101, 102] + [1099] * 97 + [102] and found[1, 1][2] == [0, 0] + [1] * 98
