import random

import pytest
from pyspark.sql import functions as F

from quarry.llm import contamination, line_dedup, near_duplicates
from quarry.llm.components import connected_components
from tests.oracle import assert_matches_sql


def brute_components(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = text.lower().split()
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, 1))} if words else set()
    root = {i: i for i in sets}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {i: (len(sets[i]), find(i)) for i in sets}


def changed(pick, words, n):
    words = list(words)
    for _ in range(n):
        words[pick.randrange(len(words))] = f"new{pick.randrange(10**6)}"
    return words


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_equal_those_of_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(near_duplicates, "BLOCK", 16)  # so that buckets of this test have several blocks
    pick = random.Random(size)
    rows = [(i, " ".join(f"w{pick.randrange(400)}" for _ in range(pick.choice([1, 3, 40, 90])))) for i in range(60)]
    base = [f"b{k}" for k in range(100)]
    rows += [(100 + i, " ".join(changed(pick, base, pick.randrange(12)))) for i in range(90)]  # some links, some just not
    step = base
    for i in range(20):  # a chain: only neighbours are similar
        step = changed(pick, step, 3)
        rows.append((300 + i, " ".join(step)))
    rows += [(400 + i, rows[i % 7][1].upper()) for i in range(30)] + [(500, ""), (501, "  ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicates(docs, size=size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_components(rows, size, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert near_duplicates.drop_near_duplicates(docs, size=size).count() == sum(r.kept for r in found)


def test_components_of_a_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 30)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.id: r.root for r in found} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}
    assert len(found) == 71


def test_line_dedup_equals_sql(spark, data_dir):
    assert_matches_sql(line_dedup.run_line_dedup(spark, f"{data_dir}/sf0.01"), line_dedup.LINE_DEDUP_SQL, f"{data_dir}/sf0.01")


def test_batches_and_merged_levels_give_the_same_lines(spark):
    line = "A line that is long enough to count as repeated"
    rows = [(i, f"own {i}\n  {line} \n{line.upper()}\nshort") for i in range(9)] + [(20, "seen four times only, and yet long enough")] * 3
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for batches, fanout in ((1, 2), (7, 2), (5, 3)):
        found = {r.doc_id: (r.text, r.n_dropped) for r in line_dedup.drop_repeated_lines(docs, batches=batches, fanout=fanout).collect()}
        assert found[8] == (rows[8][1], 0) and found[20] == (rows[-1][1], 0)
        assert all(found[i] == (f"own {i}\nshort", 2) for i in range(8))


def test_passages_with_changed_words_are_found(spark):
    pick = random.Random(1)
    item = [f"q{k}" for k in range(25)]
    other = [f"w{pick.randrange(60)}" for _ in range(300)]
    texts = {
        1: other[:50] + item + other[50:],  # whole
        2: other[:9] + [w if k % 6 else "changed" for k, w in enumerate(item)] + other[9:],  # 5 of 25 changed
        3: [w if k % 3 else "changed" for k, w in enumerate(item)],  # too many changed
        4: other,
        5: item[:12] + other,  # half
        6: [w.upper() + "," for w in item],
    }
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "of a few words"), (9, None)], "item_id long, text string")
    assert sorted(r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()) == [3, 4, 5]
    shares = contamination.find_passages(docs, benchmark).agg(F.min("share"), F.max("share"), F.max("item_id")).first()
    assert tuple(shares) == (0.8, 1.0, 7)


def test_short_benchmark_items_and_excerpts(spark):
    # Made-up words.
    long = [f"w{i}" for i in range(40)]
    excerpts = [" ".join(["x", *long[9:end], "y"]) for end in (22, 21)]
    texts = ["so Seven times, eight is what?", "seven times and eight is", *excerpts, "seventimes eight is", "Yes"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = [(1, "seven times eight is"), (2, " ".join(long)), (3, "yes!"), (4, "?"), (5, "a b c d e f g h")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.find_passages(docs, benchmark).join(docs.select("doc_id", *contamination.text_key("text")), contamination.KEY)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(0, 1), (2, 2), (5, 3)]
    assert sorted(r.doc_id for r in contamination.drop_contaminated(docs, benchmark).collect()) == [1, 3, 4]
