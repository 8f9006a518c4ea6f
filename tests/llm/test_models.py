"""Held-out accuracy of the learned operators, and exact counts by plainer code."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm import language, main_text, quality, shards, toxicity


def test_language_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = language.run_language(spark, f"{data_dir}/sf0.01").join(docs, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_languages_are_learned_from_different_texts(spark, monkeypatch):
    docs = spark.range(2000).selectExpr("concat('l', id % 5) AS lang", "if(id < 1000, 'copy', concat('text ', id)) AS text")
    docs = docs.union(spark.range(500).selectExpr("concat('copies', id % 5)", "'copy'"))
    monkeypatch.setattr(language.LanguageFilters, "fit", lambda texts: texts)
    found = language.fit_language_filters(docs, per_language=20)
    assert {lang: (len(texts), len(set(texts))) for lang, texts in found.items()} == {
        f"{name}{i}": (n, n) for name, n in (("l", 20), ("copies", 1)) for i in range(5)
    }


def test_texts_without_letters_have_no_language():
    filters = language.LanguageFilters.fit({"en": ["the cat and the dog"], "de": ["der Hund und die Katze"]})
    assert filters.predict("The dog.")[0] == "en" and filters.predict("die KATZE")[0] == "de"
    assert [filters.predict(t) for t in (None, "", "12 + 3\n")] == [("und", 0.0)] * 3


def test_filters_equal_plain_sets_for_more_than_64_languages():
    # Made-up languages, each with words of its own.
    rng = random.Random(8)
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = {f"l{i:03}": ["".join(rng.choices(letters, k=6)) for _ in range(20)] for i in range(150)}
    texts = {lang: [" ".join(rng.choices(known, k=30)) for _ in range(5)] for lang, known in words.items()}
    filters = language.LanguageFilters.fit(texts, coverage=1.0)
    sets = {lang: {g for text in known for g in language.ngrams(text).tolist()} for lang, known in texts.items()}
    for lang, known in words.items():
        text = " ".join(rng.choices(known, k=30))
        found, score = filters.predict(text)
        grams = language.ngrams(text).tolist()
        shares = {name: sum(g in grams_of for g in grams) / len(grams) for name, grams_of in sets.items()}
        assert found == lang == max(shares, key=shares.get) and abs(score - shares[lang]) < 0.01


def test_toxicity_of_held_out_documents(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet").select("doc_id", "toxic")
    found = toxicity.run_toxicity(spark, f"{data_dir}/sf0.1").join(labels, "doc_id").where("held_out")
    rates = {r.toxic: r.rate for r in found.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()}
    assert rates[1] > 0.75 and rates[0] < 0.05


def test_insults_with_inserted_characters_score_as_toxic():
    # Made-up sentences; "grumpf" is this test's insult.
    clean = [f"the {a} {b} went over a small {c}" for a in ("red", "old") for b in ("bird", "train", "group") for c in ("hill", "bridge", "grump")]
    toxic = [f"{text} {word} grumpf {word}" for text, word in zip(clean, ["you", "what", "that", "such", "every", "his", "her", "no"])]
    model = toxicity.fit_toxicity(toxic, clean * 3)
    scores = model.scores(["you grumpf", "you gru-mpf", "you g r u m p f", "the old bird", ""], {})
    assert (scores[:3] > 0.5).all() and (scores[3:] < 0.5).all()


def test_quality_counts_equal_plain_ones():
    text = "a b c d e f\na b c d e # $x\n\n\na b c d e f\n  é"
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    twice = {i + k for i, w in enumerate(windows) if Counter(windows)[w] > 1 for k in range(5)}
    assert quality.base_counts(text) == (len(words), sum(map(len, words)), 2, 1, len(twice))


def test_quality_verdicts_follow_labels(spark, data_dir):
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").select("doc_id", "quality")
    found = quality.run_quality(spark, f"{data_dir}/sf0.01").join(labels, "doc_id")
    rates = {r.quality: r.rate for r in found.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("rate")).collect()}
    assert rates[1] > 0.95 and rates[0] < 0.1


def test_profiles_know_the_words_of_rare_languages(spark):
    # Made-up words: one large language, and thirty with a single text each.
    docs = spark.range(20_000).selectExpr("concat('big words ', id) AS text", "'big' AS lang")
    docs = docs.union(spark.range(30).selectExpr("concat('Rare', id, ' rare', id, ' once', id) AS text", "concat('rare', id) AS lang"))
    found = quality.language_profiles(docs, per_language=2)
    assert {b"big", b"words"} | {f"{w}{i}".encode() for w in ("rare", "once") for i in range(30)} == set(found.common)
    large = found.words[0]
    assert large[found.common.index(b"big")] == 20_000 == large[-1] and large.sum() == 60_000


def test_profiles_are_the_sums_of_all_histograms(spark):
    texts = [("en", "The cat, the DOG"), ("en", "a cat\n12 $"), ("de", "die Katze é"), ("de", ""), ("none", "")]
    found = quality.language_profiles(spark.createDataFrame(texts, "lang string, text string"), per_language=3)
    for i, lang in enumerate(["de", "en"]):
        classes, words = map(sum, zip(*(quality.histograms(text, found.common) for name, text in texts if name == lang)))
        assert found.classes[i].tolist() == classes.tolist() and found.words[i].tolist() == words.tolist()
    assert len(found.classes) == 2


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-nav"><header>Site name</header>
<div id="cookie-notice">We use cookies here</div><!-- <p>no</p> --><div><h2>My  title</h2><p>First <a href="x>y">link</a> a &lt; b.
<div class="ad">buy this now</div><p>Second&nbsp;one<br>more<form>send us mail</form><ul><li>item</li></ul></div>
<section class="comments"><p>Reader says no</p></section><script>if (a < b) "<p>x</p>"</script><footer>end</footer>"""


def test_main_text_of_a_page_without_a_marked_article(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet")
    scores = main_text.learn_scores(pages)
    assert main_text.main_text(PAGE, scores) == "My title\nFirst link a < b.\nSecond one more\nitem"
    assert main_text.main_text(PAGE, {}) == main_text.main_text(PAGE, scores)


def test_best_run():
    assert main_text.best_run([-1, 2, -1, 3, -5, 4, -1]) == (1, 4)
    assert main_text.best_run([-1.0]) == (0, 0) == main_text.best_run([])
    values = random.Random(3)
    for n in range(40):
        scores = [values.randint(-5, 5) for _ in range(n)]
        start, end = main_text.best_run(scores)
        assert sum(scores[start:end]) == max(sum(scores[i:j]) for i in range(n + 1) for j in range(i, n + 1))


# Made-up pages and their main texts.
PAGES = {
    '<nav><a href="/">Home</a></nav><div class="side-by-side"><p>One two.</p><p>Three.</p></div>': "One two.\nThree.",
    '<section id="related-work"><p>Work of others.</p></section><div class="related-posts">Read on</div>': "Work of others.",
    "<article><p>In it.</p></article><p>A longer plain paragraph after the article.</p>": "In it.",
    '<div class="sidebar"><article>Teaser</article></div><article>Own <span class="ad">buy</span> text</article>': "Own text",
    '<div class="sidebar"><article>Teaser</article></div><p>Own text of the page</p>': "Own text of the page",
    '<form id="page"><main><header><h1>Title</h1></header>Text</main></form>': "Title\nText",
    '<article>Text<section class="comments"><article>Reader says a lot more</article></section><p>End</article>': "Text\nEnd",
    '<article>Text</article><article class="comment">Reader says a lot more</article>': "Text",
    '<ul><li><a href="/a">A</a><li><a href="/b">B</a></ul><p>Some <b>plain<p>text</b> here': "Some plain\ntext here",
    "<article></article>": "",
    "1 < 2 &amp;&nbsp; 3": "1 < 2 & 3",
}


def test_main_text_of_odd_pages(spark, data_dir):
    scores = main_text.learn_scores(spark.read.parquet(f"{data_dir}/sf0.001/pages.parquet"))
    assert scores["word"] > 0 > scores[main_text.BESIDE]
    assert {page: main_text.main_text(page, scores) for page in PAGES} == PAGES
    assert main_text.main_text(None, scores) == ""


def test_scores_are_learned_without_labelled_pages(spark):
    assert main_text.learn_scores(spark.createDataFrame([("<p>text",), (None,)], "html string")) == {}


def test_dealing_out_moves_no_record_again(spark, scratch_dir):
    docs = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20).alias("text"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the records were many
    try:
        plan = shards.assign_shards(docs, f"{scratch_dir}/out", 7, bucket_bytes=9000)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_shards_are_even_gapless_and_repeatable(spark, scratch_dir):
    docs = spark.range(1003).selectExpr("id AS doc_id", "repeat('ab', id % 50) AS text")
    runs = [
        shards.assign_shards(d, f"{scratch_dir}/{k}", 7, bucket_bytes=9000).selectExpr("record.*", "shard", "slot").collect()
        for k, d in enumerate((docs, docs.repartition(5)))
    ]
    assert sorted(runs[0]) == sorted(runs[1]) and len(runs[0]) == 1003
    slots = {k: sorted(r.slot for r in runs[0] if r.shard == k) for k in range(7)}
    assert all(s == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} == {143, 144}
    order = [r.doc_id for r in sorted(runs[0], key=lambda r: (r.slot, r.shard))]
    assert sum(a < b for a, b in zip(order, order[1:])) in range(420, 580)


def test_each_bucket_is_shuffled_by_a_task_of_its_own(spark, scratch_dir):
    docs = spark.range(2000).selectExpr("id AS doc_id", "repeat('ab', 40) AS text")
    written = shards.write_shuffled(docs, f"{scratch_dir}/out", bucket_bytes=10_000).groupBy(F.input_file_name()).agg(F.count_distinct("bucket").alias("n"))
    assert [r.n for r in written.collect()] == [1] * 20


def test_copies_of_a_row_spread_over_the_buckets(spark, scratch_dir):
    docs = spark.range(3000).selectExpr("if(id % 3 = 0, 'one text of many copies', concat('text number ', id)) AS text", "id % 3 = 0 AS copy")
    runs = [shards.write_shuffled(d, f"{scratch_dir}/{k}", bucket_bytes=10_000) for k, d in enumerate((docs, docs.repartition(5)))]
    copies = Counter(r.bucket for r in runs[0].where("record.copy").collect())
    assert copies.total() == 1000 and len(copies) > 8 and max(copies.values()) < 200
    assert sorted(runs[0].collect()) == sorted(runs[1].collect())
    assert sorted(runs[0].select("record.*").collect()) == sorted(docs.collect())


def test_one_letter_has_a_language():
    filters = language.LanguageFilters.fit({"en": ["a fine day and a good one"] * 3, "fr": ["un beau jour à la mer"] * 3})
    assert all(filters.predict(text)[0] in ("en", "fr") for text in ("a", "1 a", "à"))
    assert [filters.predict(text) for text in (None, "", "1 2 3")] == [("und", 0.0)] * 3
