import numpy as np
from pyspark.sql import functions as F

from quarry.plans import text_models
from quarry.plans.text_models import TextModel


def _length_model():
    def predict(texts):
        return np.asarray([[len(str(t)) / 10.0, 1.0] for t in texts], dtype=np.float32)

    return predict


def test_encode_pairs_pad_and_truncate(spark):
    # Every encoding has length 100; long pairs are cut longest-first.
    long_a = " ".join(f"a{i}" for i in range(150))
    df = spark.createDataFrame([(1, long_a, "b c"), (2, "x", None), (3, None, None)], "id long, p string, h string")
    rows = {r.id: r for r in text_models.encode_texts(df, "p", "h").collect()}
    for r in rows.values():
        assert len(r.input_ids) == len(r.attention_mask) == len(r.token_type_ids) == 100
        assert sum(r.attention_mask) == sum(1 for x in r.input_ids if x != 0)
    assert sum(rows[1].attention_mask) == 100 and rows[1].input_ids[-1] == text_models.SEP_ID
    assert sum(rows[1].token_type_ids) == 3  # 'b', 'c' and the final separator
    assert rows[3].input_ids[:3] == [text_models.START_ID, text_models.SEP_ID, text_models.SEP_ID]


def test_score_text_independent_of_batch_size(spark):
    df = spark.createDataFrame([(i, "x" * i if i % 5 else None) for i in range(23)], "id long, text string").repartition(3)
    model = (TextModel("len", ("long", "short"), _length_model),)
    a = text_models.score_text(df, "text", model, batch_size=1)
    b = text_models.score_text(df, "text", model, batch_size=4)
    assert a.exceptAll(b).count() == 0
    for r in a.collect():
        if r.text is None:
            assert r.len_prob_long is None
        else:
            assert abs(r.len_prob_long + r.len_prob_short - 1) < 1e-9


def test_pair_classifier_fits_separable_pairs(spark):
    rows = [(f"p{i}", f"cat {i}" if i % 2 else f"dog {i}", "x", float(i % 2)) for i in range(60)]
    df = spark.createDataFrame(rows, "id string, premise string, hypothesis string, label double")
    model = text_models.fit_pair_classifier(df)
    got = text_models.predict_pairs(model, df).join(df, "id").collect()
    assert sum(1 for r in got if r.prediction == int(r.label)) / len(got) >= 0.95
