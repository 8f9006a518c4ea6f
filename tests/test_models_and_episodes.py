import datetime as dt
import math
from functools import cache

import pytest
from pyspark.sql import functions as F

from quarry.functions import argmax, softmax
from quarry.plans import episodes, prices, scores, translations
from tests.oracle import assert_matches_sql


def test_band_rewards_and_returns(spark):
    # States 36, 37, 39, 40 give -1, 1, 1, -1 and return 0; NULL and NaN give -1.
    t = dt.datetime(2021, 1, 1)
    rows = [("r", dt.date(2021, 1, 1), 1, t + dt.timedelta(seconds=i), i, s) for i, s in enumerate([36.0, 37.0, 39.0, 40.0])]
    rows += [("r", dt.date(2021, 1, 1), 2, t, 9, None), ("r", dt.date(2021, 1, 1), 2, t, 10, float("nan"))]
    steps = spark.createDataFrame(rows, "run string, checkpoint date, episode long, ts timestamp, event_id long, state double")
    got = episodes.step_rewards(steps, ["ts", "event_id", "state"]).filter("episode = 1").orderBy("step").collect()
    assert [(r.step, r.reward) for r in got] == [(0, -1), (1, 1), (2, 1), (3, -1)]
    ret = {r.episode: (r.steps, r.episode_return) for r in episodes.episode_returns(steps).collect()}
    assert ret == {1: (4, 0), 2: (2, -2)}
    summary = episodes.policy_summary(episodes.episode_returns(steps)).first()
    assert summary.episodes == 2 and summary.mean_return == -1.0 and summary.std_return == 1.0


def test_best_checkpoint_ties_go_to_earliest(spark):
    s = spark.createDataFrame(
        [("r", dt.date(2021, 1, 2), 5.0), ("r", dt.date(2021, 1, 1), 5.0), ("r", dt.date(2021, 1, 3), 1.0)],
        "run string, checkpoint date, mean_return double",
    )
    r = episodes.best_checkpoint(s, threshold=4.0).first()
    assert r.best_checkpoint == dt.date(2021, 1, 1) and r.best_mean == 5.0 and r.first_reaching == dt.date(2021, 1, 1)


def test_prices_sorted_with_changes_and_windows(spark):
    # Closes 12, 11, 9 listed newest first; volume with thousands separators.
    raw = spark.createDataFrame([("01/03/2021", "9", "1,234,567"), ("01/02/2021", "11", "1"), ("01/01/2021", "12", "2")], "Date string, Close string, Volume string")
    q = prices.parse_quotes(raw, numeric=("Close", "Volume")).withColumn("k", F.lit(1))
    got = prices.prepare_prices(q, "k", "Date", "Close", size=2).orderBy("Date").collect()
    assert [r.change for r in got] == [0.0, -1.0, -2.0]
    assert [r.window for r in got] == [[12.0], [12.0, 11.0], [11.0, 9.0]]
    assert q.filter("Date = '2021-01-03'").first().Volume == 1234567.0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_matches_sql(spark, data_dir, folder):
    assert_matches_sql(prices.run_backtest(spark, f"{data_dir}/{folder}"), prices.BACKTEST_SQL, f"{data_dir}/{folder}")


def test_backtest_by_hand(spark):
    # Made-up quotes: closes 2, 2, 2, 2, 2, 3, 6, 3 of one share, and a share with too few.
    closes = ["2", "2.00", "2", "2", "2", "3", "6", "N/A", "3"]
    rows = [(1, f"01/{i + 1:02}/2021", c) for i, c in enumerate(closes)] + [(2, "01/01/2021", "1,000")] * 9
    quotes = spark.createDataFrame([*rows, (1, "02/30/2021", "9"), (1, None, "9")], "share_id long, date string, close string")
    # The equal fifth close isn't held; 3 and 6 are, as one trade: 6 / 3 * 3 / 6 = 1.
    assert [(r[:4], round(r.growth, 9), r.keep_growth) for r in prices.backtest(prices.exact_closes(quotes)).collect()] == [((1, 3, 2, 1), 1.0, 1.5)]


def test_action_values_follow_their_definition(spark, data_dir):
    steps = spark.read.parquet(f"{data_dir}/sf0.001/episode_steps.parquet")
    log = {}
    for r in {tuple(r) for r in steps.select("episode_id", "step", "state", "action", "reward", "next_state").dropna().collect()}:
        log.setdefault(r[2], {}).setdefault(r[3], []).append(r[4:])

    @cache
    def worth(state, left):
        return max((value(state, action, left) for action in log.get(state, ())), default=0.0) if left else 0.0

    def value(state, action, left):
        return sum(reward + worth(after, left - 1) for reward, after in log[state][action]) / len(log[state][action])

    got = {(r.state, r.action): r for r in episodes.action_values(steps, horizon=5).collect()}
    assert set(got) == {(s, a) for s in log for a in log[s]}
    for (s, a), r in got.items():
        assert r.steps == len(log[s][a]) and math.isclose(r.value, value(s, a, 5), abs_tol=1e-9)
        assert r.best == (r.value >= worth(s, 5) - 1e-6)
    assert episodes.action_values(steps.limit(0)).count() == 0


def test_softmax_argmax_and_probabilities(spark):
    df = spark.createDataFrame([(1, [0.4, 0.4, 0.2]), (2, [0.0, float("nan"), 0.1]), (3, [1.0, None, 2.0]), (4, [1.0]), (5, None)], "id long, x array<double>")
    got = {r.id: r for r in scores.score_probabilities(df, "id", "x").collect()}
    assert got[1].predicted == 0 and math.isclose(got[1].p0 + got[1].p1 + got[1].p2, 1.0)
    assert got[3].p0 is None and got[3].predicted is None and got[3].positive == 0
    assert got[4].predicted is None and got[5].positive == 0
    row = df.filter("id = 1").select(softmax("x").alias("p"), argmax("x").alias("a")).first()
    assert row.a == 0 and math.isclose(sum(row.p), 1.0)


def test_compare_models_levels_sum_to_rows(spark):
    df = spark.createDataFrame([(1, 1, 0), (1, 0, 0), (0, 1, 1), (None, 1, 1)], "truth int, model_a int, model_b int")
    out = scores.compare_models(df).collect()
    for level in (1, 2, 3):
        assert sum(r.rows for r in out if r.level == level) == 4


def test_backfill_falls_back_to_original(spark):
    pairs = spark.createDataFrame([("a", "x", "y", "[{'translation_text': 'X'}]", None)], "id string, premise string, hypothesis string, translated_premise string, translated_hypothesis string")
    r = translations.backfill_translations(pairs).first()
    assert (r.en_premise, r.en_hypothesis) == ("X", "y")


def test_classification_metrics(spark):
    df = spark.createDataFrame([("train", [math.log(p) for p in (0.7, 0.2, 0.1)], 0), ("train", [math.log(p) for p in (0.1, 0.8, 0.1)], 2)], "split string, logits array<double>, target int")
    r = scores.classification_metrics(df, "split", "logits", "target").first()
    assert r.rows == 2 and r.accuracy == 0.5 and math.isclose(r.cross_entropy, (-math.log(0.7) - math.log(0.1)) / 2)
