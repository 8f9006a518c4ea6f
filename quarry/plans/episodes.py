"""Logged reinforcement-learning episodes: step rewards, episode returns, evaluation summaries
and the best checkpoint per run.

Input is a step log with columns run, checkpoint, episode, state and an ordering (for example a
time stamp and an id). The comfort-band reward gives +1 when the state lies in [lo, hi], else -1.
Step positions come from ``quarry.operators.ranking.positions``, so one very long episode is
numbered by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import band_score
from quarry.operators.ranking import positions
from quarry.session import work_path
from quarry.sources import read_table

EPISODE = ["run", "checkpoint", "episode"]
COMFORT_LOW, COMFORT_HIGH = 37, 39  # comfort band of the shower-temperature task, inclusive


def step_rewards(steps: DataFrame, order: Sequence[str], lo: float = COMFORT_LOW, hi: float = COMFORT_HIGH) -> DataFrame:
    """Each step with its zero-based position in its episode (ascending ``order``, NULL first) and reward."""
    numbered = positions(steps, EPISODE, [F.col(c).asc_nulls_first() for c in order], name="step")
    return numbered.withColumn("step", F.col("step").cast("int")).withColumn("reward", band_score("state", lo, hi))


def episode_returns(steps: DataFrame, lo: float = COMFORT_LOW, hi: float = COMFORT_HIGH) -> DataFrame:
    """Steps and total reward per episode (map-side partial sums; no ordering needed)."""
    return steps.groupBy(*EPISODE).agg(
        F.count(F.lit(1)).alias("steps"), F.sum(band_score("state", lo, hi)).cast("bigint").alias("episode_return")
    )


def policy_summary(returns: DataFrame) -> DataFrame:
    """Episodes, mean return and population standard deviation per (run, checkpoint)."""
    return returns.groupBy("run", "checkpoint").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.avg("episode_return").alias("mean_return"),
        F.stddev_pop("episode_return").alias("std_return"),
    )


def best_checkpoint(summary: DataFrame, threshold: float = 190.0) -> DataFrame:
    """Per run: the checkpoint of the best mean return (ties: earliest known), its mean, and the earliest
    checkpoint whose mean reaches ``threshold`` (NULL if none)."""
    return summary.groupBy("run").agg(
        F.min_by("checkpoint", F.struct(-F.col("mean_return"), F.col("checkpoint").isNull(), F.col("checkpoint"))).alias(
            "best_checkpoint"
        ),
        F.max("mean_return").alias("best_mean"),
        F.min(F.when(F.col("mean_return") >= threshold, F.col("checkpoint"))).alias("first_reaching"),
    )


def action_values(steps: DataFrame, horizon: int = 60) -> DataFrame:
    """What each action is worth in each state with ``horizon`` steps left, learned from logged steps.

    With k steps left an action is worth the mean, over its logged steps, of the reward and of what the
    next state is worth with k - 1 left; a state is worth its best action, or 0 if it has none. Steps
    without an action, reward or next state are skipped, and repeated rows count once. Spark reduces the
    log to counts of (state, action, next state); the recursion runs over these alone, whose number depends
    on the scale of whole degrees and not on the length of the log.
    """
    known = steps.select("episode_id", "step", "state", "action", "reward", "next_state").dropna().distinct()
    moves = known.groupBy("state", "action", "next_state").agg(F.count("*").alias("n"), F.sum("reward").alias("reward"))
    rows = np.array(sorted(map(tuple, moves.collect())), np.int64).reshape(-1, 5)
    pairs, pair = np.unique(rows[:, :2], axis=0, return_inverse=True)
    states, state = np.unique(pairs[:, 0], return_inverse=True)
    count, reward = (np.bincount(pair, rows[:, i], len(pairs)) for i in (3, 4))
    ahead = np.searchsorted(states, rows[:, 2])
    ahead[~np.isin(rows[:, 2], states)] = len(states)  # no action is known there

    value, worth = np.zeros(len(pairs)), np.zeros(len(states) + 1)
    for _ in range(horizon):
        value = (reward + np.bincount(pair, rows[:, 3] * worth[ahead], len(pairs))) / count
        worth[:-1] = -np.inf
        np.maximum.at(worth, state, value)
    best = value >= worth[state] - 1e-6
    found = zip(*pairs.T.tolist(), count.astype(int).tolist(), value.tolist(), best.tolist())
    return steps.sparkSession.createDataFrame(list(found), "state int, action int, steps long, value double, best boolean")


def run_learn_best_actions(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Learn the value of every action from the logged steps and write the table to ``output``."""
    output = output or work_path(spark, "best-actions")
    action_values(read_table(spark, root, "episode_steps")).write.mode("overwrite").parquet(output)
    return spark.read.parquet(output)
