"""Price series preparation: dated quotes in ascending order with daily change and trailing
observation windows.

Windows partition by instrument and order by day; a group holds one row per trading day of one
instrument, so its size is bounded by the calendar, not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions import parse_date
from quarry.operators.windows import trailing_windows
from quarry.sources import read_table

PRICE, PRICE_SUM = "decimal(28,8)", "decimal(38,8)"


def parse_quotes(raw: DataFrame, date_col: str = "Date", fmt: str = "MM/dd/yyyy", numeric: tuple[str, ...] = ()) -> DataFrame:
    """Quote text to typed columns: the date parsed with ``fmt``; thousands separators removed
    from ``numeric`` columns before casting to double (unparsable values give NULL)."""
    out = raw.withColumn(date_col, parse_date(date_col, fmt))
    for c in numeric:
        out = out.withColumn(c, F.regexp_replace(F.col(c).cast("string"), ",", "").try_cast("double"))
    return out


def daily_closes(ticks: DataFrame, key: str, ts: str, price: str) -> DataFrame:
    """One close per instrument and day: the day's largest price (days without a price dropped)."""
    return (
        ticks.filter(F.col(ts).isNotNull() & F.col(price).isNotNull())
        .groupBy(key, F.to_date(ts).alias("day"))
        .agg(F.max(price).alias("close"))
    )


def prepare_prices(closes: DataFrame, key: str, day: str = "day", close: str = "close", size: int = 5) -> DataFrame:
    """Closes with the change from the previous close (0.0 first) and the last ``size`` closes."""
    w = Window.partitionBy(key).orderBy(day)
    return closes.select(
        key,
        day,
        close,
        F.coalesce(F.col(close) - F.lag(close).over(w), F.lit(0.0)).alias("change"),
        F.collect_list(close).over(w.rowsBetween(1 - size, 0)).alias("window"),
    )


def exact_closes(quotes: DataFrame, share: str = "share_id", day: str = "date", close: str = "close") -> DataFrame:
    """Text quotes as one decimal close per share and day; other days or prices that aren't above 0 are skipped."""
    text = F.regexp_replace(close, ",", "")
    price = F.when(text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)\z"), text.try_cast(PRICE))
    rows = quotes.select(share, parse_date(day).alias("day"), price.alias("close"))
    return rows.where("day IS NOT NULL AND close > 0").groupBy(share, "day").agg(F.max("close").alias("close"))


def backtest(closes: DataFrame, share: str = "share_id", size: int = 5) -> DataFrame:
    """Growth by the rule "hold until the next quote if the close is above the mean of the last ``size``".

    Every close from number ``size`` to the last but one is a decision. Per share with one: decisions,
    those to hold, trades (holds that don't follow a hold), growth over the holds, and growth from the first
    decision to the last close. Each row's window holds all that the decision before it needs.
    """

    def above_mean(end: Column) -> Column:
        """Whether the close at ``end`` of the window is above the mean of ``size`` closes up to it."""
        recent = F.slice("close_window", end - size + 1, F.lit(size))
        total = F.aggregate(recent, F.lit(0).cast(PRICE_SUM), lambda sum_, x: (sum_ + x).cast(PRICE_SUM))
        return F.element_at("close_window", end) * size > total

    known = F.size("close_window")
    rows = trailing_windows(closes, "day", ["close"], size + 2, [share]).where(known > size)
    rows = rows.select(
        share,
        "day",
        "close",
        F.element_at("close_window", known - 1).alias("decided_at"),
        above_mean(known - 1).alias("hold"),
        F.when(known == size + 2, above_mean(F.lit(size))).otherwise(False).alias("held_before"),
    )
    gain = F.log(F.col("close").cast("double") / F.col("decided_at").cast("double"))
    return rows.groupBy(share).agg(
        F.count("*").alias("decisions"),
        F.count_if("hold").alias("held"),
        F.count_if(F.col("hold") & ~F.col("held_before")).alias("trades"),
        F.exp(F.coalesce(F.sum(F.when(F.col("hold"), gain)), F.lit(0.0))).alias("growth"),
        (F.max_by("close", "day").cast("double") / F.min_by("decided_at", "day").cast("double")).alias("keep_growth"),
    )


def run_backtest(spark: SparkSession, root: str) -> DataFrame:
    """The five-close rule over the whole history of every share."""
    return backtest(exact_closes(read_table(spark, root, "share_quotes", ["share_id", "date", "close"])))


BACKTEST_SQL = """
WITH text AS (
  SELECT share_id, CAST(try_strptime(date, '%m/%d/%Y') AS DATE) AS day, replace(close, ',', '') AS t FROM share_quotes),
closes AS (
  SELECT DISTINCT share_id, day, CAST(t AS DECIMAL(28, 8)) AS close FROM text
  WHERE day IS NOT NULL AND regexp_full_match(t, '[0-9]+[.]?[0-9]*|[.][0-9]+') AND TRY_CAST(t AS DECIMAL(28, 8)) > 0),
decided AS (
  SELECT *, lead(close) OVER w AS next_close, row_number() OVER w AS place,
         5 * close > sum(close) OVER (PARTITION BY share_id ORDER BY day ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS hold
  FROM closes WINDOW w AS (PARTITION BY share_id ORDER BY day)),
rows AS (
  SELECT *, coalesce(lag(hold) OVER (PARTITION BY share_id ORDER BY day), false) AS held_before
  FROM decided WHERE place >= 5 AND next_close IS NOT NULL)
SELECT share_id, count(*) AS decisions, count(*) FILTER (WHERE hold) AS held,
       count(*) FILTER (WHERE hold AND NOT held_before) AS trades,
       coalesce(product(CAST(next_close AS DOUBLE) / CAST(close AS DOUBLE)) FILTER (WHERE hold), 1.0) AS growth,
       CAST(arg_max(next_close, day) AS DOUBLE) / CAST(arg_min(close, day) AS DOUBLE) AS keep_growth
FROM rows GROUP BY share_id
"""
