"""What the boards and mention counts say over time: bursts, churn, concentration and outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timefmt import DAY_SECONDS, HOUR_SECONDS
from tickerpulse.operators import listings, rolling
from tickerpulse.operators.asof import asof_join
from tickerpulse.plans.inputs import cleaned
from tickerpulse.plans.metrics import boards_by_hour, leaderboard_history
from tickerpulse.plans.reports import hourly_symbol_volume
from tickerpulse.session import materialize
from tickerpulse.sources.tables import read_listing_pages

# A burst hour has at least so many mentions, and so many times the mean of the hours with
# mentions in the week before, of which there must be some.
BURST_MENTIONS, BURST_FACTOR, BASELINE_SECONDS, BASELINE_HOURS = 100, 3, 7 * DAY_SECONDS, 24


def bursts(volume: DataFrame) -> DataFrame:
    """Runs of consecutive burst hours per ticker; ``volume`` has a row per ``symbol`` and ``timestamp``."""
    week = Window.partitionBy("symbol").orderBy("timestamp").rangeBetween(-BASELINE_SECONDS, -1)
    hours = (volume.select("symbol", "timestamp", "mentions", F.avg("mentions").over(week).alias("baseline"), F.count("*").over(week).alias("hours"))
             .where((F.col("hours") >= BASELINE_HOURS) & (F.col("mentions") >= BURST_MENTIONS)
                    & (F.col("mentions") >= BURST_FACTOR * F.col("baseline"))))
    # Within a run of hours, time and row number grow alike.
    run = F.col("timestamp") - HOUR_SECONDS * F.row_number().over(Window.partitionBy("symbol").orderBy("timestamp"))
    return (hours.withColumn("run", run).groupBy("symbol", "run")
            .agg(F.min("timestamp").alias("start_timestamp"), F.max("timestamp").alias("end_timestamp"), F.count("*").alias("hours"),
                 F.sum("mentions").alias("mentions"), F.max(F.struct("mentions", (-F.col("timestamp")).alias("earlier"))).alias("peak"))
            .select("symbol", "start_timestamp", "end_timestamp", "hours", "mentions", F.col("peak.mentions").alias("peak_mentions"),
                    (-F.col("peak.earlier")).alias("peak_timestamp")))


def mention_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of hours in which a ticker is mentioned far more than in the week before."""
    return bursts(hourly_symbol_volume(spark, data_dir))


def hot_ticker_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most mentioned ticker of each hour and its share of all valid mentions."""
    first = F.min(F.struct((-F.col("mentions")).alias("less"), "symbol"))
    return (hourly_symbol_volume(spark, data_dir).groupBy("timestamp").agg(first.alias("top"), F.sum("mentions").alias("total_mentions"))
            .select("timestamp", "top.symbol", F.abs("top.less").alias("mentions"), "total_mentions")
            .withColumn("share", F.coalesce(F.try_divide("mentions", "total_mentions"), F.lit(0.0))))


def churn(boards: DataFrame, hours: DataFrame) -> DataFrame:
    """Symbols that enter and leave the board of each hour, compared with the hour before it in ``hours``.

    boards: ``board_timestamp``, ``symbol``. hours: one ``board_timestamp`` for each hour
    that publishes a board, if only an empty one.
    """
    none = F.array().cast("array<string>")
    listed = hours.join(boards.groupBy("board_timestamp").agg(F.collect_set("symbol").alias("now")), "board_timestamp", "left")
    # One row for each hour, so this window without a key stays small.
    before = F.coalesce(F.lag("now").over(Window.orderBy("board_timestamp")), none)
    return (listed.withColumn("now", F.coalesce("now", none)).withColumn("before", before)
            .select("board_timestamp", F.array_sort(F.array_except("now", "before")).alias("entered"),
                    F.array_sort(F.array_except("before", "now")).alias("departed"),
                    F.size(F.array_intersect("now", "before")).cast("long").alias("stayed")))


def board_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tickers entering and leaving the trending board in every hour with mentions."""
    rows = cleaned(spark, data_dir, materialize=True)
    boards = boards_by_hour(rolling.replay_hourly_metrics(rows))
    return churn(boards, rows.select(F.col("timestamp").alias("board_timestamp")).distinct())


def price_outcomes(boards: DataFrame, prices: DataFrame, after: int = DAY_SECONDS) -> DataFrame:
    """The price of each board entry when its hour was complete, and the first at least ``after`` seconds later.

    boards: ``board_timestamp``, ``rank``, ``symbol``, ``sma1_dif``. prices: ``symbol``,
    ``timestamp``, ``price``; of prices at the same time the highest counts, and only those
    above 0. Prices of any age count.
    """
    highest = prices.where("price > 0").groupBy("symbol", "timestamp").agg(F.max("price").alias("price"))
    complete = F.col("board_timestamp") + HOUR_SECONDS
    entries = asof_join(boards.select("board_timestamp", "rank", "symbol", "sma1_dif"), highest, "symbol", complete, "timestamp", "entry")
    both = asof_join(entries, highest, "symbol", complete + after, "timestamp", "exit", forward=True)
    return (both.select("board_timestamp", "rank", "symbol", "sma1_dif", F.col("entry.timestamp").alias("entry_timestamp"), F.col("entry.price").alias("entry_price"),
                        F.col("exit.timestamp").alias("exit_timestamp"), F.col("exit.price").alias("exit_price"))
            .withColumn("change", F.col("exit_price") / F.col("entry_price") - 1))


def trending_price_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether tickers gained value after they stood on the trending board."""
    history = materialize(listings.listing_history(read_listing_pages(spark, data_dir)), "prices")
    return price_outcomes(materialize(leaderboard_history(spark, data_dir), "boards"), history)
