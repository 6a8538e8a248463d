"""Serving jobs: priced top-10 boards, the newest snapshot and its checks.

Each board job computes the metrics at the newest cleaned timestamp, the price
snapshot of the newest listing fetch, and replaces its serving table as a whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.symbols import is_valid_symbol
from tickerpulse.operators import boards
from tickerpulse.plans.inputs import current_metrics, snapshot_prices
from tickerpulse.schemas import BOARD_COLUMNS, METRICS, METRICS_COLUMNS
from tickerpulse.session import new_folder
from tickerpulse.sources.store import TableStore

BOARD_SCHEMA = T.StructType(
    [METRICS[c] for c in ["id", "timestamp", "date", "symbol", "count", "symbol_sma1",
                          "sma1_dif", "symbol_sma7", "sma7_dif", "sentiment", "rsd_1", "rsd_7"]]
    + [T.StructField("price", T.DoubleType()), T.StructField("percent_change_24h", T.DoubleType())])


def publish_board(store: TableStore, board: str, metrics: DataFrame, prices: DataFrame,
                  min_count: float = boards.MIN_BOARD_COUNT) -> DataFrame:
    """Replace the board's serving table; returns it in board order."""
    name = boards.BOARD_ALIASES.get(board, board)
    table = boards.priced_board(metrics, prices, name, min_count)
    return store.overwrite(name, table, BOARD_SCHEMA).orderBy(*boards.board_order(name))


def _board_job(spark: SparkSession, data_dir: str, board: str) -> DataFrame:
    store = TableStore(spark, new_folder(spark, "serving"))
    return publish_board(store, board, current_metrics(spark, data_dir), snapshot_prices(spark, data_dir))


def trending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tickers of the newest hour by 24-row momentum, with prices."""
    return _board_job(spark, data_dir, "trending")


def volatile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 10 tickers of the newest hour by 168-row relative deviation, with prices."""
    return _board_job(spark, data_dir, "volatile")


def decreasing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bottom 10 tickers of the newest hour by 24-row momentum, with prices."""
    return _board_job(spark, data_dir, "decreasing")


def leaderboards_unpriced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three boards with all 20 metric columns, no prices, and a board column."""
    return boards.unpriced_boards(current_metrics(spark, data_dir))


def token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All valid metrics rows of the newest snapshot; replaces the token_stats table."""
    store = TableStore(spark, new_folder(spark, "serving"))
    return store.overwrite("token_stats", boards.token_stats(current_metrics(spark, data_dir)),
                           METRICS)


def token_stats_priced(spark: SparkSession, data_dir: str) -> DataFrame:
    """token_stats with the latest listing price of each ticker (0 when unlisted)."""
    stats = boards.token_stats(current_metrics(spark, data_dir))
    return boards.attach_prices(stats, snapshot_prices(spark, data_dir)).select(
        *METRICS_COLUMNS, "price", "percent_change_24h")


def unpriced_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid tickers of the newest snapshot that no listing of the snapshot names."""
    stats = boards.token_stats(current_metrics(spark, data_dir))
    listed = snapshot_prices(spark, data_dir).select("symbol")
    return (stats.join(listed, "symbol", "left_anti")
            .groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("count").alias("mentions")))


def metrics_with_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid metrics row of the last day with its ticker's newest price."""
    metrics = current_metrics(spark, data_dir).where(is_valid_symbol(F.col("symbol")))
    rows = metrics.select("id", "timestamp", "symbol", "count", "sma1_dif", "rsd_7")
    return boards.attach_prices(rows, snapshot_prices(spark, data_dir)).select(
        "id", "timestamp", "symbol", "count", "sma1_dif", "rsd_7", "price", "percent_change_24h")


def snapshot_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: can the newest metrics hour fill the boards?"""
    metrics = current_metrics(spark, data_dir)
    snap = boards.newest_snapshot(metrics)
    valid = is_valid_symbol(F.col("symbol"))
    return snap.agg(
        F.max("timestamp").alias("newest_timestamp"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(valid, 1)).alias("valid_rows"),
        F.count(F.when(valid & (F.col("count") >= boards.MIN_BOARD_COUNT), 1)).alias("board_rows"),
        F.count_distinct(F.when(valid, F.col("symbol"))).alias("valid_symbols"),
    )


__all__ = ["trending", "volatile", "decreasing", "leaderboards_unpriced", "token_stats",
           "token_stats_priced", "unpriced_symbols", "metrics_with_latest_price",
           "snapshot_readiness", "publish_board", "BOARD_COLUMNS"]
