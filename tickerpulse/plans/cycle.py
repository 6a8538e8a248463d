"""End-to-end jobs: the flagship board, the serving refresh and one hourly cycle.

The hourly cycle runs the steps in dependency order: ingest, metrics, the price
snapshot, then the serving tables, so serving never reads metrics older than the
ingest. Time is always passed in; nothing reads the clock.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.operators import boards, listings, rolling
from tickerpulse.operators.cleaning import TokenLookup
from tickerpulse.operators.ingest import newest_timestamp
from tickerpulse.plans.inputs import cleaned, current_metrics, snapshot_prices, token_lookup
from tickerpulse.plans.mentions import CLEANED_TABLE, ingest_run
from tickerpulse.plans.metrics import METRICS_TABLE, store_metrics
from tickerpulse.plans.prices import PRICE_SCHEMA
from tickerpulse.plans.reports import BACKFILL_START, tweet_trend_from
from tickerpulse.plans.serving import BOARD_SCHEMA
from tickerpulse.schemas import CLEANED_MENTIONS, METRICS
from tickerpulse.session import new_folder
from tickerpulse.sources.store import TableStore
from tickerpulse.sources.tables import read_listing_pages, read_raw_mentions

PRICE_TABLE = "cmc_price"
TREND_SCHEMA = T.StructType([T.StructField("date", T.TimestampNTZType()),
                             T.StructField("tweets", T.DoubleType())])
SERVING_TABLES = ["trending", "volatile", "decreasing", "tweet_trend", "token_stats"]


def trending_now(spark: SparkSession, data_dir: str, min_count: float = 0) -> DataFrame:
    """Which tickers trend right now and at what price, end to end from the raw tables.

    ``min_count`` defaults to 0 so that small data sets still give a board; with
    100 the result equals the trending serving table.
    """
    rows = cleaned(spark, data_dir, materialize=True)
    end = newest_timestamp(rows)
    metrics = rolling.rolling_metrics(rows, end) if end is not None else rolling.backfill_metrics(rows, 1, 0)
    return boards.priced_board(metrics, snapshot_prices(spark, data_dir), "trending", min_count)


def refresh_serving(store: TableStore, metrics: DataFrame, trend_metrics: DataFrame,
                    prices: DataFrame) -> None:
    """Replace the five serving tables from one metrics table and one price snapshot.

    The newest snapshot of ``metrics`` and the latest prices are computed once
    (materialized) and shared by all boards.
    """
    snapshot = store.stage(boards.newest_snapshot(metrics))
    if snapshot is None:
        snapshot = metrics.where(F.lit(False))
    latest = store.stage(listings.latest_prices(prices))
    if latest is None:
        latest = listings.latest_prices(prices).where(F.lit(False))
    for board in boards.BOARDS:
        store.overwrite(board, boards.priced_board(snapshot, latest, board), BOARD_SCHEMA)
    store.overwrite("token_stats", boards.token_stats(snapshot), METRICS)
    store.overwrite("tweet_trend", tweet_trend_from(trend_metrics), TREND_SCHEMA)


def table_counts(store: TableStore, tables: list[tuple[str, T.StructType]]) -> DataFrame:
    """One row per stored table: its name and row count, read back from the store."""
    parts = [store.read(name, schema).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("table_name"), "rows") for name, schema in tables]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _serving_schemas() -> list[tuple[str, T.StructType]]:
    return [("trending", BOARD_SCHEMA), ("volatile", BOARD_SCHEMA), ("decreasing", BOARD_SCHEMA),
            ("tweet_trend", TREND_SCHEMA), ("token_stats", METRICS)]


def refresh_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild trending, volatile, decreasing, tweet_trend and token_stats in one run."""
    rows = cleaned(spark, data_dir)
    store = TableStore(spark, new_folder(spark, "serving"))
    staged = store.stage(rows) or rows.where(F.lit(False))
    end = newest_timestamp(staged)
    if end is None:
        metrics = rolling.backfill_metrics(staged, 1, 0)
        trend = staged
    else:
        metrics = rolling.rolling_metrics(staged, end)
        trend = rolling.backfill_emitted(staged, BACKFILL_START, end)
    snapshot = listings.listing_snapshot(read_listing_pages(spark, data_dir))
    refresh_serving(store, metrics, trend, snapshot)
    return table_counts(store, _serving_schemas())


def run_cycle(store: TableStore, raw: DataFrame, lookup: TokenLookup, pages: DataFrame,
              as_of: int) -> None:
    """One hourly cycle against ``store``: ingest, metrics at ``as_of``, prices, serving."""
    ingest_run(store, raw, lookup)
    stored = store.read(CLEANED_TABLE, CLEANED_MENTIONS)
    store_metrics(store, rolling.rolling_metrics(stored, as_of))
    store.overwrite(PRICE_TABLE, listings.listing_snapshot(pages), PRICE_SCHEMA)
    metrics = store.read(METRICS_TABLE, METRICS)
    refresh_serving(store, metrics, metrics, store.read(PRICE_TABLE, PRICE_SCHEMA))


def hourly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cycle from empty stores at the newest raw hour; row counts of every table."""
    raw = read_raw_mentions(spark, data_dir)
    store = TableStore(spark, new_folder(spark, "cycle"))
    as_of = newest_timestamp(raw)
    if as_of is None:
        as_of = 0
    run_cycle(store, raw, token_lookup(spark, data_dir), read_listing_pages(spark, data_dir), as_of)
    return table_counts(store, [(CLEANED_TABLE, CLEANED_MENTIONS), (METRICS_TABLE, METRICS),
                                (PRICE_TABLE, PRICE_SCHEMA)] + _serving_schemas())
