"""Serving boards over the metrics table.

The newest snapshot is the set of metrics rows at the table-wide greatest
timestamp, sentinel rows included in that maximum. A board takes the valid rows
of that snapshot with at least ``min_count`` mentions, keeps the first ``k`` by
its metric (ties by id), and attaches the newest listing price of each ticker
(0 when there is none). The sign is not filtered, so the decreasing board can
list rising tickers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.symbols import is_valid_symbol
from tickerpulse.schemas import BOARD_COLUMNS, METRICS_COLUMNS

# Board name -> (metric, descending). The misspelt legacy table name is an alias.
BOARDS = {
    "trending": ("sma1_dif", True),
    "volatile": ("rsd_7", True),
    "decreasing": ("sma1_dif", False),
}
BOARD_ALIASES = {"descreasing": "decreasing"}
BOARD_SIZE = 10
MIN_BOARD_COUNT = 100


def board_spec(board: str) -> tuple[str, bool]:
    name = BOARD_ALIASES.get(board, board)
    if name not in BOARDS:
        raise ValueError(f"unknown board {board!r}; expected one of {sorted(BOARDS)}")
    return BOARDS[name]


def board_order(board: str) -> list[Column]:
    metric, descending = board_spec(board)
    first = F.col(metric).desc_nulls_last() if descending else F.col(metric).asc_nulls_last()
    return [first, F.col("id").asc()]


def newest_snapshot(metrics: DataFrame) -> DataFrame:
    """Metrics rows at the greatest timestamp of the whole table (a scalar subquery)."""
    newest = metrics.select(F.max("timestamp")).scalar()
    return metrics.where(F.col("timestamp") >= newest)


def token_stats(metrics: DataFrame) -> DataFrame:
    """All valid rows of the newest snapshot, no activity floor, all 20 columns."""
    return newest_snapshot(metrics).where(is_valid_symbol(F.col("symbol"))).select(*METRICS_COLUMNS)


def board_candidates(metrics: DataFrame, min_count: float = MIN_BOARD_COUNT) -> DataFrame:
    return token_stats(metrics).where(F.col("count") >= min_count)


def top_of_board(candidates: DataFrame, board: str, k: int = BOARD_SIZE) -> DataFrame:
    """The first ``k`` candidates in the board's order (a bounded top-k)."""
    return candidates.orderBy(*board_order(board)).limit(k)


def attach_prices(rows: DataFrame, prices: DataFrame) -> DataFrame:
    """Left-join the latest price per exact symbol; missing prices become 0."""
    p = prices.select(F.col("symbol").alias("_price_symbol"), "price", "percent_change_24h")
    joined = rows.join(p, rows["symbol"] == p["_price_symbol"], "left")
    return (joined.withColumn("price", F.coalesce(F.col("price"), F.lit(0.0)))
            .withColumn("percent_change_24h", F.coalesce(F.col("percent_change_24h"), F.lit(0.0)))
            .drop("_price_symbol"))


def priced_board(metrics: DataFrame, latest: DataFrame, board: str,
                 min_count: float = MIN_BOARD_COUNT, k: int = BOARD_SIZE) -> DataFrame:
    """A priced board: top ``k`` by the board's metric with the latest prices, in board order."""
    top = top_of_board(board_candidates(metrics, min_count), board, k)
    return attach_prices(top, latest).select(*BOARD_COLUMNS).orderBy(*board_order(board))


def unpriced_boards(metrics: DataFrame, min_count: float = MIN_BOARD_COUNT,
                    k: int = BOARD_SIZE) -> DataFrame:
    """All three boards with the 20 metric columns and a ``board`` column.

    The candidates are few (one snapshot hour), so the three rankings share one
    scan and rank with a window per board.
    """
    cands = board_candidates(metrics, min_count)
    parts = []
    for board in BOARDS:
        w = Window.orderBy(*board_order(board))
        ranked = cands.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= k)
        parts.append(ranked.select(F.lit(board).alias("board"), *METRICS_COLUMNS))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
