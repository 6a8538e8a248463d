"""Mention jobs and reports on a few rows made up for these tests, with results worked out by hand."""

import datetime as dt

import pytest
from tickerpulse.operators.arrival import first_arrival
from tickerpulse.plans import reports
from tickerpulse.schemas import CLEANED_MENTIONS, DICTIONARY, RAW_MENTIONS
from tickerpulse.sources.tables import read_raw_mentions

START = dt.datetime(2024, 3, 19)
T0 = int(START.replace(tzinfo=dt.timezone.utc).timestamp())

# Id, hour after START, raw spelling, count, sentiment, and the hour it arrived in.
ROWS = [
    ("a", 0, "BTCUSD", 5.0, 0.5, 1),
    ("a", 0, "BTCUSD", 9.0, 0.5, 3),    # scanned again with another count
    ("a", 0, "BTCUSD", 50.0, 0.5, 28),  # and again on the next day
    ("b", 0, "BTC", 20.0, None, 1.1),
    ("c", 1, "ETH", 7.0, -1.0, 2),
    ("d", 1, "$x", 3.0, 0.0, 2),
    ("e", 1, None, 1.0, 0.0, 2),
    ("f", 25, "ETHX", 30.0, 0.25, 26.5),
    ("g", 2, "", None, 0.0, 30),
    ("h", 3, "btc", 4.0, 0.0, 10),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("mentions"))
    raw = [(id_, "0", T0 + hour * 3600, START + dt.timedelta(hours=hour), symbol, count, None, None, sentiment, None, None,
            START + dt.timedelta(hours=arrived)) for id_, hour, symbol, count, sentiment, arrived in ROWS]
    spark.createDataFrame(raw, RAW_MENTIONS).write.parquet(f"{path}/tweetvolumeshours.parquet")
    spark.createDataFrame(list(enumerate(["BT", "BTC", "ETH", "BTC"])), DICTIONARY).write.parquet(f"{path}/ticker_dictionary.parquet")
    return path


def _rows(df, *columns):
    found = [tuple(row) for row in df.select(*columns).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_volume_by_hour_day_and_ticker(spark, folder):
    hours = _rows(reports.hourly_mention_totals(spark, folder), "timestamp", "mentions", "rows", "symbols")
    assert hours == {(T0, 25.0, 2, 1), (T0 + 3600, 7.0, 1, 1), (T0 + 3 * 3600, 4.0, 1, 1), (T0 + 25 * 3600, 30.0, 1, 1)}
    days = reports.daily_symbol_volume(spark, folder).selectExpr("symbol", "day(day) AS day", "mentions", "rows", "hours", "sentiment")
    assert _rows(days, "*") == {("BTC", 19, 25.0, 2, 1, 0.5), ("ETH", 19, 7.0, 1, 1, -1.0), ("btc", 19, 4.0, 1, 1, 0.0), ("ETH", 20, 30.0, 1, 1, 0.25)}
    seen = _rows(reports.symbol_first_seen(spark, folder), "symbol", "first_timestamp", "last_timestamp", "rows", "mentions")
    assert seen == {("BTC", T0, T0, 2, 25.0), ("ETH", T0 + 3600, T0 + 25 * 3600, 2, 37.0), ("btc", T0 + 3 * 3600, T0 + 3 * 3600, 1, 4.0)}


def test_rejected_and_late_rows(spark, folder):
    rejected = _rows(reports.rejected_mentions(spark, folder), "id", "raw_symbol", "reason", "count")
    assert rejected == {("d", "$x", "not_ticker", 3.0), ("e", None, "null", 1.0), ("g", "", "empty", None)}
    shares = {row["timestamp"]: (row["rows"], row["rejected"], row["share"]) for row in reports.rejection_rate_by_hour(spark, folder).collect()}
    assert shares == {T0: (2, 0, 0.0), T0 + 3600: (3, 2, pytest.approx(2 / 3)), T0 + 2 * 3600: (1, 1, 1.0),
                      T0 + 3 * 3600: (1, 0, 0.0), T0 + 25 * 3600: (1, 0, 0.0)}
    late = reports.late_arrivals(spark, folder).selectExpr("day(day) AS day", "bucket", "rows", "mentions")
    assert _rows(late, "*") == {(19, "on_time", 5, 36.0), (19, "late", 1, 4.0), (19, "very_late", 1, 0.0), (20, "on_time", 1, 30.0)}


def test_index_holds_tickers_with_more_than_ten_mentions_in_a_row(spark, folder):
    assert _rows(reports.token_index(spark, folder), "symbol", "name") == {("BTC", None), ("ETH", None)}


FIRST_COUNTS = {("a", 5.0), ("b", 20.0), ("c", 7.0), ("d", 3.0), ("e", 1.0), ("f", 30.0), ("g", None), ("h", 4.0)}


def test_rows_are_sorted_only_once_dealt_by_id(spark, data_root):
    plan = first_arrival(read_raw_mentions(spark, f"{data_root}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt, before = plan.rsplit("Exchange hashpartitioning(id", 1)
    assert "Sort" in dealt and "Sort" not in before and "Exchange" not in dealt
