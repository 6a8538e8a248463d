import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tickerpulse.functions.symbols import SENTINEL
from tickerpulse.operators import boards, listings
from tickerpulse.schemas import METRICS, METRICS_COLUMNS
from tickerpulse.session import new_folder
from tickerpulse.sources.store import TableStore


def _store(spark):
    return TableStore(spark, new_folder(spark, "test-store"))


def test_append_if_absent_first_write_wins_and_replays_add_nothing(spark):
    store = _store(spark)
    schema = "id string, v int, seq int"
    first = spark.createDataFrame([("a", 1, 2), ("a", 2, 1), ("b", 3, 1)], schema)
    order = [F.col("seq")]
    assert store.append_if_absent("t", first, ["id"], order, first.schema) == 2
    again = spark.createDataFrame([("a", 9, 0), ("c", 4, 0)], schema)
    assert store.append_if_absent("t", again, ["id"], order, first.schema) == 1
    assert store.append_if_absent("t", again, ["id"], order, first.schema) == 0
    rows = {r["id"]: r["v"] for r in store.read("t", first.schema).collect()}
    assert rows == {"a": 2, "b": 3, "c": 4}


def test_the_first_batch_of_a_table_is_written_once(spark, monkeypatch):
    store = _store(spark)
    batch = spark.createDataFrame([("a", 1), ("b", 2)], "id string, v int")
    monkeypatch.setattr(TableStore, "staged", None)
    assert store.append_if_absent("t", batch, ["id"], None, batch.schema) == 2
    assert store.append_if_absent("none", batch.where(F.lit(False)), ["id"], None, batch.schema) == 0
    assert store.read("t", batch.schema).count() == 2 and store.exists("none")


def test_bulk_append_binds_by_name_and_skips_empty(spark):
    store = _store(spark)
    df = spark.createDataFrame([("x", 1)], "k string, v int")
    assert store.append("t", df.select("v", "k"), ["k", "v"]) == 1
    assert store.append("t", df.where(F.lit(False)), ["k", "v"]) == 0
    assert store.read("t", df.schema).collect()[0]["k"] == "x"


def test_a_failed_overwrite_leaves_the_table_whole(spark):
    store = _store(spark)
    old = store.overwrite("t", spark.range(3))
    with pytest.raises(Exception, match="made up"):
        store.overwrite("t", old.select(F.expr("IF(id = 2, raise_error('made up'), id)").cast("long").alias("id")))
    assert old.count() == 3
    assert {r["id"] for r in store.overwrite("t", old.selectExpr("id + 1 AS id")).collect()} == {1, 2, 3}


def _metrics(spark, rows):
    data = []
    for i, (symbol, ts, count, dif, rsd7) in enumerate(rows):
        values = {c: 0.0 for c in METRICS_COLUMNS[5:]}
        values.update({"count": count, "sma1_dif": dif, "rsd_7": rsd7})
        data.append((f"id{i:02d}", "0", ts, dt.datetime(2024, 3, 1), symbol, *[values[c] for c in METRICS_COLUMNS[5:]]))
    return spark.createDataFrame(data, METRICS)


def _prices(spark, rows):
    return spark.createDataFrame(rows, "symbol string, price double, percent_change_24h double, timestamp long")


def test_board_floor_order_and_prices(spark):
    metrics = _metrics(spark, [("AAA", 10, 100.0, 0.5, 0.1), ("BBB", 10, 99.0, 0.9, 0.1),
                               ("CCC", 10, 150.0, 0.7, 0.2), ("AAA", 9, 500.0, 9.0, 9.0),
                               (SENTINEL, 10, 900.0, 5.0, 5.0)])
    snapshot = _prices(spark, [("AAA", 2.0, 1.0, 5), ("AAA", 2.0, 1.0, 5), ("AAA", 1.0, 3.0, 4)])
    latest = listings.latest_prices(snapshot)
    out = boards.priced_board(metrics, latest, "trending").collect()
    assert [r["symbol"] for r in out] == ["CCC", "AAA"]
    assert out[0]["price"] == 0.0 and out[0]["percent_change_24h"] == 0.0
    assert out[1]["price"] == 2.0
    dec = boards.priced_board(metrics, latest, "descreasing").collect()
    assert [r["symbol"] for r in dec] == ["AAA", "CCC"]
    with pytest.raises(ValueError):
        boards.board_spec("rising")


def test_board_is_empty_when_newest_hour_is_sentinel_only(spark):
    metrics = _metrics(spark, [("AAA", 9, 500.0, 1.0, 1.0), (SENTINEL, 10, 900.0, 5.0, 5.0)])
    latest = listings.latest_prices(_prices(spark, [("AAA", 1.0, 0.0, 1)]))
    assert boards.priced_board(metrics, latest, "volatile").count() == 0
    assert boards.token_stats(metrics).count() == 0


def test_listing_id_and_minute_time(spark):
    coin = ("BTC", "bitcoin", None, 1.0, 2.0, ((10.0, 1.0, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0, 0.0,
                                                "2022-01-15T12:34:56.789Z"),))
    bad = ("ETH", "ethereum", None, 1.0, 2.0, ((1.0, 1.0, 0.0, 0.0, 5.0, 0.0, 0.0, 0.0, 0.0, "not a time"),))
    from tickerpulse.schemas import LISTING_PAGES
    pages = spark.createDataFrame([(1, 7, 1, dt.datetime(2022, 1, 15, 13), 200, None, [coin, bad]),
                                   (2, 7, 2, dt.datetime(2022, 1, 15, 13), 502, "gateway", None)],
                                  LISTING_PAGES)
    snap = listings.listing_snapshot(pages).collect()
    assert len(snap) == 1
    assert snap[0]["id"] == "CMC-BTC-2022-01-15T12:34.789000Z"
    assert snap[0]["timestamp"] == 1642250040
    assert snap[0]["max_supply"] == 0.0
    assert snap[0]["last_updated"] == dt.datetime(2022, 1, 15, 12, 34, 56, 789000)
    assert listings.failed_pages(pages).count() == 1
