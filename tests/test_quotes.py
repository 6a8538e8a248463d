import datetime as dt
import json

from tickerpulse.plans import prices
from tickerpulse.schemas import QUOTE_BATCHES


def test_hour_rule_truncation_and_bad_bodies(spark):
    quote_time = int(dt.datetime(2024, 3, 5, 9, 58, tzinfo=dt.timezone.utc).timestamp())
    body = json.dumps({"Alpha Coin": {"usd": 1.5, "usd_market_cap": 2.7, "usd_24h_vol": None,
                                      "usd_24h_change": None, "last_updated_at": quote_time}})
    batches = spark.createDataFrame([
        (1, 10, dt.datetime(2024, 3, 5, 10, 43), body),
        (2, 11, dt.datetime(2024, 3, 5, 10, 44), body),
        (2, 11, dt.datetime(2024, 3, 5, 10, 44), body),          # re-landed copy
        (3, 12, dt.datetime(2024, 3, 5, 10, 50), '{"Beta": {"usd": 1'),  # cut off
        (4, 12, dt.datetime(2024, 3, 5, 10, 51), "  "),
        (5, 12, dt.datetime(2024, 3, 5, 10, 52), "{}"),
    ], QUOTE_BATCHES)
    rows = prices.hourly_quote_rows(prices.parse_quotes(batches)).collect()
    hours = sorted(r["last_updated_at"] for r in rows)
    nine = int(dt.datetime(2024, 3, 5, 9, tzinfo=dt.timezone.utc).timestamp())
    assert hours == [nine, nine + 3600]
    assert all(r["usd_market_cap"] == 2 and r["usd_24h_vol"] == 0 and r["usd_24h_change"] == 0.0 for r in rows)
    assert {r["id"] for r in rows} == {f"{nine}-Alpha Coin", f"{nine + 3600}-Alpha Coin"}
    errors = {r["batch_id"]: r["reason"] for r in prices.quote_batch_errors_from(batches).collect()}
    assert errors == {3: "invalid_json", 4: "empty"}


def test_a_value_that_is_no_object_leaves_the_other_coins(spark):
    batches = spark.createDataFrame([(1, 1, dt.datetime(2024, 3, 5, 10, 43), '{"a": {"usd": 1.5}, "b": 5}')], QUOTE_BATCHES)
    assert {(r["coin"], r["usd"]) for r in prices.parse_quotes(batches).collect()} == {("a", 1.5), ("b", None)}
    assert prices.quote_batch_errors_from(batches).count() == 0
