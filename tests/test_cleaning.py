import pytest
from pyspark.sql import functions as F

from tickerpulse.functions.symbols import SENTINEL
from tickerpulse.operators import cleaning

# Small dictionary in arbitrary order, with a repeat: order and repeats must not matter.
TOKENS = ["DOGE", "LINK", "BTC", "ETH", "BT", "ET", "D", "A", "BTC", "KR", "KRO", "K"]

CASES = [
    ("BTC", "BTC"), ("BTCUSD", "BTC"), ("DOGEARMY", "DOGE"), ("DXY", "D"),
    ("btc", "btc"), ("Eth", "Eth"), ("zzzz", "zzzz"), ("zzzzz", SENTINEL),
    ("$BTC", SENTINEL), ("100", SENTINEL), ("QQ1", SENTINEL), ("", SENTINEL),
    (None, SENTINEL), ("ab\n", SENTINEL), (" KRO", SENTINEL), ("KRO ", "KRO"),
    ("KROUSDT", "KRO"), ("KR", "KR"), ("K", "K"), ("ＫＲＯ", SENTINEL), ("Ab", "A"),
    ("ab", "ab"), ("abcd", "abcd"), ("abcde", SENTINEL), ("é", SENTINEL),
]


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [(i, t) for i, t in enumerate(TOKENS)]
    return cleaning.prepare_tokens(spark.createDataFrame(rows, "position int, token string"))


def _clean(spark, lookup, symbols):
    df = spark.createDataFrame([(s,) for s in symbols], "symbol string")
    out = cleaning.clean_symbols(df, lookup, keep_raw_as="raw")
    return {r["raw"]: r["symbol"] for r in out.collect()}


def test_worked_cases(spark, lookup):
    got = _clean(spark, lookup, [c[0] for c in CASES])
    for raw, expected in CASES:
        assert got[raw] == expected, raw


def test_shuffle_path_matches_inline_path(spark, lookup, monkeypatch):
    inline = _clean(spark, lookup, [c[0] for c in CASES])
    monkeypatch.setattr(cleaning, "MAX_INLINE_TOKENS", 0)
    rows = [(i, t) for i, t in enumerate(TOKENS)]
    big = cleaning.prepare_tokens(spark.createDataFrame(rows, "position int, token string"))
    assert not big.inline
    assert _clean(spark, big, [c[0] for c in CASES]) == inline


def test_cleaning_stays_in_the_scan_stage(spark, lookup):
    df = spark.createDataFrame([("KROUSDT",), ("x",)], "symbol string")
    plan = cleaning.clean_symbols(df, lookup)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.startswith("*(1) Project") and " IN (" in plan


def test_longest_prefix_is_a_prefix(spark, lookup):
    spellings = ["KROUSDT", "BTCUSD", "DOGE", "x", "Dx"]
    df = spark.createDataFrame([(s,) for s in spellings], "symbol string")
    out = cleaning.with_longest_prefix(df, lookup, "symbol", "token").collect()
    for row in out:
        if row["token"] is not None:
            assert row["symbol"].startswith(row["token"])
            longer = [t for t in TOKENS if row["symbol"].startswith(t) and len(t) > len(row["token"])]
            assert not longer
