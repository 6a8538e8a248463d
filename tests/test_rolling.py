import datetime as dt
import random
from collections import defaultdict
from statistics import fmean, stdev

import pytest
from pyspark.sql import functions as F

from tickerpulse.operators import rolling
from tickerpulse.schemas import CLEANED_MENTIONS

T0 = 1_709_251_200  # 2024-03-01 00:00 UTC


def _rows(spark, specs):
    """specs: (id, hour offset, symbol, count, sentiment)."""
    data = [(i, "0", T0 + h * 3600, dt.datetime(2024, 3, 1) + dt.timedelta(hours=h), s, c, m)
            for i, h, s, c, m in specs]
    return spark.createDataFrame(data, CLEANED_MENTIONS)


def _close(a, b) -> bool:
    return a == b or (isinstance(a, float) and isinstance(b, float) and abs(a - b) < 1e-9)


def _all_rows_metrics(df, end, **kw):
    return {r["id"]: r for r in rolling.rolling_metrics(df, end, lookback=10**9, emit_seconds=10**9, **kw).collect()}


def test_worked_series(spark):
    specs = [(f"r{i:04d}", i - 1, "AAA", float(i), 0.0) for i in range(1, 337)]
    got = _all_rows_metrics(_rows(spark, specs), T0 + 335 * 3600)
    expect = {
        1: (1, 0, 0, 0, 0, 0, 0),
        23: (12, 0, 0, 0, 0, 0.478261, 0.565194),
        24: (12.5, 12.5, 0, 0, 0, 0.479167, 0.565685),
        48: (36.5, 24.5, 0.489796, 0, 0, 0.489583, 0.193728),
        168: (156.5, 144.5, 0.083045, 84.5, 0, 0.497024, 0.045183),
        336: (324.5, 312.5, 0.0384, 168.5, 0.498516, 0.498512, 0.021791),
    }
    for row_no, values in expect.items():
        r = got[f"r{row_no:04d}"]
        actual = (r["symbol_sma1"], r["symbol_sma1_previous"], r["sma1_dif"], r["symbol_sma7_previous"],
                  r["sma7_dif"], r["sma14_dif"], r["rsd_1"])
        assert actual == pytest.approx(values, abs=5e-7), row_no


def test_zero_and_null_counts(spark):
    got = _all_rows_metrics(_rows(spark, [("a", 0, "Z", 4.0, None), ("b", 1, "Z", 0.0, None),
                                          ("c", 0, "Y", 2.0, 0.5), ("d", 1, "Y", None, None),
                                          ("e", 2, "Y", 4.0, float("nan"))]), T0 + 2 * 3600)
    assert got["b"]["sma14_dif"] == 0.0
    assert got["e"]["symbol_sma1"] == 3.0
    assert got["d"]["count"] == 0.0 and got["d"]["sentiment"] == 0.0
    assert got["e"]["sentiment_sma1"] == 0.5
    assert got["a"]["timezone"] == "0"


def test_emit_window_keeps_history_in_frames(spark):
    df = _rows(spark, [("old", 0, "Q", 10.0, 0.0), ("new", 24, "Q", 20.0, 0.0)])
    out = rolling.rolling_metrics(df, T0 + 24 * 3600).collect()
    assert [r["id"] for r in out] == ["new"]
    assert out[0]["symbol_sma1"] == 15.0


def _random_rows(seed, n=900, symbols=("A", "B", "C")):
    rnd = random.Random(seed)
    specs, hour = [], 0
    for i in range(n):
        hour += rnd.choice([0, 1, 1, 1, 2, 5])
        count = None if rnd.random() < 0.1 else float(rnd.randint(0, 50))
        sent = None if rnd.random() < 0.1 else rnd.choice([-1.0, -0.5, 0.0, 0.25, 1.0])
        specs.append((f"{rnd.getrandbits(40):010x}", hour, rnd.choice(symbols), count, sent))
    return specs


def test_measures_come_from_the_last_rows_of_a_ticker(spark):
    specs = _random_rows(7)
    got = _all_rows_metrics(_rows(spark, specs), T0 + 10**8)
    seen = defaultdict(list)
    for id_, _, symbol, count, sentiment in sorted(specs, key=lambda row: (row[1], row[0])):
        seen[symbol].append((count, sentiment))

        def last(n, field=0):
            return [row[field] for row in seen[symbol][-n:] if row[field] is not None]

        day, two_days, week = last(24), last(48), last(168)
        row = got[id_]
        assert row["symbol_sma1"] == pytest.approx(fmean(day or [0]), abs=1e-9)
        assert row["symbol_sma1_previous"] == pytest.approx(fmean(two_days) if len(two_days) >= 24 else 0, abs=1e-9)
        assert row["rsd_7"] == pytest.approx(stdev(week) / fmean(week) if len(week) > 1 and any(week) else 0, abs=1e-9)
        assert row["sentiment_sma1"] == pytest.approx(fmean(last(24, 1) or [0]), abs=1e-9)


def test_replay_of_many_rows_in_one_hour_equals_hourly_runs(spark):
    specs = [(f"{n:05d}", hour, "A", float(n % 7), 0.5) for n, hour in enumerate([0] * 300 + [400] * 150 + [401] * 5)]
    df = _rows(spark, specs)
    replayed = {r["id"]: r for r in rolling.replay_hourly_metrics(df).collect()}
    for hour in (0, 400, 401):
        for row in rolling.rolling_metrics(df, T0 + hour * 3600, emit_seconds=1).collect():
            assert all(_close(a, b) for a, b in zip(row, replayed[row["id"]])), row["id"]


def test_result_does_not_depend_on_chunking(spark):
    df = _rows(spark, _random_rows(11, n=1200, symbols=("A",)))
    whole = _all_rows_metrics(df, T0 + 10**8)
    chunked = _all_rows_metrics(df, T0 + 10**8, chunk_rows=100)
    assert whole.keys() == chunked.keys()
    for key, row in whole.items():
        assert all(_close(a, b) for a, b in zip(row, chunked[key])), key


def test_backfill_equals_repeated_daily_runs(spark):
    specs = _random_rows(3, n=240, symbols=("A", "B"))
    df = _rows(spark, specs)
    start = T0
    end = max(T0 + h * 3600 for _, h, *_ in specs)
    backfill = {r["id"]: r for r in rolling.backfill_metrics(df, start, end).collect()}
    expected = {}
    k = 0
    while start + k * 86400 <= end:
        lo, hi = start + k * 86400, min(start + k * 86400 + rolling.LOOKBACK_SECONDS, end)
        run = df.where(F.col("timestamp").between(lo, hi))
        for r in rolling.rolling_metrics(run, hi).collect():
            expected.setdefault(r["id"], r)
        k += 1
    assert backfill.keys() == expected.keys()
    for key, row in expected.items():
        assert all(_close(a, b) for a, b in zip(row, backfill[key])), key


def test_all_frames_share_one_exchange_and_no_python(spark):
    df = _rows(spark, _random_rows(5, n=200))
    plan = rolling.rolling_metrics(df, T0 + 10**8)._jdf.queryExecution().executedPlan().toString()
    window_exchanges = [line for line in plan.splitlines()
                        if "Exchange hashpartitioning(symbol" in line]
    assert len(window_exchanges) == 1, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("reach, chunk_rows, most", [(rolling.MAX_FRAME - 1, rolling.CHUNK_ROWS, 60_000)])
def test_no_task_holds_a_busy_ticker_whole(spark, reach, chunk_rows, most):
    rows = spark.range(400_000).select(F.lit("HOT").alias("symbol"), F.floor(F.col("id") / 1000).alias("date"), F.md5(F.col("id").cast("string")).alias("id"))
    parts = rolling.split_for_row_frames(rows, ["symbol"], "date", reach, chunk_rows).groupBy("_chunk").agg(F.count("*").alias("n"), F.count_if("_home").alias("own")).collect()
    assert max(r["n"] for r in parts) <= most and sum(r["own"] for r in parts) == 400_000


def test_a_task_of_the_windows_holds_few_rows_and_rows_are_shuffled_once(spark):
    rows = spark.range(400_000).select((F.col("id") % 300).cast("string").alias("symbol"), F.floor(F.col("id") / 1000).alias("date"), F.md5(F.col("id").cast("string")).alias("id"))
    rows = rows.withColumn("symbol", F.when(F.col("symbol") < "2", "HOT").otherwise(F.col("symbol")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        split = rolling.split_for_row_frames(rows, ["symbol"], "date", 10, chunk_rows=10_000)
        assert "SortMergeJoin" not in split._jdf.queryExecution().executedPlan().toString()
        held = split.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.count_if("_home").alias("own")).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert len(held) > 20 and max(r["n"] for r in held) <= 60_000 and sum(r["own"] for r in held) == 400_000


def test_a_replay_keeps_named_columns(spark):
    df = _rows(spark, [("a", 0, "Q", 10.0, 0.0), ("b", 1, "Q", 20.0, 0.0)]).withColumn("published", F.concat("id", F.lit("!")))
    replayed = rolling.replay_hourly_metrics(df, more=["published"])
    assert replayed.columns[-1] == "published" and {(r["id"], r["published"]) for r in replayed.collect()} == {("a", "a!"), ("b", "b!")}
