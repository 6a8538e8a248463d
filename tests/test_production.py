"""Jobs on lasting tables: stops, second runs, and metrics of rows that arrive late."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickerpulse.operators import rolling
from tickerpulse.plans.inputs import cleaned
from tickerpulse.schemas import CLEANED_MENTIONS
from tickerpulse.sources.store import TableStore

T0 = 1_709_251_200  # 2024-03-01 00:00 UTC


class Stopped(Exception):
    pass


def _stop_at(monkeypatch, name, number):
    """Let the store's method fail at its ``number``-th call from now on."""
    calls, whole = [], getattr(TableStore, name)

    def stopping(self, *args, **kw):
        calls.append(args)
        if len(calls) == number:
            raise Stopped
        return whole(self, *args, **kw)

    monkeypatch.setattr(TableStore, name, stopping)


def test_a_backfill_copies_no_rows(spark, data_root):
    rows = cleaned(spark, f"{data_root}/sf0.001")
    plan = rolling.backfill_metrics(rows, T0, T0 + 20 * 86400)._jdf.queryExecution().executedPlan().toString()
    assert "Generate" not in plan and "Window" in plan


def test_many_parts_of_tickers_share_tasks(spark, monkeypatch):
    monkeypatch.setattr(rolling, "DIRECT_TASKS", 100)
    rows = spark.range(1000).selectExpr("lpad(id, 4, '0') AS id", "'A' AS symbol", "timestamp_ntz'2024-03-01' + make_dt_interval(0, id) AS date")
    tasks = [rolling.split_for_row_frames(rows, ["symbol"], "date", 1, 4, most).rdd.getNumPartitions() for most in (None, 50, 5)]
    assert tasks == [250, 100, 200]


def test_an_infinite_count_spoils_no_later_mean(spark):
    rows = [(f"{n:03d}", "0", T0 + 3600 * n, dt.datetime(2024, 3, 1) + dt.timedelta(hours=n), "A", float("inf") if n == 3 else 2.0, None) for n in range(60)]
    found = rolling.rolling_metrics(spark.createDataFrame(rows, CLEANED_MENTIONS), T0 + 3600 * 59, emit_seconds=10**7).where(F.col("id") != "003")
    assert {r["symbol_sma1"] for r in found.collect()} == {2.0}
