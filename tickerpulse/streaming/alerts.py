"""Alerts on tickers that run far above their usual level, raised while mentions still arrive.

Rows take effect one by one, in the order in which they landed. After each, the total of
its ticker and hour is compared with the mean total of the hours in the week before, as
far as those are known at that moment. The first row that lifts a total high enough
raises the alert of that hour; nothing later changes or repeats it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse import schemas
from tickerpulse.functions.symbols import is_valid_symbol
from tickerpulse.functions.timefmt import DAY_SECONDS
from tickerpulse.operators.arrival import first_arrival, normalize_raw
from tickerpulse.operators.cleaning import TokenLookup, clean_symbols
from tickerpulse.plans.inputs import token_lookup
from tickerpulse.session import new_folder, ready_workers
from tickerpulse.sources.store import TableStore
from tickerpulse.streaming.jobs import raw_mention_stream, run_stream

WEEK = 7 * DAY_SECONDS
#: What an alert takes: mentions in the hour, times the usual level, and hours that the level rests on.
LEAST_MENTIONS, TIMES_USUAL, LEAST_HOURS = 100, 3, 24

EVENTS_TABLE, ALERTS_TABLE = "mention_events", "mention_alerts"
EVENTS = T.StructType([*schemas.CLEANED_MENTIONS.fields, T.StructField("scanned_at", T.TimestampNTZType())])
ALERTS = T.StructType([T.StructField("symbol", T.StringType()), T.StructField("timestamp", T.LongType()), T.StructField("alerted_at", T.TimestampNTZType()),
                       T.StructField("mentions", T.DoubleType()), T.StructField("baseline", T.DoubleType())])


def _replay_week(rows: pa.Table) -> pa.Table:
    """The alerts of a ticker's hours in one week; ``rows`` hold that week and the one before."""
    rows = rows.sort_by([("scanned_at", "ascending"), ("id", "ascending")])
    hours, place = np.unique(rows.column("timestamp").to_numpy(), return_inverse=True)
    first = np.searchsorted(hours, hours - WEEK)
    counts = np.nan_to_num(rows.column("count").to_numpy().astype(float), posinf=np.inf, neginf=-np.inf)
    total, known, alerted = np.zeros(len(hours)), np.zeros(len(hours), bool), np.zeros(len(hours), bool)
    out = []
    for row, (at, count, own) in enumerate(zip(place.tolist(), counts.tolist(), rows.column("own").to_pylist())):
        total[at] += count
        known[at] = True
        if own and total[at] >= LEAST_MENTIONS and not alerted[at]:
            before = total[first[at]:at][known[first[at]:at]]
            if len(before) >= LEAST_HOURS and total[at] >= TIMES_USUAL * before.mean():
                alerted[at] = True
                out.append((row, float(total[at]), float(before.mean())))
    row, mentions, baseline = zip(*out) if out else ((), (), ())
    raised = rows.take(pa.array(row, pa.int64())).select(["symbol", "timestamp", "scanned_at"]).rename_columns(["symbol", "timestamp", "alerted_at"])
    return raised.append_column("mentions", pa.array(mentions, pa.float64())).append_column("baseline", pa.array(baseline, pa.float64()))


def raised_alerts(events: DataFrame) -> DataFrame:
    """The alerts that ``events`` raise: one row per id with ``symbol``, ``timestamp``, ``count`` and ``scanned_at``.

    A ticker's history is cut into weeks that are replayed apart, each with the week before
    it, so a busy ticker is spread over tasks.
    """
    ready_workers(events.sparkSession)
    week = F.floor(F.col("timestamp") / WEEK)
    parts = events.where(is_valid_symbol(F.col("symbol"))).select("id", "symbol", "timestamp", "count", "scanned_at", F.explode(F.array(week, week + 1)).alias("week"))
    return parts.withColumn("own", F.col("week") == week).groupBy("symbol", "week").applyInArrow(_replay_week, ALERTS)


def start_alert_stream(spark: SparkSession, data_dir: str, store: TableStore, lookup: TokenLookup) -> None:
    """Raise alerts after every micro-batch until the landed data is drained.

    Files are expected in order of arrival. Both writes of a micro-batch add only what is
    missing, so a stopped one is replayed without losing or repeating alerts.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        landed = store.stage(clean_symbols(first_arrival(normalize_raw(batch)), lookup).select(*EVENTS.fieldNames()))
        if landed is None:
            return
        store.append_if_absent(EVENTS_TABLE, landed, ["id"], [F.col("scanned_at")], EVENTS)
        oldest = landed.agg(F.min("timestamp")).first()[0]
        # The weeks of the new rows, and those that these rows are compared with.
        history = store.read(EVENTS_TABLE, EVENTS).where(F.col("timestamp") >= oldest - oldest % WEEK - WEEK)
        touched = history.join(landed.select("symbol").distinct(), "symbol", "left_semi")
        alerts = raised_alerts(touched).where(F.col("timestamp") >= oldest)
        store.append_if_absent(ALERTS_TABLE, alerts, ["symbol", "timestamp"], [F.col("alerted_at")], ALERTS)

    run_stream(raw_mention_stream(spark, data_dir), handle, f"{store.root}/_checkpoints/alerts")


def mention_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All alerts after streaming the whole raw table."""
    store = TableStore(spark, new_folder(spark, "alerts"))
    start_alert_stream(spark, data_dir, store, token_lookup(spark, data_dir))
    return store.read(ALERTS_TABLE, ALERTS)
