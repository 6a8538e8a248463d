"""Forecasts and alerts: what they may know, how good they are, and how they survive a stop."""

import shutil

from tests.compare import assert_same_rows
from tickerpulse.plans import duckdb_sql
from tickerpulse.plans.inputs import token_lookup
from tickerpulse.plans.reports import hourly_symbol_volume
from tickerpulse.session import new_folder
from tickerpulse.sources.store import TableStore
from tickerpulse.streaming import alerts

HOUR, DAY = 3600, 86_400


def test_alerts_do_not_depend_on_batches(spark, data_root, tmp_path):
    data_dir, table = f"{data_root}/sf0.01", "tweetvolumeshours.parquet"
    raw = spark.read.parquet(f"{data_dir}/{table}")
    shutil.copy(f"{data_dir}/ticker_dictionary.parquet", tmp_path)
    store, lookup = TableStore(spark, new_folder(spark, "test-alerts")), token_lookup(spark, data_dir)
    seen = set()
    for part in (raw.where("scanned_at < '2024-03-14 10:20:00'"), raw.where("scanned_at >= '2024-03-14 10:20:00'")):
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / table))
        alerts.start_alert_stream(spark, str(tmp_path), store, lookup)
        raised = {tuple(r) for r in store.read(alerts.ALERTS_TABLE, alerts.ALERTS).collect()}
        assert seen < raised
        seen = raised
    assert_same_rows(store.read(alerts.ALERTS_TABLE, alerts.ALERTS), data_dir, duckdb_sql.MENTION_ALERTS_SQL)
