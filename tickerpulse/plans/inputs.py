"""Shared inputs of the named jobs, built from a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerpulse.functions.timefmt import LOOKBACK_SECONDS
from tickerpulse.operators import listings, rolling
from tickerpulse.operators.arrival import first_arrivals_between, normalize_raw
from tickerpulse.operators.cleaning import TokenLookup, clean_symbols, prepare_tokens
from tickerpulse.operators.ingest import cleaned_mentions, newest_timestamp
from tickerpulse.schemas import CLEANED_COLUMNS
from tickerpulse.session import materialize as materialize_rows
from tickerpulse.sources.tables import read_dictionary, read_listing_pages, read_raw_mentions


_LOOKUPS: dict[tuple[str, str], TokenLookup] = {}


def token_lookup(spark: SparkSession, data_dir: str) -> TokenLookup:
    """The dictionary of ``data_dir`` measured once per application."""
    key = (spark.sparkContext.applicationId, data_dir)
    if key not in _LOOKUPS:
        _LOOKUPS[key] = prepare_tokens(read_dictionary(spark, data_dir))
    return _LOOKUPS[key]


def cleaned(spark: SparkSession, data_dir: str, keep_raw_symbol: bool = False,
            materialize: bool = False) -> DataFrame:
    """Cleaned mentions: first arrival per id, ticker cleaned.

    With ``materialize`` the rows are checkpointed to the shared folder once,
    for jobs that read them several times (a scalar, then a window, ...).
    """
    rows = cleaned_mentions(read_raw_mentions(spark, data_dir), token_lookup(spark, data_dir),
                            keep_raw_symbol=keep_raw_symbol)
    return materialize_rows(rows, "cleaned") if materialize else rows


def cleaned_between(spark: SparkSession, data_dir: str, start: int, end: int) -> DataFrame:
    """Cleaned mentions with ``timestamp`` in [start, end]; only that range is read in full and cleaned."""
    raw = normalize_raw(read_raw_mentions(spark, data_dir))
    return clean_symbols(first_arrivals_between(raw, start, end), token_lookup(spark, data_dir)).select(*CLEANED_COLUMNS)


def newest_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, int] | None:
    """The cleaned mentions that the newest metrics run reads, materialized, and its end; None without any.

    The run ends at the newest cleaned timestamp. That can lie before the newest raw
    one, if the latter belongs to a later copy of an id; then the range moves back.
    """
    end = newest_timestamp(read_raw_mentions(spark, data_dir))
    while end is not None:
        rows = materialize_rows(cleaned_between(spark, data_dir, end - LOOKBACK_SECONDS, end), "cleaned")
        newest = newest_timestamp(rows)
        if newest == end:
            return rows, end
        end = newest if newest is not None else newest_timestamp(
            read_raw_mentions(spark, data_dir).where(F.col("timestamp") < end - LOOKBACK_SECONDS))
    return None


def current_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The metrics job run at the newest cleaned timestamp, materialized.

    The cleaned rows and the metrics are checkpointed to the shared folder, so
    every board reads stored rows instead of recomputing the pipeline.
    """
    history = newest_history(spark, data_dir)
    if history is None:
        return rolling.backfill_metrics(cleaned(spark, data_dir), 1, 0)
    return materialize_rows(rolling.rolling_metrics(*history), "metrics")


def snapshot_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest (symbol, price, percent_change_24h) of the newest listing snapshot."""
    return listings.latest_prices(listings.listing_snapshot(read_listing_pages(spark, data_dir)))
