"""From raw scanner rows to cleaned mention rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerpulse.operators.arrival import first_arrival, normalize_raw
from tickerpulse.operators.cleaning import TokenLookup, clean_symbols
from tickerpulse.schemas import CLEANED_COLUMNS


def clean_rows(raw: DataFrame, lookup: TokenLookup) -> DataFrame:
    """Every raw row with NaN sentiment as null and its ticker cleaned, not deduplicated."""
    return clean_symbols(normalize_raw(raw), lookup).select(*CLEANED_COLUMNS)


def cleaned_mentions(raw: DataFrame, lookup: TokenLookup, keep_raw_symbol: bool = False) -> DataFrame:
    """One row per id, its first arrival, with the ticker cleaned.

    The dedupe shuffles by id; cleaning then runs in the same tasks without
    another exchange.
    """
    first = first_arrival(normalize_raw(raw))
    cols = CLEANED_COLUMNS + (["raw_symbol"] if keep_raw_symbol else [])
    return clean_symbols(first, lookup, keep_raw_as="raw_symbol" if keep_raw_symbol else None).select(*cols)


def newest_timestamp(df: DataFrame) -> int | None:
    """The greatest ``timestamp`` of ``df`` as a Python int (one scalar to the driver)."""
    value = df.agg(F.max("timestamp")).first()[0]
    return None if value is None else int(value)
