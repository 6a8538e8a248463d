"""Arrival order of raw mention rows and the first arrival of each id.

The scanner re-delivers rows and re-scans ids with revised values. The store
keeps, per id, the row that arrived first: ``scanned_at`` ascending, then
``count`` and ``sentiment`` ascending with nulls first. The remaining columns
break any exact tie so the choice is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.sources.tables import nan_to_null


def arrival_order(symbol_col: str = "symbol") -> list[Column]:
    """Arrival order of raw rows; ``symbol_col`` names the column holding the raw spelling."""
    return [
        F.col("scanned_at").asc_nulls_first(),
        F.col("count").asc_nulls_first(),
        F.col("sentiment").asc_nulls_first(),
        F.col("timestamp").asc_nulls_first(),
        F.col(symbol_col).asc_nulls_first(),
        F.col("timezone").asc_nulls_first(),
    ]


def normalize_raw(raw: DataFrame) -> DataFrame:
    """Raw rows with NaN sentiment as null (the stored form of a missing value)."""
    return raw.withColumn("sentiment", nan_to_null("sentiment"))


def first_arrival(raw: DataFrame) -> DataFrame:
    """One row per id: its first arrival. Expects NaN already mapped to null.

    Rows are dealt by id before they are ranked. Spark would otherwise sort each part of
    the input too, to drop the few repeats in it, and hold all its rows in memory for that.
    """
    w = Window.partitionBy("id").orderBy(*arrival_order())
    return (raw.repartition("id").withColumn("_arrival_rank", F.row_number().over(w))
            .where(F.col("_arrival_rank") == 1)
            .drop("_arrival_rank"))


def first_arrivals_between(raw: DataFrame, start: int, end: int) -> DataFrame:
    """First arrivals whose ``timestamp`` lies in [start, end]; a filter the full-width scan prunes on.

    Copies of an id can carry different timestamps. Copies outside the range are
    read with only the ordering columns, and an id whose first arrival is one of
    them is left out.
    """
    in_range = F.col("timestamp").between(start, end)
    order_cols = ["scanned_at", "count", "sentiment", "timestamp", "symbol", "timezone"]
    winners = first_arrival(raw.where(in_range))
    outside = (raw.where(~in_range | F.col("timestamp").isNull())
               .join(winners.select("id"), "id", "left_semi")
               .groupBy("id").agg(F.min(F.struct(*order_cols)).alias("_earliest_outside")))
    return (winners.join(outside, "id", "left")
            .where(F.col("_earliest_outside").isNull()
                   | (F.struct(*order_cols) < F.col("_earliest_outside")))
            .drop("_earliest_outside"))
