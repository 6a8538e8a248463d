"""As-of joins: the nearest earlier or later row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timefmt import DAY_SECONDS


def asof_join(left: DataFrame, right: DataFrame, key: str, left_time: F.Column, right_time: str,
              match: str, forward: bool = False, slot_seconds: int = 7 * DAY_SECONDS) -> DataFrame:
    """Add ``match`` to each left row: the right row of its key with the greatest time at or before its own.

    With ``forward`` it is the least time at or after. ``match`` is a struct of the right
    columns, null where there is none. ``right`` has one row for each key and time. Null
    keys and times match nothing.

    Time is cut into slots. A slot is searched by itself, so the rows of a busy key are
    spread over many tasks; only the last right row of each slot is handed on to later ones.
    """
    sign = -1 if forward else 1
    asked = left.select("*", (left_time * sign).alias("_time"), F.lit(True).alias("_asks"))
    given = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        key, (F.col(right_time) * sign).alias("_time"), F.lit(False).alias("_asks"), F.struct(*right.columns).alias(match))
    rows = asked.unionByName(given, allowMissingColumns=True).withColumn("_slot", F.floor(F.col("_time") / slot_seconds))
    in_slot = Window.partitionBy(key, "_slot").orderBy("_time", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    slots = Window.partitionBy(key).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (rows.groupBy(key, "_slot").agg(F.max_by(match, F.when(~F.col("_asks"), F.col("_time"))).alias("_newest"))
               .select(key, "_slot", F.last("_newest", ignorenulls=True).over(slots).alias("_earlier")))
    found = rows.withColumn(match, F.last(match, ignorenulls=True).over(in_slot)).where("_asks")
    return (found.join(earlier, [key, "_slot"], "left").withColumn(match, F.coalesce(match, "_earlier"))
            .select(*left.columns, match))
