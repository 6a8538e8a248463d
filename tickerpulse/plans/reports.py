"""Reports over the mention data: volumes, trends and data-quality checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.symbols import SENTINEL, is_valid_symbol
from tickerpulse.functions.timefmt import HOUR_SECONDS, day_of
from tickerpulse.operators.arrival import first_arrival, normalize_raw
from tickerpulse.operators.cleaning import clean_symbols
from tickerpulse.operators.ingest import newest_timestamp
from tickerpulse.operators.rolling import backfill_emitted
from tickerpulse.plans.inputs import cleaned, token_lookup
from tickerpulse.session import new_folder
from tickerpulse.sources.store import TableStore
from tickerpulse.sources.tables import read_raw_mentions

# First day of the default backfill range: 2024-02-15 00:00 UTC.
BACKFILL_START = 1707955200
TOP_PER_DAY = 10
# A row landing more than this long after its hour's start counts as late.
LATE_AFTER = 25 * HOUR_SECONDS


def _mentions(col: str = "count") -> Column:
    return F.coalesce(F.sum(col), F.lit(0.0))


def _valid(df: DataFrame) -> DataFrame:
    return df.where(is_valid_symbol(F.col("symbol")))


def hourly_mention_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: valid-ticker mentions, rows and distinct tickers."""
    return (_valid(cleaned(spark, data_dir)).groupBy("timestamp")
            .agg(F.min("date").alias("date"), _mentions().alias("mentions"),
                 F.count(F.lit(1)).alias("rows"), F.count_distinct("symbol").alias("symbols")))


def hourly_symbol_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid ticker and hour, re-aggregated from the cleaned rows."""
    return (_valid(cleaned(spark, data_dir)).groupBy("symbol", "timestamp")
            .agg(F.min("date").alias("date"), _mentions().alias("mentions"),
                 F.count(F.lit(1)).alias("rows"), F.avg("sentiment").alias("sentiment")))


def daily_symbol_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid ticker and UTC day: mentions, rows, active hours and mean sentiment."""
    return (_valid(cleaned(spark, data_dir)).withColumn("day", day_of(F.col("date")))
            .groupBy("symbol", "day")
            .agg(_mentions().alias("mentions"), F.count(F.lit(1)).alias("rows"),
                 F.count_distinct("timestamp").alias("hours"), F.avg("sentiment").alias("sentiment")))


def symbol_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per valid ticker: first and last hour seen, rows and mentions."""
    return (_valid(cleaned(spark, data_dir)).groupBy("symbol")
            .agg(F.min("timestamp").alias("first_timestamp"), F.max("timestamp").alias("last_timestamp"),
                 F.count(F.lit(1)).alias("rows"), _mentions().alias("mentions")))


def top_symbols_by_day(spark: SparkSession, data_dir: str, k: int = TOP_PER_DAY) -> DataFrame:
    """The ten most-mentioned valid tickers of each UTC day."""
    daily = (_valid(cleaned(spark, data_dir)).withColumn("day", day_of(F.col("date")))
             .groupBy("day", "symbol").agg(_mentions().alias("mentions")))
    w = Window.partitionBy("day").orderBy(F.col("mentions").desc(), F.col("symbol").asc())
    return (daily.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("day", "rank", "symbol", "mentions"))


def rejection_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: cleaned rows, rows that fell to the sentinel, and their share."""
    return (cleaned(spark, data_dir).groupBy("timestamp")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(F.col("symbol") == SENTINEL, 1)).alias("rejected"))
            .withColumn("share", F.col("rejected") / F.col("rows")))


def rejected_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: first-arrival rows whose ticker cleans to the sentinel, with the reason."""
    rows = cleaned(spark, data_dir, keep_raw_symbol=True).where(F.col("symbol") == SENTINEL)
    reason = (F.when(F.col("raw_symbol").isNull(), F.lit("null"))
              .when(F.col("raw_symbol") == "", F.lit("empty"))
              .otherwise(F.lit("not_ticker")))
    quarantine = rows.select("id", "timestamp", "raw_symbol", reason.alias("reason"), "count")
    store = TableStore(spark, new_folder(spark, "quarantine"))
    return store.overwrite("rejected_mentions", quarantine)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the covered hour: rows that arrived on time, late or very late."""
    rows = first_arrival(normalize_raw(read_raw_mentions(spark, data_dir)))
    late = (F.col("scanned_at") - F.col("date")) - F.expr("INTERVAL 1 HOUR")
    bucket = (F.when(late < F.expr("INTERVAL 1 HOUR"), F.lit("on_time"))
              .when(late < F.expr("INTERVAL 24 HOURS"), F.lit("late"))
              .otherwise(F.lit("very_late")))
    return (rows.withColumn("day", day_of(F.col("date"))).withColumn("bucket", bucket)
            .groupBy("day", "bucket")
            .agg(F.count(F.lit(1)).alias("rows"), _mentions().alias("mentions")))


def conflicting_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids delivered with at least two different versions, and the count the store kept."""
    raw = read_raw_mentions(spark, data_dir)
    everything = F.struct(*[F.col(c) for c in raw.columns])
    order = F.struct("scanned_at", "count",
                     F.nanvl(F.col("sentiment"), F.lit(None).cast("double")).alias("sentiment"),
                     "timestamp", "symbol", "timezone")
    per_id = raw.groupBy("id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct(everything).alias("versions"),
        F.min("scanned_at").alias("first_scanned_at"),
        F.max("scanned_at").alias("last_scanned_at"),
        F.min_by("count", order).alias("kept_count"))
    return per_id.where(F.col("versions") >= 2)


def mention_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation report over every raw row: repeats, conflicts, nulls, junk and lateness.

    Fails when a column that must always be filled (id, date, timestamp,
    scanned_at) holds a null.
    """
    raw = read_raw_mentions(spark, data_dir)
    lookup = token_lookup(spark, data_dir)
    sentinel = clean_symbols(raw.select("symbol"), lookup).where(F.col("symbol") == SENTINEL)
    filled_nulls = sum(F.count(F.when(F.col(c).isNull(), 1)) for c in ["id", "date", "timestamp", "scanned_at"])

    row_checks = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count(F.when(F.col("symbol").isNull(), 1)).alias("null_symbol"),
        F.count(F.when(F.col("symbol") == "", 1)).alias("empty_symbol"),
        F.count(F.when(F.col("count").isNull(), 1)).alias("null_count"),
        F.count(F.when(F.col("count") == 0, 1)).alias("zero_count"),
        F.count(F.when(F.col("sentiment").isNull(), 1)).alias("null_sentiment"),
        F.count(F.when(F.isnan("sentiment"), 1)).alias("nan_sentiment"),
        F.count(F.when(F.col("scanned_at") > F.col("date") + F.expr(f"INTERVAL {LATE_AFTER} SECONDS"), 1))
        .alias("late_rows"),
        filled_nulls.alias("_filled_nulls"),
    )
    guard = F.when(F.col("_filled_nulls") > 0,
                   F.raise_error(F.lit("a column that must be filled holds nulls"))).otherwise(F.lit(0))
    names = ["rows", "distinct_ids", "null_symbol", "empty_symbol", "null_count", "zero_count",
             "null_sentiment", "nan_sentiment", "late_rows"]
    stacked = row_checks.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("check"), (F.col(n) + guard).alias("rows")) for n in names])).alias("c"))
    versions = raw.distinct().groupBy("id").agg(F.count(F.lit(1)).alias("v"))
    distinct_rows = versions.agg(F.sum("v").alias("d"),
                                 F.count(F.when(F.col("v") >= 2, 1)).alias("conflicting_ids"))
    total = raw.agg(F.count(F.lit(1)).alias("rows"))
    repeat = distinct_rows.select(
        F.explode(F.array(
            F.struct(F.lit("repeat_rows").alias("check"),
                     (total.select(F.first("rows")).scalar() - F.col("d")).alias("rows")),
            F.struct(F.lit("conflicting_ids").alias("check"), F.col("conflicting_ids").alias("rows")),
        )).alias("c"))
    sentinel_rows = sentinel.agg(F.count(F.lit(1)).alias("n")).select(
        F.struct(F.lit("sentinel_rows").alias("check"), F.col("n").alias("rows")).alias("c"))
    out = stacked.unionByName(repeat).unionByName(sentinel_rows)
    return out.select(F.col("c.check").alias("check"), F.col("c.rows").cast("long").alias("rows"))


def _metrics_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The (date, symbol, count) columns of the full metrics table: every row the
    default backfill emits, count null as 0."""
    rows = cleaned(spark, data_dir, materialize=True)
    end = newest_timestamp(rows)
    if end is None:
        return rows.withColumn("count", F.coalesce("count", F.lit(0.0)))
    return backfill_emitted(rows, BACKFILL_START, end)


def tweet_trend_from(metrics: DataFrame) -> DataFrame:
    """Daily total mentions over the valid rows of a metrics table, in date order."""
    return (_valid(metrics).withColumn("date", day_of(F.col("date"))).groupBy("date")
            .agg(F.sum("count").alias("tweets")).orderBy("date"))


def tweet_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily total mentions across all valid tickers; replaces the tweet_trend table."""
    store = TableStore(spark, new_folder(spark, "serving"))
    schema = T.StructType([T.StructField("date", T.TimestampNTZType()),
                           T.StructField("tweets", T.DoubleType())])
    return store.overwrite("tweet_trend", tweet_trend_from(_metrics_counts(spark, data_dir)),
                           schema).orderBy("date")


TOKENS_SCHEMA = T.StructType([T.StructField("symbol", T.StringType()),
                              T.StructField("name", T.StringType())])


def token_index_from(metrics: DataFrame) -> DataFrame:
    """Valid tickers with a metrics row of more than 10 mentions; ``name`` left null."""
    return (_valid(metrics).where(F.col("count") > 10).select("symbol").distinct()
            .withColumn("name", F.lit(None).cast("string")))


def token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticker index, appended if absent by symbol."""
    store = TableStore(spark, new_folder(spark, "serving"))
    store.append_if_absent("tokens", token_index_from(_metrics_counts(spark, data_dir)),
                           ["symbol"], [F.col("symbol")], TOKENS_SCHEMA)
    return store.read("tokens", TOKENS_SCHEMA)

