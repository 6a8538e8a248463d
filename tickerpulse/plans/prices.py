"""Price jobs: listing pages and quote responses turned into price tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerpulse.functions.timefmt import HOUR_SECONDS, epoch_seconds, from_epoch_seconds, hour_of
from tickerpulse.operators import listings
from tickerpulse.schemas import COIN_QUOTE, HOURLY_QUOTE_COLUMNS, LISTING_MEASURES
from tickerpulse.session import new_folder
from tickerpulse.sources.store import TableStore
from tickerpulse.sources.tables import read_listing_pages, read_paired_quotes, read_quote_batches

PRICE_SCHEMA = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("source", T.StringType()),
     T.StructField("symbol", T.StringType()), T.StructField("slug", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in LISTING_MEASURES]
    + [T.StructField("last_updated", T.TimestampNTZType()), T.StructField("timestamp", T.LongType())])

HOURLY_QUOTE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("symbol", T.StringType()),
    T.StructField("last_updated_at", T.LongType()), T.StructField("usd", T.DoubleType()),
    T.StructField("usd_24h_change", T.DoubleType()), T.StructField("usd_market_cap", T.LongType()),
    T.StructField("usd_24h_vol", T.LongType())])
# Quote requests made at or after this minute of the hour are filed under the request's hour.
LATE_REQUEST_MINUTE = 44


def scan_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every coin of every successful listing page, with page and position.

    Failed pages are written to their own table for inspection.
    """
    pages = read_listing_pages(spark, data_dir)
    store = TableStore(spark, new_folder(spark, "listings"))
    store.overwrite("failed_listing_pages", listings.failed_pages(pages))
    return listings.flatten_listings(pages)


def _snapshot_job(spark: SparkSession, data_dir: str, last_row_time: bool) -> DataFrame:
    pages = read_listing_pages(spark, data_dir)
    store = TableStore(spark, new_folder(spark, "prices"))
    newest = listings.flatten_listings(pages).where(F.col("fetch_id") == listings.newest_fetch_id(pages))
    store.overwrite("cmc_price_rejects", listings.rejected_listing_rows(newest))
    snapshot = listings.listing_snapshot(pages, last_row_time=last_row_time)
    return store.overwrite("cmc_price", snapshot, PRICE_SCHEMA)


def listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest listing fetch as the price snapshot table, one row per id."""
    return _snapshot_job(spark, data_dir, last_row_time=False)


def listing_snapshot_last_row_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """The snapshot in parity mode: every row takes the time of the last kept row."""
    return _snapshot_job(spark, data_dir, last_row_time=True)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetch appended to the price history, first row per id winning."""
    pages = read_listing_pages(spark, data_dir)
    store = TableStore(spark, new_folder(spark, "prices"))
    keyed = listings.with_price_keys(listings.flatten_listings(pages))
    order = [F.col(c) for c in ["fetched_at", "fetch_id", "page", "position"]]
    store.append_if_absent("price_history", keyed, ["id"], order, PRICE_SCHEMA)
    return store.read("price_history", PRICE_SCHEMA)


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank-1 rows per ticker of the price history (newest time, then price), ties kept."""
    history = listings.listing_history(read_listing_pages(spark, data_dir))
    return listings.latest_price_rows(history).select("symbol", "id", "timestamp", "price",
                                                      "percent_change_24h")


def coin_symbol_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickers listed for at least two different coins (slugs)."""
    flat = listings.flatten_listings(read_listing_pages(spark, data_dir))
    return (flat.groupBy("symbol")
            .agg(F.array_sort(F.collect_set("slug")).alias("slugs"),
                 F.count(F.lit(1)).alias("listings"))
            .where(F.size("slugs") >= 2))


def listing_fetch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fetch: pages received and failed, coins listed, distinct and repeated slugs."""
    pages = read_listing_pages(spark, data_dir)
    ok = listings.page_ok(pages)
    per_fetch = pages.groupBy("fetch_id").agg(
        F.min("fetched_at").alias("fetched_at"),
        F.count(F.when(ok, 1)).alias("pages_ok"),
        F.count(F.when(~ok, 1)).alias("pages_failed"),
        F.coalesce(F.sum(F.when(ok, F.size("data"))), F.lit(0)).cast("long").alias("coins"))
    flat = listings.flatten_listings(pages).where(F.col("slug").isNotNull())
    slug_pages = flat.groupBy("fetch_id", "slug").agg(F.count_distinct("page").alias("_pages"))
    per_slug = slug_pages.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("slugs"),
        F.count(F.when(F.col("_pages") > 1, 1)).alias("repeated_slugs"))
    return (per_fetch.join(per_slug, "fetch_id", "left")
            .select("fetch_id", "fetched_at", "pages_ok", "pages_failed", "coins",
                    F.coalesce("slugs", F.lit(0)).alias("slugs"),
                    F.coalesce("repeated_slugs", F.lit(0)).alias("repeated_slugs")))


def listing_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derived listing ids shared by different coins, and the slug the history keeps."""
    keyed = listings.with_price_keys(listings.flatten_listings(read_listing_pages(spark, data_dir)))
    order = F.struct("fetched_at", "fetch_id", "page", "position")
    return (keyed.groupBy("id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct("slug")).alias("_versions"),
                 F.array_sort(F.collect_set("slug")).alias("slugs"),
                 F.min_by("slug", order).alias("kept_slug"))
            .where(F.col("_versions") >= 2)
            .select("id", "rows", "slugs", "kept_slug"))


def distinct_batches(batches: DataFrame) -> DataFrame:
    """Quote responses with re-landed copies (same batch_id) counted once."""
    return batches.dropDuplicates(["batch_id"])


def quote_entries(body: F.Column) -> F.Column:
    """The coins of a response body with their values as JSON text; null if the body is no JSON object."""
    return F.from_json(body, T.MapType(T.StringType(), T.StringType()))


def parse_quotes(batches: DataFrame) -> DataFrame:
    """One row per (batch, coin) of every response body that is a JSON object.

    A coin whose value is no object has null fields and does not affect the others.
    """
    coins = distinct_batches(batches).select(
        "batch_id", "run_id", "requested_at", F.explode(quote_entries(F.col("body"))).alias("coin", "_value"))
    coins = coins.withColumn("q", F.from_json("_value", COIN_QUOTE))
    return coins.select("batch_id", "run_id", "requested_at", "coin",
                        *[F.col(f"q.{f.name}").alias(f.name) for f in COIN_QUOTE.fields])


def scan_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote responses parsed to one row per batch and coin; unparseable bodies skipped."""
    return parse_quotes(read_quote_batches(spark, data_dir))


def quote_batch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine of quote responses whose body is not a JSON object."""
    return quote_batch_errors_from(read_quote_batches(spark, data_dir))


def quote_batch_errors_from(batches: DataFrame) -> DataFrame:
    """One row per batch whose body is empty or not a JSON object, with its copies."""
    reason = F.when(F.trim(F.col("body"), F.lit(" \t\r\n")) == "", F.lit("empty")).otherwise(F.lit("invalid_json"))
    return (batches.where(quote_entries(F.col("body")).isNull())
            .groupBy("batch_id")
            .agg(F.first("run_id").alias("run_id"), F.first("requested_at").alias("requested_at"),
                 F.first("body").alias("body"), F.count(F.lit(1)).alias("copies"))
            .select("batch_id", "run_id", "requested_at", reason.alias("reason"), "copies"))


def hourly_quote_rows(quotes: DataFrame) -> DataFrame:
    """Quote rows filed under an hour, keyed ``<hour epoch>-<coin>``, numbers zero-filled.

    A request made at minute 44 or later files its quotes under the request's
    hour; otherwise a quote goes under the hour of its own update time, and is
    dropped when it has none.
    """
    quote_hour = hour_of(from_epoch_seconds(F.col("last_updated_at")))
    hour = F.when(F.minute("requested_at") >= LATE_REQUEST_MINUTE, hour_of(F.col("requested_at"))) \
        .otherwise(quote_hour)
    rows = quotes.withColumn("_hour", epoch_seconds(hour)).where(F.col("_hour").isNotNull())
    return rows.select(
        F.concat(F.col("_hour").cast("string"), F.lit("-"), F.col("coin")).alias("id"),
        F.col("coin").alias("symbol"),
        F.col("_hour").alias("last_updated_at"),
        F.coalesce("usd", F.lit(0.0)).alias("usd"),
        F.coalesce("usd_24h_change", F.lit(0.0)).alias("usd_24h_change"),
        F.coalesce("usd_market_cap", F.lit(0.0)).try_cast("long").alias("usd_market_cap"),
        F.coalesce("usd_24h_vol", F.lit(0.0)).try_cast("long").alias("usd_24h_vol"),
        "requested_at", "batch_id")


def hourly_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hourly quote table keyed by hour and coin id, first row per id winning."""
    rows = hourly_quote_rows(parse_quotes(read_quote_batches(spark, data_dir)))
    store = TableStore(spark, new_folder(spark, "quotes"))
    store.append_if_absent("pricedata", rows, ["id"], [F.col("requested_at"), F.col("batch_id")],
                           HOURLY_QUOTE_SCHEMA)
    return store.read("pricedata", HOURLY_QUOTE_SCHEMA)


def newest_quote_per_coin(hourly: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy(F.col("last_updated_at").desc())
    return (hourly.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
            .select(*HOURLY_QUOTE_COLUMNS))


def first_hourly_quotes(batches: DataFrame) -> DataFrame:
    """The hourly quotes of ``batches``, the first row per hour and coin id."""
    w = Window.partitionBy("id").orderBy("requested_at", "batch_id")
    rows = hourly_quote_rows(parse_quotes(batches))
    return rows.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1).drop("_first")


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest hourly quote per coin id."""
    return newest_quote_per_coin(first_hourly_quotes(read_quote_batches(spark, data_dir)))


def coin_key(name: Column) -> Column:
    """What a listing's slug and a quote's coin id have in common: lower case, hyphens for blanks."""
    return F.replace(F.lower(name), F.lit(" "), F.lit("-"))


def hourly_listings(pages: DataFrame) -> DataFrame:
    """Price rows of listed coins with the ``hour`` of their time and their ``coin`` key; repeats kept."""
    return (listings.with_price_keys(listings.flatten_listings(pages)).where("slug IS NOT NULL")
            .select((F.floor(F.col("timestamp") / HOUR_SECONDS) * HOUR_SECONDS).alias("hour"), coin_key(F.col("slug")).alias("coin"),
                    "symbol", "timestamp", "price"))


def coin_prices(pages: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per hour and coin of listing ``pages`` and quote ``batches``; a listed price goes before a quoted one."""
    listed = (hourly_listings(pages).where("price > 0").groupBy("hour", "coin")
              .agg(F.max(F.struct("timestamp", "price"))["price"].alias("listing_price")))
    quoted = (first_hourly_quotes(batches).where("usd > 0").groupBy(F.col("last_updated_at").alias("hour"), coin_key(F.col("symbol")).alias("coin"))
              .agg(F.max("usd").alias("quote_price")))
    return listed.join(quoted, ["hour", "coin"], "full").select(
        "hour", "coin", "listing_price", "quote_price", F.coalesce("listing_price", "quote_price").alias("price"),
        (F.col("quote_price") / F.col("listing_price") - 1).alias("difference"))


def hourly_coin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """One hourly price per coin from both price sources, with the difference between them."""
    return coin_prices(read_listing_pages(spark, data_dir), read_paired_quotes(spark, data_dir))


def price_gaps(pages: DataFrame, batches: DataFrame) -> DataFrame:
    """Listed coins without a quote in their hour (``no_quote``) and quoted coins that are never listed (``not_listed``)."""
    quotes = first_hourly_quotes(batches).select(F.col("last_updated_at").alias("hour"), coin_key(F.col("symbol")).alias("coin")).distinct()
    unquoted = hourly_listings(pages).select("hour", "coin", "symbol").distinct().join(quotes, ["hour", "coin"], "left_anti")
    ever_listed = listings.flatten_listings(pages).select(coin_key(F.col("slug")).alias("coin")).distinct()
    unlisted = quotes.join(ever_listed, "coin", "left_anti")
    return (unquoted.select(F.lit("no_quote").alias("gap"), "hour", "coin", "symbol")
            .union(unlisted.select(F.lit("not_listed"), "hour", "coin", F.lit(None).cast("string"))))


def quote_listing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where listings and quotes miss each other."""
    return price_gaps(read_listing_pages(spark, data_dir), read_paired_quotes(spark, data_dir))
