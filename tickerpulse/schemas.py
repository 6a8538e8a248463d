"""Explicit schemas of every table the jobs read or write.

Columns are bound by name everywhere; nothing is inferred at read time.
"""

from pyspark.sql import types as T

# Raw scanner output: one row per (raw spelling, hour) as delivered, repeats
# and re-scans included. ``scanned_at`` is the arrival time.
RAW_MENTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("sma24", T.DoubleType()),
    T.StructField("sma168", T.DoubleType()),
    T.StructField("sentiment", T.DoubleType()),
    T.StructField("savg24", T.DoubleType()),
    T.StructField("savg168", T.DoubleType()),
    T.StructField("scanned_at", T.TimestampNTZType()),
])

# The cleaned mention store, keyed by id.
CLEANED_MENTIONS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("timezone", T.StringType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("count", T.DoubleType()),
    T.StructField("sentiment", T.DoubleType()),
])
CLEANED_COLUMNS = [f.name for f in CLEANED_MENTIONS.fields]

# The metrics table, keyed by id.
METRICS_COLUMNS = [
    "id", "timezone", "timestamp", "date", "symbol", "count",
    "symbol_sma1", "symbol_sma1_previous", "symbol_sma7", "symbol_sma7_previous",
    "symbol_sma14", "sma1_dif", "sma7_dif", "sma14_dif", "sentiment",
    "sentiment_sma1", "sentiment_sma7", "rsd_1", "rsd_7", "rsd_14",
]
METRICS = T.StructType(
    [T.StructField("id", T.StringType()), T.StructField("timezone", T.StringType()),
     T.StructField("timestamp", T.LongType()), T.StructField("date", T.TimestampNTZType()),
     T.StructField("symbol", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in METRICS_COLUMNS[5:]])

# Priced serving boards (trending, volatile, decreasing), keyed by id.
BOARD_COLUMNS = [
    "id", "timestamp", "date", "symbol", "count", "symbol_sma1", "sma1_dif",
    "symbol_sma7", "sma7_dif", "sentiment", "rsd_1", "rsd_7", "price",
    "percent_change_24h",
]

DICTIONARY = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("token", T.StringType()),
])

USD_QUOTE = T.StructType([
    T.StructField("price", T.DoubleType()),
    T.StructField("volume_24h", T.DoubleType()),
    T.StructField("volume_change_24h", T.DoubleType()),
    T.StructField("percent_change_1h", T.DoubleType()),
    T.StructField("percent_change_24h", T.DoubleType()),
    T.StructField("percent_change_7d", T.DoubleType()),
    T.StructField("market_cap", T.DoubleType()),
    T.StructField("market_cap_dominance", T.DoubleType()),
    T.StructField("fully_diluted_market_cap", T.DoubleType()),
    T.StructField("last_updated", T.StringType()),
])
LISTED_COIN = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("slug", T.StringType()),
    T.StructField("max_supply", T.DoubleType()),
    T.StructField("circulating_supply", T.DoubleType()),
    T.StructField("total_supply", T.DoubleType()),
    T.StructField("quote", T.StructType([T.StructField("USD", USD_QUOTE)])),
])
LISTING_PAGES = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("page", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("data", T.ArrayType(LISTED_COIN)),
])
LISTING_MEASURES = [
    "max_supply", "circulating_supply", "total_supply", "price", "volume_24h",
    "volume_change_24h", "percent_change_1h", "percent_change_24h",
    "percent_change_7d", "market_cap", "market_cap_dominance",
    "fully_diluted_market_cap",
]
# The price snapshot / history table (cmc_price), keyed by id.
PRICE_COLUMNS = ["id", "source", "symbol", "slug"] + LISTING_MEASURES + ["last_updated", "timestamp"]

QUOTE_BATCHES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])
# One coin's entry in a quote response body.
COIN_QUOTE = T.StructType([
    T.StructField("usd", T.DoubleType()),
    T.StructField("usd_market_cap", T.DoubleType()),
    T.StructField("usd_24h_vol", T.DoubleType()),
    T.StructField("usd_24h_change", T.DoubleType()),
    T.StructField("last_updated_at", T.LongType()),
])
# The hourly quote table (pricedata), keyed by id.
HOURLY_QUOTE_COLUMNS = ["id", "symbol", "last_updated_at", "usd", "usd_24h_change",
                        "usd_market_cap", "usd_24h_vol"]
