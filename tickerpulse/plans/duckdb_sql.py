"""Independent DuckDB statements of what the jobs return.

Each constant is plain SQL over the input tables registered as views under
their own names (``tweetvolumeshours``, ``ticker_dictionary``,
``listing_pages``, ``quote_batches``). Tests run the Spark job and the matching
statement on the same small tables and compare the rows. The shared steps are
common table expressions that later statements build on.
"""

from __future__ import annotations

# First arrival per id (NaN sentiment as null), ticker cleaned by the longest
# dictionary prefix, else 1-4 ASCII letters, else the sentinel.
CLEANED_MENTIONS_CTE = r"""
raw_n AS (
  SELECT id, timezone, "timestamp", "date", symbol, "count",
         CASE WHEN isnan(sentiment) THEN NULL ELSE sentiment END AS sentiment, scanned_at
  FROM tweetvolumeshours
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY scanned_at NULLS FIRST,
           "count" NULLS FIRST, sentiment NULLS FIRST, "timestamp" NULLS FIRST,
           symbol NULLS FIRST, timezone NULLS FIRST) AS rn
    FROM raw_n) WHERE rn = 1
),
tokens AS (SELECT DISTINCT token FROM ticker_dictionary WHERE token IS NOT NULL AND token <> ''),
spellings AS (SELECT DISTINCT symbol FROM tweetvolumeshours WHERE symbol IS NOT NULL),
best_prefix AS (
  SELECT s.symbol, max_by(t.token, length(t.token)) AS token
  FROM spellings s JOIN tokens t ON starts_with(s.symbol, t.token)
  GROUP BY s.symbol
),
cleaned_map AS (
  SELECT s.symbol AS raw_symbol,
         coalesce(b.token,
                  CASE WHEN regexp_full_match(s.symbol, '[A-Za-z]{1,4}') THEN s.symbol
                       ELSE 'NOT_A_SYMBOL' END) AS cleaned
  FROM spellings s LEFT JOIN best_prefix b ON s.symbol = b.symbol
),
cleaned AS (
  SELECT f.id, f.timezone, f."timestamp", f."date",
         coalesce(c.cleaned, 'NOT_A_SYMBOL') AS symbol, f."count", f.sentiment,
         f.symbol AS raw_symbol, f.scanned_at
  FROM firsts f LEFT JOIN cleaned_map c ON f.symbol = c.raw_symbol
)
"""

CLEANED_MENTIONS_SQL = "WITH " + CLEANED_MENTIONS_CTE + """
SELECT id, timezone, "timestamp", "date", symbol, "count", sentiment FROM cleaned
"""


def metrics_cte(name: str, source: str, lower: str, upper: str, emit_after: str) -> str:
    """Metrics over ``source`` rows with lower <= timestamp <= upper, emitting timestamp > emit_after."""
    return f"""
{name}_hist AS (SELECT * FROM {source} WHERE "timestamp" >= {lower} AND "timestamp" <= {upper}),
{name}_w AS (
  SELECT *,
    avg("count") OVER w24 AS a24, avg("count") OVER w48 AS a48, count("count") OVER w48 AS n48,
    avg("count") OVER w168 AS a168, avg("count") OVER w336 AS a336, count("count") OVER w336 AS n336,
    avg(sentiment) OVER w24 AS s24, avg(sentiment) OVER w168 AS s168,
    coalesce(stddev_samp("count") OVER w24, 0) AS d24,
    coalesce(stddev_samp("count") OVER w168, 0) AS d168,
    coalesce(stddev_samp("count") OVER w336, 0) AS d336
  FROM {name}_hist
  WINDOW w24 AS (PARTITION BY symbol ORDER BY "date", id ROWS BETWEEN 23 PRECEDING AND CURRENT ROW),
         w48 AS (PARTITION BY symbol ORDER BY "date", id ROWS BETWEEN 47 PRECEDING AND CURRENT ROW),
         w168 AS (PARTITION BY symbol ORDER BY "date", id ROWS BETWEEN 167 PRECEDING AND CURRENT ROW),
         w336 AS (PARTITION BY symbol ORDER BY "date", id ROWS BETWEEN 335 PRECEDING AND CURRENT ROW)
),
{name}_v AS (
  SELECT *, CASE WHEN n48 >= 24 THEN a48 END AS p48, CASE WHEN n336 >= 168 THEN a336 END AS p336
  FROM {name}_w
),
{name} AS (
  SELECT id, timezone, "timestamp", "date", symbol,
    coalesce("count", 0) AS "count",
    coalesce(a24, 0) AS symbol_sma1, coalesce(p48, 0) AS symbol_sma1_previous,
    coalesce(a168, 0) AS symbol_sma7, coalesce(p336, 0) AS symbol_sma7_previous,
    coalesce(a336, 0) AS symbol_sma14,
    coalesce((a24 - p48) / nullif(p48, 0), 0) AS sma1_dif,
    coalesce((a168 - p336) / nullif(p336, 0), 0) AS sma7_dif,
    coalesce(("count" - a336) / nullif("count", 0), 0) AS sma14_dif,
    coalesce(sentiment, 0) AS sentiment,
    coalesce(s24, 0) AS sentiment_sma1, coalesce(s168, 0) AS sentiment_sma7,
    coalesce(d24 / nullif(a24, 0), 0) AS rsd_1,
    coalesce(d168 / nullif(a168, 0), 0) AS rsd_7,
    coalesce(d336 / nullif(a336, 0), 0) AS rsd_14
  FROM {name}_v WHERE "timestamp" > {emit_after}
)
"""


# Metrics at the newest cleaned timestamp.
METRICS_CTE = CLEANED_MENTIONS_CTE + """,
bounds AS (SELECT max("timestamp") AS e FROM cleaned),
""" + metrics_cte("metrics", "cleaned", "(SELECT e FROM bounds) - 1296000",
                  "(SELECT e FROM bounds)", "(SELECT e FROM bounds) - 86400")

METRIC_COLUMNS_SQL = """id, timezone, "timestamp", "date", symbol, "count", symbol_sma1,
  symbol_sma1_previous, symbol_sma7, symbol_sma7_previous, symbol_sma14, sma1_dif, sma7_dif,
  sma14_dif, sentiment, sentiment_sma1, sentiment_sma7, rsd_1, rsd_7, rsd_14"""

ROLLING_METRICS_SQL = "WITH " + METRICS_CTE + f"SELECT {METRIC_COLUMNS_SQL} FROM metrics"

# Metrics for the explicit hour 2024-03-20 00:00 UTC.
ROLLING_METRICS_AS_OF_SQL = "WITH " + CLEANED_MENTIONS_CTE + "," + metrics_cte(
    "metrics", "cleaned", "1710892800 - 1296000", "1710892800", "1710892800 - 86400") + \
    f"SELECT {METRIC_COLUMNS_SQL} FROM metrics"

# Price rows of listing pages (every successful page), with ordering columns.
LISTING_ROWS_CTE = r"""
pages_ok AS (SELECT * FROM listing_pages WHERE status_code = 200 AND data IS NOT NULL),
flat AS (
  SELECT p.response_id, p.fetch_id, p.page, p.fetched_at,
         CAST(u.pos - 1 AS INTEGER) AS position, u.coin
  FROM pages_ok p, LATERAL (SELECT unnest(p.data) AS coin, generate_subscripts(p.data, 1) AS pos) u
),
flat_cols AS (
  SELECT response_id, fetch_id, page, fetched_at, position, 'CMC' AS source,
         coin.symbol AS symbol, coin.slug AS slug, coin.max_supply AS max_supply,
         coin.circulating_supply AS circulating_supply, coin.total_supply AS total_supply,
         coin.quote.USD.price AS price, coin.quote.USD.volume_24h AS volume_24h,
         coin.quote.USD.volume_change_24h AS volume_change_24h,
         coin.quote.USD.percent_change_1h AS percent_change_1h,
         coin.quote.USD.percent_change_24h AS percent_change_24h,
         coin.quote.USD.percent_change_7d AS percent_change_7d,
         coin.quote.USD.market_cap AS market_cap,
         coin.quote.USD.market_cap_dominance AS market_cap_dominance,
         coin.quote.USD.fully_diluted_market_cap AS fully_diluted_market_cap,
         coin.quote.USD.last_updated AS last_updated
  FROM flat
),
keyed AS (
  SELECT *, epoch_us(try_cast(last_updated AS TIMESTAMPTZ)) AS us
  FROM flat_cols
  WHERE symbol IS NOT NULL AND last_updated IS NOT NULL
    AND regexp_full_match(last_updated,
        '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})')
),
price_rows AS (
  SELECT response_id, fetch_id, page, fetched_at, position,
    'CMC-' || symbol || '-' || strftime(make_timestamp(us), '%Y-%m-%dT%H:%M') || '.'
      || lpad(CAST(us % 1000000 AS VARCHAR), 6, '0') || 'Z' AS id,
    source, symbol, slug,
    coalesce(max_supply, 0) AS max_supply, coalesce(circulating_supply, 0) AS circulating_supply,
    coalesce(total_supply, 0) AS total_supply, coalesce(price, 0) AS price,
    coalesce(volume_24h, 0) AS volume_24h, coalesce(volume_change_24h, 0) AS volume_change_24h,
    coalesce(percent_change_1h, 0) AS percent_change_1h,
    coalesce(percent_change_24h, 0) AS percent_change_24h,
    coalesce(percent_change_7d, 0) AS percent_change_7d, coalesce(market_cap, 0) AS market_cap,
    coalesce(market_cap_dominance, 0) AS market_cap_dominance,
    coalesce(fully_diluted_market_cap, 0) AS fully_diluted_market_cap,
    make_timestamp(us) AS last_updated,
    CAST(floor(us / 60000000) * 60 AS BIGINT) AS "timestamp"
  FROM keyed WHERE us IS NOT NULL
)
"""

PRICE_COLUMNS_SQL = """id, source, symbol, slug, max_supply, circulating_supply, total_supply,
  price, volume_24h, volume_change_24h, percent_change_1h, percent_change_24h, percent_change_7d,
  market_cap, market_cap_dominance, fully_diluted_market_cap, last_updated, "timestamp\""""

SNAPSHOT_CTE = LISTING_ROWS_CTE + f""",
newest_fetch AS (SELECT max_by(fetch_id, (fetched_at, fetch_id)) AS f FROM pages_ok),
snapshot AS (
  SELECT {PRICE_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY page, position) AS rn
    FROM price_rows WHERE fetch_id = (SELECT f FROM newest_fetch)) WHERE rn = 1
),
latest AS (
  SELECT DISTINCT symbol, price, percent_change_24h FROM (
    SELECT *, rank() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, price DESC,
                           percent_change_24h DESC) AS rk FROM snapshot) WHERE rk = 1
)
"""

LISTING_SNAPSHOT_SQL = "WITH " + SNAPSHOT_CTE + f"SELECT {PRICE_COLUMNS_SQL} FROM snapshot"


def priced_board_sql(order: str, min_count: int = 100) -> str:
    return "WITH " + METRICS_CTE + "," + SNAPSHOT_CTE + f""",
top AS (
  SELECT * FROM metrics
  WHERE symbol <> 'NOT_A_SYMBOL' AND "timestamp" >= (SELECT max("timestamp") FROM metrics)
    AND "count" >= {min_count}
  ORDER BY {order}, id LIMIT 10
)
SELECT t.id, t."timestamp", t."date", t.symbol, t."count", t.symbol_sma1, t.sma1_dif,
       t.symbol_sma7, t.sma7_dif, t.sentiment, t.rsd_1, t.rsd_7,
       coalesce(l.price, 0) AS price, coalesce(l.percent_change_24h, 0) AS percent_change_24h
FROM top t LEFT JOIN latest l ON t.symbol = l.symbol
ORDER BY {order}, id
"""


TRENDING_SQL = priced_board_sql("sma1_dif DESC")
VOLATILE_SQL = priced_board_sql("rsd_7 DESC")
DECREASING_SQL = priced_board_sql("sma1_dif ASC")
TRENDING_NOW_SQL = priced_board_sql("sma1_dif DESC", min_count=0)


def _with_cleaned(body: str) -> str:
    return "WITH " + CLEANED_MENTIONS_CTE + body


def _with_metrics(body: str) -> str:
    return "WITH " + METRICS_CTE + body


def _with_metrics_and_prices(body: str) -> str:
    return "WITH " + METRICS_CTE + "," + SNAPSHOT_CTE + body


CLEAN_SYMBOLS_SQL = _with_cleaned("""
SELECT r.symbol AS raw_symbol, coalesce(c.cleaned, 'NOT_A_SYMBOL') AS cleaned, count(*) AS "rows"
FROM tweetvolumeshours r LEFT JOIN cleaned_map c ON r.symbol = c.raw_symbol
GROUP BY r.symbol, c.cleaned
""")

LONGEST_PREFIX_MATCH_SQL = _with_cleaned("""
SELECT s.symbol, b.token, CAST(length(b.token) AS INTEGER) AS token_length
FROM spellings s LEFT JOIN best_prefix b ON s.symbol = b.symbol
""")

LOAD_DICTIONARY_SQL = """
SELECT token, min(position) AS first_position, count(*) AS copies,
       CAST(length(token) AS INTEGER) AS length
FROM ticker_dictionary GROUP BY token
"""

ANTI_JOIN_NEW_ROWS_SQL = """
SELECT id, timezone, "timestamp", "date", symbol, "count", sentiment, scanned_at
FROM tweetvolumeshours
WHERE scanned_at >= TIMESTAMP '2024-03-20 00:00:00'
  AND id NOT IN (SELECT id FROM tweetvolumeshours WHERE scanned_at < TIMESTAMP '2024-03-20 00:00:00')
"""

SCAN_MENTIONS_SQL = _with_cleaned("""
SELECT id, timezone, "timestamp", "date", raw_symbol AS symbol, "count", sentiment, scanned_at
FROM cleaned
WHERE "timestamp" BETWEEN (SELECT max("timestamp") FROM tweetvolumeshours) - 1296000
                      AND (SELECT max("timestamp") FROM tweetvolumeshours)
""")

SPELLINGS_PER_SYMBOL_SQL = _with_cleaned("""
SELECT symbol, raw_symbol, count(*) AS "rows", coalesce(sum("count"), 0) AS mentions
FROM cleaned GROUP BY symbol, raw_symbol
""")

HOURLY_MENTION_TOTALS_SQL = _with_cleaned("""
SELECT "timestamp", min("date") AS "date", coalesce(sum("count"), 0) AS mentions,
       count(*) AS "rows", count(DISTINCT symbol) AS symbols
FROM cleaned WHERE symbol <> 'NOT_A_SYMBOL' GROUP BY "timestamp"
""")

HOURLY_SYMBOL_VOLUME_SQL = _with_cleaned("""
SELECT symbol, "timestamp", min("date") AS "date", coalesce(sum("count"), 0) AS mentions,
       count(*) AS "rows", avg(sentiment) AS sentiment
FROM cleaned WHERE symbol <> 'NOT_A_SYMBOL' GROUP BY symbol, "timestamp"
""")

DAILY_SYMBOL_VOLUME_SQL = _with_cleaned("""
SELECT symbol, date_trunc('day', "date") AS day, coalesce(sum("count"), 0) AS mentions,
       count(*) AS "rows", count(DISTINCT "timestamp") AS hours, avg(sentiment) AS sentiment
FROM cleaned WHERE symbol <> 'NOT_A_SYMBOL' GROUP BY symbol, date_trunc('day', "date")
""")

SYMBOL_FIRST_SEEN_SQL = _with_cleaned("""
SELECT symbol, min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) AS "rows", coalesce(sum("count"), 0) AS mentions
FROM cleaned WHERE symbol <> 'NOT_A_SYMBOL' GROUP BY symbol
""")

TOP_SYMBOLS_BY_DAY_SQL = _with_cleaned("""
, daily AS (
  SELECT date_trunc('day', "date") AS day, symbol, coalesce(sum("count"), 0) AS mentions
  FROM cleaned WHERE symbol <> 'NOT_A_SYMBOL' GROUP BY 1, 2
)
SELECT day, CAST("rank" AS INTEGER) AS "rank", symbol, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY mentions DESC, symbol ASC) AS "rank"
  FROM daily) WHERE "rank" <= 10
""")

REJECTION_RATE_BY_HOUR_SQL = _with_cleaned("""
SELECT "timestamp", count(*) AS "rows",
       count(*) FILTER (WHERE symbol = 'NOT_A_SYMBOL') AS rejected,
       count(*) FILTER (WHERE symbol = 'NOT_A_SYMBOL') / count(*) AS share
FROM cleaned GROUP BY "timestamp"
""")

REJECTED_MENTIONS_SQL = _with_cleaned("""
SELECT id, "timestamp", raw_symbol,
       CASE WHEN raw_symbol IS NULL THEN 'null' WHEN raw_symbol = '' THEN 'empty'
            ELSE 'not_ticker' END AS reason, "count"
FROM cleaned WHERE symbol = 'NOT_A_SYMBOL'
""")

LATE_ARRIVALS_SQL = _with_cleaned("""
SELECT date_trunc('day', "date") AS day,
       CASE WHEN scanned_at - ("date" + INTERVAL 1 HOUR) < INTERVAL 1 HOUR THEN 'on_time'
            WHEN scanned_at - ("date" + INTERVAL 1 HOUR) < INTERVAL 24 HOUR THEN 'late'
            ELSE 'very_late' END AS bucket,
       count(*) AS "rows", coalesce(sum("count"), 0) AS mentions
FROM cleaned GROUP BY 1, 2
""")

CONFLICTING_DUPLICATES_SQL = _with_cleaned("""
, versions AS (SELECT id, count(*) AS v FROM (SELECT DISTINCT * FROM tweetvolumeshours) GROUP BY id)
SELECT r.id, count(*) AS copies, any_value(v.v) AS versions, min(r.scanned_at) AS first_scanned_at,
       max(r.scanned_at) AS last_scanned_at, any_value(c."count") AS kept_count
FROM tweetvolumeshours r JOIN versions v ON r.id = v.id JOIN cleaned c ON r.id = c.id
WHERE v.v >= 2 GROUP BY r.id
""")

TOKEN_STATS_SQL = _with_metrics(f"""
SELECT {METRIC_COLUMNS_SQL} FROM metrics
WHERE symbol <> 'NOT_A_SYMBOL' AND "timestamp" >= (SELECT max("timestamp") FROM metrics)
""")

TOKEN_STATS_PRICED_SQL = _with_metrics_and_prices(f"""
SELECT {METRIC_COLUMNS_SQL.replace('id,', 'm.id,', 1).replace('symbol,', 'm.symbol,', 1)},
       coalesce(l.price, 0) AS price, coalesce(l.percent_change_24h, 0) AS percent_change_24h
FROM metrics m LEFT JOIN latest l ON m.symbol = l.symbol
WHERE m.symbol <> 'NOT_A_SYMBOL' AND m."timestamp" >= (SELECT max("timestamp") FROM metrics)
""")

UNPRICED_SYMBOLS_SQL = _with_metrics_and_prices("""
SELECT symbol, count(*) AS "rows", sum("count") AS mentions FROM metrics
WHERE symbol <> 'NOT_A_SYMBOL' AND "timestamp" >= (SELECT max("timestamp") FROM metrics)
  AND symbol NOT IN (SELECT symbol FROM snapshot)
GROUP BY symbol
""")

METRICS_WITH_LATEST_PRICE_SQL = _with_metrics_and_prices("""
SELECT m.id, m."timestamp", m.symbol, m."count", m.sma1_dif, m.rsd_7,
       coalesce(l.price, 0) AS price, coalesce(l.percent_change_24h, 0) AS percent_change_24h
FROM metrics m LEFT JOIN latest l ON m.symbol = l.symbol
WHERE m.symbol <> 'NOT_A_SYMBOL'
""")

SNAPSHOT_READINESS_SQL = _with_metrics("""
, snap AS (SELECT * FROM metrics WHERE "timestamp" >= (SELECT max("timestamp") FROM metrics))
SELECT max("timestamp") AS newest_timestamp, count(*) AS "rows",
       count(*) FILTER (WHERE symbol <> 'NOT_A_SYMBOL') AS valid_rows,
       count(*) FILTER (WHERE symbol <> 'NOT_A_SYMBOL' AND "count" >= 100) AS board_rows,
       count(DISTINCT symbol) FILTER (WHERE symbol <> 'NOT_A_SYMBOL') AS valid_symbols
FROM snap
""")

LEADERBOARDS_UNPRICED_SQL = _with_metrics(f"""
, cands AS (
  SELECT * FROM metrics
  WHERE symbol <> 'NOT_A_SYMBOL' AND "timestamp" >= (SELECT max("timestamp") FROM metrics)
    AND "count" >= 100
)
SELECT 'trending' AS board, {METRIC_COLUMNS_SQL} FROM (SELECT * FROM cands ORDER BY sma1_dif DESC, id LIMIT 10)
UNION ALL
SELECT 'volatile' AS board, {METRIC_COLUMNS_SQL} FROM (SELECT * FROM cands ORDER BY rsd_7 DESC, id LIMIT 10)
UNION ALL
SELECT 'decreasing' AS board, {METRIC_COLUMNS_SQL} FROM (SELECT * FROM cands ORDER BY sma1_dif ASC, id LIMIT 10)
""")

# Rows of the full metrics table (default backfill from 2024-02-15), count null as 0.
_BACKFILL_ROWS = """
, bf_bounds AS (SELECT max("timestamp") AS e FROM cleaned),
bf_rows AS (
  SELECT "date", symbol, coalesce("count", 0) AS "count" FROM cleaned
  WHERE "timestamp" BETWEEN 1707955200 AND (SELECT e FROM bf_bounds)
    AND "timestamp" > least(1707955200 + 1296000, (SELECT e FROM bf_bounds)) - 86400
)
"""

TWEET_TREND_SQL = _with_cleaned(_BACKFILL_ROWS + """
SELECT date_trunc('day', "date") AS "date", sum("count") AS tweets
FROM bf_rows WHERE symbol <> 'NOT_A_SYMBOL' GROUP BY 1 ORDER BY 1
""")

TOKEN_INDEX_SQL = _with_cleaned(_BACKFILL_ROWS + """
SELECT DISTINCT symbol, CAST(NULL AS VARCHAR) AS name
FROM bf_rows WHERE symbol <> 'NOT_A_SYMBOL' AND "count" > 10
""")

BULK_APPEND_SQL = "WITH " + CLEANED_MENTIONS_CTE.replace(
    "FROM tweetvolumeshours\n),\nfirsts",
    "FROM tweetvolumeshours WHERE scanned_at < TIMESTAMP '2024-03-20 00:00:00'\n),\nfirsts") + """
SELECT id, timezone, "timestamp", "date", symbol, "count", sentiment FROM cleaned
UNION ALL
SELECT r.id, r.timezone, r."timestamp", r."date", coalesce(c.cleaned, 'NOT_A_SYMBOL') AS symbol,
       r."count", CASE WHEN isnan(r.sentiment) THEN NULL ELSE r.sentiment END AS sentiment
FROM tweetvolumeshours r LEFT JOIN cleaned_map c ON r.symbol = c.raw_symbol
WHERE r.scanned_at >= TIMESTAMP '2024-03-20 00:00:00'
"""

SCAN_LISTINGS_SQL = "WITH " + LISTING_ROWS_CTE + """
SELECT response_id, fetch_id, page, fetched_at, position, source, symbol, slug, max_supply,
       circulating_supply, total_supply, price, volume_24h, volume_change_24h, percent_change_1h,
       percent_change_24h, percent_change_7d, market_cap, market_cap_dominance,
       fully_diluted_market_cap, last_updated
FROM flat_cols
"""

LISTING_HISTORY_CTE = LISTING_ROWS_CTE + f""",
history AS (
  SELECT {PRICE_COLUMNS_SQL} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, fetch_id, page, position) AS rn
    FROM price_rows) WHERE rn = 1
)
"""

LISTING_HISTORY_SQL = "WITH " + LISTING_HISTORY_CTE + f"SELECT {PRICE_COLUMNS_SQL} FROM history"

LATEST_PRICES_SQL = "WITH " + LISTING_HISTORY_CTE + """
SELECT symbol, id, "timestamp", price, percent_change_24h FROM (
  SELECT *, rank() OVER (PARTITION BY symbol ORDER BY "timestamp" DESC, price DESC,
                         percent_change_24h DESC) AS rk FROM history) WHERE rk = 1
"""

COIN_SYMBOL_COLLISIONS_SQL = "WITH " + LISTING_ROWS_CTE + """
SELECT symbol, list_sort(list_distinct(list(slug) FILTER (WHERE slug IS NOT NULL))) AS slugs,
       count(*) AS listings
FROM flat_cols GROUP BY symbol HAVING count(DISTINCT slug) >= 2
"""

LISTING_FETCH_SUMMARY_SQL = "WITH " + LISTING_ROWS_CTE + """,
per_fetch AS (
  SELECT fetch_id, min(fetched_at) AS fetched_at,
         count(*) FILTER (WHERE status_code = 200 AND data IS NOT NULL) AS pages_ok,
         count(*) FILTER (WHERE NOT (status_code = 200 AND data IS NOT NULL)) AS pages_failed,
         coalesce(sum(len(data)) FILTER (WHERE status_code = 200 AND data IS NOT NULL), 0) AS coins
  FROM listing_pages GROUP BY fetch_id
),
slug_pages AS (
  SELECT fetch_id, slug, count(DISTINCT page) AS np FROM flat_cols WHERE slug IS NOT NULL GROUP BY 1, 2
),
per_slug AS (
  SELECT fetch_id, count(*) AS slugs, count(*) FILTER (WHERE np > 1) AS repeated_slugs
  FROM slug_pages GROUP BY fetch_id
)
SELECT f.fetch_id, f.fetched_at, f.pages_ok, f.pages_failed, CAST(f.coins AS BIGINT) AS coins,
       coalesce(s.slugs, 0) AS slugs, coalesce(s.repeated_slugs, 0) AS repeated_slugs
FROM per_fetch f LEFT JOIN per_slug s ON f.fetch_id = s.fetch_id
"""

LISTING_ID_COLLISIONS_SQL = "WITH " + LISTING_ROWS_CTE + """
SELECT id, count(*) AS "rows",
       list_sort(list_distinct(list(slug) FILTER (WHERE slug IS NOT NULL))) AS slugs,
       arg_min(slug, (fetched_at, fetch_id, page, position)) AS kept_slug
FROM price_rows GROUP BY id
HAVING count(DISTINCT coalesce(slug, chr(0) || 'null')) >= 2
"""


def _frame_metrics_sql(rows: str, lower: str, available: str, emitted: str) -> str:
    """Metrics by explicit frames: for each row r of ``rows`` (alias r), the rows u of
    its ticker up to it in (date, id) order with ``u.timestamp >= lower`` and
    ``available`` are ranked newest first, and the frames take the first n of them."""
    return f"""
pairs AS (
  SELECT r.id AS rid, u."count" AS c, u.sentiment AS s,
         row_number() OVER (PARTITION BY r.id ORDER BY u."date" DESC, u.id DESC) AS k
  FROM {rows} r JOIN {rows} u ON u.symbol = r.symbol
    AND (u."date" < r."date" OR (u."date" = r."date" AND u.id <= r.id))
    AND u."timestamp" >= {lower} AND {available}
  WHERE {emitted}
),
framed AS (
  SELECT rid,
    avg(c) FILTER (WHERE k <= 24) AS a24, avg(c) FILTER (WHERE k <= 48) AS a48,
    count(c) FILTER (WHERE k <= 48) AS n48, avg(c) FILTER (WHERE k <= 168) AS a168,
    avg(c) FILTER (WHERE k <= 336) AS a336, count(c) FILTER (WHERE k <= 336) AS n336,
    avg(s) FILTER (WHERE k <= 24) AS s24, avg(s) FILTER (WHERE k <= 168) AS s168,
    coalesce(stddev_samp(c) FILTER (WHERE k <= 24), 0) AS d24,
    coalesce(stddev_samp(c) FILTER (WHERE k <= 168), 0) AS d168,
    coalesce(stddev_samp(c) FILTER (WHERE k <= 336), 0) AS d336
  FROM pairs WHERE k <= 336 GROUP BY rid
),
framed_v AS (
  SELECT x.*, f.*, CASE WHEN n48 >= 24 THEN a48 END AS p48,
         CASE WHEN n336 >= 168 THEN a336 END AS p336
  FROM {rows} x JOIN framed f ON x.id = f.rid
)
SELECT id, timezone, "timestamp", "date", symbol,
    coalesce("count", 0) AS "count",
    coalesce(a24, 0) AS symbol_sma1, coalesce(p48, 0) AS symbol_sma1_previous,
    coalesce(a168, 0) AS symbol_sma7, coalesce(p336, 0) AS symbol_sma7_previous,
    coalesce(a336, 0) AS symbol_sma14,
    coalesce((a24 - p48) / nullif(p48, 0), 0) AS sma1_dif,
    coalesce((a168 - p336) / nullif(p336, 0), 0) AS sma7_dif,
    coalesce(("count" - a336) / nullif("count", 0), 0) AS sma14_dif,
    coalesce(sentiment, 0) AS sentiment,
    coalesce(s24, 0) AS sentiment_sma1, coalesce(s168, 0) AS sentiment_sma7,
    coalesce(d24 / nullif(a24, 0), 0) AS rsd_1,
    coalesce(d168 / nullif(a168, 0), 0) AS rsd_7,
    coalesce(d336 / nullif(a336, 0), 0) AS rsd_14
FROM framed_v
"""


# Every row scored by the run ending at its own timestamp.
HOURLY_METRICS_REPLAY_SQL = _with_cleaned(", " + _frame_metrics_sql(
    "cleaned", 'r."timestamp" - 1296000', "TRUE", "TRUE"))

LEADERBOARD_HISTORY_SQL = _with_cleaned(", replay AS (WITH " + _frame_metrics_sql(
    "cleaned", 'r."timestamp" - 1296000', "TRUE", "TRUE") + """)
SELECT "timestamp" AS board_timestamp, CAST(rk AS INTEGER) AS "rank", id, symbol, "count",
       sma1_dif, rsd_7
FROM (SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY sma1_dif DESC, id) AS rk
      FROM replay WHERE symbol <> 'NOT_A_SYMBOL' AND "count" >= 100)
WHERE rk <= 10
""")

# Daily runs from 2024-02-15 00:00 UTC; each row scored by its owning run.
BACKFILL_METRICS_SQL = _with_cleaned("""
, bf_end AS (SELECT max("timestamp") AS e FROM cleaned),
bf AS (
  SELECT *, 1707955200 + 86400 * greatest(0, CAST(ceil(("timestamp" - 1707955200 - 1296000) / 86400.0) AS BIGINT))
           AS run_start
  FROM cleaned
  WHERE "timestamp" BETWEEN 1707955200 AND (SELECT e FROM bf_end)
),
""" + _frame_metrics_sql(
    "bf", "r.run_start", "TRUE",
    "r.\"timestamp\" > least(1707955200 + 1296000, (SELECT e FROM bf_end)) - 86400"))

# The metrics stream: rows scored by the run of the hour they arrived in.
STREAM_METRICS_SQL = _with_cleaned("""
, arrived AS (SELECT *, CAST(epoch(date_trunc('hour', scanned_at)) AS BIGINT) AS arrived_hour FROM cleaned),
hours AS (
  SELECT arrived_hour, max(hmax) OVER (ORDER BY arrived_hour) AS as_of
  FROM (SELECT arrived_hour, max("timestamp") AS hmax FROM arrived GROUP BY 1)
),
st AS (SELECT a.*, h.as_of FROM arrived a JOIN hours h USING (arrived_hour)),
""" + _frame_metrics_sql(
    "st", "r.as_of - 1296000", "u.arrived_hour <= r.arrived_hour",
    'r."timestamp" > r.as_of - 86400'))


# Quote responses: one row per (batch, coin key) of bodies that are JSON objects.
QUOTES_CTE = """
qb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY batch_id) AS rn FROM quote_batches) WHERE rn = 1),
qok AS (SELECT * FROM qb WHERE coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)),
qcoins AS (SELECT batch_id, run_id, requested_at, body, unnest(json_keys(body)) AS coin FROM qok),
quotes AS (
  SELECT batch_id, run_id, requested_at, coin, v,
         TRY_CAST(json_extract_string(v, '$.usd') AS DOUBLE) AS usd,
         TRY_CAST(json_extract_string(v, '$.usd_market_cap') AS DOUBLE) AS usd_market_cap,
         TRY_CAST(json_extract_string(v, '$.usd_24h_vol') AS DOUBLE) AS usd_24h_vol,
         TRY_CAST(json_extract_string(v, '$.usd_24h_change') AS DOUBLE) AS usd_24h_change,
         TRY_CAST(json_extract_string(v, '$.last_updated_at') AS BIGINT) AS last_updated_at
  FROM (SELECT *, json_extract(body, '/' || replace(replace(coin, '~', '~0'), '/', '~1')) AS v FROM qcoins)
),
hourly AS (
  SELECT *, CASE WHEN minute(requested_at) >= 44
                 THEN CAST(epoch(date_trunc('hour', requested_at)) AS BIGINT)
                 ELSE CAST(floor(last_updated_at / 3600) * 3600 AS BIGINT) END AS hour
  FROM quotes
),
hourly_rows AS (
  SELECT CAST(hour AS VARCHAR) || '-' || coin AS id, coin AS symbol, hour AS last_updated_at,
         coalesce(usd, 0) AS usd, coalesce(usd_24h_change, 0) AS usd_24h_change,
         CAST(trunc(coalesce(usd_market_cap, 0)) AS BIGINT) AS usd_market_cap,
         CAST(trunc(coalesce(usd_24h_vol, 0)) AS BIGINT) AS usd_24h_vol,
         requested_at, batch_id
  FROM hourly WHERE hour IS NOT NULL
),
pricedata AS (
  SELECT id, symbol, last_updated_at, usd, usd_24h_change, usd_market_cap, usd_24h_vol FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY requested_at, batch_id) AS rn
    FROM hourly_rows) WHERE rn = 1
)
"""

SCAN_QUOTES_SQL = "WITH " + QUOTES_CTE + """
SELECT batch_id, run_id, requested_at, coin, usd, usd_market_cap, usd_24h_vol, usd_24h_change,
       last_updated_at FROM quotes
"""

HOURLY_QUOTES_SQL = "WITH " + QUOTES_CTE + "SELECT * FROM pricedata"

LATEST_QUOTES_SQL = "WITH " + QUOTES_CTE + """
SELECT id, symbol, last_updated_at, usd, usd_24h_change, usd_market_cap, usd_24h_vol FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY last_updated_at DESC) AS rn
  FROM pricedata) WHERE rn = 1
"""

QUOTE_BATCH_ERRORS_SQL = """
SELECT batch_id, any_value(run_id) AS run_id, any_value(requested_at) AS requested_at,
       CASE WHEN trim(any_value(body), E' \\t\\r\\n') = '' THEN 'empty' ELSE 'invalid_json' END AS reason,
       count(*) AS copies
FROM quote_batches
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)
GROUP BY batch_id
"""

LISTING_SNAPSHOT_LAST_ROW_TIME_SQL = "WITH " + SNAPSHOT_CTE.replace(
    "newest_fetch AS (", "newest_fetch0 AS (").replace(
    "snapshot AS (", """newest_fetch AS (SELECT f FROM newest_fetch0),
last_time AS (
  SELECT arg_max("timestamp", (page, position)) AS t FROM price_rows
  WHERE fetch_id = (SELECT f FROM newest_fetch)
),
snapshot AS (""").replace(
    "PARTITION BY id ORDER BY page, position) AS rn\n    FROM price_rows",
    "PARTITION BY id ORDER BY page, position) AS rn\n    FROM (SELECT * REPLACE ((SELECT t FROM last_time) AS \"timestamp\") FROM price_rows)"
) + f"SELECT {PRICE_COLUMNS_SQL} FROM snapshot"

MENTION_QUALITY_SUMMARY_SQL = _with_cleaned("""
, r AS (SELECT * FROM tweetvolumeshours),
distinct_rows AS (SELECT DISTINCT * FROM r),
versions AS (SELECT id, count(*) AS v FROM distinct_rows GROUP BY id),
raw_clean AS (
  SELECT coalesce(c.cleaned, 'NOT_A_SYMBOL') AS cleaned
  FROM r LEFT JOIN cleaned_map c ON r.symbol = c.raw_symbol
)
SELECT * FROM (VALUES
  ('rows', (SELECT count(*) FROM r)),
  ('distinct_ids', (SELECT count(DISTINCT id) FROM r)),
  ('null_symbol', (SELECT count(*) FROM r WHERE symbol IS NULL)),
  ('empty_symbol', (SELECT count(*) FROM r WHERE symbol = '')),
  ('null_count', (SELECT count(*) FROM r WHERE "count" IS NULL)),
  ('zero_count', (SELECT count(*) FROM r WHERE "count" = 0)),
  ('null_sentiment', (SELECT count(*) FROM r WHERE sentiment IS NULL)),
  ('nan_sentiment', (SELECT count(*) FROM r WHERE isnan(sentiment))),
  ('late_rows', (SELECT count(*) FROM r WHERE scanned_at > "date" + INTERVAL 25 HOUR)),
  ('repeat_rows', (SELECT count(*) FROM r) - (SELECT count(*) FROM distinct_rows)),
  ('conflicting_ids', (SELECT count(*) FROM versions WHERE v >= 2)),
  ('sentinel_rows', (SELECT count(*) FROM raw_clean WHERE cleaned = 'NOT_A_SYMBOL'))
) AS t("check", "rows")
""")


def _count_of(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


# Row counts of the five serving tables after one refresh.
REFRESH_SERVING_TABLES_SQL = f"""
SELECT * FROM (VALUES
  ('trending', {_count_of(TRENDING_SQL)}),
  ('volatile', {_count_of(VOLATILE_SQL)}),
  ('decreasing', {_count_of(DECREASING_SQL)}),
  ('tweet_trend', {_count_of(TWEET_TREND_SQL)}),
  ('token_stats', {_count_of(TOKEN_STATS_SQL)})
) AS t(table_name, "rows")
"""

# One hourly cycle from empty stores at the newest raw hour.
_CYCLE_CTE = CLEANED_MENTIONS_CTE + """,
cyc AS (SELECT max("timestamp") AS e FROM tweetvolumeshours),
""" + metrics_cte("cm", "cleaned", "(SELECT e FROM cyc) - 1296000", "(SELECT e FROM cyc)",
                  "(SELECT e FROM cyc) - 86400") + """,
cm_snap AS (SELECT * FROM cm WHERE "timestamp" >= (SELECT max("timestamp") FROM cm)
            AND symbol <> 'NOT_A_SYMBOL')
"""

HOURLY_CYCLE_SQL = "WITH " + _CYCLE_CTE + "," + SNAPSHOT_CTE + """
SELECT * FROM (VALUES
  ('tweetvolumescleaned', (SELECT count(*) FROM cleaned)),
  ('rsd_metrics', (SELECT count(*) FROM cm)),
  ('cmc_price', (SELECT count(*) FROM snapshot)),
  ('trending', (SELECT least(10, count(*)) FROM cm_snap WHERE "count" >= 100)),
  ('volatile', (SELECT least(10, count(*)) FROM cm_snap WHERE "count" >= 100)),
  ('decreasing', (SELECT least(10, count(*)) FROM cm_snap WHERE "count" >= 100)),
  ('tweet_trend', (SELECT count(DISTINCT date_trunc('day', "date")) FROM cm WHERE symbol <> 'NOT_A_SYMBOL')),
  ('token_stats', (SELECT count(*) FROM cm_snap))
) AS t(table_name, "rows")
"""

# The metrics stream, then the backfill's rows of ids that it never scored.
METRICS_GAP_BACKFILL_SQL = f"""
WITH streamed AS ({STREAM_METRICS_SQL}), backfilled AS ({BACKFILL_METRICS_SQL})
SELECT * FROM streamed UNION ALL SELECT * FROM backfilled WHERE id NOT IN (SELECT id FROM streamed)
"""

# For each clock hour of arrival: the board and prices over what had arrived by its end.
PRODUCTION_REPLAY_SQL = "WITH " + LISTING_ROWS_CTE + f""",
streamed AS ({STREAM_METRICS_SQL}),
landed AS (SELECT id, CAST(epoch(date_trunc('hour', min(scanned_at))) AS BIGINT) AS hour FROM tweetvolumeshours GROUP BY id),
scored AS (SELECT s.*, l.hour AS added FROM streamed s JOIN landed l USING (id)),
cycle_hours AS (SELECT unnest(generate_series((SELECT min(hour) FROM landed),
  (SELECT CAST(epoch(date_trunc('hour', max(scanned_at))) AS BIGINT) FROM tweetvolumeshours), 3600)) AS hour),
newest AS (SELECT c.hour, max(s."timestamp") AS t FROM cycle_hours c JOIN scored s ON s.added <= c.hour GROUP BY c.hour),
ranked AS (
  SELECT n.hour, s.*, row_number() OVER (PARTITION BY n.hour ORDER BY s.sma1_dif DESC, s.id) AS place
  FROM newest n JOIN scored s ON s."timestamp" = n.t AND s.added <= n.hour
  WHERE s.symbol <> 'NOT_A_SYMBOL' AND s."count" >= 100
),
fetches AS (
  SELECT c.hour, max_by(p.fetch_id, (p.fetched_at, p.fetch_id)) AS fetch_id
  FROM cycle_hours c JOIN pages_ok p ON epoch(p.fetched_at) < c.hour + 3600 GROUP BY c.hour
),
known AS (
  SELECT f.hour, r.*, row_number() OVER (PARTITION BY f.hour, r.id ORDER BY r.page, r.position) AS copy
  FROM fetches f JOIN price_rows r ON r.fetch_id = f.fetch_id AND epoch(r.fetched_at) < f.hour + 3600
),
priced AS (
  SELECT hour, symbol, price, percent_change_24h,
         row_number() OVER (PARTITION BY hour, symbol ORDER BY "timestamp" DESC, price DESC, percent_change_24h DESC) AS place
  FROM known WHERE copy = 1
)
SELECT make_timestamp(r.hour * 1000000) AS "cycle", CAST(r.place AS INTEGER) AS "rank", r.id, r."timestamp", r.symbol, r."count", r.sma1_dif,
       coalesce(p.price, 0) AS price, coalesce(p.percent_change_24h, 0) AS percent_change_24h
FROM ranked r LEFT JOIN priced p ON p.hour = r.hour AND p.symbol = r.symbol AND p.place = 1
WHERE r.place <= 10
"""

TRENDING_PRICE_OUTCOME_SQL = "WITH " + LISTING_HISTORY_CTE + f""",
entries AS ({LEADERBOARD_HISTORY_SQL}),
found AS (
  SELECT board_timestamp, "rank", symbol, sma1_dif,
    (SELECT max(h."timestamp") FROM history h WHERE h.symbol = b.symbol AND h.price > 0 AND h."timestamp" <= b.board_timestamp + 3600) AS entry_timestamp,
    (SELECT min(h."timestamp") FROM history h WHERE h.symbol = b.symbol AND h.price > 0 AND h."timestamp" >= b.board_timestamp + 90000) AS exit_timestamp
  FROM entries b
),
best AS (SELECT symbol, "timestamp", max(price) AS price FROM history WHERE price > 0 GROUP BY ALL)
SELECT f.board_timestamp, f."rank", f.symbol, f.sma1_dif, f.entry_timestamp, e.price AS entry_price, f.exit_timestamp, x.price AS exit_price,
       x.price / e.price - 1 AS change
FROM found f LEFT JOIN best e ON e.symbol = f.symbol AND e."timestamp" = f.entry_timestamp
             LEFT JOIN best x ON x.symbol = f.symbol AND x."timestamp" = f.exit_timestamp
"""

MENTION_BURSTS_SQL = f"""
WITH volume AS ({HOURLY_SYMBOL_VOLUME_SQL}),
based AS (
  SELECT v.symbol, v."timestamp", v.mentions, avg(w.mentions) AS baseline
  FROM volume v JOIN volume w ON w.symbol = v.symbol AND w."timestamp" >= v."timestamp" - 604800 AND w."timestamp" < v."timestamp"
  GROUP BY ALL HAVING count(*) >= 24
),
hot AS (SELECT * FROM based WHERE mentions >= 100 AND mentions >= 3 * baseline),
runs AS (SELECT *, "timestamp" - 3600 * row_number() OVER (PARTITION BY symbol ORDER BY "timestamp") AS run FROM hot)
SELECT symbol, min("timestamp") AS start_timestamp, max("timestamp") AS end_timestamp, count(*) AS hours, sum(mentions) AS mentions,
       max(mentions) AS peak_mentions, arg_max("timestamp", (mentions, -"timestamp")) AS peak_timestamp
FROM runs GROUP BY symbol, run
"""

BOARD_CHURN_SQL = f"""
WITH entries AS ({LEADERBOARD_HISTORY_SQL}), mentions AS ({CLEANED_MENTIONS_SQL}),
listed AS (
  SELECT t."timestamp" AS board_timestamp, list_distinct(list(b.symbol) FILTER (WHERE b.symbol IS NOT NULL)) AS now
  FROM (SELECT DISTINCT "timestamp" FROM mentions) t LEFT JOIN entries b ON b.board_timestamp = t."timestamp" GROUP BY 1
),
pairs AS (SELECT board_timestamp, coalesce(now, []) AS now, coalesce(lag(now) OVER (ORDER BY board_timestamp), []) AS before FROM listed)
SELECT board_timestamp, list_sort(list_filter(now, lambda x: NOT list_contains(before, x))) AS entered,
       list_sort(list_filter(before, lambda x: NOT list_contains(now, x))) AS departed,
       CAST(len(list_filter(now, lambda x: list_contains(before, x))) AS BIGINT) AS stayed
FROM pairs
"""

HOT_TICKER_SHARE_SQL = f"""
WITH volume AS ({HOURLY_SYMBOL_VOLUME_SQL}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY "timestamp" ORDER BY mentions DESC, symbol) AS place, sum(mentions) OVER (PARTITION BY "timestamp") AS total
  FROM volume
)
SELECT "timestamp", symbol, mentions, total AS total_mentions, coalesce(mentions / nullif(total, 0), 0) AS share FROM ranked WHERE place = 1
"""

# Listings and the quotes requested next to them, by hour and the coin's name in lower case with hyphens.
_COIN_CTE = LISTING_ROWS_CTE + "," + QUOTES_CTE.replace("FROM quote_batches", "FROM paired_quotes") + """,
listed AS (
  SELECT "timestamp" // 3600 * 3600 AS hour, replace(lower(slug), ' ', '-') AS coin, symbol, "timestamp", price FROM price_rows WHERE slug IS NOT NULL
),
quoted AS (SELECT last_updated_at AS hour, replace(lower(symbol), ' ', '-') AS coin, usd FROM pricedata)
"""

HOURLY_COIN_PRICES_SQL = "WITH " + _COIN_CTE + """,
l AS (SELECT hour, coin, arg_max(price, ("timestamp", price)) AS listing_price FROM listed WHERE price > 0 GROUP BY ALL),
q AS (SELECT hour, coin, max(usd) AS quote_price FROM quoted WHERE usd > 0 GROUP BY ALL)
SELECT hour, coin, listing_price, quote_price, coalesce(listing_price, quote_price) AS price, quote_price / listing_price - 1 AS difference
FROM l FULL JOIN q USING (hour, coin)
"""

QUOTE_LISTING_GAPS_SQL = "WITH " + _COIN_CTE + """
SELECT DISTINCT 'no_quote' AS gap, hour, coin, symbol FROM listed WHERE (hour, coin) NOT IN (SELECT (hour, coin) FROM quoted)
UNION ALL
SELECT DISTINCT 'not_listed' AS gap, hour, coin, NULL AS symbol FROM quoted
WHERE coin NOT IN (SELECT replace(lower(slug), ' ', '-') FROM flat_cols WHERE slug IS NOT NULL)
"""

ATTENTION_VS_MARKET_CAP_SQL = "WITH " + LISTING_ROWS_CTE + f""",
volume AS ({DAILY_SYMBOL_VOLUME_SQL}),
coins AS (
  SELECT date_trunc('day', make_timestamp("timestamp" * 1000000)) AS day, symbol, slug, arg_max(market_cap, ("timestamp", market_cap)) AS market_cap
  FROM price_rows WHERE slug IS NOT NULL AND market_cap > 0 AND isfinite(market_cap) GROUP BY ALL
),
caps AS (SELECT day, symbol, sum(market_cap) AS market_cap FROM coins GROUP BY ALL),
both_sides AS (SELECT c.day, c.symbol, coalesce(v.mentions, 0) AS mentions, c.market_cap FROM caps c LEFT JOIN volume v ON v.day = c.day AND v.symbol = c.symbol),
shares AS (
  SELECT *, coalesce(mentions / nullif(sum(mentions) OVER (PARTITION BY day), 0), 0) AS mention_share,
         market_cap / sum(market_cap) OVER (PARTITION BY day) AS market_share
  FROM both_sides
)
SELECT *, mention_share / market_share AS attention FROM shares
"""

DICTIONARY_REBUILD_SQL = "WITH " + CLEANED_MENTIONS_CTE + "," + LISTING_ROWS_CTE + """,
stored AS (SELECT raw_symbol, symbol AS old_symbol, count(*) AS "rows", coalesce(sum("count"), 0) AS mentions FROM cleaned WHERE raw_symbol <> '' GROUP BY ALL),
listed AS (SELECT DISTINCT symbol AS token FROM flat_cols WHERE symbol <> ''),
renamed AS (
  SELECT s.*, coalesce((SELECT arg_max(token, length(token)) FROM listed WHERE starts_with(s.raw_symbol, token)),
                       CASE WHEN regexp_full_match(s.raw_symbol, '[A-Za-z]{1,4}') THEN s.raw_symbol ELSE 'NOT_A_SYMBOL' END) AS new_symbol
  FROM stored s
)
SELECT raw_symbol, old_symbol, new_symbol, "rows", mentions FROM renamed WHERE old_symbol <> new_symbol
"""

# As the hourly replay, but over the last version of each id.
METRICS_RESTATEMENT_SQL = "WITH restated AS (" + HOURLY_METRICS_REPLAY_SQL.replace(
    """ORDER BY scanned_at NULLS FIRST,
           "count" NULLS FIRST, sentiment NULLS FIRST, "timestamp" NULLS FIRST,
           symbol NULLS FIRST, timezone NULLS FIRST""",
    """ORDER BY scanned_at DESC NULLS LAST, "count" DESC NULLS LAST, sentiment DESC NULLS LAST,
           symbol DESC NULLS LAST, "timestamp" DESC NULLS LAST, timezone DESC NULLS LAST""") + f"""), streamed AS ({STREAM_METRICS_SQL})
SELECT r.*, s."count" AS published_count, s.sma1_dif AS published_sma1_dif FROM restated r LEFT JOIN streamed s ON s.id = r.id
"""

# Each row that lifts its ticker's hour to 100 or more, against the hours of the week before as known when it landed.
MENTION_ALERTS_SQL = _with_cleaned("""
, valid AS (SELECT id, symbol, "timestamp" AS t, coalesce("count", 0) AS c, scanned_at FROM cleaned WHERE symbol <> 'NOT_A_SYMBOL'),
lifted AS (SELECT *, sum(c) OVER (PARTITION BY symbol, t ORDER BY scanned_at, id ROWS UNBOUNDED PRECEDING) AS total FROM valid),
compared AS (
  SELECT r.id, r.symbol, r.t, r.scanned_at, r.total, sum(u.c) / count(DISTINCT u.t) AS baseline
  FROM lifted r JOIN valid u ON u.symbol = r.symbol AND u.t >= r.t - 604800 AND u.t < r.t
    AND (u.scanned_at < r.scanned_at OR (u.scanned_at = r.scanned_at AND u.id <= r.id))
  WHERE r.total >= 100 GROUP BY ALL HAVING count(DISTINCT u.t) >= 24
),
raised AS (SELECT *, row_number() OVER (PARTITION BY symbol, t ORDER BY scanned_at, id) AS place FROM compared WHERE total >= 3 * baseline)
SELECT symbol, t AS "timestamp", scanned_at AS alerted_at, total AS mentions, baseline FROM raised WHERE place = 1
""")
