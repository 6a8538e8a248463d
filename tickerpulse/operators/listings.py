"""Market listing pages flattened into price rows.

A listing fetch asks for two pages of coins ranked by market cap. Failed pages
(status other than 200, or no data) carry no coins. Each coin becomes a price
row keyed by ``CMC-<symbol>-<time text>``, where the time text is the coin's
``last_updated`` printed as ``yyyy-MM-dd'T'HH:mm.SSSSSS'Z'``: seconds left out,
fraction kept. Coins sharing a ticker and time text therefore share an id, and
the first one in page-then-position order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timefmt import epoch_seconds, from_epoch_micros, hour_of, parse_iso_instant_micros
from tickerpulse.schemas import LISTING_MEASURES, PRICE_COLUMNS

SOURCE = "CMC"
_QUOTE_FIELDS = ["price", "volume_24h", "volume_change_24h", "percent_change_1h",
                 "percent_change_24h", "percent_change_7d", "market_cap",
                 "market_cap_dominance", "fully_diluted_market_cap"]


def page_ok(pages: DataFrame) -> F.Column:
    return (F.col("status_code") == 200) & F.col("data").isNotNull()


def flatten_listings(pages: DataFrame) -> DataFrame:
    """One row per coin element of every successful page, repeats kept."""
    ok = pages.where(page_ok(pages))
    coins = ok.select("response_id", "fetch_id", "page", "fetched_at",
                      F.posexplode("data").alias("position", "coin"))
    return coins.select(
        "response_id", "fetch_id", "page", "fetched_at",
        F.col("position").cast("int").alias("position"),
        F.lit(SOURCE).alias("source"),
        F.col("coin.symbol").alias("symbol"), F.col("coin.slug").alias("slug"),
        F.col("coin.max_supply").alias("max_supply"),
        F.col("coin.circulating_supply").alias("circulating_supply"),
        F.col("coin.total_supply").alias("total_supply"),
        *[F.col(f"coin.quote.USD.{c}").alias(c) for c in _QUOTE_FIELDS],
        F.col("coin.quote.USD.last_updated").alias("last_updated"),
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages that delivered no coins, with their status and error."""
    return pages.where(~page_ok(pages)).select(
        "response_id", "fetch_id", "page", "fetched_at", "status_code", "error_message")


def _id_time_text(micros: F.Column) -> F.Column:
    ts = from_epoch_micros(micros)
    fraction = F.pmod(micros, F.lit(1_000_000))
    return F.format_string("%04d-%02d-%02dT%02d:%02d.%06dZ", F.year(ts), F.month(ts),
                           F.dayofmonth(ts), F.hour(ts), F.minute(ts), fraction)


def with_price_keys(flat: DataFrame) -> DataFrame:
    """Derive id, time and zero-filled measures; drop rows without symbol or time.

    Keeps the flattened ordering columns so callers can pick the first row per id.
    """
    micros = parse_iso_instant_micros(F.col("last_updated"))
    keyed = flat.withColumn("_micros", micros).where(
        F.col("symbol").isNotNull() & F.col("_micros").isNotNull())
    return keyed.select(
        "response_id", "fetch_id", "page", "fetched_at", "position",
        F.concat(F.lit(SOURCE + "-"), F.col("symbol"), F.lit("-"),
                 _id_time_text(F.col("_micros"))).alias("id"),
        F.lit(SOURCE).alias("source"), "symbol", "slug",
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in LISTING_MEASURES],
        from_epoch_micros(F.col("_micros")).alias("last_updated"),
        (F.floor(F.col("_micros") / 60_000_000) * 60).cast("long").alias("timestamp"),
    )


def rejected_listing_rows(flat: DataFrame) -> DataFrame:
    """Flattened rows that cannot become price rows: no symbol or no valid time."""
    micros = parse_iso_instant_micros(F.col("last_updated"))
    return flat.where(F.col("symbol").isNull() | micros.isNull()).withColumn(
        "reason", F.when(F.col("symbol").isNull(), F.lit("no_symbol")).otherwise(F.lit("no_time")))


def newest_fetch_id(pages: DataFrame) -> F.Column:
    """Scalar: the fetch of the successful page with the greatest fetched_at."""
    ok = pages.where(page_ok(pages))
    return ok.select(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id"))).scalar()


def first_per_id(keyed: DataFrame, order: list[str], per: tuple[str, ...] = ()) -> DataFrame:
    """The first row of each id in ``order``, apart for each value of the columns ``per``."""
    w = Window.partitionBy(*per, "id").orderBy(*order)
    return (keyed.withColumn("_rank", F.row_number().over(w))
            .where(F.col("_rank") == 1).drop("_rank"))


def listing_snapshot(pages: DataFrame, last_row_time: bool = False) -> DataFrame:
    """The price snapshot of the newest fetch, one row per id.

    With ``last_row_time`` every row takes the minute-floored time of the last
    kept row in page-then-position order (the snapshot's legacy parity mode).
    """
    newest = flatten_listings(pages).where(F.col("fetch_id") == newest_fetch_id(pages))
    keyed = with_price_keys(newest)
    if last_row_time:
        last = keyed.select(F.max_by("timestamp", F.struct("page", "position"))).scalar()
        keyed = keyed.withColumn("timestamp", last)
    return first_per_id(keyed, ["page", "position"]).select(*PRICE_COLUMNS)


def listing_history(pages: DataFrame) -> DataFrame:
    """Every fetch appended to a price history, the first row per id winning."""
    keyed = with_price_keys(flatten_listings(pages))
    return first_per_id(keyed, ["fetched_at", "fetch_id", "page", "position"]).select(*PRICE_COLUMNS)


def latest_price_rows(prices: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """Rank-1 rows per exact symbol by timestamp, price, percent_change_24h (ties kept)."""
    w = Window.partitionBy(*per, "symbol").orderBy(F.col("timestamp").desc(), F.col("price").desc(),
                                             F.col("percent_change_24h").desc())
    return prices.withColumn("_rank", F.rank().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_prices(prices: DataFrame, per: tuple[str, ...] = ()) -> DataFrame:
    """One (symbol, price, percent_change_24h) per symbol: rank-1 rows made distinct."""
    return latest_price_rows(prices, per).select(*per, "symbol", "price", "percent_change_24h").distinct()


def prices_by_hour(pages: DataFrame, first: int, last: int) -> DataFrame:
    """The latest price per symbol as the snapshot stood at the end of each hour in which it changed.

    Hours are epoch seconds of their start. Returns ``price_hour``, ``symbol``, ``price``
    and ``percent_change_24h`` for the hours from ``first`` to ``last`` in which a page
    arrived, and for the last such hour before them. A snapshot holds the pages of its
    fetch that had arrived by then.
    """
    received = epoch_seconds(hour_of(F.col("fetched_at")))
    pages = pages.where(page_ok(pages) & (received <= last))
    newest = pages.groupBy(received.alias("price_hour")).agg(F.max(F.struct("fetched_at", "fetch_id")).alias("newest"))
    # One row for each hour with a page, so these windows without a key stay small.
    so_far = Window.orderBy("price_hour").rowsBetween(Window.unboundedPreceding, 0)
    versions = (newest.select("price_hour", F.max("newest").over(so_far)["fetch_id"].alias("fetch_id"),
                              F.lead("price_hour").over(Window.orderBy("price_hour")).alias("_until"))
                .where(F.col("_until").isNull() | (F.col("_until") > first)).drop("_until"))
    rows = (with_price_keys(flatten_listings(pages.join(versions.select("fetch_id").distinct(), "fetch_id", "left_semi")))
            .join(versions, "fetch_id").where(received <= F.col("price_hour")))
    return latest_prices(first_per_id(rows, ["page", "position"], ("price_hour",)), ("price_hour",))
