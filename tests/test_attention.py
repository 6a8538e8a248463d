"""Bursts, churn, price outcomes and price gaps on hand-made rows, against plain loops."""

import datetime as dt
import json
import random

from tickerpulse.operators.asof import asof_join
from tickerpulse.plans import attention, prices
from tickerpulse.schemas import LISTING_PAGES, QUOTE_BATCHES

from pyspark.sql import functions as F

HOUR = 3600


def test_asof_join_finds_the_nearest_row_on_either_side(spark):
    draw = random.Random(4)
    left = [(n, draw.choice(["A", "B", None]), draw.randrange(400)) for n in range(300)] + [(300, "A", None), (301, "C", 5)]
    right = sorted({(draw.choice("AB"), draw.randrange(400)) for _ in range(40)})
    given = spark.createDataFrame([(k, t, n) for n, (k, t) in enumerate(right)] + [(None, 5, -1), ("A", None, -2)], "key string, time long, v long")
    asked = spark.createDataFrame(left, "n long, key string, at long")
    for forward in (False, True):
        found = {r["n"]: r["m"] and (r["m"]["key"], r["m"]["time"]) for r in
                 asof_join(asked, given, "key", F.col("at"), "time", "m", forward=forward, slot_seconds=30).collect()}
        for n, key, at in left:
            near = [(k, t) for k, t in right if at is not None and k == key and (t >= at if forward else t <= at)]
            assert found[n] == ((min if forward else max)(near) if near else None)


def test_bursts_equal_a_plain_loop(spark):
    # Made-up hours with gaps; most hours are quiet, some are far above.
    draw, rows = random.Random(2), []
    for symbol in "AB":
        rows += [(symbol, HOUR * h, float(draw.choice([10, 20, 40, 30, 300, 900]))) for h in range(700) if draw.random() < 0.8]
    count = {(s, t): m for s, t, m in rows}
    hot = set()
    for s, t, m in rows:
        week = [count[s, u] for u in range(t - 604_800, t, HOUR) if (s, u) in count]
        if len(week) >= 24 and m >= 100 and m >= 3 * sum(week) / len(week):
            hot.add((s, t))
    want = set()
    for s, t in hot:
        if (s, t - HOUR) not in hot:
            run = [t]
            while (s, run[-1] + HOUR) in hot:
                run.append(run[-1] + HOUR)
            peak = max(run, key=lambda u: (count[s, u], -u))
            want.add((s, t, run[-1], len(run), sum(count[s, u] for u in run), count[s, peak], peak))
    assert any(w[3] > 1 for w in want)
    assert {tuple(r) for r in attention.bursts(spark.createDataFrame(rows, "symbol string, timestamp long, mentions double")).collect()} == want


def test_churn_counts_hours_without_a_board(spark):
    boards = spark.createDataFrame([(1, "A"), (1, "B"), (1, "A"), (4, "B"), (5, "B"), (5, "C"), (5, "a")], "board_timestamp long, symbol string")
    hours = spark.createDataFrame([(0,), (1,), (3,), (4,), (5,)], "board_timestamp long")
    assert [tuple(r) for r in attention.churn(boards, hours).orderBy("board_timestamp").collect()] == [
        (0, [], [], 0), (1, ["A", "B"], [], 0), (3, [], ["A", "B"], 0), (4, ["B"], [], 0), (5, ["C", "a"], [], 1)]


def test_later_prices_never_change_an_entry(spark):
    boards = spark.createDataFrame([(0, 1, "A", 0.5), (0, 2, "B", 0.4)], "board_timestamp long, rank int, symbol string, sma1_dif double")
    quotes = [("A", HOUR, 2.0), ("A", HOUR, 4.0), ("A", HOUR + 1, 9.0), ("A", 25 * HOUR - 1, 7.0), ("A", 25 * HOUR, 6.0), ("B", 3 * HOUR, 1.0), ("B", 30 * HOUR, 0.0)]
    found = attention.price_outcomes(boards, spark.createDataFrame(quotes, "symbol string, timestamp long, price double")).orderBy("rank").collect()
    assert [tuple(r)[4:] for r in found] == [(HOUR, 4.0, 25 * HOUR, 6.0, 0.5), (None, None, None, None, None)]


def _pages(spark, coins):
    data = [(symbol, slug, None, None, None, ((price, *[None] * 8, f"2024-03-01T{time}:00.000Z"),)) for symbol, slug, price, time in coins]
    return spark.createDataFrame([(1, 1, 1, dt.datetime(2024, 3, 1, 12), 200, None, data)], LISTING_PAGES)


def _quotes(spark, coins):
    day = int(dt.datetime(2024, 3, 1, tzinfo=dt.UTC).timestamp())
    body = json.dumps({coin: {"usd": usd, "last_updated_at": day + HOUR * hour} for coin, usd, hour in coins})
    return spark.createDataFrame([(1, 1, dt.datetime(2024, 3, 1, 12, 5), body)] * 2 + [(2, 1, dt.datetime(2024, 3, 1, 12, 5), "{")], QUOTE_BATCHES), day


def test_prices_and_gaps_of_two_sources(spark):
    pages = _pages(spark, [("AB", "a-b", 1.0, "11:10"), ("AB", "a-b", 2.0, "11:50"), ("AB", "A-B", 3.0, "11:50"), ("C", "c", 5.0, "12:00"), ("D", "d", 0.0, "12:00"), ("E", None, 1.0, "12:00")])
    quotes, day = _quotes(spark, [("A B", 6.0, 11), ("a-b", 4.0, 11), ("d", 7.0, 12), ("New Coin", 1.5, 12), ("c", 5.0, 11)])
    found = {(r[0], r[1]): tuple(r[2:]) for r in prices.coin_prices(pages, quotes).collect()}
    eleven, noon = day + 11 * HOUR, day + 12 * HOUR
    assert found == {(eleven, "a-b"): (3.0, 6.0, 3.0, 1.0), (noon, "c"): (5.0, None, 5.0, None), (eleven, "c"): (None, 5.0, 5.0, None),
                     (noon, "d"): (None, 7.0, 7.0, None), (noon, "new-coin"): (None, 1.5, 1.5, None)}
    assert {tuple(r) for r in prices.price_gaps(pages, quotes).collect()} == {("no_quote", noon, "c", "C"), ("not_listed", noon, "new-coin", None)}
