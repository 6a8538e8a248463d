"""Rolling per-ticker metrics over trailing row frames.

For each row of a ticker, ordered by (date, id), ``f(n)`` is the row and the
n - 1 rows before it. Means and sample deviations skip null values, which still
take a place in the frame:

* ``symbol_sma1``  mean count over f(24); ``symbol_sma1_previous`` over f(48),
  needing 24 values; ``symbol_sma7`` over f(168); ``symbol_sma7_previous`` over
  f(336), needing 168; ``symbol_sma14`` over f(336). The ``_previous`` means are
  double-length means that include the current period, not lagged ones.
* ``sma1_dif``, ``sma7_dif`` = (mean - previous) / previous;
  ``sma14_dif`` = (count - symbol_sma14) / count.
* ``sentiment_sma1``, ``sentiment_sma7`` = mean sentiment over f(24), f(168).
* ``rsd_1``, ``rsd_7``, ``rsd_14`` = sample deviation / mean over f(24), f(168),
  f(336); the deviation is 0 below two values.

NaN and infinite values are skipped like nulls.

A zero or missing divisor gives 0, and every missing number becomes 0
(``timezone`` stays null).

Scale: the window runs on partitions of (ticker, chunk). A ticker's rows are
cut into chunks of about ``chunk_rows`` consecutive rows and every chunk also
receives the 335 rows before it, marked as not its own. Frames of a chunk's own
rows are then exact, and a ticker that holds a large share of all rows is
spread over many tasks instead of landing in one. Chunk boundaries are found
from counts per (ticker, hour, id prefix), an aggregate much smaller than the
rows, so no row is ranked in a single task.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerpulse.functions.timefmt import DAY_SECONDS, LOOKBACK_SECONDS
from tickerpulse.schemas import METRICS_COLUMNS

# Widest frame, in rows.
MAX_FRAME = 336
# Target rows per window partition of one ticker.
CHUNK_ROWS = 50_000
# Rows dealt to up to so many tasks go straight to files; for more, Spark first gathers them in memory, and spills.
DIRECT_TASKS = 200
# Leading id characters used to split one (ticker, hour) into ordered buckets.
ID_PREFIX_CHARS = 2

_MEASURE_COLUMNS = METRICS_COLUMNS[5:]


def split_for_row_frames(df: DataFrame, keys: list[str], time_col: str, preceding: int,
                         chunk_rows: int = CHUNK_ROWS, task_rows: int | None = None) -> DataFrame:
    """Assign rows to (keys, ``_chunk``) partitions for exact trailing row frames.

    Rows are ordered by (time_col, id) within ``keys``. Every row appears once
    with ``_home`` true in its own chunk, and again with ``_home`` false in each
    later chunk whose first row lies at most ``preceding`` rows after it. A row
    frame of up to ``preceding + 1`` rows evaluated per (keys, _chunk) is then
    exact for the ``_home`` rows.

    The groups are measured first (one small aggregate); those of up to
    ``chunk_rows`` rows stay in chunk 0. The bounds of the others' chunks, a few rows for
    each of these groups and days, are sent to every task, so the rows are shuffled only
    once, and to so many tasks that one holds about ``chunk_rows`` of them. With ``task_rows``,
    a task may take that many, chunk by chunk, before there are more than ``DIRECT_TASKS``.
    """
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    largest, total = sizes.agg(F.max("_n"), F.sum("_n")).first()
    if largest is None or largest <= chunk_rows:
        split, dealt_by = df.withColumn("_chunk", F.lit(0).cast("long")).withColumn("_home", F.lit(True)), keys
    else:
        split, dealt_by = _split_busy(df, sizes.where(F.col("_n") > chunk_rows).select(*keys), keys, time_col, preceding, chunk_rows), [*keys, "_chunk"]
    if total is None or total <= chunk_rows:
        return split
    tasks = max(min(-(-total // chunk_rows), DIRECT_TASKS), -(-total // (task_rows or chunk_rows)))
    return split.repartition(max(tasks, df.sparkSession.sparkContext.defaultParallelism), *dealt_by)


def _split_busy(df: DataFrame, busy: DataFrame, keys: list[str], time_col: str, preceding: int, chunk_rows: int) -> DataFrame:
    """Add ``_chunk`` and ``_home``, with more than one chunk for the groups in ``busy``."""
    day = F.floor(F.col(time_col).cast("timestamp").cast("long") / DAY_SECONDS)
    place = F.struct(time_col, F.substring("id", 1, ID_PREFIX_CHARS).alias("_id_head"))
    counts = df.join(F.broadcast(busy), keys, "left_semi").groupBy(*keys, day.alias("_day"), place.alias("_place")).agg(F.count(F.lit(1)).alias("_n"))
    end = F.sum("_n").over(Window.partitionBy(*keys).orderBy("_place").rowsBetween(Window.unboundedPreceding, 0))
    # Buckets in a row that go to the same chunks make one row.
    bounds = (counts.select(*[F.col(k).alias(f"_of_{k}") for k in keys], "_day", "_place", "_n", end.alias("_end"))
              .withColumn("_first_chunk", F.floor((F.col("_end") - F.col("_n")) / chunk_rows))
              .withColumn("_last_chunk", F.floor((F.col("_end") - 1 + preceding) / chunk_rows))
              .groupBy(*[f"_of_{k}" for k in keys], "_day", "_first_chunk", "_last_chunk")
              .agg(F.min("_place").alias("_from"), F.max("_place").alias("_to")))
    inside = (F.col("_day") == day) & place.between(F.col("_from"), F.col("_to"))
    for k in keys:
        inside &= F.col(k) == F.col(f"_of_{k}")
    none = F.lit(0).cast("long")
    return (df.join(F.broadcast(bounds), inside, "left")
            .withColumn("_chunk", F.explode(F.sequence(F.coalesce("_first_chunk", none), F.coalesce("_last_chunk", none))))
            .withColumn("_home", F.col("_chunk") == F.coalesce("_first_chunk", none))
            .select(*df.columns, "_chunk", "_home"))


def _ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, null when the divisor is zero or missing."""
    return F.try_divide(numerator, denominator)


def finish(df: DataFrame, more: list[str] | None = None) -> DataFrame:
    """Zero-fill every measure and keep the metrics table's columns, and ``more`` behind them."""
    return df.select(
        "id", "timezone", "timestamp", "date", "symbol",
        *[F.coalesce(F.nanvl(F.col(c), F.lit(None).cast("double")), F.lit(0.0)).alias(c)
          for c in _MEASURE_COLUMNS], *(more or []))


def _finite(column: str) -> Column:
    """The value, or null where it is NaN or infinite, so that one bad row spoils no later total."""
    return F.when(F.abs(column) < float("inf"), F.col(column))


@dataclass(frozen=True)
class FrameStart:
    """A time at which the frames of a row begin at the earliest.

    since: that time, as a column of the row. before: gives an aggregate over all rows of
    a window partition that lie before it.
    """

    since: Column
    before: Callable[[Column, list[str]], Column]


def with_metric_values(df: DataFrame, keys: list[str], chunk_rows: int = CHUNK_ROWS,
                       start: FrameStart | None = None) -> DataFrame:
    """Add the 13 metric columns to every row of ``df``, frames per ``keys``.

    ``df`` holds the cleaned columns; nothing is filtered here, so callers
    restrict the history before and cut the emitted rows after. ``start`` keeps
    the frames of each row from reaching back too far.

    Means and value counts over the last n rows are differences of running
    totals, ``total - lag(total, n)``: constant work per row instead of
    re-aggregating every frame. Where ``start`` cuts a frame, the totals before it
    are taken off instead. Whole frames use true sliding deviations, so no
    variance is formed from differences of large sums.
    """
    split = split_for_row_frames(df, keys, "date", MAX_FRAME - 1, chunk_rows)
    parts = [*keys, "_chunk"]
    w = Window.partitionBy(*parts).orderBy("date", "id")
    running = w.rowsBetween(Window.unboundedPreceding, 0)
    count, sentiment = _finite("count"), _finite("sentiment")
    sums = {"_cs": F.sum(count), "_cn": F.count(count), "_ss": F.sum(sentiment), "_sn": F.count(sentiment)}
    if start is not None:
        sums["_cq"] = F.sum(count * count)

    def total(agg: Column) -> Column:
        return F.coalesce(agg, F.lit(0))

    columns = [total(agg.over(running)).alias(name) for name, agg in sums.items()]
    columns += [total(F.stddev_samp(count).over(w.rowsBetween(1 - n, 0))).alias(f"_sd{n}") for n in (24, 168, 336)]
    if start is not None:
        columns += [total(start.before(agg, parts)).alias(f"{name}_before") for name, agg in sums.items()]
        columns += [start.since.alias("_since"), F.first("timestamp").over(running).alias("_first")]
    totals = split.select("*", *columns)

    def cut(n: int, inside: Column, whole: Column) -> Column:
        """``inside`` where the last n rows reach back beyond the start, else ``whole``."""
        if start is None:
            return whole
        return F.when(F.coalesce(F.lag("timestamp", n - 1).over(w), F.col("_first")) < F.col("_since"), inside).otherwise(whole)

    def last(name: str, n: int) -> Column:
        whole = F.col(name) - F.coalesce(F.lag(name, n).over(w), F.lit(0))
        return cut(n, F.col(name) - F.col(f"{name}_before"), whole) if start is not None else whole

    def mean(name: str, values: str, n: int) -> Column:
        return _ratio(last(name, n), last(values, n).cast("double"))

    def deviation(n: int) -> Column:
        if start is None:
            return F.col(f"_sd{n}")
        values, sum_, squares = (F.col(c) - F.col(f"{c}_before") for c in ("_cn", "_cs", "_cq"))
        variance = F.greatest((squares - sum_ * sum_ / values) / (values - 1), F.lit(0.0))
        return cut(n, F.when(values >= 2, F.sqrt(variance)).otherwise(0.0), F.col(f"_sd{n}"))

    sma1, sma7, sma14 = mean("_cs", "_cn", 24), mean("_cs", "_cn", 168), mean("_cs", "_cn", 336)
    out = totals.select(
        "*",
        sma1.alias("symbol_sma1"),
        F.when(last("_cn", 48) >= 24, mean("_cs", "_cn", 48)).alias("symbol_sma1_previous"),
        sma7.alias("symbol_sma7"),
        F.when(last("_cn", 336) >= 168, sma14).alias("symbol_sma7_previous"),
        sma14.alias("symbol_sma14"),
        mean("_ss", "_sn", 24).alias("sentiment_sma1"),
        mean("_ss", "_sn", 168).alias("sentiment_sma7"),
        *[deviation(n).alias(f"_deviation{n}") for n in (24, 168, 336)],
    ).where("_home")
    return with_ratios(out).select(*df.columns, *[c for c in _MEASURE_COLUMNS if c not in df.columns])


def with_ratios(values: DataFrame) -> DataFrame:
    """Add the ratios of the means and deviations (``_deviation24``, ``_deviation168``, ``_deviation336``)."""
    count = _finite("count")

    def change(new: str, old: str) -> Column:
        return _ratio(F.col(new) - F.col(old), F.col(old))

    return (values
            .withColumn("rsd_1", _ratio(F.col("_deviation24"), F.col("symbol_sma1")))
            .withColumn("rsd_7", _ratio(F.col("_deviation168"), F.col("symbol_sma7")))
            .withColumn("rsd_14", _ratio(F.col("_deviation336"), F.col("symbol_sma14")))
            .withColumn("sma1_dif", change("symbol_sma1", "symbol_sma1_previous"))
            .withColumn("sma7_dif", change("symbol_sma7", "symbol_sma7_previous"))
            .withColumn("sma14_dif", _ratio(count - F.col("symbol_sma14"), count)))


def rolling_metrics(cleaned: DataFrame, end: int, lookback: int = LOOKBACK_SECONDS,
                    emit_seconds: int = DAY_SECONDS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """The metrics job for one run ending at ``end`` (epoch seconds).

    History is the cleaned rows with ``end - lookback <= timestamp <= end``
    (a filter the scan can prune on); rows with ``timestamp > end - emit_seconds``
    are emitted.
    """
    start = end - lookback
    history = cleaned.where(F.col("timestamp").between(start, end))
    values = with_metric_values(history, ["symbol"], chunk_rows)
    return finish(values.where(F.col("timestamp") > end - emit_seconds))


def backfill_metrics(cleaned: DataFrame, start: int, end: int, step: int = DAY_SECONDS,
                     lookback: int = LOOKBACK_SECONDS, emit_seconds: int = DAY_SECONDS,
                     chunk_rows: int = CHUNK_ROWS, runs: tuple[int, int] | None = None) -> DataFrame:
    """Replay the metrics job once per ``step`` from ``start`` to ``end``, first write winning.

    Run k reads [start + k*step, min(start + k*step + lookback, end)] and emits
    the rows of its last ``emit_seconds``. The earliest run that emits a row
    owns it: k = max(0, ceil((t - start - lookback) / step)); a row is emitted
    at all iff start <= t <= end and t > min(start + lookback, end) - emit_seconds.
    ``runs`` limits the result to the rows that runs from the first up to, but not
    including, the second number own.

    All runs execute in one window pass: the frames of a row begin no earlier
    than the start of the run that owns it, so no row is copied for other runs.
    """
    t = F.col("timestamp")
    history = cleaned.where(t.between(start, end))
    if runs is not None:
        history = history.where(t.between(start + runs[0] * step, start + (runs[1] - 1) * step + lookback))
    # A step holds the rows from one run's start up to the next. The owning run of a row
    # starts a whole number of steps earlier, one more in the first ``rest`` seconds of a step.
    steps, rest = divmod(lookback, step)
    number = F.floor((t - start) / step).cast("long")
    early = F.pmod(t - start, F.lit(step)) <= rest

    def before(agg: Column, parts: list[str]) -> Column:
        ordered = Window.partitionBy(*parts).orderBy("_step")
        return F.when(early, agg.over(ordered.rangeBetween(Window.unboundedPreceding, -steps - 1))) \
            .otherwise(agg.over(ordered.rangeBetween(Window.unboundedPreceding, -steps)))

    owner = F.greatest(F.lit(0).cast("long"), F.when(early, F.col("_step") - steps).otherwise(F.col("_step") - steps + 1))
    values = with_metric_values(history.withColumn("_step", number), ["symbol"], chunk_rows,
                                FrameStart(start + owner * step, before)).where(t > min(start + lookback, end) - emit_seconds)
    return finish(values if runs is None else values.where((owner >= runs[0]) & (owner < runs[1])))


def backfill_emitted(cleaned: DataFrame, start: int, end: int, step: int = DAY_SECONDS,
                     lookback: int = LOOKBACK_SECONDS, emit_seconds: int = DAY_SECONDS) -> DataFrame:
    """The cleaned rows a backfill over [start, end] emits, without computing their frames.

    Jobs that read only the stored columns of the full metrics table (date,
    symbol, count with null as 0) use this instead of the windowed backfill.
    """
    t = F.col("timestamp")
    return (cleaned.where(t.between(start, end) & (t > min(start + lookback, end) - emit_seconds))
            .withColumn("count", F.coalesce(F.nanvl(F.col("count"), F.lit(None).cast("double")),
                                            F.lit(0.0))))


def replay_hourly_metrics(cleaned: DataFrame, lookback: int = LOOKBACK_SECONDS,
                          chunk_rows: int = CHUNK_ROWS, more: list[str] | None = None) -> DataFrame:
    """Every row's metrics as the run ending at its own timestamp computes them.

    The frames of a row at t begin no earlier than t - lookback. ``more`` names columns to keep.
    """
    def before(agg: Column, parts: list[str]) -> Column:
        return agg.over(Window.partitionBy(*parts).orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -lookback - 1))

    return finish(with_metric_values(cleaned, ["symbol"], chunk_rows, FrameStart(F.col("timestamp") - lookback, before)), more)
