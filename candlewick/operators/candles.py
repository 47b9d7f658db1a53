"""OHLCV candles.

A candle summarises the usable ticks of one symbol in one window: open and
close are the prices of the first and last tick by *arrival* order (broker or
ingestion time, then partition, then offset), high and low the extremes,
volume and tick count the sums, avg_price the plain mean, spread_pct the
high-low spread in percent of the low, and alert whether that rounded spread
exceeds a threshold (3 % by default).

Aggregation is two-phase. :func:`candle_partials` builds *mergeable* partial
candles: besides the OHLC values they carry the exact decimal price sum and
the first and last arrival keys, so partials of any grain can be rolled up
(:func:`rollup_candles`) without averaging averages. Spark's partial
aggregation runs map-side, so a hot symbol is reduced to one partial row per
input split and window before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.functions.metrics import observe_counts
from candlewick.functions.numeric import round_binary, with_python_float_text
from candlewick.functions.payload import arrival_key, arrival_parts
from candlewick.functions.timetext import iso_instant, window_label
from candlewick.operators.messages import usable_tick, with_event_time, with_tick

ALERT_THRESHOLD_PCT = 3.0
SUM_TYPE = "decimal(38,6)"
# Prices from here on, of either sign, do not fit in SUM_TYPE.
LARGE_PRICE = 1e32


def raw_messages(raw: DataFrame) -> DataFrame:
    """One row per (kafka_partition, kafka_offset) of a raw table: the copy with
    the earliest ingestion_timestamp.

    Replays after restarts land a message again with a later ingestion time.
    ``row_number() == 1`` lets Spark insert a partial group limit before the
    shuffle, so repeated copies are dropped map-side; the key is uniformly
    spread, so no task sees a hot key.
    """
    w = Window.partitionBy("kafka_partition", "kafka_offset").orderBy("ingestion_timestamp")
    return (raw.withColumn("_copy", F.row_number().over(w))
            .where(F.col("_copy") == 1).drop("_copy"))


def ticks_from_raw(raw: DataFrame) -> DataFrame:
    """Usable ticks of a raw table with event time and arrival key.

    A tick is usable when symbol and volume are present, the price is finite
    and source_timestamp is a readable ISO-8601 instant. Arrival order is
    (ingestion_timestamp, kafka_partition, kafka_offset). The event time is
    read before the per-message shuffle, so the shuffle carries an 8-byte
    timestamp instead of the text; the earliest copy of a message still
    decides whether it is usable.
    """
    timed = observe_counts(
        raw.select("symbol", "price", "volume", "kafka_partition", "kafka_offset", "ingestion_timestamp",
                   iso_instant(F.col("source_timestamp")).alias("event_time")),
        "raw_event_time", unreadable_times=F.col("event_time").isNull())
    msgs = raw_messages(timed)
    usable = usable_tick(F.col("symbol"), F.col("price"), F.col("volume")) & F.col("event_time").isNotNull()
    return msgs.where(usable).select(
        "symbol", "price", "volume", "event_time",
        arrival_key(F.col("ingestion_timestamp"), F.col("kafka_partition"),
                    F.col("kafka_offset")).alias("arrival"),
    )


def ticks_from_messages(messages: DataFrame, broker_time_only: bool = False,
                        keep_broker_time: bool = False) -> DataFrame:
    """Usable ticks of topic messages with event time and arrival key.

    Event time is the payload's instant with the broker time as fallback, or
    the broker time alone when ``broker_time_only``. Arrival order is
    (timestamp, partition, offset). Copies of a message are equal in every
    column, so parsing, event time and the usable filter all run before the
    shuffle that keeps one copy per message; only usable ticks' narrow columns
    are shuffled.
    """
    parsed = with_tick(messages)
    if broker_time_only:
        timed = parsed.withColumn("event_time", F.col("timestamp"))
    else:
        timed = with_event_time(parsed)
    usable = timed.where(usable_tick(F.col("symbol"), F.col("price"), F.col("volume")))
    once = (usable.select("topic", "partition", "offset", "timestamp", "symbol", "price", "volume", "event_time")
            .repartition("topic", "partition", "offset").distinct())
    return once.select(
        "symbol", "price", "volume", "event_time",
        arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("arrival"),
        "partition", "offset", *(["timestamp"] if keep_broker_time else []),
    )


def exact_sum(total: Column, complete: Column) -> Column:
    """The exact sum of prices, or null where it or one of the prices does not fit. ``sum_double`` stands in then."""
    return F.when(complete, total).cast(SUM_TYPE)


def _partial_aggregates(order: Column, time_order: Column | None = None) -> list[Column]:
    first_by = order if time_order is None else F.struct(time_order, order)
    return [
        F.min_by("price", first_by).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", first_by).alias("close"),
        F.sum(F.col("volume").cast("long")).alias("volume"),
        F.count(F.lit(1)).alias("tick_count"),
        exact_sum(F.try_sum(F.when(F.abs("price") < LARGE_PRICE, F.col("price")).cast(SUM_TYPE)),
                  (F.max("price") < LARGE_PRICE) & (F.min("price") > -LARGE_PRICE)).alias("sum_price"),
        F.sum("price").alias("sum_double"),
        F.min(order).alias("first_key"),
        F.max(order).alias("last_key"),
    ]


def candle_partials(ticks: DataFrame, duration: str = "1 minute",
                    order_by_event_time: bool = False, also_by: tuple[str, ...] = (),
                    latest_time: bool = False) -> DataFrame:
    """Mergeable partial candles per symbol and epoch-aligned window.

    Columns: symbol, window_start, window_end, open, high, low, close, volume,
    tick_count, sum_price, first_key, last_key (packed arrival keys). With
    ``order_by_event_time`` open and close follow event time, ties broken by
    arrival. ``also_by`` names further columns to group by, which are kept.
    ``latest_time`` adds event_time, that of the candle's latest tick.
    """
    latest = [F.max("event_time").alias("event_time")] if latest_time else []
    time_order = F.col("event_time") if order_by_event_time else None
    return (
        ticks.groupBy("symbol", F.window("event_time", duration).alias("w"), *also_by)
        .agg(*_partial_aggregates(F.col("arrival"), time_order), *latest)
        .select("symbol", *also_by, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "open", "high", "low", "close", "volume", "tick_count", "sum_price", "sum_double",
                "first_key", "last_key", *(["event_time"] if latest_time else []))
    )


def partials_output(partials: DataFrame) -> DataFrame:
    """Partial candles with their arrival keys unpacked into lineage columns. sum_price is null where a
    price is too large for an exact sum."""
    f_ing, f_part, f_off = arrival_parts(F.col("first_key"))
    l_ing, l_part, l_off = arrival_parts(F.col("last_key"))
    return partials.select(
        "symbol", "window_start", "window_end", "open", "high", "low", "close",
        "volume", "tick_count", "sum_price",
        f_ing.alias("first_ingestion"), f_part.alias("first_partition"), f_off.alias("first_offset"),
        l_ing.alias("last_ingestion"), l_part.alias("last_partition"), l_off.alias("last_offset"),
    )


def _raw_spread() -> Column:
    return F.when(F.col("low") > 0, (F.col("high") - F.col("low")) / F.col("low") * F.lit(100.0))


def finish_candles(partials: DataFrame, threshold: float = ALERT_THRESHOLD_PCT,
                   label: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final candle columns from partial candles, followed by the columns that ``keep`` names.

    The mean and the raw spread are computed once in a first projection and
    rounded in the second, so each rounding refers to a column instead of
    repeating the arithmetic it rounds.
    """
    label = window_label(F.col("window_start"), F.col("window_end")) if label is None else label
    raw_values = partials.select(
        "*",
        label.alias("window"),
        (F.coalesce(F.col("sum_price").cast("double"), F.col("sum_double")) / F.col("tick_count")).alias("_mean"),
        _raw_spread().alias("_spread"),
    )
    spread = F.coalesce(round_binary(F.col("_spread")), F.lit(0.0))
    return raw_values.select(
        "symbol", "window_start", "window_end", "window", "open", "high", "low", "close",
        round_binary(F.col("_mean")).alias("avg_price"), "volume", "tick_count",
        spread.alias("spread_pct"), (spread > F.lit(threshold)).alias("alert"), *keep,
    )


def candles(ticks: DataFrame, duration: str = "1 minute", threshold: float = ALERT_THRESHOLD_PCT,
            order_by_event_time: bool = False) -> DataFrame:
    """Finished candles per symbol and window from usable ticks."""
    return finish_candles(candle_partials(ticks, duration, order_by_event_time), threshold)


def with_partial_keys(partials: DataFrame) -> DataFrame:
    """Accept partials either with packed keys or with unpacked lineage columns."""
    if "first_key" in partials.columns:
        return partials
    return partials.withColumn(
        "sum_double", F.coalesce(F.col("sum_price").cast("double"), F.lit(float("nan")))
    ).withColumn(
        "first_key", arrival_key(F.col("first_ingestion"), F.col("first_partition"), F.col("first_offset"))
    ).withColumn(
        "last_key", arrival_key(F.col("last_ingestion"), F.col("last_partition"), F.col("last_offset"))
    )


def rollup_partials(partials: DataFrame, duration: str) -> DataFrame:
    """Merge partial candles into coarser epoch-aligned windows (e.g. minutes to
    hours): open from the partial that arrived first, close from the one that
    arrived last, extremes and sums combined."""
    p = with_partial_keys(partials)
    return (
        p.groupBy("symbol", F.window("window_start", duration).alias("w"))
        .agg(*_merged_partials())
        .select("symbol", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "open", "high", "low", "close", "volume", "tick_count", "sum_price", "sum_double",
                "first_key", "last_key")
    )


def _merged_partials() -> list[Column]:
    return [
        F.min_by("open", "first_key").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "last_key").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("tick_count").alias("tick_count"),
        exact_sum(F.try_sum("sum_price"), F.count("sum_price") == F.count(F.lit(1))).alias("sum_price"),
        F.sum("sum_double").alias("sum_double"),
        F.min("first_key").alias("first_key"),
        F.max("last_key").alias("last_key"),
    ]


def restated_candles(ticks: DataFrame, threshold: float = ALERT_THRESHOLD_PCT) -> DataFrame:
    """The minute candles that a stream got wrong or missed because ticks came late.

    ``ticks`` has a column ``late`` besides those of usable ticks. Each candle with a late tick comes with
    the values that all its ticks give, and with late_count, streamed_count (its other ticks) and
    streamed_alert (whether a candle of those alone raises an alert; null without any).

    Late and timely ticks are aggregated side by side, so a candle merges two rows at most.
    """
    partials = candle_partials(ticks, also_by=("late",))
    alert = F.coalesce(round_binary(F.col("_spread")), F.lit(0.0)) > F.lit(threshold)
    merged = (partials.withColumn("_spread", _raw_spread()).withColumn("_alert", alert)
              .groupBy("symbol", "window_start", "window_end")
              .agg(*_merged_partials(),
                   F.coalesce(F.sum(F.when(F.col("late"), F.col("tick_count"))), F.lit(0)).alias("late_count"),
                   F.coalesce(F.sum(F.when(~F.col("late"), F.col("tick_count"))), F.lit(0)).alias("streamed_count"),
                   F.max(F.when(~F.col("late"), F.col("_alert"))).alias("streamed_alert"))
              .where(F.col("late_count") > 0))
    return finish_candles(merged, threshold, keep=("late_count", "streamed_count", "streamed_alert"))


def merged_candles(partials: DataFrame, run_hours: int, threshold: float = ALERT_THRESHOLD_PCT) -> DataFrame:
    """Finished candles from partial candles that several runs left for the same windows, with first_run and
    last_run: the starts of the runs' intervals in which the first and the last tick landed."""
    run_us = run_hours * 3_600_000_000
    merged = partials.groupBy("symbol", "window_start", "window_end").agg(*_merged_partials())
    for name, key in (("first_run", "first_key"), ("last_run", "last_key")):
        landed = F.unix_micros(arrival_parts(F.col(key))[0])
        merged = merged.withColumn(name, F.timestamp_micros(landed - F.pmod(landed, F.lit(run_us))))
    return finish_candles(merged, threshold, keep=("first_run", "last_run"))


def rollup_candles(partials: DataFrame, duration: str,
                   threshold: float = ALERT_THRESHOLD_PCT) -> DataFrame:
    """Finished candles of a coarser grain rolled up from partial candles."""
    return finish_candles(rollup_partials(partials, duration), threshold)


def closed_candles(candle_rows: DataFrame, ticks: DataFrame, delay_seconds: int = 10) -> DataFrame:
    """The candles a watermark ``delay_seconds`` behind the latest event time has
    closed: window_end <= max(event_time) - delay.

    The bound is a scalar subquery, evaluated once and used as a literal. Stored
    partial candles with their latest event times can stand in for ``ticks``.
    """
    latest = ticks.select(F.max("event_time")).scalar()
    bound = latest - F.make_dt_interval(secs=F.lit(delay_seconds))
    return candle_rows.where(F.col("window_end") <= bound)


def session_candles(ticks: DataFrame, gap_seconds: int = 300,
                    threshold: float = ALERT_THRESHOLD_PCT) -> DataFrame:
    """Candles over activity sessions: per symbol, a tick joins the current
    session when it comes less than ``gap_seconds`` after the previous tick
    (in event time), otherwise it opens a new session. A session's window is
    [first event time, last event time + gap).

    Ticks of a symbol within one stretch of ``gap_seconds`` always share a
    session, so each stretch is aggregated to a partial candle, map-side first.
    Only the partials, at most one per stretch, are ordered per symbol to chain
    those that belong together.
    """
    gap_us = gap_seconds * 1_000_000
    t = F.unix_micros("event_time")
    local = (ticks.groupBy("symbol", F.floor(t / F.lit(gap_us)).alias("_stretch"))
             .agg(F.min(t).alias("_first_t"), F.max(t).alias("_last_t"), *_partial_aggregates(F.col("arrival"))))
    chain_w = Window.partitionBy("symbol").orderBy("_stretch")
    chained = (
        local.withColumn("_prev_last", F.lag("_last_t").over(chain_w))
        .withColumn("_new", (F.col("_prev_last").isNull()
                             | (F.col("_first_t") - F.col("_prev_last") >= gap_us)).cast("int"))
        .withColumn("_session", F.sum("_new").over(chain_w.rowsBetween(Window.unboundedPreceding, 0)))
    )
    merged = chained.groupBy("symbol", "_session").agg(
        F.timestamp_micros(F.min("_first_t")).alias("window_start"),
        F.timestamp_micros(F.max("_last_t") + F.lit(gap_us)).alias("window_end"),
        *_merged_partials(),
    )
    return finish_candles(merged, threshold)


def candle_json(candle_rows: DataFrame) -> Column:
    """The candle record as JSON text: eleven fields in a fixed order."""
    return F.to_json(F.struct(
        "symbol", "window", "open", "high", "low", "close", "avg_price",
        "volume", "tick_count", "spread_pct", "alert",
    ))


def candle_json_rows(candle_rows: DataFrame) -> DataFrame:
    """symbol, window_start and the candle's JSON record."""
    return candle_rows.select("symbol", "window_start", candle_json(candle_rows).alias("json"))


_LINE_NUMBERS = ["open", "high", "low", "close", "avg_price", "spread_pct"]


def candle_message_rows(candle_rows: DataFrame) -> DataFrame:
    """symbol, window_start and the candle's one-line log message:
    ``<prefix> | <symbol> | Window: <window> | O:.. H:.. L:.. C:.. | Avg:.. |
    Vol:.. | Spread:..%`` with prefix ALERT or CANDLE and numbers as Python
    writes them."""
    texts = with_python_float_text(candle_rows, {c: f"_{c}_text" for c in _LINE_NUMBERS})

    def num(c: str) -> Column:
        return F.col(f"_{c}_text")

    prefix = F.when(F.col("alert"), F.lit("🚨 ALERT")).otherwise(F.lit("📊 CANDLE"))
    line = F.concat(
        prefix, F.lit(" | "), F.col("symbol"), F.lit(" | Window: "), F.col("window"),
        F.lit(" | O:"), num("open"), F.lit(" H:"), num("high"), F.lit(" L:"), num("low"),
        F.lit(" C:"), num("close"), F.lit(" | Avg:"), num("avg_price"),
        F.lit(" | Vol:"), F.col("volume").cast("string"),
        F.lit(" | Spread:"), num("spread_pct"), F.lit("%"),
    )
    return texts.select("symbol", "window_start", line.alias("line"))


def alert_messages(candle_rows: DataFrame) -> DataFrame:
    """Keyed JSON messages for the alerting candles only."""
    alerts = candle_rows.where(F.col("alert"))
    return alerts.select(
        "symbol", "window_start",
        F.col("symbol").cast("binary").alias("key"),
        candle_json(alerts).cast("binary").alias("value"),
    )
