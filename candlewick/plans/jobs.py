"""Jobs over a folder of tables: each is ``(spark, data_dir) -> DataFrame``.

``data_dir`` holds ``tick_messages.parquet``, ``raw_ticks.parquet``,
``trade_prints.parquet`` and ``instruments.parquet``. Batch jobs return a lazy
DataFrame (``closed_candles`` stores partial candles first); stream jobs run their stream to completion over everything present
(``availableNow``) in a fresh run folder under ``spark.checkpoint.dir`` and
return what the sink holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from candlewick.operators import candles as C
from candlewick.operators import dedup as D
from candlewick.operators import inspect as I
from candlewick.operators import late as L
from candlewick.operators import messages as M
from candlewick.operators import publish as P
from candlewick.operators import quality as Q
from candlewick.operators.spikes import price_spikes as price_spikes_of
from candlewick.functions.payload import arrival_key
from candlewick.plans.workspace import new_run_dir
from candlewick.schemas import CANDLE
from candlewick.sources import tables

# ---------------------------------------------------------------- inputs


def spread(df: DataFrame) -> DataFrame:
    """Spread messages that have fewer splits than the cluster has cores.

    A file with one row group is read by one task. Parsing JSON is the CPU-heavy
    part, so a small round-robin shuffle first lets every core parse. Inputs
    already split at least that finely (any large table) are left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(tables.tick_messages(spark, data_dir))


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.raw_ticks(spark, data_dir)


def prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.trade_prints(spark, data_dir)


def listed_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.instruments(spark, data_dir).select("symbol")


# ------------------------------------------------------- candles from the raw table


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-minute OHLCV candles per symbol from the raw table, with alerts."""
    return C.candles(C.ticks_from_raw(raw(spark, data_dir)))


def minute_candle_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mergeable one-minute partial candles with price sums and arrival lineage."""
    return C.partials_output(C.candle_partials(C.ticks_from_raw(raw(spark, data_dir))))


def hour_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hour candles computed directly from the raw table."""
    return C.candles(C.ticks_from_raw(raw(spark, data_dir)), "1 hour")


def hour_candles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly candles rolled up from minute partials."""
    return C.rollup_candles(C.candle_partials(C.ticks_from_raw(raw(spark, data_dir))), "1 hour")


def day_candles_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily candles rolled up from minute partials."""
    return C.rollup_candles(C.candle_partials(C.ticks_from_raw(raw(spark, data_dir))), "1 day")


def session_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candles over activity sessions closed by five quiet minutes."""
    return C.session_candles(C.ticks_from_raw(raw(spark, data_dir)))


def alert_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON messages for the alerting minute candles of the raw table."""
    return C.alert_messages(minute_candles(spark, data_dir))


# ---------------------------------------------------- candles from topic messages


def message_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles straight from topic messages, payload time with broker fallback."""
    return C.candles(C.ticks_from_messages(messages(spark, data_dir)))


def closed_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message candles a 10-second watermark has closed.

    The partial candles are stored first: their latest event time is needed before any candle can be
    judged, and the messages are parsed only once.
    """
    path = f"{new_run_dir(spark, 'closed_candles')}/partials"
    C.candle_partials(C.ticks_from_messages(messages(spark, data_dir)), latest_time=True).write.parquet(path)
    partials = spark.read.parquet(path)
    return C.closed_candles(C.finish_candles(partials), partials)


def event_order_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles whose open and close follow event time."""
    return C.candles(C.ticks_from_messages(messages(spark, data_dir)), order_by_event_time=True)


def broker_time_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles windowed by the broker timestamp."""
    return C.candles(C.ticks_from_messages(messages(spark, data_dir), broker_time_only=True))


def dedup_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles over first arrivals only, so redeliveries count once."""
    kept = D.first_arrivals(M.distinct_messages(messages(spark, data_dir)))
    ticks = (M.with_event_time(kept)
             .where(M.usable_tick(F.col("symbol"), F.col("price"), F.col("volume")))
             .select("symbol", "price", "volume", "event_time",
                     arrival_key(F.col("timestamp"), F.col("partition"), F.col("offset")).alias("arrival")))
    return C.candles(ticks)


def candle_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message candle as its JSON record."""
    return C.candle_json_rows(message_candles(spark, data_dir))


def candle_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each message candle as its one-line ALERT / CANDLE log message."""
    return C.candle_message_rows(message_candles(spark, data_dir))


def late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticks a 10-second watermark would drop, taken in arrival order."""
    return L.late_ticks(messages(spark, data_dir))


def candle_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minute candles that late ticks change or add, with what the candle stream made of them."""
    return C.restated_candles(L.with_lateness(C.ticks_from_messages(messages(spark, data_dir), keep_broker_time=True)))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticks priced more than 3 % above the average of their symbol and minute."""
    return price_spikes_of(C.ticks_from_messages(messages(spark, data_dir)))


# ------------------------------------------------------------------ messages


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.decode_messages(messages(spark, data_dir))


def tick_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.parsed_ticks(messages(spark, data_dir))


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.raw_rows(messages(spark, data_dir))


def malformed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.malformed_ticks(messages(spark, data_dir))


def tick_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.tick_event_times(messages(spark, data_dir))


def symbol_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.symbol_partitions(messages(spark, data_dir))


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.tick_dedup(messages(spark, data_dir))


def tick_dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.tick_dedup_log(messages(spark, data_dir))


LINES = ("mkt.line.a", "mkt.line.b")


def line_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """What one of the two redundant topics lost or delivered differently."""
    return D.reconcile(spread(tables.read_table(spark, data_dir, "line_messages")), *LINES)


# ------------------------------------------------------------------- quality


def _checks(spark: SparkSession, data_dir: str, positions: range | None = None) -> DataFrame:
    suite = Q.default_suite()
    if positions is not None:
        suite = [c for c in suite if c.position in positions]
    return Q.check_results(tables.as_stored(spark, data_dir, "raw_ticks"), listed_symbols(spark, data_dir), suite)


def quality_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(1, 9))


def quality_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(9, 13))


def quality_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(13, 16))


def quality_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(16, 18))


def quality_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(18, 19))


def quality_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(19, 20))


def quality_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir, range(20, 21))


def quality_check_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return _checks(spark, data_dir)


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.summarize(_checks(spark, data_dir))


def raw_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suite's summary row; see :func:`run_gate` for the exit status."""
    return quality_summary(spark, data_dir)


def message_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The suite's summary over raw rows built from freshly parsed messages."""
    rows = M.raw_rows(messages(spark, data_dir))
    return Q.summarize(Q.check_results(rows, listed_symbols(spark, data_dir)))


def gated_minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles only when the raw table passes the gate; no rows otherwise.

    The gate is evaluated first (one small summary row is read); candles are
    planned only after it passed.
    """
    try:
        Q.gate(quality_summary(spark, data_dir))
    except Q.QualityGateFailed:
        return spark.createDataFrame([], CANDLE)
    return minute_candles(spark, data_dir)


def quarantine_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw row's identity with the reasons it is quarantined (empty = clean)."""
    tagged = Q.quarantine_reasons(raw(spark, data_dir), listed_symbols(spark, data_dir))
    return tagged.select("kafka_partition", "kafka_offset", "ingestion_timestamp", "reasons")


def quality_unique_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.unique_estimate(raw(spark, data_dir))


# ------------------------------------------------------------------- inspect


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.row_count(tables.raw_ticks(spark, data_dir))


def raw_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.schema_rows(tables.as_stored(spark, data_dir, "raw_ticks"))


def raw_inspect(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.preview(raw(spark, data_dir))


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.ingest_latency(raw(spark, data_dir))


def raw_offset_replays(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.offset_replays(raw(spark, data_dir))


def event_id_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.event_id_consistency(raw(spark, data_dir))


def tick_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """The events that were delivered again with another price or volume."""
    return D.corrections(raw(spark, data_dir))


def raw_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw table with newly parsed message rows appended, nothing changed."""
    return tables.raw_ticks(spark, data_dir).unionByName(M.raw_rows(tables.tick_messages(spark, data_dir)))


# ---------------------------------------------------------------- publishing


def ticks_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.shape_ticks(prints(spark, data_dir))


def tick_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.publish_prints(prints(spark, data_dir))


def tick_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published prints parsed back: print_id with the five parsed fields."""
    published = P.publish_prints(prints(spark, data_dir))
    parsed = M.with_tick(published.select("print_id", "value", "key", "topic"))
    return parsed.select("print_id", "symbol", "price", "volume",
                         F.col("source_timestamp").alias("timestamp"), "event_id")


def ticks_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.encode_raw(raw(spark, data_dir))


def run_gate(spark: SparkSession, data_dir: str) -> int:
    """Exit status of the raw-table gate: 0 on pass, 1 on failure."""
    return Q.gate_exit_status(quality_summary(spark, data_dir))

