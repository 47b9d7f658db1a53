"""Inspection of the raw table: counts, schema, preview, replays, latency and
the consistency of event ids with their ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from candlewick.functions.timetext import iso_instant
from candlewick.operators.candles import raw_messages


def row_count(raw: DataFrame) -> DataFrame:
    """One row: row_count, every row counted."""
    return raw.agg(F.count(F.lit(1)).alias("row_count"))


def schema_rows(df: DataFrame) -> DataFrame:
    """The schema as rows: position (from 1), column_name, data_type, nullable.

    Decided from the schema alone; no row is read.
    """
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean")


def preview(raw: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows ordered by partition, offset, ingestion time and then
    the remaining columns, ascending with nulls first: a repeatable preview.
    Spark plans this as a per-task top-n merged on the driver (n rows each)."""
    lead = ["kafka_partition", "kafka_offset", "ingestion_timestamp"]
    order = lead + [c for c in raw.columns if c not in lead]
    return raw.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def offset_replays(raw: DataFrame) -> DataFrame:
    """Messages landed more than once: per (kafka_partition, kafka_offset) held
    by several rows, the copies, distinct landings and first and last landing.

    The table is hash-partitioned once on (partition, offset); both the
    per-landing and the per-message aggregation reuse that partitioning, so a
    single shuffle serves both.
    """
    per_landing = (raw.repartition("kafka_partition", "kafka_offset")
                   .groupBy("kafka_partition", "kafka_offset", "ingestion_timestamp")
                   .agg(F.count(F.lit(1)).alias("_n")))
    return (per_landing.groupBy("kafka_partition", "kafka_offset").agg(
        F.sum("_n").alias("copies"),
        F.count(F.lit(1)).alias("landings"),
        F.min("ingestion_timestamp").alias("first_ingestion"),
        F.max("ingestion_timestamp").alias("last_ingestion"),
    ).where(F.col("copies") > 1))


def ingest_latency(raw: DataFrame) -> DataFrame:
    """Per symbol: ticks and the smallest, mean and largest latency in ms from
    the tick's event time to its first landing in the raw table.

    Latencies are summed as exact integer microseconds, so the mean does not
    depend on the order in which partial sums meet.
    """
    msgs = raw_messages(raw).withColumn("_event", iso_instant(F.col("source_timestamp")))
    lat = F.unix_micros("ingestion_timestamp") - F.unix_micros("_event")
    return (msgs.where(F.col("symbol").isNotNull() & F.col("_event").isNotNull())
            .withColumn("_lat", lat)
            .groupBy("symbol").agg(
                F.count(F.lit(1)).alias("ticks"),
                (F.min("_lat") / F.lit(1000.0)).alias("min_latency_ms"),
                (F.sum("_lat") / F.count(F.lit(1)) / F.lit(1000.0)).alias("avg_latency_ms"),
                (F.max("_lat") / F.lit(1000.0)).alias("max_latency_ms"),
            ))


def event_id_consistency(raw: DataFrame) -> DataFrame:
    """Per distinct message with an event id: the id split at its last '-'
    into symbol and epoch microseconds, and whether each part matches the
    tick's symbol and parsed event time."""
    msgs = raw_messages(raw).where(F.col("event_id").isNotNull())
    id_symbol = F.when(F.col("event_id").contains("-"),
                       F.regexp_extract("event_id", r"(?s)^(.*)-[^-]*\z", 1))
    digits = F.regexp_extract("event_id", r"-([^-]*)\z", 1)
    id_micros = F.when(F.col("event_id").contains("-") & digits.rlike(r"^[0-9]+\z"), digits.try_cast("bigint"))
    event = iso_instant(F.col("source_timestamp"))
    return msgs.select(
        "kafka_partition", "kafka_offset", "event_id",
        id_symbol.alias("id_symbol"), id_micros.alias("id_micros"),
        F.coalesce(id_symbol == F.col("symbol"), F.lit(False)).alias("matches_symbol"),
        F.coalesce(id_micros == F.unix_micros(event), F.lit(False)).alias("matches_time"),
    )
