"""Command line: ``python -m candlewick <command> <data_dir> [options]``.

Batch jobs print their result (``--show N`` rows) or write it (``--out``).

``inspect``, ``gate``, ``gated-candles`` and ``split`` read the raw table of ``data_dir``, or the one at
``--raw`` in ``--format`` (parquet, or delta where Delta Lake is installed). Commands with a gate exit with
status 1 when it fails, and then write nothing.

``ingest``, ``candles``, ``alerts``, ``consume``, ``prices`` and ``publish`` are streams. They run once over
what is present (``--once``) or every 10 seconds until stopped. With ``--brokers`` and ``--topic`` they read
messages from a topic instead of the files in ``data_dir``; ``publish`` and ``alerts`` write to the one that
``--to-topic`` names. Topics need Spark's Kafka connector.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators import candles as C, inspect as I, quality as Q
from candlewick.plans import jobs, lake, streams, writers
from candlewick.sources import tables
from candlewick.sources.streams import kafka_message_stream, kafka_messages, kafka_sink_options, message_stream, print_stream
from candlewick.streaming.candles import candle_stream
from candlewick.streaming.dedup import not_tick_messages, start_first_arrivals
from candlewick.streaming.ingest import start_raw_ingest, start_writer, state_on_disk
from candlewick.streaming.prices import start_price_table
from candlewick.streaming.publish import publish_stream

GATED_JOBS = {"raw_quality_gate", "message_quality_gate"}


def _session(app: str) -> SparkSession:
    return (SparkSession.builder.appName(app)
            .config("spark.ui.enabled", "false")
            .config("spark.sql.adaptive.enabled", "true")
            .config("spark.sql.adaptive.skewJoin.enabled", "true")
            .getOrCreate())


def _raw(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.raw:
        return tables.read_raw_table(spark, args.raw, args.format)
    return tables.as_stored(spark, args.data_dir, "raw_ticks")


def _table_command(spark: SparkSession, args: argparse.Namespace) -> int | None:
    """Run a command on tables; None if there is no such command."""
    if args.command == "inspect":
        raw = _raw(spark, args)
        print(f"rows: {I.row_count(raw).first().row_count}")
        raw.printSchema()
        I.preview(raw).show(10, truncate=False)
        return 0
    if args.command == "gate":
        row = Q.summarize(Q.check_results(_raw(spark, args), jobs.listed_symbols(spark, args.data_dir))).first()
        print(row)
        return 0 if row.overall_pass else 1
    if args.command in ("gated-candles", "gated_minute_candles"):
        raw, listed = _raw(spark, args), jobs.listed_symbols(spark, args.data_dir)
        if args.out:
            return writers.write_gated_candles(raw, listed, args.out)
        status = Q.gate_exit_status(Q.summarize(Q.check_results(raw, listed)))
        if status == 0:
            C.candles(C.ticks_from_raw(raw)).show(args.show, truncate=False)
        return status
    if args.command == "split":
        writers.write_quarantine_split(_raw(spark, args), jobs.listed_symbols(spark, args.data_dir), f"{args.out}/clean", f"{args.out}/quarantined")
        return 0
    if args.command == "silver":
        lake.write_silver(_raw(spark, args), jobs.listed_symbols(spark, args.data_dir), f"{args.out}/silver", f"{args.out}/quarantine", args.format)
        return 0
    if args.command == "append":
        writers.append_raw(tables.tick_messages(spark, args.data_dir), args.out, args.format)
        return 0
    if args.command == "publish-once":
        writers.publish_to_topic(jobs.tick_publish(spark, args.data_dir), args.brokers, args.to_topic)
        return 0
    return None


def _messages(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.topic:
        return kafka_message_stream(spark, args.brokers, args.topic)
    return message_stream(spark, args.data_dir, None)


def _streams(spark: SparkSession, args: argparse.Namespace) -> list[StreamingQuery]:
    """Start the streams of a command; none if there is no such command."""
    once = {"available_now": args.once}

    def published(frame: DataFrame) -> StreamingQuery:
        if args.to_topic:
            return start_writer(kafka_messages(frame), None, args.checkpoint, fmt="kafka", options=kafka_sink_options(args.brokers, args.to_topic), **once)
        return start_writer(frame, args.out, args.checkpoint, **once)

    if args.command == "ingest":
        return [start_raw_ingest(_messages(spark, args), args.out, args.checkpoint, fmt=args.format, **once)]
    if args.command == "candles":
        frame = candle_stream(_messages(spark, args))
        if args.console:
            return [start_writer(frame, None, args.checkpoint, fmt="console", **once)]
        return [start_writer(frame, args.out, args.checkpoint, fmt="json", **once)]
    if args.command == "alerts":
        return [published(C.alert_messages(candle_stream(_messages(spark, args))))]
    if args.command == "publish":
        with state_on_disk(spark):
            return [published(publish_stream(print_stream(spark, args.data_dir, None)))]
    if args.command == "prices":
        return [start_price_table(_messages(spark, args), args.out, args.checkpoint, **once)]
    if args.command == "consume":
        return [start_writer(not_tick_messages(_messages(spark, args)), f"{args.out}/not_ticks", f"{args.checkpoint}/not_ticks", **once),
                start_first_arrivals(_messages(spark, args), f"{args.out}/processed", f"{args.checkpoint}/first_arrivals", **once)]
    return []


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="candlewick")
    parser.add_argument("command", help="a job (e.g. minute_candles), or inspect, gate, gated-candles, split, silver, append, publish-once, "
                                        "ingest, candles, alerts, consume, prices, publish")
    parser.add_argument("data_dir", help="folder holding the tick tables, or the files that a stream reads")
    parser.add_argument("--out", help="folder to write the result to")
    parser.add_argument("--raw", help="path of the raw table, if it is not in data_dir")
    parser.add_argument("--format", default="parquet", help="format of the raw table, and of the tables that silver writes")
    parser.add_argument("--checkpoint", help="checkpoint folder for streams")
    parser.add_argument("--once", action="store_true", help="process what is present, then stop")
    parser.add_argument("--console", action="store_true", help="print candles as their windows close")
    parser.add_argument("--brokers", help="addresses of the brokers, comma-separated")
    parser.add_argument("--topic", help="topic to read messages from")
    parser.add_argument("--to-topic", help="topic to write messages to")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    if (args.topic or args.to_topic) and not args.brokers:
        parser.error("a topic needs --brokers")
    spark = _session(f"candlewick-{args.command}")

    status = _table_command(spark, args)
    if status is not None:
        return status
    if queries := _streams(spark, args):
        for query in queries:
            query.awaitTermination()
        return 0
    job = next((found for module in (jobs, streams, lake) if (found := getattr(module, args.command, None))), None)
    if job is None:
        parser.error(f"unknown command {args.command}")
    result = job(spark, args.data_dir)
    if args.command in GATED_JOBS:
        result = result.cache()
        if not result.first().overall_pass:
            result.show(truncate=False)
            return 1
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
