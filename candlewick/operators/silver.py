"""Cleaned tables: Silver ticks, each event once and valid, and Gold daily prices built from them."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.functions.payload import arrival_key
from candlewick.functions.timetext import iso_instant
from candlewick.operators.candles import raw_messages
from candlewick.operators.joins import join_small
from candlewick.operators.quality import quarantine_reasons

SILVER_COLUMNS = ["event_id", "symbol", "price", "volume", "event_time", "kafka_partition", "kafka_offset", "ingestion_timestamp"]
UNREADABLE_TIME = "time_unreadable"


def judged_messages(raw: DataFrame, listed: DataFrame) -> DataFrame:
    """Each message of a raw table once, with its event_time and the reasons that keep it out of Silver: those
    of the quarantine, and a source_timestamp that names no instant."""
    judged = quarantine_reasons(raw_messages(raw), listed).withColumn("event_time", iso_instant(F.col("source_timestamp")))
    unreadable = F.when(F.col("event_time").isNull(), F.array(F.lit(UNREADABLE_TIME))).otherwise(F.array().cast("array<string>"))
    return judged.withColumn("reasons", F.concat("reasons", unreadable))


def first_events(messages: DataFrame) -> DataFrame:
    """The first message of each event_id by arrival in the raw table."""
    order = arrival_key(F.col("ingestion_timestamp"), F.col("kafka_partition"), F.col("kafka_offset"))
    place = F.row_number().over(Window.partitionBy("event_id").orderBy("_arrival"))
    return messages.withColumn("_arrival", order).withColumn("_place", place).where(F.col("_place") == 1).drop("_arrival", "_place")


def silver_ticks(judged: DataFrame) -> DataFrame:
    """Clean ticks, each event once: the first clean message by arrival stands."""
    return first_events(judged.where(F.size("reasons") == 0)).select(*SILVER_COLUMNS)


def _plain_symbol(sent: Column) -> Column:
    """A symbol in Unicode normal form NFKC, without outer white space and in upper case. Spark has no function
    for normal forms; only the few rows with an unknown symbol come here."""
    def plain(sent: pd.Series) -> pd.Series:
        return sent.map(lambda text: unicodedata.normalize("NFKC", text).strip().upper(), na_action="ignore")

    return F.pandas_udf(plain, "string")(sent)


def repaired_ticks(judged: DataFrame, listed: DataFrame) -> DataFrame:
    """Ticks kept out of Silver by nothing but a misspelt symbol, under the listed symbol that is meant.

    Letter case, full-width letters and white space at either end are misspellings; anything else, such as a
    suffix, is not repaired. sent_symbol is the text as sent.
    """
    only_symbol = judged.where(F.col("reasons") == F.array(F.lit("symbol_unknown"))).withColumnRenamed("symbol", "sent_symbol")
    meant = only_symbol.withColumn("symbol", _plain_symbol(F.col("sent_symbol")))
    known = listed.select(F.col(listed.columns[0]).alias("symbol")).where("symbol is not null").distinct()
    return first_events(join_small(meant, known, "symbol", "inner")).select(*SILVER_COLUMNS[:2], "sent_symbol", *SILVER_COLUMNS[2:])


def _time_order() -> Column:
    """Of ticks at the same time, the first to arrive comes first."""
    return F.struct("event_time", "ingestion_timestamp", "kafka_partition", "kafka_offset")


def return_correlations(silver: DataFrame, minutes: int = 15, least: int = 3) -> DataFrame:
    """The Pearson correlation of the returns of each two instruments over their common intervals, at least ``least``.

    A return is an interval's last price against that of the interval directly before. Pairs are formed
    within an interval, where each instrument has one row, so their number depends on the instruments and
    the time covered, not on the ticks. The correlation is null where either side's returns are constant.
    """
    interval = F.floor(F.unix_micros("event_time") / F.lit(minutes * 60_000_000))
    before = Window.partitionBy("symbol").orderBy("interval")
    returns = (silver.groupBy("symbol", interval.alias("interval")).agg(F.max_by("price", _time_order()).alias("close"))
               .withColumn("back", F.col("interval") - F.lag("interval").over(before))
               .withColumn("change", F.col("close") / F.lag("close").over(before) - 1).where("back = 1"))
    a, b = (returns.select("interval", F.col("symbol").alias(f"symbol_{side}"), F.col("change").alias(side)) for side in "ab")
    moves = [F.max(side) - F.min(side) > 1e-12 for side in "ab"]
    return (a.join(b, "interval").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b")
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.when(moves[0] & moves[1], F.covar_pop("a", "b") / (F.stddev_pop("a") * F.stddev_pop("b"))).alias("correlation"))
            .where(F.col("intervals") >= least))


def daily_prices(silver: DataFrame, instruments: DataFrame) -> DataFrame:
    """Prices per instrument and UTC day from Silver ticks: open and close by event time, extremes, volume, the
    volume-weighted price, and the change from the latest earlier day with a tick, however long ago.

    Ticks are reduced map-side; only the daily rows of a symbol are ordered to look back.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("event_time") / F.lit(86_400_000_000)).cast("int"))
    order = _time_order()
    days = (silver.groupBy("symbol", day.alias("day")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.sum(F.col("volume").cast("long")).alias("volume"), F.count(F.lit(1)).alias("tick_count"),
        F.sum(F.col("price") * F.col("volume")).alias("_value")))
    days = (days.withColumn("vwap", F.when(F.col("volume") != 0, F.col("_value") / F.col("volume")))
            .withColumn("prev_close", F.lag("close").over(Window.partitionBy("symbol").orderBy("day")))
            .withColumn("change_pct", (F.col("close") - F.col("prev_close")) / F.col("prev_close") * 100))
    named = join_small(days, instruments.select("symbol", "name", "asset_class", "exchange", "currency"), "symbol", "inner")
    return named.select("symbol", "day", "name", "asset_class", "exchange", "currency", "open", "high", "low", "close",
                        "volume", "tick_count", "vwap", "prev_close", "change_pct")
