"""Declared schemas of the tables and records the pipelines read and write.

Schemas are always declared, never inferred: a message payload that does not
fit simply yields nulls instead of changing a column type.
"""

from pyspark.sql import types as T

# Message envelope as a broker export or Spark's Kafka source delivers it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# The five fields of a JSON tick payload.
TICK = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("event_id", T.StringType()),
])
TICK_FIELDS = [f.name for f in TICK.fields]

# The append-only raw table: parsed tick fields plus message lineage.
RAW = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("volume", T.IntegerType()),
    T.StructField("source_timestamp", T.StringType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("ingestion_timestamp", T.TimestampType()),
])
RAW_COLUMNS = [f.name for f in RAW.fields]

TRADE_PRINT = T.StructType([
    T.StructField("print_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_time", T.TimestampType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("size", T.IntegerType()),
    T.StructField("venue", T.StringType()),
    T.StructField("conditions", T.ArrayType(T.StringType())),
])

INSTRUMENT = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("asset_class", T.StringType()),
    T.StructField("exchange", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("tick_size", T.DoubleType()),
    T.StructField("lot_size", T.IntegerType()),
    T.StructField("listed_on", T.DateType()),
    T.StructField("delisted_on", T.DateType()),
    T.StructField("is_active", T.BooleanType()),
])

# A finished candle, in output column order.
CANDLE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("window", T.StringType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("avg_price", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("tick_count", T.LongType()),
    T.StructField("spread_pct", T.DoubleType()),
    T.StructField("alert", T.BooleanType()),
])
CANDLE_COLUMNS = [f.name for f in CANDLE.fields]

# One row per quality check.
CHECK_RESULT = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("expectation_type", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("success", T.BooleanType()),
    T.StructField("unexpected_count", T.LongType()),
])

QUALITY_SUMMARY = T.StructType([
    T.StructField("total_checks", T.LongType()),
    T.StructField("passed", T.LongType()),
    T.StructField("failed", T.LongType()),
    T.StructField("success_rate", T.DoubleType()),
    T.StructField("overall_pass", T.BooleanType()),
    T.StructField("failed_checks", T.ArrayType(T.StringType())),
])
