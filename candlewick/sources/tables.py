"""Batch readers for the tick tables.

Each table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder given by the caller. Reads use the declared schema, so column pruning
and filter push-down reach the Parquet scan and no schema is inferred.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from candlewick.schemas import ENVELOPE, INSTRUMENT, RAW, TRADE_PRINT

SCHEMAS: dict[str, StructType] = {
    "tick_messages": ENVELOPE,
    "line_messages": ENVELOPE,
    "raw_ticks": RAW,
    "trade_prints": TRADE_PRINT,
    "instruments": INSTRUMENT,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    schema = schema or SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` with the columns and types that its files have, for checks of the schema itself."""
    return spark.read.parquet(table_path(data_dir, name))


def tick_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tick_messages")


def raw_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_ticks")


def trade_prints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trade_prints")


def instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "instruments")


def read_raw_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The raw table at ``path`` in ``fmt`` (``parquet``, or ``delta`` where installed), with its own columns and types."""
    return spark.read.format(fmt).load(path)
