"""Jobs that keep cleaned tables: Silver ticks, the quarantine beside them, and Gold daily prices.

The writers add to tables that callers name and change no row in them, so running them again on the same
raw table adds nothing. The jobs run them once into a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F

from candlewick.operators import candles as C, silver as S
from candlewick.plans.workspace import new_run_dir
from candlewick.sources import tables


def existing(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame | None:
    """The table at ``path``, or None if there is none yet."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "DELTA_TABLE_NOT_FOUND", "DELTA_PATH_DOES_NOT_EXIST"):
            return None
        raise


def add_new(rows: DataFrame, path: str, key: list[str], fmt: str = "parquet") -> None:
    """Append the rows whose ``key`` the table at ``path`` does not hold yet."""
    before = existing(rows.sparkSession, path, fmt)
    if before is not None:
        rows = rows.join(before.select(*key), key, "left_anti")
    rows.write.format(fmt).mode("append").save(path)


def write_silver(raw: DataFrame, listed: DataFrame, silver_path: str, quarantine_path: str, fmt: str = "parquet") -> None:
    """Bring the Silver table and its quarantine up to date with a raw table, which stays as it is.

    A raw table only grows, and rows land in order of arrival, so a tick that is in Silver stays the first
    of its event.
    """
    judged = S.judged_messages(raw, listed)
    add_new(S.silver_ticks(judged), silver_path, ["event_id"], fmt)
    kept_out = judged.where(F.size("reasons") > 0).select(*raw.columns, "reasons")
    add_new(kept_out, quarantine_path, ["kafka_partition", "kafka_offset"], fmt)


def repair_silver(raw: DataFrame, listed: DataFrame, silver_path: str, repaired_path: str, fmt: str = "parquet") -> None:
    """Add quarantined ticks with a misspelt symbol to the Silver table, and list them in a table of their own.

    The list is written first. If the run fails between the two, the next one adds to Silver what is listed.
    """
    spark = raw.sparkSession
    repaired = S.repaired_ticks(S.judged_messages(raw, listed), listed)
    add_new(repaired.join(existing(spark, silver_path, fmt).select("event_id"), "event_id", "left_anti"), repaired_path, ["event_id"], fmt)
    add_new(existing(spark, repaired_path, fmt).select(*S.SILVER_COLUMNS), silver_path, ["event_id"], fmt)


def _silver_run(spark: SparkSession, data_dir: str, name: str) -> tuple[str, DataFrame]:
    run = new_run_dir(spark, name)
    write_silver(tables.raw_ticks(spark, data_dir), tables.instruments(spark, data_dir).select("symbol"), f"{run}/silver", f"{run}/quarantine")
    return run, spark.read.parquet(f"{run}/silver")


def silver_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Silver table: valid ticks of listed instruments, each event once, with a typed event time."""
    return _silver_run(spark, data_dir, "silver")[1]


def quarantine_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ticks that come back from quarantine because only their symbol is misspelt."""
    run, _ = _silver_run(spark, data_dir, "repair")
    repair_silver(tables.raw_ticks(spark, data_dir), tables.instruments(spark, data_dir).select("symbol"), f"{run}/silver", f"{run}/repaired")
    return spark.read.parquet(f"{run}/repaired")


def gold_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Gold table: daily prices of each instrument with the change from the day before."""
    run, silver = _silver_run(spark, data_dir, "gold")
    S.daily_prices(silver, tables.instruments(spark, data_dir)).write.parquet(f"{run}/gold")
    return spark.read.parquet(f"{run}/gold")


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the 15-minute returns of each two instruments go together."""
    run, silver = _silver_run(spark, data_dir, "correlations")
    S.return_correlations(silver).write.parquet(f"{run}/correlations")
    return spark.read.parquet(f"{run}/correlations")


RUN_HOURS = 6


def refresh_candles(landed: DataFrame, table_dir: str, run: int) -> None:
    """Add what landed in one interval of RUN_HOURS to the stored minute candles; ``run`` numbers the interval.

    A run writes the partial candles of its own rows, and the messages they came in. Messages of earlier
    runs are left out, so what lands again changes nothing. Nothing of an earlier run is rewritten, and a
    run that failed or is repeated replaces its own files only.
    """
    spark, key = landed.sparkSession, ["kafka_partition", "kafka_offset"]
    seen = existing(spark, f"{table_dir}/messages")
    if seen is not None:
        landed = landed.join(seen.where(F.col("run") < run).select(*key), key, "left_anti")
    C.candle_partials(C.ticks_from_raw(landed)).write.mode("overwrite").parquet(f"{table_dir}/partials/run={run}")
    landed.select(*key).distinct().write.mode("overwrite").parquet(f"{table_dir}/messages/run={run}")


def refreshed_candles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored minute candles: the partial candles of all runs, merged."""
    return C.merged_candles(spark.read.parquet(f"{table_dir}/partials"), RUN_HOURS)


def candle_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minute candles kept current by a run for each six hours in which raw rows landed."""
    raw, table = tables.raw_ticks(spark, data_dir), f"{new_run_dir(spark, 'candle_refresh')}/candles"
    run = F.floor(F.unix_micros("ingestion_timestamp") / F.lit(RUN_HOURS * 3_600_000_000))
    for row in raw.select(run.alias("run")).distinct().orderBy("run").collect():
        lower, upper = (F.timestamp_micros(F.lit((row.run + i) * RUN_HOURS * 3_600_000_000)) for i in (0, 1))
        refresh_candles(raw.where((F.col("ingestion_timestamp") >= lower) & (F.col("ingestion_timestamp") < upper)), table, row.run)
    return refreshed_candles(spark, table)
