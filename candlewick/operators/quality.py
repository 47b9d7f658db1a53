"""Data-quality suite for the raw table, its summary and the gate.

The default suite has twenty checks, in this order: each of the eight raw
columns exists (1-8); symbol, price, volume and event_id hold no nulls, NaN
counting as null (9-12); symbol is text, price floating point and volume
integral (13-15); prices lie in [1, 10000] and volumes in [0, 1000000]
(16-17); symbols are listed instruments (18); event ids are unique (19); the
table holds between 1 and 10,000,000 rows (20).

Schema checks are decided from the schema alone. All value checks share one
scan and one aggregation whose partial phase runs map-side; the uniqueness
check needs its own aggregation by event id (a shuffle of the ids only).
A check on a missing column fails with a null count instead of raising.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from candlewick.functions.numeric import round_binary
from candlewick.operators.joins import join_small
from candlewick.schemas import CHECK_RESULT, QUALITY_SUMMARY

EXISTS = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
OF_TYPE = "expect_column_values_to_be_of_type"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
UNIQUE = "expect_column_values_to_be_unique"
ROW_COUNT = "expect_table_row_count_to_be_between"

TYPE_FAMILIES = {
    "str": (T.StringType, T.CharType, T.VarcharType),
    "float": (T.FloatType, T.DoubleType),
    "int": (T.ByteType, T.ShortType, T.IntegerType, T.LongType),
}


@dataclass(frozen=True)
class Check:
    """One expectation. ``params``: type family, (min, max) bounds, or nothing."""

    position: int
    expectation_type: str
    column: str | None
    params: tuple = field(default=())


RAW_REQUIRED_COLUMNS = ["symbol", "price", "volume", "event_id", "source_timestamp",
                        "ingestion_timestamp", "kafka_partition", "kafka_offset"]


def default_suite() -> list[Check]:
    """The twenty checks of the raw-table suite, in position order."""
    checks = [Check(i + 1, EXISTS, c) for i, c in enumerate(RAW_REQUIRED_COLUMNS)]
    checks += [Check(9 + i, NOT_NULL, c) for i, c in enumerate(["symbol", "price", "volume", "event_id"])]
    checks += [Check(13, OF_TYPE, "symbol", ("str",)), Check(14, OF_TYPE, "price", ("float",)),
               Check(15, OF_TYPE, "volume", ("int",))]
    checks += [Check(16, BETWEEN, "price", (1.0, 10000.0)), Check(17, BETWEEN, "volume", (0, 1000000))]
    checks += [Check(18, IN_SET, "symbol"), Check(19, UNIQUE, "event_id"),
               Check(20, ROW_COUNT, None, (1, 10_000_000))]
    return checks


def _is_float(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))


def _missing_value(c: Column, floating: bool) -> Column:
    return c.isNull() | F.isnan(c) if floating else c.isNull()


def _present_value(c: Column, floating: bool) -> Column:
    return c.isNotNull() & ~F.isnan(c) if floating else c.isNotNull()


def _result_row(check: Check, success: Column, count: Column) -> Column:
    return F.struct(
        F.lit(check.position).cast("int").alias("position"),
        F.lit(check.expectation_type).alias("expectation_type"),
        F.lit(check.column).cast("string").alias("column_name"),
        success.cast("boolean").alias("success"),
        count.cast("long").alias("unexpected_count"),
    )


def check_results(raw: DataFrame, allowed_symbols: DataFrame | None = None,
                  suite: list[Check] | None = None) -> DataFrame:
    """One row per check: position, expectation_type, column_name, success,
    unexpected_count (null for schema checks, row count and missing columns).

    ``allowed_symbols`` is a one-column frame of listed symbols for the in-set
    check, matched exactly; without it every non-null symbol is unexpected.
    """
    suite = suite or default_suite()
    spark = raw.sparkSession
    columns = set(raw.columns)
    static_rows: list[tuple] = []
    value_checks: list[tuple[Check, Column]] = []
    unique_checks: list[Check] = []
    table = raw
    for check in suite:
        col = check.column
        if check.expectation_type == EXISTS:
            static_rows.append((check.position, check.expectation_type, col, col in columns, None))
        elif check.expectation_type == OF_TYPE:
            ok = col in columns and isinstance(raw.schema[col].dataType, TYPE_FAMILIES[check.params[0]])
            static_rows.append((check.position, check.expectation_type, col, ok, None))
        elif check.expectation_type == ROW_COUNT:
            value_checks.append((check, F.count(F.lit(1))))
        elif col not in columns:
            static_rows.append((check.position, check.expectation_type, col, False, None))
        elif check.expectation_type == NOT_NULL:
            value_checks.append((check, F.count_if(_missing_value(F.col(col), _is_float(raw, col)))))
        elif check.expectation_type == BETWEEN:
            lo, hi = check.params
            c = F.col(col)
            # Text that is no number lies outside every range.
            inside = F.coalesce(c.cast("string").try_cast("double").between(lo, hi), F.lit(False)) \
                if not isinstance(raw.schema[col].dataType, T.NumericType) else c.between(lo, hi)
            outside = _present_value(c, _is_float(raw, col)) & ~inside
            value_checks.append((check, F.count_if(outside)))
        elif check.expectation_type == IN_SET:
            flag = f"_listed_{check.position}"
            if allowed_symbols is None:
                table = table.withColumn(flag, F.lit(None).cast("boolean"))
            else:
                allowed = (allowed_symbols.select(F.col(allowed_symbols.columns[0]).alias(flag + "_v"))
                           .where(F.col(flag + "_v").isNotNull()).distinct()
                           .withColumn(flag, F.lit(True)))
                table = join_small(table, allowed, F.col(col) == F.col(flag + "_v"), "left")
            value_checks.append((check, F.count_if(F.col(col).isNotNull() & F.col(flag).isNull())))
        elif check.expectation_type == UNIQUE:
            unique_checks.append(check)
        else:
            raise ValueError(f"unknown expectation {check.expectation_type}")

    parts: list[DataFrame] = []
    if static_rows:
        parts.append(spark.createDataFrame(static_rows, CHECK_RESULT))
    if value_checks:
        stats = table.agg(*[agg.alias(f"_c{i}") for i, (_, agg) in enumerate(value_checks)])
        rows = []
        for i, (check, _) in enumerate(value_checks):
            n = F.col(f"_c{i}")
            if check.expectation_type == ROW_COUNT:
                lo, hi = check.params
                rows.append(_result_row(check, n.between(lo, hi), F.lit(None)))
            else:
                rows.append(_result_row(check, n == 0, n))
        parts.append(stats.select(F.inline(F.array(*rows))))
    for check in unique_checks:
        c = check.column
        repeated = (raw.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
                    .where(F.col("_n") > 1).agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("_u")))
        parts.append(repeated.select(F.inline(F.array(_result_row(check, F.col("_u") == 0, F.col("_u"))))))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def summarize(results: DataFrame) -> DataFrame:
    """One summary row: total_checks, passed, failed, success_rate (1 decimal),
    overall_pass and the failed checks' names in position order."""
    failed_entry = F.when(~F.col("success"), F.struct("position", "expectation_type"))
    return results.agg(
        F.count(F.lit(1)).alias("total_checks"),
        F.count_if(F.col("success")).alias("passed"),
        F.count_if(~F.col("success")).alias("failed"),
        F.array_sort(F.collect_list(failed_entry)).alias("_failed"),
    ).select(
        "total_checks", "passed", "failed",
        round_binary(F.col("passed") / F.col("total_checks") * F.lit(100.0), 1).alias("success_rate"),
        (F.col("failed") == 0).alias("overall_pass"),
        F.transform("_failed", lambda e: e["expectation_type"]).alias("failed_checks"),
    ).select([F.col(f.name).cast(f.dataType) for f in QUALITY_SUMMARY.fields])


class QualityGateFailed(RuntimeError):
    """Raised when a gated job's input fails the quality suite."""

    def __init__(self, summary: dict):
        super().__init__(
            f"quality gate failed: {summary['failed']} of {summary['total_checks']} checks "
            f"({', '.join(summary['failed_checks'])})")
        self.summary = summary


def gate(summary: DataFrame) -> dict:
    """Read the one summary row (twenty check counts, never table rows) and
    return it as a dict; raise :class:`QualityGateFailed` unless all passed."""
    row = summary.first()
    if row is None:
        raise QualityGateFailed({"failed": 0, "total_checks": 0, "failed_checks": ["no summary"]})
    result = row.asDict()
    if not result["overall_pass"]:
        raise QualityGateFailed(result)
    return result


def gate_exit_status(summary: DataFrame) -> int:
    """0 when every check passed, 1 otherwise."""
    try:
        gate(summary)
    except QualityGateFailed:
        return 1
    return 0


def quarantine_reasons(raw: DataFrame, allowed_symbols: DataFrame) -> DataFrame:
    """Every raw row with the ordered reasons it fails; clean rows have none.

    Reasons: symbol_null, price_null (null or NaN), volume_null, event_id_null,
    price_range, volume_range (only for present values) and symbol_unknown
    (non-null symbol not listed).
    """
    allowed = (allowed_symbols.select(F.col(allowed_symbols.columns[0]).alias("_listed_symbol"))
               .where(F.col("_listed_symbol").isNotNull()).distinct())
    joined = join_small(raw, allowed, F.col("symbol") == F.col("_listed_symbol"), "left")
    price, volume = F.col("price"), F.col("volume")
    reasons = F.array_compact(F.array(
        F.when(F.col("symbol").isNull(), F.lit("symbol_null")),
        F.when(price.isNull() | F.isnan(price), F.lit("price_null")),
        F.when(volume.isNull(), F.lit("volume_null")),
        F.when(F.col("event_id").isNull(), F.lit("event_id_null")),
        F.when(price.isNotNull() & ~F.isnan(price) & ~price.between(1.0, 10000.0), F.lit("price_range")),
        F.when(volume.isNotNull() & ~volume.between(0, 1000000), F.lit("volume_range")),
        F.when(F.col("symbol").isNotNull() & F.col("_listed_symbol").isNull(), F.lit("symbol_unknown")),
    ))
    return joined.withColumn("reasons", reasons).drop("_listed_symbol")


def split_quarantine(raw: DataFrame, allowed_symbols: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows with the raw columns, quarantined rows with their reasons)."""
    tagged = quarantine_reasons(raw, allowed_symbols)
    clean = tagged.where(F.size("reasons") == 0).select(*raw.columns)
    quarantined = tagged.where(F.size("reasons") > 0)
    return clean, quarantined


def unique_estimate(raw: DataFrame, column: str = "event_id", rsd: float = 0.01) -> DataFrame:
    """non_null_ids exactly and distinct_ids by HyperLogLog++ (relative
    standard deviation ``rsd``): one mergeable sketch per task, no shuffle of ids."""
    return raw.agg(
        F.count(column).alias("non_null_ids"),
        F.approx_count_distinct(column, rsd).cast("double").alias("distinct_ids"),
    )
