"""SQL statements of what some jobs compute, for DuckDB over the same tables
registered as views under their names. They are independent statements of
the results, used to test the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

MICROS = {"minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000}


def _sql(name: str) -> str:
    return resources.files("candlewick.operators").joinpath(name).read_text()


def raw_candles_sql(window_us: int) -> str:
    """Candles of fixed width from the raw table."""
    return _sql("raw_candles.sql").replace("{window_us}", str(window_us))


def quality_summary_sql() -> str:
    """One summary row over the suite's results."""
    return (
        "WITH results AS (" + _sql("quality_check_results.sql") + ")\n"
        "SELECT count(*) AS total_checks, count(*) FILTER (WHERE success) AS passed,\n"
        "       count(*) FILTER (WHERE NOT success) AS failed,\n"
        "       round(count(*) FILTER (WHERE success) * 100.0 / count(*), 1) AS success_rate,\n"
        "       count(*) FILTER (WHERE NOT success) = 0 AS overall_pass,\n"
        "       coalesce(list(expectation_type ORDER BY position) FILTER (WHERE NOT success), []) AS failed_checks\n"
        "FROM results"
    )


def oracle_statements() -> dict[str, str]:
    return {
        "minute_candles": raw_candles_sql(MICROS["minute"]),
        "hour_candles": raw_candles_sql(MICROS["hour"]),
        "hour_candles_rollup": raw_candles_sql(MICROS["hour"]),
        "day_candles_rollup": raw_candles_sql(MICROS["day"]),
        "raw_row_count": _sql("raw_row_count.sql"),
        "raw_offset_replays": _sql("raw_offset_replays.sql"),
        "ingest_latency": _sql("ingest_latency.sql"),
        "ticks_shape": _sql("ticks_shape.sql"),
        "quality_check_results": _sql("quality_check_results.sql"),
        "quality_summary": quality_summary_sql(),
        "raw_inspect": _sql("raw_preview.sql"),
        "quarantine_split": _sql("quarantine_reasons.sql"),
    }
