"""The Spark jobs against independent DuckDB statements of their results."""

import os

import duckdb
import pandas as pd
import pytest

from candlewick.plans import jobs
from candlewick.plans.oracles import oracle_statements

TABLES = ["tick_messages", "raw_ticks", "trade_prints", "instruments"]


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            if getattr(df[c].dt, "tz", None) is not None:
                df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = df[c].astype("datetime64[us]")
    df = df.astype(object).where(df.notna(), None)
    return df.sort_values(list(df.columns), key=lambda s: s.astype(str)).reset_index(drop=True)


@pytest.mark.parametrize("name", sorted(oracle_statements()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    expect = _normalize(con.execute(oracle_statements()[name]).df())
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    try:
        got = _normalize(getattr(jobs, name)(spark, data_dir).toPandas())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    assert list(got.columns) == list(expect.columns)
    assert len(got) == len(expect)
    pd.testing.assert_frame_equal(got, expect, check_dtype=False)
