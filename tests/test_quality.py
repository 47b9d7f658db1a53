from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from candlewick.operators import quality as Q
from tests.builders import at, raw_table

SYMBOLS = ["AAPL", "GOOGL", "MSFT", "AMZN", "TSLA"]


def _base(spark):
    rows = []
    for i in range(100):
        t = at(9, 0) + timedelta(minutes=i)
        sym = SYMBOLS[i % 5]
        rows.append((sym, 100.0 + i, 100 + i, t.isoformat(), f"{sym}-{i}", 0, i, t))
    return raw_table(spark, rows)


def _summary(spark, raw):
    allowed = spark.createDataFrame([(s,) for s in SYMBOLS], "symbol string")
    return Q.summarize(Q.check_results(raw, allowed)).first()


def _set(raw, i, **values):
    cond = F.col("kafka_offset") == i
    for c, v in values.items():
        raw = raw.withColumn(c, F.when(cond, F.lit(v).cast(raw.schema[c].dataType)).otherwise(F.col(c)))
    return raw


CASES = [
    (lambda r: r, [], 20),
    (lambda r: _set(_set(r, 1, price=1.0, volume=0), 2, price=10000.0, volume=1000000), [], 20),
    (lambda r: _set(r, 3, price=0.99), ["expect_column_values_to_be_between"], 19),
    (lambda r: _set(r, 3, price=None), ["expect_column_values_to_not_be_null"], 19),
    (lambda r: _set(r, 3, price=float("nan")), ["expect_column_values_to_not_be_null"], 19),
    (lambda r: _set(r, 3, symbol="BTC"), ["expect_column_values_to_be_in_set"], 19),
    (lambda r: _set(r, 3, event_id="AAPL-0"), ["expect_column_values_to_be_unique"], 19),
    (lambda r: _set(r, 3, price=0.99, volume=-1),
     ["expect_column_values_to_be_between", "expect_column_values_to_be_between"], 18),
    (lambda r: _set(r, 3, symbol=None, price=None, volume=None, event_id=None, source_timestamp=None),
     ["expect_column_values_to_not_be_null"] * 4, 16),
    (lambda r: r.withColumn("volume", F.col("volume").cast("double")), ["expect_column_values_to_be_of_type"], 19),
    (lambda r: r.drop("kafka_offset"), ["expect_column_to_exist"], 19),
    (lambda r: r.drop("price"), ["expect_column_to_exist", "expect_column_values_to_not_be_null",
                                 "expect_column_values_to_be_of_type", "expect_column_values_to_be_between"], 16),
    (lambda r: r.where(F.lit(False)), ["expect_table_row_count_to_be_between"], 19),
]


@pytest.mark.parametrize("change,failed,passed", CASES)
def test_suite_cases(spark, change, failed, passed):
    s = _summary(spark, change(_base(spark)))
    assert s.total_checks == 20 and s.passed == passed and s.failed == 20 - passed
    assert s.failed_checks == failed
    assert s.success_rate == round(passed / 20 * 100, 1)
    assert s.overall_pass == (passed == 20)


def test_check_rows_and_counts(spark):
    raw = _set(_set(_base(spark), 3, price=0.5), 4, price=float("nan"))
    allowed = spark.createDataFrame([(s,) for s in SYMBOLS], "symbol string")
    rows = {r.position: r for r in Q.check_results(raw, allowed).collect()}
    assert sorted(rows) == list(range(1, 21))
    assert rows[10].unexpected_count == 1 and rows[16].unexpected_count == 1
    assert rows[1].unexpected_count is None and rows[20].unexpected_count is None


def test_gate(spark):
    allowed = spark.createDataFrame([(s,) for s in SYMBOLS], "symbol string")
    ok = Q.summarize(Q.check_results(_base(spark), allowed))
    assert Q.gate_exit_status(ok) == 0
    bad = Q.summarize(Q.check_results(_set(_base(spark), 1, price=0.5), allowed))
    assert Q.gate_exit_status(bad) == 1
    with pytest.raises(Q.QualityGateFailed):
        Q.gate(bad)


def test_quarantine_reasons(spark):
    raw = _set(_set(_base(spark), 1, price=float("nan"), symbol="BTC"), 2, volume=-3)
    allowed = spark.createDataFrame([(s,) for s in SYMBOLS], "symbol string")
    got = {r.kafka_offset: r.reasons for r in Q.quarantine_reasons(raw, allowed).collect()}
    assert got[1] == ["price_null", "symbol_unknown"] and got[2] == ["volume_range"] and got[0] == []
    clean, quarantined = Q.split_quarantine(raw, allowed)
    assert clean.count() == 98 and quarantined.count() == 2


def test_unique_estimate(spark):
    raw = _set(_base(spark), 3, event_id="AAPL-0")
    r = Q.unique_estimate(raw).first()
    assert r.non_null_ids == 100 and abs(r.distinct_ids - 99) <= 0.03 * 99
