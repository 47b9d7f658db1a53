from datetime import datetime, timezone

from pyspark.sql import functions as F

from candlewick.functions.timetext import iso_instant, utc_iso_text, window_label


def _instant(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    return [r.i for r in df.select(F.unix_micros(iso_instant(F.col("s"))).alias("i")).collect()]


def _us(*args):
    return int(datetime(*args, tzinfo=timezone.utc).timestamp() * 1_000_000)


def test_readable_forms(spark):
    texts = ["2024-01-01T09:30:00Z", "2024-01-01T11:30:00+02:00", "2024-01-01T09:30:00",
             "2024-01-01T04:00:00.5-05:30", "2024-01-01T09:30:05.123456+00:00", "2024-01-01T09:30:05.1"]
    got = _instant(spark, texts)
    assert got[0] == got[1] == got[2] == _us(2024, 1, 1, 9, 30)
    assert got[3] == _us(2024, 1, 1, 9, 30) + 500_000
    assert got[4] == _us(2024, 1, 1, 9, 30, 5) + 123456
    assert got[5] == _us(2024, 1, 1, 9, 30, 5) + 100000


def test_unreadable_forms(spark):
    # Made-up junk and near-misses: each must be rejected.
    texts = ["junk", None, "", "2024", "09:30:00", "20240101T093000Z", "1704101400",
             "2024-02-30T00:00:00", "2024-01-01T24:00:00", "2024-01-01T09:30:60",
             "2024-01-01T09:30:00.1234567", " 2024-01-01T09:30:00", "2024-01-01 09:30:00",
             "2024-01-01T09:30:00+24:00", "2024-01-01T09:30:00+0200", "n/a"]
    assert _instant(spark, texts) == [None] * len(texts)


def test_iso_text_and_label(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 3, 9, 0, 5, 32, 981601, tzinfo=timezone.utc),),
         (datetime(2026, 3, 9, 23, 59, 59, tzinfo=timezone.utc),)], "t timestamp")
    got = df.select(utc_iso_text(F.col("t")).alias("s"),
                    window_label(F.col("t"), F.col("t") + F.expr("INTERVAL 1 MINUTE")).alias("w")).collect()
    assert got[0].s == "2026-03-09T00:05:32.981601+00:00"
    assert got[1].s == "2026-03-09T23:59:59+00:00"
    assert got[1].w == "23:59:59-00:00:59"
