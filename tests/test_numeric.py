import math
import random

from pyspark.sql import functions as F

from candlewick.functions.numeric import python_text, round_binary, with_python_float_text


def test_round_binary_matches_python_round(spark):
    rng = random.Random(7)
    values = [2.675, 0.125, 0.375, -2.675, -0.125, 1.005, 253.755, 3.004, 0.0, -0.0, 1e-9,
              5e14 + 0.125, 4.5e13 + 0.005, 1e300, -1e300]
    values += [round(rng.uniform(-1000, 1000), rng.randint(2, 6)) for _ in range(3000)]
    values += [rng.randint(0, 10**6) / 8 for _ in range(500)]
    values += [rng.uniform(-1e6, 1e6) for _ in range(500)]
    values += [50000000000000.0546875, *(s * rng.randrange(2**52) / 2**k for k in range(3, 8) for s in (1, -1) for _ in range(200))]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", round_binary(F.col("x")).alias("r"), round_binary(F.col("x"), 1).alias("r1")).collect()
    for row in got:
        assert row.r == round(row.x, 2), row
        assert row.r1 == round(row.x, 1), row


def test_round_binary_passes_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (math.inf,), (-math.inf,), (None,)], "x double")
    got = [r.r for r in df.select(round_binary(F.col("x")).alias("r")).collect()]
    assert math.isnan(got[0]) and got[1] == math.inf and got[2] == -math.inf and got[3] is None


def test_python_float_text(spark):
    rng = random.Random(9)
    values = [101.0, 206.02, 0.1 + 0.2, 1e16, 1e-5, 2e23, float("nan"), math.inf, -math.inf, 7.0,
              0.0, -0.0, 5e-324, 1.7976931348623157e308, 123456789012345.6, 1e-4, 0.00012]
    values += [round(rng.uniform(-1e5, 1e5), rng.randint(0, 6)) for _ in range(3000)]
    values += [rng.uniform(0, 1) * 10 ** rng.randint(-20, 16) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "x double")
    got = [r.t for r in with_python_float_text(df, {"x": "t"}).collect()]
    assert got[:-1] == [repr(v) for v in values]
    assert got[-1] is None
    assert df.select(python_text(F.lit(None).cast("string"), "str").alias("t")).first().t == "None"
