import os

import pytest

from candlewick.__main__ import main
from candlewick.operators.messages import raw_rows
from candlewick.plans import jobs
from candlewick.sources.tables import tick_messages
from candlewick.streaming.progress import ProgressLog
from tests.builders import at, iso, messages, raw_table, tick_payload

BROKERS = "broker-1:9092"


def test_gate_exit_status_and_jobs(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.001")
    assert main(["gate", sf]) == 1
    assert main(["raw_quality_gate", sf, "--out", f"{scratch_dir}/summary"]) == 1
    assert main(["inspect", sf]) == 0
    out = os.path.join(scratch_dir, "candles")
    assert main(["minute_candles", sf, "--out", out]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(out).distinct().count() > 0
    for command in ("gated-candles", "gated_minute_candles"):
        assert main([command, sf, "--out", f"{scratch_dir}/{command}"]) == 1
        assert main([command, sf]) == 1
    assert os.listdir(scratch_dir) == ["candles"]


def test_raw_table_of_its_own_passes_the_gate(spark, data_root, scratch_dir):
    sf, raw = os.path.join(data_root, "sf0.001"), f"{scratch_dir}/raw"
    symbol = jobs.listed_symbols(spark, sf).first().symbol
    raw_table(spark, [(symbol, 2.0 + i, 1, iso(at(9, 30, i)), f"made up {i}", 0, i, at(9, 35)) for i in range(3)]).write.orc(raw)
    own = ["--raw", raw, "--format", "orc"]
    assert main(["inspect", sf, *own]) == main(["gate", sf, *own]) == main(["gated-candles", sf, *own]) == 0
    assert main(["gated-candles", sf, *own, "--out", f"{scratch_dir}/candles"]) == 0
    assert [r.tick_count for r in spark.read.parquet(f"{scratch_dir}/candles").collect()] == [3]


def test_tables_are_written(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.001")
    assert main(["split", sf, "--out", f"{scratch_dir}/split"]) == main(["silver", sf, "--out", f"{scratch_dir}/lake"]) == 0
    clean, quarantined = (spark.read.parquet(f"{scratch_dir}/split/{name}") for name in ("clean", "quarantined"))
    raw = jobs.tables.raw_ticks(spark, sf)
    assert clean.columns == raw.columns and quarantined.where("size(reasons) = 0").count() == 0
    assert clean.count() + quarantined.count() == raw.count() and clean.count() > quarantined.count() > 0
    assert spark.read.parquet(f"{scratch_dir}/lake/silver").count() > 0
    for _ in range(2):
        assert main(["append", sf, "--out", f"{scratch_dir}/raw"]) == 0
    rows = raw_rows(tick_messages(spark, sf))
    assert spark.read.parquet(f"{scratch_dir}/raw").exceptAll(rows.unionAll(rows)).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/raw").count() == 2 * rows.count()


@pytest.fixture()
def source(spark, scratch_dir):
    rows = [(0, i, at(9, 30 + i), tick_payload("AAPL", 10.0 + i % 2, 5, at(9, 30 + i))) for i in range(6)]
    rows += [(0, 9, at(9, 33, 30), tick_payload("AAPL", 20.0, 5, at(9, 33, 30)))]
    messages(spark, rows).write.parquet(f"{scratch_dir}/source")
    return f"{scratch_dir}/source"


def test_candles_go_to_the_console(spark, source, scratch_dir):
    with ProgressLog(spark) as log:
        assert main(["candles", source, "--console", "--once", "--checkpoint", f"{scratch_dir}/cp"]) == 0
        (run, reports), = log._reports.items()
        assert log._ended[run].wait(60)
    assert "ConsoleTable" in reports[-1].sink.description
    assert sum(report.sink.numOutputRows for report in reports) == 4


def test_publishing_stream_writes_a_folder(spark, data_root, scratch_dir):
    sf = os.path.join(data_root, "sf0.001")
    jobs.tables.trade_prints(spark, sf).write.parquet(f"{scratch_dir}/prints")
    assert main(["publish", f"{scratch_dir}/prints", "--once", "--out", f"{scratch_dir}/sent", "--checkpoint", f"{scratch_dir}/cp"]) == 0
    assert spark.read.parquet(f"{scratch_dir}/sent").count() == jobs.tick_publish(spark, sf).count()
