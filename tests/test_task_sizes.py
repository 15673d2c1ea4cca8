"""Tasks that tell records apart hold a bounded number of them, however long the topic is."""

import re
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from shoptally.operators import records
from shoptally.operators import series as series_ops
from shoptally.plans import series, topic
from shoptally.schema import TABLE_SCHEMAS

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
N, PER_TASK = 3_000, 100


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """A topic of 3,000 made-up records, all stamped within an hour, and the other tables that the jobs read."""
    folder = str(tmp_path_factory.mktemp("store"))
    wire = [
        (b"PRODUCT_VIEWED", str(i % 7).encode(), "t", 0, i, START + timedelta(seconds=i), 0) for i in range(N)
    ]
    made = {
        "wire_records": wire,
        "stream_batches": [(b, "t", 0, b * 1_000 + 999) for b in range(3)],
        "tracking_sessions": [(1, "3", START, START + timedelta(seconds=5))],
        "emitted_events": [(1, START, "PRODUCT_VIEWED", "3")],
        "event_counts": [("3", "PRODUCT_VIEWED", 1, 0)],
        "product_lookups": [(1, START + timedelta(minutes=30), "3")],
    }
    for name, rows in made.items():
        schema = TABLE_SCHEMAS[name]
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


SERIES_JOBS = [series.tracked_session_charts, series.session_final_counters, series.tracked_session_series]


def test_no_task_gets_many_more_records_than_its_share(spark, store, monkeypatch):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", PER_TASK)
    dealt = records.dealt_out(spark.read.parquet(f"{store}/wire_records.parquet"), ["topic", "partition", "offset"])
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == N and max(sizes) < 2 * PER_TASK


def test_quarantine_tells_records_apart_in_small_tasks(spark, store, monkeypatch, capsys):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", PER_TASK)
    records.validate_records(spark.read.parquet(f"{store}/wire_records.parquet")).explain()
    assert f", {N // PER_TASK}), REPARTITION_BY_NUM" in capsys.readouterr().out


@pytest.mark.parametrize("job", SERIES_JOBS, ids=lambda j: j.__name__)
def test_points_and_samples_are_ordered_in_tasks_of_a_fixed_number(spark, store, monkeypatch, capsys, job):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", PER_TASK)
    job(spark, store).explain()
    # 3,000 records and up to 18 samples.
    ordered = r"hashpartitioning\(product#\d+, metric#\d+, _chunk#\d+L, 31\), REPARTITION_BY_NUM"
    assert re.search(ordered, capsys.readouterr().out)


def test_a_few_long_sessions_are_sampled_in_many_tasks(spark, monkeypatch, capsys):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", PER_TASK)
    long = [(i, "3", START, START + timedelta(seconds=999)) for i in range(2)]
    sessions = spark.createDataFrame(long, TABLE_SCHEMAS["tracking_sessions"])
    counts = spark.createDataFrame([("3", "viewed", 0, 1)], "product string, metric string, t_us long, n long")
    series_ops.series_of_counts(counts, sessions).explain()
    assert re.search(r"hashpartitioning\(session_id#\d+L, 60\), REPARTITION_BY_NUM", capsys.readouterr().out)
