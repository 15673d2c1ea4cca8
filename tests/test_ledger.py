"""Landing by ranges of offsets, on rows made up for the tests."""

import os
from collections import Counter
from random import Random

from test_streaming import record, stage

from helpers import rows
from shoptally.operators import records
from shoptally.schema import WIRE_SCHEMA
from shoptally.sources.topic import read_event_stream
from shoptally.streaming import ledger


def plain_ranges(batches):
    seen = Counter((r[3], r[4]) for batch in batches for r in batch)
    ranges = []
    for (partition, offset), n in sorted(seen.items()):
        if ranges and ranges[-1][0] == partition and ranges[-1][2] == offset - 1:
            ranges[-1][2] = offset
            ranges[-1][3] += n - 1
        else:
            ranges.append([partition, offset, offset, n - 1])
    return [tuple(r) for r in ranges]


def run(spark, folder, out):
    ledger.start_ledger(read_event_stream(spark, folder, max_files_per_trigger=1), out, {"availableNow": True}).awaitTermination()


def test_records_land_once_however_late_they_come_again(spark, scratch):
    random = Random(5)
    offsets = [(p, o) for p in (0, 1) for o in range(0, 60) if o % 17]
    random.shuffle(offsets)
    batches = [[record(o, b"PRODUCT_VIEWED", b"1", partition=p) for p, o in offsets[i::4]] for i in range(4)]
    for at in (1, 3):  # copies within the batch and from all earlier ones
        batches[at] += batches[at][:3] + batches[0][:9] + batches[at - 1][:2]
    stage(spark, f"{scratch}/in", batches[:2])
    run(spark, f"{scratch}/in", f"{scratch}/out")
    stage(spark, f"{scratch}/more", batches)
    for i in (2, 3):
        os.link(f"{scratch}/more/batch-{i:04d}.parquet", f"{scratch}/in/batch-{i:04d}.parquet")
    run(spark, f"{scratch}/in", f"{scratch}/out")
    expected = plain_ranges(batches)
    columns = ("partition", "first_offset", "last_offset", "repeats")
    assert rows(ledger.landed_ranges(spark, f"{scratch}/out"), *columns) == expected
    landed = rows(ledger.landed_records(spark, f"{scratch}/out"), "partition", "offset")
    assert landed == sorted(offsets)

    # A micro-batch that is handed over again after a failure changes nothing.
    ledger.land_batch(spark.createDataFrame(batches[3], WIRE_SCHEMA), 3, f"{scratch}/out")
    assert rows(ledger.landed_ranges(spark, f"{scratch}/out"), *columns) == expected
    assert rows(ledger.landed_records(spark, f"{scratch}/out"), "partition", "offset") == landed


def test_runs_join_across_chunks(spark):
    offsets = spark.createDataFrame([("t", 0, o, 1) for o in range(25) if o != 13], "topic string, partition int, offset long, rows long")
    parts = ledger.ranges_of(offsets, chunk=4)
    assert parts.count() == 8
    assert rows(ledger.merged_ranges(parts), "first_offset", "last_offset", "rows") == [(0, 12, 13), (14, 24, 11)]
    left = ledger.unseen(offsets.union(offsets.selectExpr("topic", "partition", "offset + 10", "rows")), parts.where("first_offset < 8"), 4)
    assert sorted({r[2] for r in rows(left)}) == [*range(8, 35)]


def test_records_are_shuffled_once_to_find_the_new_ones(spark, capsys):
    records = spark.createDataFrame([record(o, b"PRODUCT_VIEWED", b"1") for o in range(9)], WIRE_SCHEMA)
    before = spark.createDataFrame([("t", 0, 0, 3, 4)], "topic string, partition int, first_offset long, last_offset long, rows long")
    new, _ = ledger.unseen(records, before), capsys.readouterr()
    new.explain()
    assert capsys.readouterr().out.count("Exchange ") == 1


def test_offsets_are_shuffled_once_to_find_their_runs(spark, monkeypatch, capsys):
    monkeypatch.setattr(records, "RECORDS_PER_TASK", 10)
    offsets = spark.createDataFrame([("t", 0, o % 300, 1) for o in range(400)], "topic string, partition int, offset long, rows long")
    runs = ledger.ranges_of(offsets, chunk=4)
    assert rows(ledger.merged_ranges(runs), "first_offset", "last_offset", "rows") == [(0, 299, 400)]
    capsys.readouterr()
    runs.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == 1 and ", 40), REPARTITION_BY_NUM" in plan
