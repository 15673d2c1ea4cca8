"""The count that remembers ranges of offsets, on records made up for the tests."""

import os
from collections import Counter
from random import Random

import pytest
from test_streaming import C, P, V, record, stage

from helpers import rows
from shoptally.schema import WIRE_SCHEMA
from shoptally.sources.changelog import changelog_writer, read_batches
from shoptally.sources.topic import read_event_stream
from shoptally.streaming import exact_counts

KEYS = ("product", "eventType", "eventCount")


def run(spark, folder, out, sink=None):
    stream = read_event_stream(spark, folder, max_files_per_trigger=1)
    exact_counts.start_exact_counts(stream, sink or f"{out}/log", f"{out}/state", {"availableNow": True}).awaitTermination()


def replayed(batches):
    """Per micro-batch, the totals of the keys with records not seen before."""
    seen, totals, out = set(), Counter(), []
    for number, batch in enumerate(batches):
        new = {(r[3], r[4]): (r[1], r[0]) for r in batch if (r[3], r[4]) not in seen}
        seen |= set(new)
        totals.update(new.values())
        for product, kind in set(new.values()):
            text = [x if x is None else x.decode() for x in (product, kind)]
            out.append((number, *text, totals[product, kind]))
    return out


def test_copies_at_any_distance_count_once(spark, scratch):
    random = Random(8)
    all_records = [
        record(o, random.choice([V, V, C, P, None]), random.choice([b"1", b"2", b"03", None]), partition=p)
        for p in (0, 1) for o in range(40) if o % 13
    ]
    random.shuffle(all_records)
    batches = [all_records[i::4] for i in range(4)]
    batches[2] = batches[2] + batches[0] + batches[2][:5]
    batches.append(batches[1])  # nothing new at all
    stage(spark, f"{scratch}/in", batches)
    run(spark, f"{scratch}/in", scratch)
    log = read_batches(spark, f"{scratch}/log")
    assert Counter(tuple(r) for r in log.select("batch_id", *KEYS).collect()) == Counter(replayed(batches))
    # Offsets are remembered as runs between the gaps, not one by one.
    ranges = spark.read.parquet(f"{scratch}/state/counted/ranges").where("batch_id = 4")
    assert ranges.count() == 2 * 4 - 2


def test_a_batch_that_failed_after_its_totals_were_stored_is_not_added_again(spark, scratch):
    batches = [[record(0, V, b"1"), record(1, V, b"1")], [record(2, V, b"1"), record(0, V, b"1"), record(3, C, b"2")]]
    stage(spark, f"{scratch}/in", batches)
    store = changelog_writer(f"{scratch}/log")

    def fails_once(rows_of_batch, batch_id):
        if batch_id == 1 and not os.path.exists(f"{scratch}/failed"):
            os.mkdir(f"{scratch}/failed")
            raise RuntimeError("made up for the test: the store is away")
        store(rows_of_batch, batch_id)

    with pytest.raises(Exception, match="the store is away"):
        run(spark, f"{scratch}/in", scratch, fails_once)
    run(spark, f"{scratch}/in", scratch, fails_once)
    log = read_batches(spark, f"{scratch}/log")
    assert rows(log, "batch_id", *KEYS) == [(0, "1", "PRODUCT_VIEWED", 2), (1, "1", "PRODUCT_VIEWED", 3), (1, "2", "PRODUCT_ADDED_TO_CART", 1)]

    # Handing a finished batch over once more changes nothing either.
    again = spark.createDataFrame(batches[1], WIRE_SCHEMA)
    exact_counts.count_batch(again, 1, f"{scratch}/state/counted", store)
    assert read_batches(spark, f"{scratch}/log").count() == 3
