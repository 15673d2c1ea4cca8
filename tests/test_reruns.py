"""Re-running a writing job replaces what it wrote instead of adding copies."""

from datetime import datetime

from helpers import rows
from shoptally.plans import audit, changelog, series, topic
from shoptally.sources.store import CatalogTable


def test_publishing_twice_publishes_each_event_once(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    first = rows(audit.publish_emitted_events(spark, folder, f"{scratch}/topic"), "tick", "key")
    second = rows(audit.publish_emitted_events(spark, folder, f"{scratch}/topic"), "tick", "key")
    assert first == second
    assert len(second) == len(set(second))


def test_publishing_adds_to_what_was_published(spark, scratch):
    schema = "tick long, ts timestamp, eventType string, product string"
    for part, ticks in enumerate([(1, 2), (3, 4), (3, 4), ()]):
        log = [(t, datetime(2026, 3, 2), "PRODUCT_VIEWED", "3") for t in ticks]
        spark.createDataFrame(log, schema).write.parquet(f"{scratch}/{part}/emitted_events.parquet")
        got = audit.publish_emitted_events(spark, f"{scratch}/{part}", f"{scratch}/topic")
    assert rows(got, "tick") == [(1,), (2,), (3,), (4,)]
    assert audit.publish_emitted_events(spark, f"{scratch}/3", f"{scratch}/other").count() == 0


def test_quarantine_passes_the_other_rows_on(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    bad = topic.quarantine_wire_records(spark, folder, f"{scratch}/events").count()
    everything = topic.count_events(spark, folder).agg({"eventCount": "sum"}).first()[0]
    assert bad + spark.read.parquet(f"{scratch}/events").count() == everything
    series.quarantine_tracking_sessions(spark, folder, f"{scratch}/sessions")
    assert spark.read.parquet(f"{scratch}/sessions").where("stop < start or stop is null").count() == 0
    assert spark.read.parquet(f"{scratch}/sessions").count() > 0


def test_compaction_changes_the_named_table(spark, data_dir):
    table = CatalogTable.over(spark, f"{data_dir}/odd/event_counts.parquet", "counts")
    before = table.read().count()
    changelog.compact_changelog(spark, f"{data_dir}/odd", table.name)
    assert spark.table(table.name).count() < before


def test_backfilling_again_replaces_each_day(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    once = rows(topic.backfill_changelog_daily(spark, folder, f"{scratch}/log"))
    twice = rows(topic.backfill_changelog_daily(spark, folder, f"{scratch}/log"))
    assert once == twice


def test_lookups_over_an_empty_changelog_give_zeros_and_a_missing_one_fails(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from shoptally.plans import lookups
    from shoptally.schema import CHANGELOG_SCHEMA, LOOKUP_SCHEMA

    spark.createDataFrame([(1, None, "3"), (2, None, None)], LOOKUP_SCHEMA).write.parquet(
        f"{scratch}/store/product_lookups.parquet"
    )
    with pytest.raises(AnalysisException):
        lookups.product_lookup_responses(spark, f"{scratch}/store").collect()
    spark.createDataFrame([], CHANGELOG_SCHEMA).write.parquet(f"{scratch}/store/event_counts.parquet")
    got = rows(lookups.product_lookup_responses(spark, f"{scratch}/store"), "lookup_id", "viewed_count", "json")
    assert got == [
        (1, 0, '{"cart_count":0,"purchased_count":0,"viewed_count":0}'),
        (2, 0, '{"cart_count":0,"purchased_count":0,"viewed_count":0}'),
    ]
