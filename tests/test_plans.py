"""Physical plans keep the properties the jobs are designed for at scale."""

import pytest

from shoptally.plans import audit, changelog, lookups, series, topic

READ_ONLY_JOBS = [
    topic.count_events,
    topic.classify_events,
    topic.pivot_event_counts,
    topic.unknown_event_type_counts,
    topic.partition_offset_ranges,
    topic.duplicate_wire_records,
    topic.approx_products_per_type,
    topic.product_catalogue_from_events,
    topic.late_record_profile,
    changelog.latest_counts,
    changelog.product_summary_latest,
    changelog.product_summary_sum_mode,
    changelog.type_totals_all_products,
    changelog.changelog_increments,
    changelog.changelog_batch_stats,
    changelog.overcount_report,
    changelog.changelog_snapshot_at_batch,
    changelog.changelog_consistency_violations,
    changelog.live_product_polling,
    lookups.product_lookup_responses,
    lookups.lookup_sum_mode_responses,
    audit.emitted_event_counts,
    audit.incomplete_ticks,
    audit.emitted_vs_received_counts,
    audit.reconcile_changelog_with_wire,
    series.cumulative_count_series,
    series.latest_twenty_hourly_samples,
    series.tracked_session_series,
    series.tracked_session_charts,
    series.session_final_counters,
]


def plan_of(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_no_sort_aggregates_or_pair_joins(spark, data_dir, capsys, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"), capsys)
    for operator in ("SortAggregate", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan


@pytest.mark.parametrize("job", [changelog.changelog_rows_for_product, changelog.sum_counts_by_type])
def test_product_filter_reaches_the_scan(spark, data_dir, capsys, job):
    plan = plan_of(job(spark, f"{data_dir}/sf0.001"), capsys)
    assert "PushedFilters: [IsNotNull(product), EqualTo(product,3)]" in plan


def test_scans_read_only_needed_columns(spark, data_dir, capsys):
    plan = plan_of(topic.count_events(spark, f"{data_dir}/sf0.001"), capsys)
    scan = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert "timestampType" not in scan and "timestamp:" not in scan
