"""Run one job over a store folder from the command line.

    python -m shoptally product_summary_latest /data/shop --output /data/out/summary
    spark-submit --py-files shoptally.zip shoptally/__main__.py product_summary_latest /data/shop \
        --output /data/out/summary

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever spark-submit was given.
With ``--output`` the result is written as Parquet; otherwise the first rows
are printed.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shoptally.plans import audit, batches, changelog, lookups, series, stored, streams, topic

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    job.__name__: job
    for job in (
        topic.decode_wire_records,
        topic.count_events,
        topic.classify_events,
        topic.pivot_event_counts,
        topic.quarantine_wire_records,
        topic.unknown_event_type_counts,
        topic.partition_offset_ranges,
        topic.duplicate_wire_records,
        topic.approx_products_per_type,
        topic.product_catalogue_from_events,
        topic.late_record_profile,
        topic.trending_products_hourly,
        topic.backfill_changelog_daily,
        changelog.latest_counts,
        changelog.product_summary_latest,
        changelog.product_summary_sum_mode,
        changelog.product_summary_json,
        changelog.sum_counts_by_type,
        changelog.changelog_rows_for_product,
        changelog.unpivot_product_summary,
        changelog.type_totals_all_products,
        changelog.changelog_increments,
        changelog.changelog_batch_stats,
        changelog.overcount_report,
        changelog.changelog_snapshot_at_batch,
        changelog.changelog_consistency_violations,
        changelog.compact_changelog,
        changelog.upsert_current_counts,
        changelog.live_product_polling,
        lookups.product_lookup_responses,
        lookups.lookup_sum_mode_responses,
        lookups.most_wanted_product_history,
        audit.emitted_event_counts,
        audit.incomplete_ticks,
        audit.emitted_vs_received_counts,
        audit.reconcile_changelog_with_wire,
        audit.publish_emitted_events,
        audit.generate_events,
        series.cumulative_count_series,
        series.latest_twenty_hourly_samples,
        series.chart_point_labels,
        series.tracked_session_series,
        series.tracked_session_charts,
        series.session_final_counters,
        series.quarantine_tracking_sessions,
        batches.update_mode_changelog_rows,
        batches.hourly_counts_with_corrections,
        batches.dashboard_poll_charts,
        batches.product_watch_periods,
        stored.range_counts_for_sessions,
        stored.hot_products_any_week,
        stored.lookups_through_daily_views,
        streams.lost_events_live,
        streams.stream_event_counts,
        streams.land_decoded_events,
        streams.landed_offset_ranges,
        streams.stream_product_summary,
        streams.stream_tracked_session_series,
        streams.resume_event_counts_after_stop,
        streams.emitter_log_to_dashboard,
        streams.lambda_serving_counts,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="shoptally", description="Run one product-event job.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("folder", help="store folder holding <table>.parquet files")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"shoptally-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
