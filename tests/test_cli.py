from helpers import rows
from shoptally.cli import JOBS, main
from shoptally.plans import topic


def test_every_job_is_runnable_by_name():
    assert "count_events" in JOBS and len(JOBS) == len(set(JOBS))


def test_writes_the_job_result(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    main(["pivot_event_counts", folder, "--output", f"{scratch}/out"])
    assert rows(spark.read.parquet(f"{scratch}/out")) == rows(topic.pivot_event_counts(spark, folder))
