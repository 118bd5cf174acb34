"""Column profiles stay exact as the task count scales with key cardinality."""

import pytest

from sparehouse.operators import profiles
from sparehouse.schemas import Field, Table
from tests.support import collect_as_text

PARTS = Table("parts", (Field("part_id", "string"), Field("units", "int")))


@pytest.mark.parametrize("keys_per_core", [200, 400])
def test_task_count_scales_with_key_cardinality(spark, monkeypatch, keys_per_core):
    monkeypatch.setattr(profiles, "KEYS_PER_TASK", 100, raising=False)
    num_rows = keys_per_core * spark.sparkContext.defaultParallelism
    df = spark.range(num_rows, numPartitions=2).selectExpr(
        "format_string('P%06d', id) AS part_id", "7 AS units"
    )
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())

    assert sorted(collect_as_text(profiles.profile_columns({PARTS: df}))) == [
        f"parts part_id {num_rows} 0 {num_rows} P000000 P{num_rows - 1:06d} P000000 1",
        f"parts units {num_rows} 0 1 7 7 7 {num_rows}",
    ]
    jobs = [
        tracker.getJobInfo(job_id)
        for job_id in set(tracker.getJobIdsForGroup()) - previous_job_ids
    ]
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) >= num_rows / 100


def test_counts_duplicate_and_null_keys(spark):
    codes = Table("codes", (Field("code", "int"),))
    df = spark.range(30, numPartitions=3).selectExpr(
        "int(nullif(least(id DIV 2, 11), 0)) AS code"
    )
    assert collect_as_text(profiles.profile_columns({codes: df})) == [
        "codes code 30 2 11 1 11 11 8"
    ]
