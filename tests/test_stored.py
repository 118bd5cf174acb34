import atexit
from datetime import date
from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from sparehouse.operators.rows import create_lookup_df
from sparehouse.sources.files import Folder, TemporaryFolder
from sparehouse.sources.merge import insert_if_absent, update_columns, replace_rows
from sparehouse.sources.scratch import (
    get_scratch_folder,
    stage_to_parquet,
    staging_scope,
)
from tests.support import collect_as_text

JANUARY, FEBRUARY, MARCH = (date(2026, month, 1) for month in (1, 2, 3))


def make_monthly_df(spark, *rows):
    return create_lookup_df(spark, ["id", "month"], rows).selectExpr(
        "id", "date(month)"
    )


@pytest.fixture
def table(spark, output):
    stored_table = output.stored("things", partition_by="month")
    stored_table.overwrite(
        make_monthly_df(spark, (1, JANUARY), (2, FEBRUARY), (3, None)), release="first"
    )
    return stored_table


def read_as_text(table):
    return collect_as_text(table.read().orderBy("id"))


def test_failed_or_uncommitted_write_leaves_table_unchanged(spark, table):
    before = read_as_text(table)
    failing_df = spark.range(4).selectExpr(
        "int(if(id = 3, raise_error('stop'), id)) AS id", "date(NULL) AS month"
    )
    with pytest.raises(SparkRuntimeException):
        table.overwrite(failing_df)
    table.stage(make_monthly_df(spark, (9, MARCH)))
    assert (read_as_text(table), table.note()) == (before, {"release": "first"})


def test_overwrite_can_read_from_target_table(table):
    before = table.read()
    table.overwrite(before.selectExpr("id + 10 AS id", "month"))
    assert collect_as_text(before.orderBy("id"), "id") == ["1", "2", "3"]
    assert read_as_text(table) == ["11 2026-01-01", "12 2026-02-01", "13 None"]


def test_partitions_can_be_replaced_or_emptied(spark, table):
    table.replace_partitions(make_monthly_df(spark, (4, FEBRUARY)), [FEBRUARY, None])
    assert read_as_text(table) == ["1 2026-01-01", "4 2026-02-01"]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "month=2026-02-01",
        "month=__HIVE_DEFAULT_PARTITION__",
    ]


def test_replace_rows_rewrites_only_affected_partitions(spark, table):
    unaffected_files = {
        path for path in table.read().inputFiles() if "2026-01-01" in path
    }
    replace_rows(
        table,
        create_lookup_df(spark, ["id"], [[2], [3]]),
        make_monthly_df(spark, (2, MARCH)),
    )
    assert read_as_text(table) == ["1 2026-01-01", "2 2026-03-01"]
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_insert_if_absent_skips_existing_keys(spark, table):
    insert_if_absent(table, make_monthly_df(spark, (3, MARCH), (4, MARCH)), ["id"])
    assert read_as_text(table)[2:] == ["3 None", "4 2026-03-01"]


def test_read_partitions_returns_only_requested_partitions(table):
    assert collect_as_text(
        table.read_partitions([JANUARY, None]).orderBy("id"), "id"
    ) == ["1", "3"]
    assert table.read_partitions([MARCH]).isEmpty()


def test_append_rejects_schema_mismatch(spark, table):
    with pytest.raises(ValueError, match="has the columns"):
        table.append(make_monthly_df(spark, ("four", MARCH)))


def test_compaction_preserves_rows_partitions_and_commit_metadata(spark, table, output):
    for batch in range(4):
        table.append(make_monthly_df(spark, (4 + batch, JANUARY)), batch=batch)
    before = read_as_text(table)
    output.stored("things").compact()
    assert (read_as_text(table), table.note(), len(table.current().folders)) == (
        before,
        {"batch": 3},
        3,
    )


def test_update_columns_preserves_updates_to_other_columns(spark, output):
    master = output.stored("master")
    initial_df = create_lookup_df(spark, ["id", "a", "b"], [(1, 0, 0), (2, 0, 0)])
    update_columns(
        master,
        initial_df,
        create_lookup_df(spark, ["id", "a"], [(1, 5), (2, 6), (3, 7)]),
    )
    update_columns(master, initial_df, create_lookup_df(spark, ["id", "b"], [(1, 8)]))
    assert read_as_text(master) == ["1 5 8", "2 6 None"]


def test_direct_parquet_read_fails_instead_of_returning_all_versions(spark, table):
    table.compact()
    with pytest.raises(AnalysisException):
        spark.read.parquet(table.path)


def test_changes_returns_appended_rows_or_full_snapshot_after_rewrite(spark, table):
    table.append(make_monthly_df(spark, (4, MARCH)))
    table.replace_partitions(make_monthly_df(spark, (5, MARCH)), [JANUARY, MARCH, None])
    changes = [
        (collect_as_text(df.orderBy("id"), "id"), is_snapshot)
        for df, is_snapshot in map(table.changes, [0, 1, 2], [1, 2, 3])
    ]
    assert changes == [(["1", "2", "3"], True), (["4"], False), (["2", "5"], True)]


def test_view_tracks_table_until_reassigned(spark, table, output):
    def read_view():
        return collect_as_text(spark.sql("SELECT * FROM default.things ORDER BY id"))

    table.show_as("default.things", ["id"])
    table.append(make_monthly_df(spark, (4, MARCH)))
    assert read_view() == ["1", "2", "3", "4"]
    table.overwrite(table.read().limit(0))
    assert read_view() == []

    other_table = output.stored("others")
    other_table.overwrite(make_monthly_df(spark, (9, MARCH)))
    other_table.show_as("default.things", ["id"])
    table.append(make_monthly_df(spark, (5, MARCH)))
    assert read_view() == ["9"]


def test_missing_table_error_includes_path(output):
    with pytest.raises(FileNotFoundError, match="nothing"):
        output.stored("nothing").read()


def test_commit_file_is_never_overwritten(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("one", "größe")
    with pytest.raises(FileExistsError):
        folder.create_text("one", "other")
    assert (folder.names(), folder.read_text("one")) == (["one"], "größe")


def test_temporary_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    (tmp_path / "keep").touch()
    with TemporaryFolder(spark, str(tmp_path)) as folder:
        (Path(folder) / "scratch").touch()
    assert [path.name for path in tmp_path.iterdir()] == ["keep"]


def test_staging_scope_cleans_up_only_its_own_files(spark):
    outer_df = stage_to_parquet(spark.range(2))
    with staging_scope(spark) as folder:
        files = [
            Path(urlparse(uri).path)
            for uri in stage_to_parquet(spark.range(3)).inputFiles()
        ]
        assert files and all(
            path.exists() and Path(folder).name in path.parts for path in files
        )
    assert not any(path.exists() for path in files)
    assert outer_df.count() == 2


def make_stub_session(master, settings):
    """Create a stub SparkSession with no checkpoint directory set."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_cluster_requires_shared_checkpoint_dir():
    assert (
        get_scratch_folder(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///scratch"})
        )
        == "hdfs:///scratch"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_folder(make_stub_session("yarn", {}))


def test_local_session_reuses_scratch_folder_and_removes_it_at_exit(monkeypatch):
    exit_handlers = []
    monkeypatch.setattr(
        atexit,
        "register",
        lambda *args, **kwargs: exit_handlers.append(partial(*args, **kwargs)),
    )
    session = make_stub_session("local[2]", {})
    folder = get_scratch_folder(session)
    assert Path(folder).is_dir() and get_scratch_folder(session) == folder
    (clean_up,) = exit_handlers
    clean_up()
    assert not Path(folder).exists()
