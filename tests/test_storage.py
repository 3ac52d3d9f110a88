"""Test table consistency after replays and failures, and use of the shared checkpoint directory."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from motionlake.analyses.history import archive_by_day
from motionlake.functions.times import DAY
from motionlake.plans.landing_sql import COMMITTED_FOLDER_SYNC
from motionlake.session import overridden, create_inline_df
from motionlake.sources.dataset import Dataset
from motionlake.storage import tables
from motionlake.storage.committed import CommittedReadings
from motionlake.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    get_checkpoint_dir,
)
from motionlake.storage.tables import AppendTable, PartitionedTable, SnapshotTable
from tests.comparing import assert_matches_sql


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_inline_df(spark, rows, "k string, v long")


def test_append_is_idempotent_per_version(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path))
    assert table.append(pairs(("a", 1)), 0) and table.append(pairs(("b", 2)), 1)
    assert not AppendTable(spark, str(tmp_path)).append(pairs(("c", 3)), 1)
    assert dict(AppendTable(spark, str(tmp_path)).read().collect()) == {"a": 1, "b": 2}
    assert dict(table.read_version(0).collect()) == {"a": 1}


def test_failed_write_leaves_table_unchanged(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(pairs(("a", 1)))
    failing_df = spark.range(9).selectExpr(
        "string(raise_error('lost')) AS k", "id AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    assert dict(table.read().collect()) == {"a": 1}


def test_view_reflects_later_appends(spark, tmp_path, pairs):
    table = AppendTable(spark, str(tmp_path))
    table.append(pairs(), 0)
    assert table.create_view("growing")
    table.append(pairs(("a", 1)), 1)
    assert dict(spark.sql("SELECT * FROM growing").collect()) == {"a": 1}


@pytest.fixture
def no_retention(spark):
    with overridden(spark, {tables.RETENTION_KEY: 0}):
        yield


def test_snapshot_remains_readable_after_fifty_overwrites(spark, tmp_path, pairs):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(pairs(("a", 0)))
    snapshot_df = table.read()
    for version in range(1, 51):
        table.replace(pairs(("a", version)))
    assert dict(snapshot_df.collect()) == {"a": 0}


def test_retention_deletes_only_snapshots_from_current_run(
    spark, tmp_path, pairs, no_retention
):
    SnapshotTable(spark, str(tmp_path)).replace(pairs(("earlier run", 0)))
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(1, 5):
        table.replace(pairs(("a", version)))
    assert table.versions() == [0, 4]
    assert dict(table.read().collect()) == {"a": 4}


def test_changelog_returns_latest_row_per_key(spark, tmp_path, pairs):
    changelog = AppendTable(spark, str(tmp_path), pairs().schema)
    expected = {}
    assert changelog.latest(["k"]).isEmpty()
    updates = {0: {"a": 3, None: 1}, 9: {"a": 2, "b": 1}, 10: {"a": 1, None: 5}}
    for version, update in updates.items():
        changelog.append(pairs(*update.items()), version)
        expected |= update
        assert (
            dict(AppendTable(spark, str(tmp_path)).latest(["k"]).collect()) == expected
        )


@pytest.mark.usefixtures("no_retention")
def test_replace_overwrites_only_affected_partitions(spark, tmp_path, pairs):
    PartitionedTable(spark, str(tmp_path), partition_by=["v"]).replace(
        pairs(("a", 1), ("b", 2)), 0
    )
    table = PartitionedTable(spark, str(tmp_path), partition_by=["v"])
    assert table.replace(pairs(("c", 2), ("d", 3)), 9) and table.replace(
        pairs(("e", 2)), 10
    )
    assert not table.replace(pairs(("replayed", 2)), 10)
    assert dict(table.read().collect()) == {"a": 1, "e": 2, "d": 3}
    assert dict(table.read(like=pairs(("x", 3), ("y", 4))).collect()) == {"d": 3}
    # Files written by a previous run are never deleted.
    assert (tmp_path / "version=0/v=2").exists() and not (
        tmp_path / "version=9/v=2"
    ).exists()


def test_sync_applies_only_newer_manifests(spark, tmp_path, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    table = CommittedReadings(spark, str(tmp_path))
    manifests_df = dataset.table("commit_manifests")
    lines_df = dataset.table("landing_lines")
    table.sync(manifests_df.filter("manifest_name = '_committed_1'"), lines_df)
    assert {row.file_name for row in table.read().collect()} == {
        "part-0.json",
        "part-1.json",
    }
    for _ in range(2):
        CommittedReadings(spark, str(tmp_path)).sync(manifests_df, lines_df.limit(0))
    assert {row.file_name for row in table.read().collect()} == {"part-0.json"}
    assert_matches_sql(table.history(), COMMITTED_FOLDER_SYNC, awkward_dir)


def test_rearchiving_one_day_preserves_other_partitions(spark, tmp_path, as_readings):
    initial_df = as_readings(
        [{"creation_time": 0}, {"creation_time": DAY}, {"creation_time": DAY}, {}]
    )
    archive_by_day(initial_df, str(tmp_path))
    original_files = sorted((tmp_path / "day=1970-01-01").iterdir())
    report_df = archive_by_day(
        as_readings([{"creation_time": DAY + 1}] * 3), str(tmp_path)
    )
    assert [(row.input_rows, row.stored_rows) for row in report_df.collect()] == [
        (3, 1)
    ]
    assert sorted((tmp_path / "day=1970-01-01").iterdir()) == original_files
    stored_times = {
        row.creation_time for row in spark.read.parquet(str(tmp_path)).collect()
    }
    assert stored_times == {0, DAY + 1, None}


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_DIR_KEY)).as_uri()
    assert files and all(uri.startswith(checkpoint_uri) for uri in files)


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = MagicMock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(cluster_session)


def test_overridden_config_is_restored_on_exit(spark):
    with overridden(
        spark, {"spark.sql.shuffle.partitions": 3, "motionlake.test": "on"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert spark.conf.get("motionlake.test", None) is None


def test_config_override_does_not_block_other_threads(spark):
    first_override, second_override = (
        overridden(spark, {"motionlake.test": value}) for value in "ab"
    )
    with ThreadPoolExecutor(1) as pool:
        with first_override:
            pool.submit(second_override.__enter__).result(timeout=10)
        assert spark.conf.get("motionlake.test") == "b"
        pool.submit(second_override.__exit__, None, None, None).result()
    assert spark.conf.get("motionlake.test", None) is None
