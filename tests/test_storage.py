"""Test shared scratch storage and versioned tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from gradecast.operators.keys import KeyedTable
from gradecast.sources.storage import scratch_folder, shared_root
from gradecast.sources.versions import RETAINED_GENERATIONS, VersionedTable


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    assert (
        shared_root(
            make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(make_fake_cluster_session({}))


def test_scratch_folders_are_removed(spark):
    with scratch_folder(spark, "test") as folder:
        spark.range(3).write.parquet(folder)
        assert Path(urlsplit(folder).path).exists()
    assert not Path(urlsplit(folder).path).exists()


def test_replace_preserves_earlier_snapshots_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    table = VersionedTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = table.replace(spark.range(3))
    table.append(spark.range(2))
    assert table.read().count() == 5
    table.replace(table.read().distinct().filter("id > 0"))
    assert (snapshot_df.count(), table.read().count()) == (3, 2)
    assert (tmp_path / "notes.txt").exists()


def test_writer_deletes_only_its_own_expired_versions(spark, tmp_path):
    previous_run_df = VersionedTable(spark, str(tmp_path)).replace(spark.range(3))
    table = VersionedTable(spark, str(tmp_path))
    snapshots = [
        table.replace(spark.range(size, numPartitions=1))
        for size in range(RETAINED_GENERATIONS + 2)
    ]
    assert len(list(tmp_path.iterdir())) == RETAINED_GENERATIONS + 1
    assert (previous_run_df.count(), snapshots[2].count(), table.read().count()) == (
        3,
        2,
        RETAINED_GENERATIONS + 1,
    )


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="broken"):
        table.replace(
            spark.range(100).selectExpr("IF(id < 99, id, raise_error('broken')) AS id")
        )
    assert table.read().count() == 3


def test_out_of_order_upserts_keep_latest_record_across_compaction(spark, tmp_path):
    table = KeyedTable(
        VersionedTable(spark, str(tmp_path)),
        key="key",
        sequence=["time"],
        max_versions=3,
    )
    for batch in (
        [("new", 1, 5), ("other", 2, 1)],
        [("late", 1, 3)],
        [("late", 1, 3)],
        [("newer", 2, 2)],
    ):
        table.upsert(spark.createDataFrame(batch, "value string, key int, time int"))
    assert sorted(table.read().collect()) == [("new", 1, 5), ("newer", 2, 2)]
    assert len(VersionedTable(spark, str(tmp_path)).current()) == 2
