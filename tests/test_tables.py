"""Tests for versioned tables and scratch folders."""

from pathlib import Path

import pytest

from tests.support import assert_rows_equal, with_injected_failure
from tillworks.operators.frames import literal_frame
from tillworks.sources.scratch import ScratchFolder
from tillworks.sources.tables import KeyedTable, Table


@pytest.fixture
def pairs(spark):
    return lambda *records: literal_frame(spark, records, "k int, v string")


def test_failed_write_preserves_existing_rows_and_can_be_retried(
    spark, pairs, tmp_path
):
    table = Table(spark, str(tmp_path))
    table.replace(pairs((1, "old")))
    with pytest.raises(Exception, match="stopped"):
        table.replace(with_injected_failure(pairs((2, "new"))))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(1, "old")])
    table.replace(pairs((2, "new")))
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(2, "new")])


def test_table_can_be_overwritten_from_itself_with_new_schema(spark, pairs, tmp_path):
    table = Table(spark, str(tmp_path), "orc")
    old_snapshot = table.replace(pairs((1, "a")))
    table.replace(table.read().selectExpr("k + 1 AS next"))
    assert_rows_equal(Table(spark, str(tmp_path), "orc").read(), [(2,)])
    assert_rows_equal(old_snapshot, [(1, "a")])
    assert [Path(path).name for path in table.superseded()] == ["00000001-full"]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upsert_skips_replayed_batch_and_rejects_older_batch(spark, pairs, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["k"])
    for key, batch_id in enumerate((0, 1, 1)):
        table.upsert(pairs((key, "a")), batch_id)
    assert_rows_equal(table.read(), [(0, "a"), (1, "a")])
    with pytest.raises(RuntimeError, match="does not belong"):
        table.upsert(pairs((0, "a")), 0)


@pytest.mark.parametrize("max_changes", [1, 16])
def test_upsert_updates_inserts_and_deletes_keys(spark, pairs, tmp_path, max_changes):
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes)
    table.upsert(pairs((1, "a"), (1, "b"), (2, "a"), (3, "a"), (None, "a")))
    table.upsert(
        pairs((1, "c"), (None, "c")), clear=pairs((1, None), (2, None), (3, None))
    )
    table.upsert(pairs((3, "d"), (4, "d")))
    assert_rows_equal(table.read(), [(1, "c"), (None, "c"), (3, "d"), (4, "d")])


def folder_names(table):
    return sorted(path.name for path in Path(table.path).iterdir())


def test_writer_drops_only_its_own_superseded_versions(spark, pairs, tmp_path):
    Table(spark, str(tmp_path)).replace(pairs((0, "earlier run")))
    table = Table(spark, str(tmp_path), history=1)
    snapshots = [table.replace(pairs((key, "a"))) for key in range(1, 5)]
    assert folder_names(table) == ["00000001-full", "00000004-full", "00000005-full"]
    assert_rows_equal(snapshots[-2], [(3, "a")])
    with pytest.raises(Exception, match="stopped"):
        table.replace(with_injected_failure(pairs((5, "a"))))
    table.drop_superseded()
    assert [Path(path).name for path in table.superseded()] == ["00000001-full"]
    assert_rows_equal(table.read(), [(4, "a")])


def test_version_cleanup_preserves_all_upserts(spark, pairs, tmp_path):
    KeyedTable(spark, str(tmp_path), ["k"]).upsert(pairs((0, "a")), 0)
    table = KeyedTable(spark, str(tmp_path), ["k"], max_changes=2, history=0)
    for key in (1, 2, 3, 3, 4, 5):
        table.upsert(pairs((key, "a")), key)
        assert_rows_equal(table.read(), [(k, "a") for k in range(key + 1)])
    expected_folders = [
        "00000001-full-batch0",
        "00000007-full",
        "00000008-changes-batch5",
    ]
    assert folder_names(table) == expected_folders


def test_finds_latest_version_among_many_folders(spark, pairs, tmp_path):
    for name in [
        *(f"{version:08d}-full" for version in range(1, 300)),
        "notes",
        "_hidden",
    ]:
        (tmp_path / name).mkdir()
    Table(spark, str(tmp_path)).replace(pairs((1, "a")))
    assert (tmp_path / "00000300-full/_SUCCESS").exists()
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(1, "a")])


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_exit(spark, pairs):
    with ScratchFolder(spark) as scratch:
        assert_rows_equal(scratch.keep(pairs((1, "a"))), [(1, "a")])
        assert Path(scratch.path).parent == Path(spark.conf.get("spark.checkpoint.dir"))
    assert not Path(scratch.path).exists()
