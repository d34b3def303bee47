"""Tests for scratch storage and persisted tables."""

import os
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tallyline.storage import files, scratch
from tallyline.storage.tables import Store, Table
from tests.comparison import assert_same_rows
from tests.feeds import create_df

STOCK = Table("stock", "item string, amount bigint", key=("item",))
LEDGER = Table("ledger", "item string, amount bigint")


def commit_entries(store: Store, *entries: tuple) -> None:
    df = create_df(store.spark, entries, STOCK.schema)
    with store.change() as txn:
        txn.append(LEDGER, df)
        txn.add_up(STOCK, df, keep="amount != 0")


def make_stub_session(master: str, checkpoint_dir: str | None):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_scratch_path_uses_configured_checkpoint_directory():
    assert scratch.new_scratch_path(
        make_stub_session("yarn", "hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://somewhere:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_does_not_fall_back_to_local_checkpoint_directory(master):
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_checkpoint_folder(make_stub_session(master, None))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    before = set(os.listdir(scratch.get_checkpoint_folder(spark)))
    checkpointer = scratch.IterationCheckpointer()
    state = spark.range(3)
    for _ in range(3):
        state = checkpointer.save(state.selectExpr("id + 1 AS id"), total=F.sum("id"))
    assert_same_rows(state, [(3,), (4,), (5,)])
    assert checkpointer.figures == {"total": 12}
    assert len(set(os.listdir(scratch.get_checkpoint_folder(spark))) - before) == 1


def test_cleanup_context_removes_only_its_own_intermediate_results(spark):
    existing_df = scratch.materialize(spark.range(1))
    before = set(os.listdir(scratch.get_checkpoint_folder(spark)))
    with scratch.cleaned():
        output = scratch.new_scratch_path(spark, "output")
        scratch.write_table(scratch.materialize(existing_df), output)
    assert set(os.listdir(scratch.get_checkpoint_folder(spark))) == before | {
        os.path.basename(output)
    }


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.TemporaryFolder(spark, str(tmp_path.parent), tmp_path.name)


@pytest.mark.parametrize("count", [0, 1, 2, 7, 8, 9])
def test_count_numbered_paths(spark, tmp_path, count):
    for number in range(1, count + 1):
        (tmp_path / str(number)).mkdir()
    assert (
        files.count_numbered_paths(spark, lambda number: f"{tmp_path}/{number}")
        == count
    )


def test_failed_batch_rolls_back_and_can_be_retried(spark, tmp_path, monkeypatch):
    def fail_write(*_):
        raise InterruptedError

    store = Store(spark, tmp_path)
    assert store.read(STOCK).isEmpty() and store.read(LEDGER).isEmpty()
    commit_entries(store, ("nut", 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "write_note", fail_write)
        commit_entries(store, ("nut", 3))
    assert_same_rows(store.read(STOCK), [("nut", 2)])
    assert_same_rows(store.read(LEDGER), [("nut", 2)])
    assert os.listdir(tmp_path) == ["batch-000001"]

    commit_entries(Store(spark, tmp_path), ("nut", 3))
    assert_same_rows(store.read(STOCK), [("nut", 5)])
    commit_entries(store, ("nut", -5))
    assert store.read(STOCK).isEmpty()


def test_single_key_batch_reads_and_rewrites_only_its_partition(
    spark, tmp_path, monkeypatch
):
    stock = [(f"item{number}", 1) for number in range(192)]
    commit_entries(Store(spark, tmp_path, part_rows=12), *stock)
    store = Store(spark, tmp_path)
    scanned_paths = []
    original_scan = Table.scan
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "scan",
            lambda table, spark, *paths: scanned_paths.extend(paths)
            or original_scan(table, spark, *paths),
        )
        commit_entries(store, ("item0", 4))

    (partition,) = (
        folder.name for folder in (tmp_path / "batch-000002" / "stock").glob("part=*")
    )
    assert [path.split("/")[-3:] for path in scanned_paths] == [
        [f"batch-00000{batch}", "stock", partition] for batch in (1, 2)
    ]
    assert store.superseded() == scanned_paths[:1]
    assert len(store.snapshot().parts(STOCK).homes) == 16
    assert_same_rows(store.read(STOCK), [("item0", 5), *stock[1:]])
    assert_same_rows(store.snapshot(1).read(STOCK), stock)


def test_growing_partitions_are_split_without_data_loss(spark, tmp_path):
    table = Table("counts", "id bigint, amount bigint", key=("id",), place="id")
    store = Store(spark, tmp_path, part_rows=20)
    expected = Counter()
    batches = [
        dict.fromkeys(range(0, 1000, 10), 1),
        dict.fromkeys([*range(400, 500), None, -(2**63), 2**63 - 1], 2),
        dict.fromkeys(range(600, 800, 10), -1),
        {},
        dict.fromkeys([*range(2000, 2100), 700, None], 3),
    ]
    for deltas in batches:
        with store.change() as txn:
            txn.add_up(
                table,
                create_df(spark, deltas.items(), table.schema),
                keep="amount != 0",
            )
        expected.update(deltas)
        assert_same_rows(store.read(table), (+expected).items())
        assert store.snapshot().parts(table).rows == len(+expected)
    rows_per_file = [
        count
        for _, count in store.read(table)
        .groupBy("_metadata.file_path")
        .count()
        .collect()
    ]
    assert max(rows_per_file) < 40 and len(rows_per_file) < 16
    assert_same_rows(
        store.snapshot().lookup(table, create_df(spark, [410, 610, None], "id bigint")),
        [(410, 3), (None, 5)],
    )


def test_merge_aggregates_only_affected_keys(spark, tmp_path):
    store = Store(spark, tmp_path)
    commit_entries(store, ("nut", 1), ("bolt", 1))
    with store.change() as txn:
        scaled_sum = (10 * F.sum("amount")).alias("amount")
        txn.merge(
            STOCK,
            create_df(spark, [("nut", 2)], STOCK.schema),
            lambda df: df.groupBy("item").agg(scaled_sum),
        )
    assert_same_rows(store.read(STOCK), [("nut", 210), ("bolt", 1)])
