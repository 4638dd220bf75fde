from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from starmart.operators.frames import literal_frame
from starmart.storage.batches import BatchFolder, batch_name
from starmart.storage.paths import SharedPath
from starmart.storage.scratch import IterationStateStore, get_checkpoint_root, stashed
from starmart.storage.updatable import DatePartitionedTable, KeyedTable
from tests.comparing import assert_same_rows, get_input_files

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def root(spark, tmp_path) -> SharedPath:
    return SharedPath(spark, str(tmp_path))


def test_temporary_data_is_written_under_checkpoint_root_and_cleaned_up(spark):
    with stashed(spark.range(3)) as df:
        file = SharedPath(spark, df.inputFiles()[0]).absolute()
        assert df.count() == 3
        assert str(file).startswith(f"{get_checkpoint_root(spark).absolute()}/")
    assert not file.exists()
    assert get_checkpoint_root(spark).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))


def test_failed_write_commits_no_batch(spark, root):
    folder = BatchFolder(root)
    failing_df = spark.range(0, 100, 1, 4).filter(assert_true(col("id") < 99).isNull())
    with pytest.raises(Exception, match="is not true"):
        folder.commit("first", failing_df.write)
    assert folder.batches() == []


def test_read_ignores_uncommitted_files(spark, root):
    folder = BatchFolder(root)
    spark.range(5).write.parquet(str(root / "_pending-left-behind"))
    folder.commit("first", spark.range(2).write, note={"attempt": 2})
    assert_same_rows(folder.read("id bigint"), [(0,), (1,)])
    assert folder.find("first").note() == {"attempt": 2}


def test_batch_name_rejects_path_traversal():
    with pytest.raises(ValueError, match="batch name"):
        batch_name("../other")


def test_upsert_updates_inserts_deletes_and_skips_replayed_batch(spark, root):
    table = KeyedTable(root, KEY_VALUE_SCHEMA, ["k"])
    table.upsert(
        literal_frame(spark, [(1, "old"), (2, "old"), (3, "old")], KEY_VALUE_SCHEMA),
        "one",
    )
    before_df = table.read()
    table.upsert(
        literal_frame(spark, [(2, None), (3, "gone"), (4, "new")], KEY_VALUE_SCHEMA),
        "two",
        col("k") == 3,
    )
    table.upsert(literal_frame(spark, [(1, "replayed")], KEY_VALUE_SCHEMA), "two")

    assert_same_rows(table.read(), [(1, "old"), (2, None), (4, "new")])
    assert_same_rows(before_df, [(1, "old"), (2, "old"), (3, "old")])


def test_snapshots_preserve_rows_and_delete_only_batches_from_same_writer(spark, root):
    KeyedTable(root, KEY_VALUE_SCHEMA, ["k"]).upsert(
        literal_frame(spark, [(-1, "earlier run")], KEY_VALUE_SCHEMA), "earlier"
    )
    table = KeyedTable(root, KEY_VALUE_SCHEMA, ["k"], max_batches=3)
    for step in range(6):
        table.upsert(
            literal_frame(spark, [(step % 2, str(step))], KEY_VALUE_SCHEMA),
            f"step{step}",
        )

    assert_same_rows(table.read(), [(-1, "earlier run"), (0, "4"), (1, "5")])
    names = [batch.name for batch in BatchFolder(root).batches()]
    assert names == ["earlier", "snapshot", "step4", "step5", "snapshot"]


def test_replace_dates_overwrites_only_matching_partitions(spark, root):
    schema = "day date, v string"
    first_day = date(2020, 1, 1)
    second_day = date(2020, 1, 2)
    table = DatePartitionedTable(root, schema, "day")
    table.replace_dates(
        literal_frame(
            spark, [(first_day, "a"), (second_day, "b"), (second_day, "c")], schema
        ),
        "one",
    )
    table.replace_dates(literal_frame(spark, [(second_day, "d")], schema), "two")
    assert_same_rows(table.read(), [(first_day, "a", "one"), (second_day, "d", "two")])


def test_advance_deletes_previous_state_after_computing_next(spark):
    state_store = IterationStateStore()
    initial_df = state_store.advance(spark.range(3))
    files = get_input_files(initial_df)
    assert_same_rows(
        state_store.advance(initial_df.selectExpr("id + 1")), [(1,), (2,), (3,)]
    )
    assert files and not any(Path(file).exists() for file in files)
