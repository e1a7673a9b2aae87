"""Table writes are atomic and updates are idempotent."""

import pytest
from pyspark.errors import PySparkException

from doorstep.concurrency import run_concurrently
from doorstep.errors import DoorstepError, MissingTableError
from doorstep.sources import batch_tables, folders
from doorstep.sources.batch_tables import AppendTable, KeyedTable
from doorstep.sources.scratch import advance_state, materialise, scratch_scope
from doorstep.sources.store import Store
from tests.comparing import assert_same_rows

SCHEMA = "key int, value string"


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, str(tmp_path))


def test_failed_write_preserves_previous_table_version(spark, store):
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS id"
    )
    with pytest.raises(PySparkException):
        store.replace("numbers", failing_df)
    with pytest.raises(MissingTableError):
        store.read("numbers")

    store.replace("numbers", spark.range(2))
    with pytest.raises(PySparkException):
        store.replace("numbers", failing_df)
    assert_same_rows(store.read("numbers"), [(0,), (1,)])


def test_batch_append_is_atomic_and_idempotent(spark, store, crash_once):
    table = AppendTable(store, "log", SCHEMA)
    batch_df = spark.createDataFrame([(1, "a")], SCHEMA)
    crash_once("batch=0")
    with pytest.raises(OSError):
        table.add(0, batch_df)
    assert table.read().isEmpty()
    table.add(0, batch_df)
    table.add(0, batch_df)
    assert_same_rows(table.read(), [(1, "a")])


def test_out_of_order_batch_is_rejected(spark, store):
    table = AppendTable(store, "log", "id bigint")
    table.add(5, spark.range(1))
    with pytest.raises(DoorstepError, match="cannot follow"):
        table.add(4, spark.range(1))


def test_upserts_keep_latest_value_across_compactions(
    spark, store, monkeypatch, tmp_path
):
    monkeypatch.setattr(batch_tables, "MERGE_AFTER_BATCHES", 2)
    table = KeyedTable(store, "state", SCHEMA, ["key"])
    table.load_once(
        spark.createDataFrame([(1, "first"), (2, "first"), (None, "first")], SCHEMA)
    )
    for batch_id, keys in [(-1, [1, None]), (9, [1, 3]), (10, [None]), (9, [2])]:
        table.add(
            batch_id,
            spark.createDataFrame([(key, str(batch_id)) for key in keys], SCHEMA),
        )
    assert (tmp_path / "state/_tier_1/merged_9").exists()
    assert_same_rows(table.read(), [(1, "9"), (2, "first"), (3, "9"), (None, "10")])
    assert_same_rows(table.read(before=9), [(1, "-1"), (2, "first"), (None, "-1")])


def test_compaction_limits_directories_scanned(spark, store, monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGE_AFTER_BATCHES", 3)
    writer = AppendTable(store, "log", "id bigint")
    for batch_id in range(13):
        writer.add(batch_id, spark.range(batch_id, batch_id + 1, 1, 1))
    reader = AppendTable(store, "log", "id bigint")
    scanned_dirs = {file.rsplit("/", 2)[1] for file in reader.read().inputFiles()}
    assert scanned_dirs == {"merged_8", "merged_11", "batch=12"}
    assert_same_rows(reader.read(), zip(range(13)))
    assert_same_rows(reader.read(before=7), zip(range(7)))


def test_scratch_cleanup_deletes_only_its_own_files(spark, tmp_path):
    def exists_on_disk(df) -> bool:
        return folders.exists(spark, df.inputFiles()[0])

    initial_df = materialise(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: materialise(initial_df))
    assert exists_on_disk(initial_df) and not exists_on_disk(scoped_df)
    next_df = advance_state(
        initial_df, lambda df: materialise(df).selectExpr("id + 1 AS id")
    )
    assert_same_rows(next_df, zip([1, 2, 3]))
    assert not exists_on_disk(initial_df)
    folders.remove_temp_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)
