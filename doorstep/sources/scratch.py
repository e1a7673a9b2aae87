"""Scratch storage for intermediate tables in the cluster's shared checkpoint folder.

Cleanup only deletes folders created by this module during the current run.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from doorstep.errors import DoorstepError
from doorstep.sources import folders

_scope: ContextVar[list[str]] = ContextVar("scratch_scope")
_folder_by_df: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise DoorstepError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(folders.make_temp_folder(spark, tempfile.gettempdir()))
    return sc.getCheckpointDir()


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty scratch folder on shared storage.

    It is deleted when the enclosing :func:`scratch_scope` exits, or otherwise on application exit.
    """
    folder = folders.make_temp_folder(spark, _get_scratch_root(spark))
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders and materialised data created in this scope."""
    created_folders: list[str] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folders.remove_temp_folder(spark, folder)


def _materialise_into(folder: str, rows: DataFrame, *partition_by: str) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(f"{folder}/rows")
    materialised_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _folder_by_df[materialised_df] = folder
    return materialised_df


def materialise(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet on shared storage and reading them back.

    Unlike caching, this survives executor loss and truncates the lineage. Downstream reads get
    column pruning, and Spark has accurate size statistics for planning broadcast joins.
    """
    return _materialise_into(
        make_scratch_folder(rows.sparkSession), rows, *partition_by
    )


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames from :func:`materialise`. Do not read them afterwards."""
    for df in dfs:
        if folder := _folder_by_df.pop(df, None):
            folders.remove_temp_folder(df.sparkSession, folder)


def materialise_step(
    rows: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Materialise ``step(rows)`` and delete any intermediate data that ``step`` materialised."""
    folder = make_scratch_folder(rows.sparkSession)
    with scratch_scope(rows.sparkSession):
        return _materialise_into(folder, step(rows))


def advance_state(
    state_df: DataFrame, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Compute the next state with :func:`materialise_step`, then :func:`release` the old one."""
    next_state_df = materialise_step(state_df, step)
    release(state_df)
    return next_state_df


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` on shared storage. Faster than Parquet when all columns are read.

    The result inherits the size estimate of ``rows``. Estimates multiply at every join, so a loop
    that joins its own output must use :func:`advance_state` instead.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_scratch_root(spark))
    return rows.checkpoint()
