"""Run the seven pipeline stages, from raw orders to staffing, individually or in sequence.

Stages exchange data only through the store. A stage is complete once it has a run log entry,
which is written after all of its outputs. The entry records a fingerprint of the stage's
dependencies and is valid only while that fingerprint is unchanged.
"""

from collections.abc import Callable
from dataclasses import astuple
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.operators.batches import RADIUS_KM
from doorstep.operators.importance import history_gain_share
from doorstep.operators.model_inputs import FEATURES
from doorstep.plans.cleaning.jobs import clean_stage
from doorstep.plans.dispatch.jobs import dispatch_stage, radius_stage
from doorstep.plans.eta.jobs import importance_stage
from doorstep.plans.features.jobs import feature_stage
from doorstep.plans.published import CLEAN_TABLE, MODEL_TABLE, load_stored_features
from doorstep.plans.staffing.jobs import staffing_stage
from doorstep.plans.training.jobs import SEARCH_REPORT, train_stage
from doorstep.settings import Settings
from doorstep.sources.inputs import fingerprint_tables, read_input
from doorstep.sources.store import Store

RUN_LOG_TABLE = "run_log"


def _clean(store: Store, input_dir: str) -> DataFrame:
    raw = read_input(store.spark, input_dir, "raw_deliveries")
    clean_stage(store, raw, read_input(store.spark, input_dir, "city_labels"))
    return store.read("reports/audit").selectExpr(
        "max(value) FILTER (WHERE metric = 'clean_rows') AS items",
        "max(value) FILTER (WHERE metric = 'retention') AS figure",
    )


def _run_feature_stage(store: Store, _: str) -> DataFrame:
    feature_stage(store)
    return store.read("reports/features").selectExpr(
        "n_orders AS items", "zones AS figure"
    )


def _run_train_stage(store: Store, _: str) -> DataFrame:
    train_stage(store, load_stored_features(store))
    return store.read("reports/training").selectExpr(
        "test_rows AS items", "improvement AS figure"
    )


def _run_importance_stage(store: Store, _: str) -> DataFrame:
    share = history_gain_share(importance_stage(store, store.read(MODEL_TABLE)))
    return share.selectExpr(f"{len(FEATURES)} AS items", "history_gain_share AS figure")


def _run_dispatch_stage(store: Store, _: str) -> DataFrame:
    gain = dispatch_stage(store, load_stored_features(store), store.read(MODEL_TABLE))
    return gain.selectExpr("batches AS items", "improvement AS figure")


def _run_radius_stage(store: Store, _: str) -> DataFrame:
    return radius_stage(
        store, load_stored_features(store), store.read(MODEL_TABLE)
    ).selectExpr(
        "sum(batches) AS items",
        f"max(improvement) FILTER (WHERE radius = {max(RADIUS_KM)}) AS figure",
    )


def _run_staffing_stage(store: Store, _: str) -> DataFrame:
    return staffing_stage(store, load_stored_features(store)).selectExpr(
        "count(*) AS items", "max(n_couriers) FILTER (WHERE is_efficient) AS figure"
    )


# Each function runs its stage and returns one row: the processed item count and headline metric.
STAGES: dict[str, Callable[[Store, str], DataFrame]] = {
    "clean": _clean,
    "features": _run_feature_stage,
    "train": _run_train_stage,
    "importance": _run_importance_stage,
    "dispatch": _run_dispatch_stage,
    "radius": _run_radius_stage,
    "staffing": _run_staffing_stage,
}


def _fingerprint_inputs(spark: SparkSession, input_dir: str) -> int:
    return fingerprint_tables(spark, input_dir, ["raw_deliveries", "city_labels"])


def _fingerprint_dependencies(store: Store, input_fingerprint: int, stage: str) -> str:
    """Return a fingerprint of the current state of a stage's dependencies."""
    year, min_minutes, max_minutes, *staffing_settings = astuple(
        Settings.of(store.spark)
    )
    dependencies = [
        input_fingerprint,
        year,
        min_minutes,
        max_minutes,
        store.version(CLEAN_TABLE),
    ]
    if stage != "clean":
        dependencies += store.updatable(CLEAN_TABLE)[0].numbers()[-1:]
    if stage == "staffing":
        dependencies += staffing_settings
    elif stage not in ("clean", "features"):
        dependencies += [store.version(SEARCH_REPORT), store.version(MODEL_TABLE)]
    return repr(dependencies)


def _run_and_log_stage(
    store: Store, input_dir: str, input_fingerprint: int, stage: str
) -> None:
    stage_no = list(STAGES).index(stage) + 1
    run_log = STAGES[stage](store, input_dir).selectExpr(
        f"{stage_no} AS stage_no",
        f"'{stage}' AS stage",
        "bigint(items) AS items",
        "double(figure) AS figure",
        f"'{_fingerprint_dependencies(store, input_fingerprint, stage)}' AS basis",
    )
    if store.has(RUN_LOG_TABLE):
        upstream_entries = store.read(RUN_LOG_TABLE).filter(
            F.col("stage_no") < stage_no
        )
        run_log = run_log.unionByName(upstream_entries, allowMissingColumns=True)
    store.replace(RUN_LOG_TABLE, run_log.coalesce(1).sortWithinPartitions("stage_no"))


def run_stage(
    spark: SparkSession, input_dir: str, output_dir: str, stage: str
) -> DataFrame:
    """Run one stage, even if it is already complete, and return the run log.

    Downstream stages are removed from the log because their outputs are now stale.
    """
    store = Store(spark, output_dir)
    _run_and_log_stage(store, input_dir, _fingerprint_inputs(spark, input_dir), stage)
    return store.read(RUN_LOG_TABLE).drop("basis")


def run_all_stages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the pipeline from the first incomplete or stale stage and return the run log.

    Stages become stale when input files or settings change, exports are merged or tables are
    replaced.
    """
    store = Store(spark, output_dir)
    input_fingerprint = _fingerprint_inputs(spark, input_dir)
    log_rows = store.read(RUN_LOG_TABLE).collect() if store.has(RUN_LOG_TABLE) else []
    logged_fingerprints = {row.stage: row.asDict().get("basis") for row in log_rows}

    def is_up_to_date(stage: str) -> bool:
        return stage in logged_fingerprints and logged_fingerprints[
            stage
        ] == _fingerprint_dependencies(store, input_fingerprint, stage)

    for stage in dropwhile(is_up_to_date, STAGES):
        _run_and_log_stage(store, input_dir, input_fingerprint, stage)
    return store.read(RUN_LOG_TABLE).drop("basis")
