"""Pipeline stages exchange data through the store, resume after a failure and run from the CLI."""

import pytest

from doorstep import cli
from doorstep.errors import DoorstepError, MissingTableError
from doorstep.plans import published
from doorstep.plans.overview import stages
from doorstep.sources.store import Store
from tests.comparing import run_reference_sql
from tests.made_up import make_raw_order, write_tables


def test_pipeline_resumes_at_first_incomplete_stage(
    spark, data_dir, tmp_path, monkeypatch
):
    sample_dir = str(data_dir / "sf0.01")
    dispatch_stage = stages.STAGES["dispatch"]

    def fail_before_logging_completion(store, input_dir):
        dispatch_stage(store, input_dir)
        raise RuntimeError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setitem(stages.STAGES, "dispatch", fail_before_logging_completion)
        stages.run_all_stages(spark, sample_dir, str(tmp_path))
    resumed_log_df = stages.run_all_stages(spark, sample_dir, str(tmp_path))
    stage_metrics = {row.stage: row[2:] for row in resumed_log_df.collect()}

    def count_versions(table_name: str) -> int:
        return len(list((tmp_path / table_name).glob("version_*")))

    def get_reference_metrics(statement: str, columns: str) -> tuple:
        return (
            run_reference_sql(sample_dir, statement)
            .query("t", f"SELECT {columns} FROM t")
            .fetchall()[0]
        )

    assert list(
        map(count_versions, ["clean_orders", "eta_trees", "reports/dispatch"])
    ) == [1, 1, 2]
    assert stage_metrics["clean"] == get_reference_metrics(
        "cleaning_funnel", "clean_rows, retention"
    )
    assert stage_metrics["features"] == get_reference_metrics(
        "feature_summary", "n_orders, zones"
    )
    assert stage_metrics["train"][:1] == get_reference_metrics(
        "eta_metrics", "test_rows"
    )
    assert stage_metrics["importance"][0] == 11
    assert stage_metrics["dispatch"][:1] == get_reference_metrics(
        "dispatch_gain", "batches"
    )
    assert stage_metrics["radius"][:1] == get_reference_metrics(
        "dispatch_gain_by_radius", "sum(batches)"
    )
    staffing_exprs = "count(*), max(n_couriers) FILTER (is_efficient)"
    assert stage_metrics["staffing"] == get_reference_metrics(
        "peak_staffing_curve", staffing_exprs
    )
    assert (
        0.18 <= stage_metrics["train"][1] < 1
        and 0.4 <= stage_metrics["importance"][1] <= 1
    )
    assert 0 < stage_metrics["dispatch"][1] < 1 and 0 < stage_metrics["radius"][1] < 1

    rerun_log_df = stages.run_stage(spark, sample_dir, str(tmp_path), "importance")
    assert sorted(row.stage_no for row in rerun_log_df.collect()) == [1, 2, 3, 4]


def test_stages_rerun_when_upstream_data_changes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stages, "STAGES", dict(list(stages.STAGES.items())[:2]))
    store = Store(spark, str(tmp_path / "out"))
    resends = [make_raw_order(9, export_no=1)]

    def run_pipeline() -> tuple:
        stage_log = sorted(
            stages.run_all_stages(spark, input_dir, store.root).collect()
        )
        versions = map(store.version, ["clean_orders", "order_features"])
        return *(entry["items"] for entry in stage_log), *versions

    input_dir = write_tables(tmp_path / "in", raw_deliveries=[make_raw_order(1)])
    assert run_pipeline() == run_pipeline() == (1, 1, 1, 1)
    orders = [make_raw_order(order_id) for order_id in range(3)]
    write_tables(tmp_path / "in", raw_deliveries=orders, delivery_resends=resends)
    assert run_pipeline() == (3, 3, 2, 2)
    cli.jobs()["upsert_corrected_orders"](spark, input_dir, store.root)
    assert run_pipeline() == (3, 4, 2, 3)


@pytest.mark.parametrize(
    "job",
    [
        "order_features",
        "train_eta_models",
        "dispatch_gain",
        "dispatch_gain_by_radius",
        "peak_staffing_curve",
    ],
)
def test_job_with_output_dir_requires_upstream_table(spark, sample_dir, tmp_path, job):
    with pytest.raises(MissingTableError, match="run the stage that writes it"):
        cli.jobs()[job](spark, sample_dir, str(tmp_path))


def test_stale_features_are_rejected_after_clean_table_is_replaced(
    spark, empty_dir, tmp_path
):
    store = Store(spark, str(tmp_path))
    for job in ("clean_orders", "order_features", "clean_orders"):
        cli.jobs()[job](spark, empty_dir, store.root)
    with pytest.raises(DoorstepError, match="out of date"):
        published.load_stored_features(store)


@pytest.mark.parametrize("stage", list(stages.STAGES)[1:])
def test_stage_fails_if_upstream_stage_has_not_run(spark, sample_dir, tmp_path, stage):
    with pytest.raises(MissingTableError, match="run the stage that writes it"):
        stages.run_stage(spark, sample_dir, str(tmp_path), stage)


def test_cli_writes_and_prints_result(spark, sample_dir, tmp_path, capsys):
    cli.main(
        ["run", "orders_per_city", "--input", sample_dir, "--output", str(tmp_path)]
    )
    assert "city_rank" in capsys.readouterr().out
    assert (tmp_path / "results/orders_per_city/version_1/_SUCCESS").exists()


def test_cli_prints_full_report(spark, sample_dir, tmp_path, capsys, settings):
    settings({"spark.doorstep.max_minutes": "480"})
    path_args = ["--input", sample_dir, "--output", str(tmp_path)]
    cli.main(["run", "clean_orders", "--max-minutes", "45", *path_args])
    capsys.readouterr()
    cli.main(["report", "audit", *path_args[2:]])
    report_df = Store(spark, str(tmp_path)).read("reports/audit")
    assert capsys.readouterr().out.count("\n|") == report_df.count() + 1 > 60
    assert 40 < report_df.filter("metric = 'max_minutes'").first().value <= 45


def test_cli_reports_missing_input_table(spark, tmp_path):
    with pytest.raises(SystemExit, match="eta_trees"):
        cli.main(
            [
                "run",
                "feature_importance",
                "--input",
                str(tmp_path),
                "--output",
                str(tmp_path),
            ]
        )


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(cli.jobs())
