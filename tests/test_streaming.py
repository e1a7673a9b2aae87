"""Streaming results match the batch jobs regardless of micro-batch boundaries, failures and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from doorstep.sources.batch_tables import KeyedTable
from doorstep.sources.schemas import ORDER_FIELDS
from doorstep.sources.store import Store
from doorstep.streaming.catalogue import Streams
from tests import brute_force, made_up
from tests.comparing import (
    assert_matches_reference,
    assert_same_rows,
    reference_round_matrices,
    run_reference_sql,
)

TABLES = made_up.make_edge_case_tables()
NUM_CHUNKS = 3


@pytest.fixture
def streams(spark, awkward_dir, tmp_path) -> Streams:
    """Return the streaming jobs, configured with an empty landing directory."""
    return Streams(
        Store(spark, str(tmp_path / "out")), awkward_dir, str(tmp_path / "landing")
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that lands one table chunk: raw orders by ascending seq, other rows in random order."""

    def write_chunk(table: str, chunk_index: int) -> None:
        rows = random.Random(0).sample(TABLES[table], len(TABLES[table]))
        if table == "raw_deliveries":
            rows.sort(key=lambda row: row["seq"])
        rows = rows[
            chunk_index
            * len(rows)
            // NUM_CHUNKS : (chunk_index + 1)
            * len(rows)
            // NUM_CHUNKS
        ]
        landing_dir = tmp_path / "landing" / table
        landing_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            made_up.make_arrow_table(table, rows),
            landing_dir / f"{chunk_index}.parquet",
        )

    return write_chunk


def _assert_stream_fails(job) -> None:
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up()


def test_export_lines_are_ingested_exactly_once(
    spark, streams, land, crash_once, awkward_dir
):
    crash_once("raw_orders/batch=1")
    for chunk_index in range(NUM_CHUNKS):
        land("export_lines", chunk_index)
        if chunk_index == 1:
            _assert_stream_fails(streams.order_files())
        orders_df = streams.order_files().catch_up()
    assert_matches_reference(orders_df, awkward_dir, "read_order_files")
    rejected_lines = run_reference_sql(awkward_dir, "judged_lines").filter(
        "outcome NOT IN ('accepted', 'skipped')"
    )
    quarantine_df = spark.read.parquet(streams.store.path("live/quarantine/lines"))
    assert_same_rows(
        quarantine_df.select("seq", "fault"),
        rejected_lines.select("seq, outcome").fetchall(),
    )


def test_raw_csv_files_are_ingested_from_landing_dir(streams, tmp_path, crash_once):
    (exports_dir := tmp_path / "landing/exports").mkdir(parents=True)
    header = ",".join(ORDER_FIELDS)
    line = made_up.format_csv_line(made_up.make_raw_order(1))
    (exports_dir / "b.csv").write_text(f'{header}\n"damaged on purpose\n{line}\n')
    streams.order_files().catch_up()
    (exports_dir / "a.csv").write_text(
        f"{header.replace('lng,poi_lat', 'lat,poi_lng')}\r\n{line}"
    )
    crash_once("raw_orders/batch=1")
    _assert_stream_fails(streams.order_files())
    orders = sorted(streams.order_files().catch_up().collect())
    assert [(row.poi_lng, row.poi_lat) for row in orders] == [(300, 400), (400, 300)]


def test_cleaning_and_monitoring_streams_recover_from_failures(
    spark, streams, land, crash_once, awkward_dir
):
    statements_by_stream = {
        "clean_orders": "clean_orders",
        "zone_demand": "zone_window_counts",
        "courier_history": "courier_history",
        "eta_coverage": "daily_eta_coverage",
    }
    for chunk_index in range(NUM_CHUNKS):
        land("raw_deliveries", chunk_index)
        for stream_name, statement in statements_by_stream.items():
            if chunk_index == 1:
                crash_once(f"live/{stream_name}/batch=1")
                _assert_stream_fails(getattr(streams, stream_name)())
            result_df = getattr(streams, stream_name)().catch_up()
            if chunk_index == NUM_CHUNKS - 1:
                assert_matches_reference(result_df, awkward_dir, statement)
    quarantine_df = spark.read.parquet(streams.store.path("live/quarantine/orders"))
    columns = run_reference_sql(awkward_dir, "rejected_orders").columns
    assert_matches_reference(
        quarantine_df.select(*columns), awkward_dir, "rejected_orders"
    )
    assert any(
        Path(streams.store.path("checkpoints/clean_orders/state")).rglob("*.changelog")
    )


def test_eta_estimates_are_updated_as_orders_arrive(
    streams, land, crash_once, awkward_dir
):
    crash_once("live/estimates/batch=1")
    for chunk_index in range(NUM_CHUNKS):
        land("open_orders", chunk_index)
        if chunk_index == 1:
            _assert_stream_fails(streams.open_order_eta())
        estimates_df = streams.open_order_eta().catch_up()
    assert_matches_reference(estimates_df, awkward_dir, "open_order_eta")


def test_dispatch_plans_stay_optimal_as_orders_and_couriers_arrive(
    streams, land, crash_once, awkward_dir
):
    arrivals = [
        [("open_orders", 0), ("courier_reports", 0), ("courier_reports", 1)],
        [("open_orders", 1), ("courier_reports", 2)],
        [("open_orders", 2)],
    ]
    crash_once("dispatch/reports/batch=1")
    for step, chunks in enumerate(arrivals):
        for table, chunk_index in chunks:
            land(table, chunk_index)
        if step == 1:
            _assert_stream_fails(streams.round_dispatch())
        summaries_df = streams.round_dispatch().catch_up()

    cost_matrices = reference_round_matrices(awkward_dir)
    order_counts = (
        run_reference_sql(awkward_dir, "open_order_eta")
        .aggregate("round_id, count(zone)")
        .fetchall()
    )
    courier_counts = (
        run_reference_sql(awkward_dir, "free_couriers")
        .aggregate("round_id, count(*)")
        .fetchall()
    )
    round_ids = {
        row["round_id"] for row in TABLES["open_orders"] + TABLES["courier_reports"]
    }
    expected = [
        (
            k,
            dict(order_counts).get(k, 0),
            dict(courier_counts).get(k, 0),
            *brute_force.find_optimum(cost_matrices[k]),
        )
        for k in round_ids
    ]
    assert_same_rows(summaries_df, expected)

    plan_schema = (
        "order_id bigint, round_id bigint, delivery_user_id bigint, cost double"
    )
    plan_df = (
        KeyedTable(streams.store, "live/dispatch/plan", plan_schema, ["order_id"])
        .read()
        .dropna()
    )
    assignments = plan_df.collect()
    for round_id, *_, served_count, total_cost in expected:
        round_assignments = [row for row in assignments if row.round_id == round_id]
        costs = [
            cost_matrices[round_id][row.order_id][row.delivery_user_id]
            for row in round_assignments
        ]
        assert [row.cost for row in round_assignments] == pytest.approx(costs)
        assert (
            len({row.delivery_user_id for row in round_assignments})
            == len(round_assignments)
            == served_count
        )
        assert sum(costs) == pytest.approx(total_cost)
