"""Incremental ETA estimates and dispatch plans from streams of open orders and courier reports.

A new order increases the density and load features of earlier orders. Earlier orders are therefore
persisted in a table, and each micro-batch recomputes only the affected orders and dispatch rounds.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doorstep.concurrency import run_concurrently
from doorstep.operators import live_dispatch
from doorstep.operators.features import find_window_peers
from doorstep.operators.model_inputs import History, with_model_features
from doorstep.operators.scoring import TreeModel
from doorstep.sources.batch_tables import AppendTable, KeyedTable
from doorstep.sources.scratch import materialise
from doorstep.sources.store import Store
from doorstep.streaming.job import StreamJob

_ESTIMATE_SCHEMA = (
    "order_id bigint, round_id bigint, zone string, p10 double, p50 double, p90 double"
)
_ASSIGNMENT_SCHEMA = (
    "order_id bigint, round_id bigint, delivery_user_id bigint, cost double"
)
_ROUND_SCHEMA = "round_id bigint, n_orders bigint, n_couriers bigint, served bigint, total_cost double"


def _include_window_peers(orders: DataFrame, orders_table: AppendTable) -> DataFrame:
    """Return ``orders`` plus all orders in ``orders_table`` that share a density or load window."""
    peers = find_window_peers(orders_table.read_matching(orders, "time_window"), orders)
    return materialise(peers.unionByName(orders).distinct())


def open_order_eta(
    open_orders: DataFrame,
    city_labels: DataFrame,
    models: Mapping[str, TreeModel],
    history: History,
    store: Store,
) -> StreamJob:
    """Predict each order's ETA band on arrival, and update it when later orders change its features."""
    orders = live_dispatch.prepare_open_orders(open_orders, city_labels)
    orders_table = AppendTable(store, "live/estimated_orders", orders.schema)
    estimates_table = KeyedTable(
        store, "live/estimates", _ESTIMATE_SCHEMA, ["order_id"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected = _include_window_peers(
            orders_table.add(batch_id, batch_df), orders_table
        )
        features = with_model_features(
            affected, history, among=_include_window_peers(affected, orders_table)
        )
        estimates_table.add(batch_id, live_dispatch.estimates(features, models))

    return StreamJob(
        orders,
        store.path("checkpoints/open_order_eta"),
        write_batch,
        estimates_table.read,
    )


def round_dispatch(
    open_orders: DataFrame,
    courier_reports: DataFrame,
    city_labels: DataFrame,
    model: TreeModel,
    history: History,
    store: Store,
) -> StreamJob:
    """Maintain the optimal plan and a summary row for each dispatch round.

    Both streams are unioned into one query so that they stop and resume together.
    """
    orders = live_dispatch.prepare_open_orders(open_orders, city_labels)
    events = orders.select(F.struct("*").alias("waiting")).unionByName(
        courier_reports.select(F.struct("*").alias("report")), allowMissingColumns=True
    )
    orders_table = AppendTable(store, "live/dispatch/orders", orders.schema)
    reports_table = AppendTable(store, "live/dispatch/reports", courier_reports.schema)
    plan_table = KeyedTable(
        store, "live/dispatch/plan", _ASSIGNMENT_SCHEMA, ["order_id"]
    )
    summary_table = KeyedTable(
        store, "live/dispatch/rounds", _ROUND_SCHEMA, ["round_id"]
    )

    def replan_rounds(rounds: DataFrame, batch_id: int) -> None:
        round_orders = materialise(orders_table.read_matching(rounds, "round_id"))
        couriers = materialise(
            live_dispatch.free_couriers(reports_table.read_matching(rounds, "round_id"))
        )
        features = with_model_features(
            round_orders,
            history,
            among=_include_window_peers(round_orders, orders_table),
        )
        costs = live_dispatch.round_cost_matrix(features, couriers, history, model)
        plan = plan_table.add(
            batch_id,
            live_dispatch.assign_rounds(costs, "optimal").toDF(
                "round_id", "order_id", "delivery_user_id", "cost"
            ),
        )
        sizes = live_dispatch.compute_round_sizes(round_orders, couriers)
        totals = plan.groupBy("round_id").agg(
            F.count("cost").alias("served"), F.sum("cost").alias("total_cost")
        )
        summary = rounds.join(sizes, "round_id", "left").join(
            totals, "round_id", "left"
        )
        summary_table.add(batch_id, summary.fillna(0))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_orders, new_reports = run_concurrently(
            store.spark,
            lambda: orders_table.add(
                batch_id, batch_df.filter("waiting IS NOT NULL").select("waiting.*")
            ),
            lambda: reports_table.add(
                batch_id, batch_df.filter("report IS NOT NULL").select("report.*")
            ),
        )
        affected_orders = _include_window_peers(new_orders, orders_table)
        affected_rounds = (
            affected_orders.select("round_id")
            .union(new_reports.select("round_id"))
            .distinct()
        )
        replan_rounds(materialise(affected_rounds), batch_id)

    return StreamJob(
        events,
        store.path("checkpoints/round_dispatch"),
        write_batch,
        summary_table.read,
    )
