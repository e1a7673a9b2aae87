"""Synthetic input tables for the tests. Many rows are intentionally malformed."""

import csv
import io
import random
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.sources.schemas import ORDER_FIELDS, TABLE_SCHEMAS

INPUT_TABLES = [table for table in TABLE_SCHEMAS if table != "clean_orders"]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
    "array<boolean>": pa.list_(pa.bool_()),
}


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` with the schema of ``table``. Missing fields are null."""
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_SCHEMAS[table].items()}
    )
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables with no given rows are empty."""
    folder.mkdir(exist_ok=True)
    for table in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(table, rows.get(table, [])), folder / f"{table}.parquet"
        )
    return str(folder)


def format_export_time(timestamp: datetime) -> str:
    """Format ``timestamp`` as it appears in export files."""
    return timestamp.strftime("%m-%d %H:%M:%S")


def make_raw_order(
    order_id: int, received_at: str = "03-01 18:00:00", minutes: float = 30, **overrides
) -> dict:
    """Build a valid raw order in zone ``0_0`` with its ID as ``seq``, then apply ``overrides``."""
    start = datetime.strptime(f"2022-{received_at}", "%Y-%m-%d %H:%M:%S")
    return {
        "seq": order_id,
        "order_id": order_id,
        "from_city_name": "Northport",
        "delivery_user_id": 1,
        "poi_lng": 300.0,
        "poi_lat": 400.0,
        "receipt_lng": 0.0,
        "receipt_lat": 0.0,
        "receipt_time": received_at,
        "sign_time": format_export_time(start + timedelta(minutes=minutes)),
        "ds": start.month * 100 + start.day,
    } | overrides


def get_zone_center(zrow: int, zcol: int) -> dict:
    """Return the delivery coordinates at the center of a zone."""
    return {"poi_lat": 700.0 * zrow + 350, "poi_lng": 700.0 * zcol + 350}


def format_csv_line(
    row: dict, null_value: str = "", quoting: int = csv.QUOTE_MINIMAL
) -> str:
    """Serialize a raw order as a CSV line of an export file."""
    buffer = io.StringIO()
    fields = [
        null_value if row.get(name) is None else row[name] for name in ORDER_FIELDS
    ]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
    return buffer.getvalue()


# Split thresholds per feature. For integer features, some equal a feature value exactly.
_THRESHOLDS = [
    (500.5, 1500.5),
    (1, 3),
    (1, 2.5),
    (-0.5, 0),
    (0, 0.5),
    (2, 5),
    (0,),
    (0,),
    (0, 2),
]
_THRESHOLDS += [(40.123, 90.123, 150.123)] * 2


def make_random_tree(rng: random.Random, num_leaves: int) -> dict:
    """Generate a decision tree with random splits, in the format of the model table."""
    children: list[list[int]] = []
    open_slots: list[tuple[int, int]] = []
    for node in range(num_leaves - 1):
        if open_slots:
            parent, side = open_slots.pop(rng.randrange(len(open_slots)))
            children[parent][side] = node
        children.append([0, 0])
        open_slots += [(node, 0), (node, 1)]
    for leaf, (parent, side) in enumerate(rng.sample(open_slots, len(open_slots))):
        children[parent][side] = -leaf - 1
    features = [rng.randrange(len(_THRESHOLDS)) for _ in children]
    return {
        "split_feature": features,
        "threshold": [float(rng.choice(_THRESHOLDS[feature])) for feature in features],
        "missing_left": [rng.random() < 0.5 for _ in children],
        "left_child": [left for left, _ in children],
        "right_child": [right for _, right in children],
        "split_gain": [rng.uniform(0, 100) for _ in children],
        "leaf_value": [rng.randrange(-40, 400) / 8 for _ in range(num_leaves)],
    }


_CITIES = [
    "北港市",
    "北港市",
    "北港市",
    "北港市 ",
    "Northport",
    "northport",
    "南湾市",
    "",
    None,
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "02-29 10:00:00",
    "03-13 24:00:00",
    "03-13 10:00:60",
    " 03-13 10:00:00",
]

# 02:30 on 13 March is in the session time zone's DST gap, and orders at 23:45 cross midnight.
_BASE_TIMES = [(12, 18, 0), (12, 18, 45), (13, 18, 0), (13, 18, 0)]
_BASE_TIMES += [(13, 1, 45), (13, 2, 30), (14, 23, 45)]


def _make_random_timestamp(rng: random.Random) -> datetime:
    return datetime(2022, 3, *rng.choice(_BASE_TIMES)) + timedelta(
        seconds=rng.choice([0, 0, 7, 899])
    )


def _make_random_point(rng: random.Random) -> tuple[float | None, float | None]:
    """Generate a point. A third fall in one zone, and many coincide or lie on a zone boundary."""
    draw = rng.random()
    if draw < 0.06:
        return rng.choice(
            [(None, 5.0), (nan, 5.0), (5.0, inf), (-inf, nan), (-9e8, 9e8)]
        )
    if draw < 0.40:
        return rng.choice([(0.0, -0.0), (rng.uniform(0, 699), rng.uniform(0, 699))])
    return 350.0 * rng.randint(-8, 9), rng.choice([-700.0, -0.1, 699.9, 7000.0])


def _make_edge_case_order(rng: random.Random, seq: int, order_id: int) -> dict:
    typical_minutes = [rng.randint(60, 9000) / 60 for _ in range(20)]
    minutes = rng.choice([1, 15, 15, 480, 59 / 60, 28801 / 60, -5, *typical_minutes])
    (lng, lat), (pickup_lng, pickup_lat) = _make_random_point(rng), _make_random_point(
        rng
    )
    row = make_raw_order(
        order_id, format_export_time(_make_random_timestamp(rng)), minutes
    ) | {
        "seq": seq,
        "from_city_name": rng.choice(_CITIES),
        "delivery_user_id": rng.choice(
            [None, 2**60 + 1, 2**60 + 1, -3, rng.randrange(40)]
        ),
        "poi_lng": lng,
        "poi_lat": lat,
        "receipt_lng": pickup_lng,
        "receipt_lat": pickup_lat,
        "from_dipan_id": rng.choice(["d1", "D1", "", None]),
        "typecode": rng.choice(["home", 'flat "B", rear', '"' * 2000, None]),
    }
    if rng.random() < 0.06:
        row[rng.choice(["receipt_time", "sign_time"])] = rng.choice(_INVALID_TIMESTAMPS)
    return row | ({"ds": None} if rng.random() < 0.1 else {})


def _make_edge_case_lines(rng: random.Random) -> list[dict]:
    lines = []
    for seq in range(200):
        order = _make_edge_case_order(rng, seq, rng.choice([None, *range(120)]))
        well_formed = format_csv_line(
            order, rng.choice(["", "NA", "#N/A N/A"]), rng.choice([0, csv.QUOTE_ALL])
        )
        malformed = ["", " ", ",".join(ORDER_FIELDS), well_formed[:30]]
        malformed += [well_formed + ",", f'"{well_formed}', f"x{well_formed}"]
        lines.append(rng.choice(malformed) if rng.random() < 0.2 else well_formed)
    return [
        {"seq": 3 * k, "file_name": f"{k % 3}.csv", "line": x}
        for k, x in enumerate(lines)
    ]


def _make_edge_case_report(rng: random.Random, report_id: int) -> dict:
    lng, lat = _make_random_point(rng)
    return {
        "report_id": report_id,
        "round_id": rng.randrange(2, 14),
        "delivery_user_id": rng.choice([2**60 + 1, 99, *range(8)]),
        "reported_at": _make_random_timestamp(rng),
        "lng": lng,
        "lat": lat,
        "parcels": rng.choice([None, 0, 1, 5]),
    }


def make_random_pair_costs(
    rng: random.Random, batch_id: int, side: int = 6
) -> list[dict]:
    """Generate a randomly sized cost matrix with missing, duplicate, infeasible, tied and negative entries."""
    orders, couriers = (
        rng.sample(range(-3, 40), rng.randint(1, side)) for _ in range(2)
    )
    costs = [
        None,
        nan,
        inf,
        -inf,
        0.0,
        -5.0,
        5.0,
        5.0,
        *(rng.uniform(0, 20) for _ in range(8)),
    ]
    return [
        {
            "batch_id": batch_id,
            "i": rng.choice(orders),
            "j": rng.choice(couriers),
            "cost": cost,
        }
        for cost in rng.choices(
            costs, k=rng.randint(1, 2 * len(orders) * len(couriers))
        )
    ]


def _make_edge_case_order_update(rng: random.Random, seq: int, existing: dict) -> dict:
    """Generate a duplicate of ``existing``, an update to the same order, or a new order."""
    changed = _make_edge_case_order(
        rng, seq, rng.choice([existing["order_id"], 5000 + seq % 25])
    )
    return rng.choice([existing, changed]) | {
        "seq": seq,
        "export_no": rng.choice([-1, 0, 7]),
    }


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a small dataset per input table, with many ties, nulls, duplicates and edge cases."""
    rng = random.Random(seed)
    order_ids = (rng.choice([7, *[rng.randint(-9, 3000)] * 9]) for _ in range(700))
    raw = [
        _make_edge_case_order(rng, 2 * k, order_id)
        for k, order_id in enumerate(order_ids)
    ]
    raw += [row | {"seq": row["seq"] + 1} for row in rng.sample(raw, 15)]
    updates = [
        _make_edge_case_order_update(rng, k, row)
        for k, row in enumerate(rng.choices(raw[:60], k=120))
    ]
    open_orders = [
        _make_edge_case_order(rng, 0, order_id) | {"round_id": rng.randrange(12)}
        for order_id in range(2990, 3050)
    ]
    reports = [_make_edge_case_report(rng, report_id) for report_id in range(90)]
    trees = [
        {"tree_id": k, "model_name": name, **make_random_tree(rng, num_leaves)}
        for k, (name, num_leaves) in enumerate(
            (name, num_leaves)
            for name in ("p10", "p50", "p90", "P50")
            for num_leaves in (1, 12, 70)
        )
    ]
    rng.shuffle(raw)
    return {
        "raw_deliveries": raw,
        "delivery_resends": updates,
        "export_lines": _make_edge_case_lines(rng),
        "city_labels": [{"from_city_name": "北港市", "city_label": "Northport"}],
        "eta_trees": trees,
        "open_orders": open_orders + open_orders[:5],
        "courier_reports": reports + reports[:5],
        "pair_costs": [
            pair
            for batch_id in range(40)
            for pair in make_random_pair_costs(rng, batch_id)
        ],
    }
