"""Schemas for the input tables and the published clean table."""

ORDER_FIELDS = {
    "order_id": "bigint",
    "from_city_name": "string",
    "delivery_user_id": "bigint",
    "poi_lng": "double",
    "poi_lat": "double",
    "receipt_lng": "double",
    "receipt_lat": "double",
    "sign_lng": "double",
    "sign_lat": "double",
    "aoi_id": "string",
    "from_dipan_id": "string",
    "typecode": "string",
    "receipt_time": "string",
    "sign_time": "string",
    "ds": "int",
}

# Optional columns in order tables. The distance feature requires the pickup coordinates.
OPTIONAL_FIELDS = ("receipt_lng", "receipt_lat", "sign_lng", "sign_lat")

TABLE_SCHEMAS = {
    "raw_deliveries": {"seq": "bigint", **ORDER_FIELDS},
    "delivery_resends": {"seq": "bigint", "export_no": "int", **ORDER_FIELDS},
    "export_lines": {"seq": "bigint", "file_name": "string", "line": "string"},
    "export_files": {"file_id": "bigint", "file_name": "string", "content": "string"},
    "model_files": {"file_id": "bigint", "model_name": "string", "content": "string"},
    "city_labels": {"from_city_name": "string", "city_label": "string"},
    "eta_trees": {
        "tree_id": "bigint",
        "model_name": "string",
        "split_feature": "array<int>",
        "threshold": "array<double>",
        "missing_left": "array<boolean>",
        "left_child": "array<int>",
        "right_child": "array<int>",
        "split_gain": "array<double>",
        "leaf_value": "array<double>",
    },
    "open_orders": {
        "round_id": "bigint",
        **{
            name: data_type
            for name, data_type in ORDER_FIELDS.items()
            if not name.startswith("sign_")
        },
    },
    "courier_reports": {
        "report_id": "bigint",
        "round_id": "bigint",
        "delivery_user_id": "bigint",
        "reported_at": "timestamp_ntz",
        "lng": "double",
        "lat": "double",
        "parcels": "int",
    },
    "pair_costs": {"batch_id": "bigint", "i": "int", "j": "int", "cost": "double"},
    "clean_orders": {
        "order_id": "bigint",
        "city": "string",
        "delivery_user_id": "bigint",
        "poi_lng": "double",
        "poi_lat": "double",
        "receipt_lng": "double",
        "receipt_lat": "double",
        "aoi_id": "string",
        "from_dipan_id": "string",
        "typecode": "string",
        "receipt_dt": "timestamp_ntz",
        "sign_dt": "timestamp_ntz",
        "delivery_minutes": "double",
        "ds": "int",
    },
}


def get_schema_ddl(table: str) -> str:
    """Return the schema of ``table`` as a DDL string."""
    return ", ".join(
        f"{name} {data_type}" for name, data_type in TABLE_SCHEMAS[table].items()
    )
