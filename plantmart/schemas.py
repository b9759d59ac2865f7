"""Declared schemas of the fourteen raw plant tables.

Eleven tables arrive as tables; ``shifts``, ``defects`` and
``maintenance_schedules`` arrive as records inside JSON payload documents.
Times stay text in the raw layer, exactly as delivered; they are parsed where
they are used.
"""

from __future__ import annotations

from pyspark.sql import types as T

_L, _D, _S, _B = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "factories": _struct(("factory_id", _L), ("factory_name", _S), ("location", _S), ("region", _S),
                         ("manager_name", _S), ("total_area_sqm", _L)),
    "production_lines": _struct(("line_id", _L), ("factory_id", _L), ("line_name", _S), ("line_type", _S),
                                ("capacity_units_hour", _D), ("installed_date", _S), ("status", _S)),
    "machines": _struct(("machine_id", _L), ("line_id", _L), ("machine_name", _S), ("machine_type", _S),
                        ("manufacturer", _S), ("model", _S), ("serial_number", _S),
                        ("installation_date", _S), ("operating_hours", _D), ("is_active", _B)),
    "sensors": _struct(("sensor_id", _L), ("sensor_name", _S), ("sensor_type", _S), ("unit", _S),
                       ("min_threshold", _D), ("max_threshold", _D), ("machine_name", _S), ("is_active", _B)),
    "operators": _struct(("operator_id", _L), ("full_name", _S), ("employee_code", _S),
                         ("certification_level", _S), ("role_type", _S), ("hire_date", _S)),
    "production_orders": _struct(("order_id", _L), ("product_code", _S), ("quantity_ordered", _L),
                                 ("start_date", _S), ("target_end_date", _S), ("priority", _S), ("status", _S)),
    "production_output": _struct(("output_id", _L), ("order_id", _L), ("line_id", _L), ("shift_id", _L),
                                 ("production_date", _S), ("units_produced", _L), ("units_defective", _L),
                                 ("downtime_minutes", _L), ("efficiency_percentage", _D)),
    "quality_checks": _struct(("check_id", _L), ("order_id", _L), ("line_id", _L), ("inspector_id", _L),
                              ("check_date", _S), ("result", _S), ("sample_size", _L), ("defects_found", _L),
                              ("notes", _S)),
    "sensor_readings": _struct(("reading_id", _L), ("sensor_id", _L), ("machine_id", _L), ("timestamp", _S),
                               ("value", _D), ("unit", _S), ("quality_score", _D), ("is_anomaly", _B)),
    "maintenance_logs": _struct(("log_id", _L), ("machine_id", _L), ("maintenance_type", _S),
                                ("performed_date", _S), ("performed_by", _S), ("cost", _D),
                                ("downtime_hours", _D), ("parts_replaced", _S)),
    "alerts": _struct(("alert_id", _L), ("sensor_id", _L), ("machine_id", _L), ("alert_type", _S),
                      ("severity", _S), ("triggered_at", _S), ("acknowledged_at", _S), ("resolved_at", _S),
                      ("resolved_by", _S)),
    "shifts": _struct(("shift_id", _L), ("shift_name", _S), ("start_time", _S), ("end_time", _S),
                      ("shift_duration_hrs", _D)),
    "defects": _struct(("defect_id", _L), ("output_id", _L), ("defect_type", _S), ("severity", _S),
                       ("detected_at", _S), ("depth_mm", _D), ("corrective_action", _S)),
    "maintenance_schedules": _struct(("schedule_id", _L), ("machine_id", _L), ("maintenance_type", _S),
                                     ("frequency_days", _L), ("next_due_date", _S)),
}

# The identifying column of every raw table.
TABLE_IDS: dict[str, str] = {
    "factories": "factory_id",
    "production_lines": "line_id",
    "machines": "machine_id",
    "sensors": "sensor_id",
    "operators": "operator_id",
    "production_orders": "order_id",
    "production_output": "output_id",
    "quality_checks": "check_id",
    "sensor_readings": "reading_id",
    "maintenance_logs": "log_id",
    "alerts": "alert_id",
    "shifts": "shift_id",
    "defects": "defect_id",
    "maintenance_schedules": "schedule_id",
}

# Tables delivered as files and tables delivered inside payload documents.
FILE_TABLES = ["factories", "production_lines", "machines", "sensors", "operators", "production_orders",
               "production_output", "quality_checks", "sensor_readings", "maintenance_logs", "alerts"]
PAYLOAD_TABLES = ["shifts", "defects", "maintenance_schedules"]
ALL_TABLES = FILE_TABLES + PAYLOAD_TABLES

# Text columns that hold a date or a time.
TIME_COLUMNS: dict[str, list[str]] = {
    "production_lines": ["installed_date"],
    "machines": ["installation_date"],
    "operators": ["hire_date"],
    "production_orders": ["start_date", "target_end_date"],
    "production_output": ["production_date"],
    "quality_checks": ["check_date"],
    "sensor_readings": ["timestamp"],
    "maintenance_logs": ["performed_date"],
    "alerts": ["triggered_at", "acknowledged_at", "resolved_at"],
    "defects": ["detected_at"],
    "maintenance_schedules": ["next_due_date"],
}


def cleaned_schema(table: str) -> T.StructType | None:
    """Schema of a table after cleaning: the raw schema, plus the derived status of alerts."""
    schema = RAW_SCHEMAS.get(table)
    if schema is None:
        return None
    if table == "alerts":
        return T.StructType(schema.fields + [T.StructField("status", T.StringType(), True)])
    return schema
