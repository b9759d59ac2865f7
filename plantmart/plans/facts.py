"""The five facts of the plant star schema.

A fact has one row per source event (times the repeats of any matched
dimension row): dimension keys found by left lookups, plus measures.  Large
inputs are joined once per dimension.  Times are parsed once, accepting both
delivered layouts; unreadable time text fails the job unless ``strict`` is off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.measures import (acknowledged_flag, check_passed, cycle_time_avg, defect_rate_pct, labor_hours,
                                  quality_score_int, resolution_time_min)
from ..functions.times import parse_time
from ..operators.keys import row_key
from ..operators.lookups import (lookup, lookup_composite, lookup_date, lookup_extracted_id, lookup_hour,
                                 lookup_parent)


def _order_attributes(orders: DataFrame, dim_order: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Per order id: every (orders row x dim_order row) pair, with the product key.

    Equivalent to two separate left joins on the order id: an id held by k order
    rows and m dimension rows gives k * m combinations; an id on one side only
    gives that side's rows with NULLs for the other.
    """
    o = orders.select(F.col("order_id").alias("__o_id"), "product_code", "quantity_ordered")
    d = dim_order.select(F.col("order_id").alias("__d_id"), F.col("order_sk"))
    both = o.join(d, o["__o_id"] == d["__d_id"], "full_outer").select(
        F.coalesce("__o_id", "__d_id").alias("__order_key"), "product_code", "quantity_ordered", "order_sk")
    return lookup(both, dim_product, "product_code", "product_code", {"product_sk": "product_sk"})


def fact_production(output: DataFrame, orders: DataFrame, dim_date: DataFrame, dim_shift: DataFrame,
                    dim_factory: DataFrame, dim_production_line: DataFrame, dim_product: DataFrame,
                    dim_order: DataFrame, strict: bool = True) -> DataFrame:
    """One row per production output record with date, factory, line, product, shift and order keys."""
    base = output.select("order_id", "line_id", "shift_id", "production_date", "units_produced", "units_defective",
                         "downtime_minutes", "efficiency_percentage")
    base = lookup_date(base, dim_date, F.to_date(parse_time("production_date", strict)))
    base = lookup(base, dim_shift, "shift_id", "shift_id", {"shift_sk": "shift_sk"})
    base = lookup_parent(base, dim_production_line, "line_id", "line_sk", "factory_id",
                         dim_factory, "factory_id", "factory_sk", left="line_id",
                         out_child="line_sk", out_parent="factory_sk")
    attrs = _order_attributes(orders, dim_order, dim_product)
    base = base.join(attrs, base["order_id"] == attrs["__order_key"], "left")
    return base.select(
        row_key().alias("production_sk"),
        "date_sk", "factory_sk", "line_sk", "product_sk", "shift_sk", "order_sk",
        "units_produced", "units_defective", "downtime_minutes", "efficiency_percentage",
        F.col("quantity_ordered").alias("target_units"),
        cycle_time_avg().alias("cycle_time_avg"),
    )


def fact_quality(checks: DataFrame, dim_date: DataFrame, dim_production_line: DataFrame, dim_order: DataFrame,
                 dim_operator: DataFrame, dim_product: DataFrame, strict: bool = True) -> DataFrame:
    """One row per inspection with date, line, product, order and inspector keys."""
    base = checks.select("order_id", "line_id", "inspector_id", "check_date", "result", "sample_size",
                         "defects_found")
    base = lookup_date(base, dim_date, F.to_date(parse_time("check_date", strict)))
    base = lookup(base, dim_production_line, "line_id", "line_id", {"line_sk": "line_sk"})
    order_product = lookup(dim_order.select("order_id", "order_sk", "product_code"), dim_product,
                           "product_code", "product_code", {"product_sk": "product_sk"})
    base = lookup(base, order_product, "order_id", "order_id", {"order_sk": "order_sk", "product_sk": "product_sk"})
    base = lookup(base, dim_operator, "inspector_id", "operator_id", {"operator_sk": "operator_sk"})
    return base.select(
        row_key().alias("quality_sk"),
        "date_sk", "line_sk", "product_sk", "order_sk", "operator_sk", "sample_size", "defects_found",
        defect_rate_pct().alias("defect_rate_pct"),
        check_passed().alias("check_passed"),
    )


def fact_sensor_readings(readings: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_sensor: DataFrame,
                         dim_machine: DataFrame, dim_production_line: DataFrame, strict: bool = True) -> DataFrame:
    """One row per reading with date, hour, sensor, machine and line keys and typed measures."""
    base = readings.select("reading_id", "sensor_id", "machine_id",
                           parse_time("timestamp", strict).alias("ts"), "value", "is_anomaly", "quality_score")
    base = lookup_date(base, dim_date, F.to_date("ts"))
    base = lookup_hour(base, dim_time, F.col("ts"))
    base = lookup(base, dim_sensor, "sensor_id", "sensor_id", {"sensor_sk": "sensor_sk"})
    base = lookup_parent(base, dim_machine, "machine_id", "machine_sk", "line_id",
                         dim_production_line, "line_id", "line_sk", left="machine_id",
                         out_child="machine_sk", out_parent="line_sk")
    return base.select(
        F.col("reading_id").cast("long").alias("sensor_reading_sk"),
        "date_sk", "time_sk", "sensor_sk", "machine_sk", "line_sk",
        F.col("ts").alias("timestamp"),
        F.col("value").cast("double").alias("value"),
        F.col("is_anomaly").cast("boolean").alias("is_anomaly"),
        quality_score_int().alias("quality_score"),
    )


def fact_maintenance(logs: DataFrame, dim_date: DataFrame, dim_machine: DataFrame,
                     dim_production_line: DataFrame, dim_maintenance_type: DataFrame, dim_operator: DataFrame,
                     strict: bool = True) -> DataFrame:
    """One row per maintenance intervention with date, machine, line, type and technician keys."""
    base = logs.select("machine_id", "maintenance_type", "performed_date", "performed_by", "cost",
                       "downtime_hours")
    base = lookup_date(base, dim_date, F.to_date(parse_time("performed_date", strict)))
    base = lookup_parent(base, dim_machine, "machine_id", "machine_sk", "line_id",
                         dim_production_line, "line_id", "line_sk", left="machine_id",
                         out_child="machine_sk", out_parent="line_sk")
    base = lookup(base, dim_maintenance_type, "maintenance_type", "maint_type_name",
                  {"maint_type_sk": "maintenance_type_sk"})
    base = lookup_extracted_id(base, dim_operator, "performed_by", "operator_id", "operator_sk", "operator_sk")
    return base.select(
        row_key().alias("maintenance_sk"),
        "date_sk", "machine_sk", "line_sk", "maintenance_type_sk", "operator_sk",
        F.col("cost").alias("cost_amount"), "downtime_hours",
        labor_hours().alias("labor_hours"),
    )


def fact_alerts(alerts: DataFrame, dim_date: DataFrame, dim_time: DataFrame, dim_sensor: DataFrame,
                dim_machine: DataFrame, dim_production_line: DataFrame, dim_alert_type: DataFrame,
                strict: bool = True) -> DataFrame:
    """One row per alert with date, hour, sensor, machine, line and type keys."""
    base = alerts.select("sensor_id", "machine_id", "alert_type", "severity",
                         parse_time("triggered_at", strict).alias("trig"),
                         parse_time("resolved_at", strict).alias("res"),
                         "acknowledged_at")
    base = lookup_date(base, dim_date, F.to_date("trig"))
    base = lookup_hour(base, dim_time, F.col("trig"))
    base = lookup(base, dim_sensor, "sensor_id", "sensor_id", {"sensor_sk": "sensor_sk"})
    base = lookup_parent(base, dim_machine, "machine_id", "machine_sk", "line_id",
                         dim_production_line, "line_id", "line_sk", left="machine_id",
                         out_child="machine_sk", out_parent="line_sk")
    base = lookup_composite(base, dim_alert_type, [("alert_type", "alert_type_name"), ("severity", "severity_level")],
                            "alert_type_sk", "alert_type_sk")
    return base.select(
        row_key().alias("alert_sk"),
        "date_sk", "time_sk", "sensor_sk", "machine_sk", "line_sk", "alert_type_sk",
        resolution_time_min(F.col("trig"), F.col("res")).alias("resolution_time_min"),
        acknowledged_flag().alias("acknowledged_flag"),
        F.col("severity").alias("severity_level"),
    )


# Inputs of every fact: cleaned tables first, then dimensions.
FACT_INPUTS: dict[str, tuple[list[str], list[str]]] = {
    "fact_production": (["production_output", "production_orders"],
                        ["dim_date", "dim_shift", "dim_factory", "dim_production_line", "dim_product", "dim_order"]),
    "fact_quality": (["quality_checks"],
                     ["dim_date", "dim_production_line", "dim_order", "dim_operator", "dim_product"]),
    "fact_sensor_readings": (["sensor_readings"],
                             ["dim_date", "dim_time", "dim_sensor", "dim_machine", "dim_production_line"]),
    "fact_maintenance": (["maintenance_logs"],
                         ["dim_date", "dim_machine", "dim_production_line", "dim_maintenance_type", "dim_operator"]),
    "fact_alerts": (["alerts"],
                    ["dim_date", "dim_time", "dim_sensor", "dim_machine", "dim_production_line", "dim_alert_type"]),
}

FACT_BUILDERS = {
    "fact_production": fact_production,
    "fact_quality": fact_quality,
    "fact_sensor_readings": fact_sensor_readings,
    "fact_maintenance": fact_maintenance,
    "fact_alerts": fact_alerts,
}

FACT_ORDER = list(FACT_BUILDERS)


def build_fact(name: str, tables: dict[str, DataFrame], dims: dict[str, DataFrame], strict: bool = True) -> DataFrame:
    sources, dim_names = FACT_INPUTS[name]
    args = [tables[t] for t in sources] + [dims[d] for d in dim_names]
    return FACT_BUILDERS[name](*args, strict=strict)
