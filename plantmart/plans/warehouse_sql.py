"""The star schema in plain SQL (DuckDB dialect), used to check the Spark plans.

``WAREHOUSE_CTES`` is a WITH clause that defines, over the raw tables
registered under their own names, every cleaned table (``c_<table>``), the
dimensions (``d_*``, with ``d_date`` and ``d_time``) and the facts (``f_*``).
Query checks append their own SELECT.  It is written independently of the
DataFrame code so that the two can be compared row by row.
"""

from __future__ import annotations


def _ts(col: str) -> str:
    """SQL for parsing plant time text in any accepted layout."""
    return f"try_strptime({col}, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d'])"


def _payload_table(name: str, fields: list[tuple[str, str]]) -> str:
    cols = ",\n        ".join(
        (f"json_extract_string(r, '$.{f}') AS {f}" if t == "VARCHAR"
         else f"TRY_CAST(json_extract_string(r, '$.{f}') AS {t}) AS {f}") for f, t in fields)
    return (f"(SELECT {cols}\n     FROM (SELECT unnest(json_extract(body, '$.tables.{name}[*]')) AS r FROM payloads)"
            f" WHERE r IS NOT NULL AND json_type(r) = 'OBJECT')")


RAW_SHIFTS_SQL = _payload_table("shifts", [("shift_id", "BIGINT"), ("shift_name", "VARCHAR"),
                                           ("start_time", "VARCHAR"), ("end_time", "VARCHAR"),
                                           ("shift_duration_hrs", "DOUBLE")])
RAW_DEFECTS_SQL = _payload_table("defects", [("defect_id", "BIGINT"), ("output_id", "BIGINT"),
                                             ("defect_type", "VARCHAR"), ("severity", "VARCHAR"),
                                             ("detected_at", "VARCHAR"), ("depth_mm", "DOUBLE"),
                                             ("corrective_action", "VARCHAR")])
RAW_MAINTENANCE_SCHEDULES_SQL = _payload_table("maintenance_schedules", [
    ("schedule_id", "BIGINT"), ("machine_id", "BIGINT"), ("maintenance_type", "VARCHAR"),
    ("frequency_days", "BIGINT"), ("next_due_date", "VARCHAR")])

WAREHOUSE_CTES = f"""
WITH
c_factories AS (SELECT DISTINCT * FROM factories WHERE factory_id IS NOT NULL),
c_production_lines AS (SELECT DISTINCT * FROM production_lines WHERE line_id IS NOT NULL),
c_machines AS (SELECT DISTINCT * FROM machines WHERE machine_id IS NOT NULL),
c_sensors AS (SELECT DISTINCT * FROM sensors WHERE sensor_id IS NOT NULL),
c_operators AS (SELECT DISTINCT * FROM operators WHERE operator_id IS NOT NULL),
c_production_orders AS (SELECT DISTINCT * FROM production_orders WHERE order_id IS NOT NULL),
c_production_output AS (SELECT DISTINCT * FROM production_output WHERE output_id IS NOT NULL),
c_sensor_readings AS (SELECT DISTINCT * FROM sensor_readings WHERE reading_id IS NOT NULL),
c_shifts AS (SELECT DISTINCT * FROM {RAW_SHIFTS_SQL} WHERE shift_id IS NOT NULL),
c_maintenance_schedules AS (SELECT DISTINCT * FROM {RAW_MAINTENANCE_SCHEDULES_SQL} WHERE schedule_id IS NOT NULL),
c_defects AS (
  SELECT defect_id, output_id, defect_type, severity, detected_at, depth_mm,
         coalesce(corrective_action, 'Corrective action not taken') AS corrective_action
  FROM (SELECT DISTINCT * FROM {RAW_DEFECTS_SQL} WHERE defect_id IS NOT NULL)),
c_quality_checks AS (
  SELECT check_id, order_id, line_id, inspector_id, check_date, result, sample_size, defects_found,
         coalesce(notes, 'No notes provided') AS notes
  FROM (SELECT DISTINCT * FROM quality_checks WHERE check_id IS NOT NULL)),
c_maintenance_logs AS (
  SELECT log_id, machine_id, maintenance_type, performed_date, performed_by, cost, downtime_hours,
         coalesce(parts_replaced, 'No parts replaced') AS parts_replaced
  FROM (SELECT DISTINCT * FROM maintenance_logs WHERE log_id IS NOT NULL)),
c_alerts AS (
  SELECT alert_id, sensor_id, machine_id, alert_type, severity, triggered_at,
         coalesce(acknowledged_at, resolved_at) AS acknowledged_at, resolved_at,
         coalesce(resolved_by, 'unknown') AS resolved_by,
         CASE WHEN resolved_at IS NOT NULL THEN 'resolved'
              WHEN acknowledged_at IS NOT NULL THEN 'acknowledged' ELSE 'pending' END AS status
  FROM (SELECT DISTINCT * FROM alerts WHERE alert_id IS NOT NULL)),
d_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS date_actual,
         CAST(dayofweek(d) + 1 AS INTEGER) AS day_of_week, CAST(weekofyear(d) AS INTEGER) AS week_of_year,
         CAST(month(d) AS INTEGER) AS month_number, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(year(d) AS INTEGER) AS year
  FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2031-01-01', INTERVAL 1 DAY) t(d)),
d_time AS (
  SELECT CAST(h AS INTEGER) AS time_sk, CAST(h AS BIGINT) AS hour_of_day,
         CASE WHEN h < 6 THEN 'Night' WHEN h < 12 THEN 'Morning' WHEN h < 18 THEN 'Afternoon' ELSE 'Evening' END
           AS time_of_day,
         (h BETWEEN 6 AND 9 OR h BETWEEN 17 AND 20) AS is_peak_hour
  FROM range(24) t(h)),
d_factory AS (SELECT factory_id AS factory_sk, factory_id, factory_name, location, region, manager_name,
                     total_area_sqm FROM c_factories),
d_line AS (SELECT line_id AS line_sk, line_id, factory_id, line_name, line_type, capacity_units_hour,
                  installed_date, status FROM c_production_lines),
d_machine AS (SELECT machine_id AS machine_sk, machine_id, line_id, machine_name, machine_type, manufacturer, model,
                     serial_number, installation_date, operating_hours, is_active FROM c_machines),
d_sensor AS (SELECT sensor_id AS sensor_sk, sensor_id, sensor_name, sensor_type, unit, min_threshold, max_threshold,
                    machine_name, is_active FROM c_sensors),
d_shift AS (SELECT shift_id AS shift_sk, shift_id, shift_name, start_time, end_time, shift_duration_hrs
            FROM c_shifts),
d_operator AS (SELECT operator_id AS operator_sk, operator_id, full_name, employee_code, certification_level,
                      role_type, hire_date FROM c_operators),
d_order AS (SELECT order_id AS order_sk, order_id, product_code, quantity_ordered, start_date, target_end_date,
                   priority, status FROM c_production_orders),
d_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_code ASC NULLS FIRST) AS INTEGER) AS product_sk, product_code,
         product_code AS product_name, 'units' AS unit_of_measure, 'medium' AS priority_default
  FROM (SELECT DISTINCT product_code FROM c_production_orders)),
d_alert_type AS (
  SELECT CAST(row_number() OVER (ORDER BY alert_type ASC NULLS FIRST, severity ASC NULLS FIRST) AS INTEGER)
           AS alert_type_sk,
         alert_type AS alert_type_name, severity AS severity_level,
         CASE WHEN contains(alert_type, 'threshold') THEN 'Quality'
              WHEN contains(alert_type, 'quality') THEN 'Environmental'
              WHEN contains(alert_type, 'machine') THEN 'Mechanical'
              WHEN contains(alert_type, 'offline') THEN 'Electrical' ELSE 'Operational' END AS category,
         coalesce(severity IN ('critical', 'high'), false) AS requires_ack
  FROM (SELECT DISTINCT alert_type, severity FROM c_alerts)),
d_maintenance_type AS (
  SELECT CAST(row_number() OVER (ORDER BY maintenance_type ASC NULLS FIRST) AS INTEGER) AS maint_type_sk,
         maintenance_type AS maint_type_name
  FROM (SELECT DISTINCT maintenance_type FROM c_maintenance_logs)),
f_sensor_readings AS (
  SELECT r.reading_id AS sensor_reading_sk, dd.date_sk, dt.time_sk, s.sensor_sk, m.machine_sk, l.line_sk,
         r.ts AS "timestamp", r.value, r.is_anomaly, CAST(trunc(r.quality_score) AS INTEGER) AS quality_score
  FROM (SELECT *, {_ts('"timestamp"')} AS ts FROM c_sensor_readings) r
  LEFT JOIN d_date dd ON dd.date_actual = CAST(r.ts AS DATE)
  LEFT JOIN d_time dt ON dt.time_sk = hour(r.ts)
  LEFT JOIN d_sensor s ON s.sensor_id = r.sensor_id
  LEFT JOIN d_machine m ON m.machine_id = r.machine_id
  LEFT JOIN d_line l ON l.line_id = m.line_id),
f_production AS (
  SELECT dd.date_sk, fa.factory_sk, l.line_sk, p.product_sk, sh.shift_sk, od.order_sk, o.units_produced,
         o.units_defective, o.downtime_minutes, o.efficiency_percentage, ord.quantity_ordered AS target_units,
         CASE WHEN o.units_produced > 0 THEN (480 - o.downtime_minutes) / o.units_produced END AS cycle_time_avg,
         o.order_id
  FROM c_production_output o
  LEFT JOIN c_production_orders ord ON ord.order_id = o.order_id
  LEFT JOIN d_date dd ON dd.date_actual = CAST({_ts('o.production_date')} AS DATE)
  LEFT JOIN d_shift sh ON sh.shift_id = o.shift_id
  LEFT JOIN d_product p ON p.product_code = ord.product_code
  LEFT JOIN d_order od ON od.order_id = o.order_id
  LEFT JOIN d_line l ON l.line_id = o.line_id
  LEFT JOIN d_factory fa ON fa.factory_id = l.factory_id),
f_quality AS (
  SELECT dd.date_sk, l.line_sk, p.product_sk, od.order_sk, op.operator_sk, q.sample_size, q.defects_found,
         CASE WHEN q.sample_size > 0 THEN (q.defects_found / q.sample_size) * 100 ELSE 0.0 END AS defect_rate_pct,
         coalesce(lower(q.result) = 'pass', false) AS check_passed
  FROM c_quality_checks q
  LEFT JOIN d_date dd ON dd.date_actual = CAST({_ts('q.check_date')} AS DATE)
  LEFT JOIN d_line l ON l.line_id = q.line_id
  LEFT JOIN d_order od ON od.order_id = q.order_id
  LEFT JOIN d_operator op ON op.operator_id = q.inspector_id
  LEFT JOIN d_product p ON p.product_code = od.product_code),
f_maintenance AS (
  SELECT dd.date_sk, m.machine_sk, l.line_sk, mt.maint_type_sk AS maintenance_type_sk, op.operator_sk,
         g.cost AS cost_amount, g.downtime_hours, coalesce(g.downtime_hours, 0.0) AS labor_hours
  FROM c_maintenance_logs g
  LEFT JOIN d_date dd ON dd.date_actual = CAST({_ts('g.performed_date')} AS DATE)
  LEFT JOIN d_machine m ON m.machine_id = g.machine_id
  LEFT JOIN d_line l ON l.line_id = m.line_id
  LEFT JOIN d_maintenance_type mt ON mt.maint_type_name = g.maintenance_type
  LEFT JOIN d_operator op
    ON op.operator_id = TRY_CAST(NULLIF(regexp_extract(g.performed_by, '([0-9]+)', 1), '') AS BIGINT)),
f_alerts AS (
  SELECT dd.date_sk, dt.time_sk, s.sensor_sk, m.machine_sk, l.line_sk, aty.alert_type_sk,
         (epoch(a.res) - epoch(a.trig)) / 60.0 AS resolution_time_min,
         a.acknowledged_at IS NOT NULL AS acknowledged_flag, a.severity AS severity_level
  FROM (SELECT *, {_ts('triggered_at')} AS trig, {_ts('resolved_at')} AS res FROM c_alerts) a
  LEFT JOIN d_date dd ON dd.date_actual = CAST(a.trig AS DATE)
  LEFT JOIN d_time dt ON dt.time_sk = hour(a.trig)
  LEFT JOIN d_sensor s ON s.sensor_id = a.sensor_id
  LEFT JOIN d_machine m ON m.machine_id = a.machine_id
  LEFT JOIN d_line l ON l.line_id = m.line_id
  LEFT JOIN d_alert_type aty ON aty.alert_type_name = a.alert_type AND aty.severity_level = a.severity)
"""


def with_warehouse(select: str, extra_ctes: str = "") -> str:
    """A full statement: the warehouse WITH clause (plus ``extra_ctes``) followed by ``select``."""
    head = WAREHOUSE_CTES.rstrip()
    if extra_ctes:
        head += ",\n" + extra_ctes.strip()
    return head + "\n" + select


def _select_all(cte: str) -> str:
    return with_warehouse(f"SELECT * FROM {cte}")


# Cleaned tables.
CLEAN_SENSOR_READINGS_SQL = _select_all("c_sensor_readings")
CLEAN_ALERTS_SQL = _select_all("c_alerts")
CLEAN_DEFECTS_SQL = _select_all("c_defects")
CLEAN_MAINTENANCE_LOGS_SQL = _select_all("c_maintenance_logs")
CLEAN_QUALITY_CHECKS_SQL = _select_all("c_quality_checks")
DEDUP_MACHINES_SQL = "SELECT DISTINCT * FROM machines"
MACHINES_WITH_IDS_SQL = "SELECT * FROM machines WHERE machine_id IS NOT NULL"
ALERT_STATUS_SQL = with_warehouse("SELECT alert_id, acknowledged_at, resolved_by, status FROM c_alerts")
DEFECT_RECORDS_SQL = with_warehouse(f"SELECT * FROM {RAW_DEFECTS_SQL}")

# Dimensions.
DIM_FACTORY_SQL = _select_all("d_factory")
DIM_PRODUCTION_LINE_SQL = _select_all("d_line")
DIM_MACHINE_SQL = _select_all("d_machine")
DIM_SENSOR_SQL = _select_all("d_sensor")
DIM_SHIFT_SQL = _select_all("d_shift")
DIM_OPERATOR_SQL = _select_all("d_operator")
DIM_ORDER_SQL = _select_all("d_order")
DIM_PRODUCT_SQL = _select_all("d_product")
DIM_ALERT_TYPE_SQL = _select_all("d_alert_type")
DIM_MAINTENANCE_TYPE_SQL = _select_all("d_maintenance_type")

# The reading fact (its key is the reading id, so it compares row by row).
FACT_SENSOR_READINGS_SQL = _select_all("f_sensor_readings")


# Single operators over the cleaned tables.
_TS3 = "['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%d']"
_DEDUPED_ALERTS = "(SELECT DISTINCT * FROM alerts WHERE alert_id IS NOT NULL)"
FILL_ACKNOWLEDGED_SQL = (f"SELECT alert_id, coalesce(acknowledged_at, resolved_at) AS acknowledged_at, resolved_at "
                         f"FROM {_DEDUPED_ALERTS}")
FILL_RESOLVER_SQL = f"SELECT alert_id, coalesce(resolved_by, 'unknown') AS resolved_by FROM {_DEDUPED_ALERTS}"
ENTITY_DIMENSION_SQL = DIM_MACHINE_SQL
MACHINE_KEYS_OF_READINGS_SQL = with_warehouse(
    "SELECT r.reading_id, m.machine_sk FROM c_sensor_readings r LEFT JOIN d_machine m ON m.machine_id = r.machine_id")
DATE_KEYS_OF_READINGS_SQL = with_warehouse(
    f"SELECT r.reading_id, d.date_sk FROM c_sensor_readings r "
    f"LEFT JOIN d_date d ON d.date_actual = CAST(try_strptime(r.\"timestamp\", {_TS3}) AS DATE)")
HOUR_KEYS_OF_READINGS_SQL = with_warehouse(
    f"SELECT r.reading_id, t.time_sk FROM c_sensor_readings r "
    f"LEFT JOIN d_time t ON t.time_sk = hour(try_strptime(r.\"timestamp\", {_TS3}))")
MACHINE_AND_LINE_KEYS_OF_READINGS_SQL = with_warehouse(
    "SELECT r.reading_id, m.machine_sk, l.line_sk FROM c_sensor_readings r "
    "LEFT JOIN d_machine m ON m.machine_id = r.machine_id LEFT JOIN d_line l ON l.line_id = m.line_id")
ALERT_TYPE_KEYS_SQL = with_warehouse(
    "SELECT a.alert_id, t.alert_type_sk FROM c_alerts a LEFT JOIN d_alert_type t "
    "ON t.alert_type_name = a.alert_type AND t.severity_level = a.severity")
TECHNICIAN_KEYS_SQL = with_warehouse(
    "SELECT g.log_id, o.operator_sk FROM c_maintenance_logs g LEFT JOIN d_operator o "
    "ON o.operator_id = TRY_CAST(NULLIF(regexp_extract(g.performed_by, '([0-9]+)', 1), '') AS BIGINT)")
ORDER_ATTRIBUTES_OF_OUTPUT_SQL = with_warehouse(
    "SELECT o.output_id, r.product_code, r.quantity_ordered FROM c_production_output o "
    "LEFT JOIN c_production_orders r ON r.order_id = o.order_id")
PRODUCT_KEYS_SQL = with_warehouse("SELECT product_sk, product_code FROM d_product")
CYCLE_TIME_SQL = with_warehouse(
    "SELECT output_id, CASE WHEN units_produced > 0 THEN (480 - downtime_minutes) / units_produced END "
    "AS cycle_time_avg FROM c_production_output")
DEFECT_RATE_SQL = with_warehouse(
    "SELECT check_id, CASE WHEN sample_size > 0 THEN (defects_found / sample_size) * 100 ELSE 0.0 END "
    "AS defect_rate_pct FROM c_quality_checks")
CHECK_PASSED_SQL = with_warehouse(
    "SELECT check_id, coalesce(lower(result) = 'pass', false) AS check_passed FROM c_quality_checks")
RESOLUTION_TIME_SQL = with_warehouse(
    f"SELECT alert_id, (epoch(try_strptime(resolved_at, {_TS3})) - epoch(try_strptime(triggered_at, {_TS3}))) / 60.0 "
    f"AS resolution_time_min FROM c_alerts")
ACKNOWLEDGED_FLAG_SQL = with_warehouse(
    "SELECT alert_id, acknowledged_at IS NOT NULL AS acknowledged_flag FROM c_alerts")
LABOR_HOURS_SQL = with_warehouse("SELECT log_id, coalesce(downtime_hours, 0.0) AS labor_hours FROM c_maintenance_logs")
NORMALIZED_READINGS_SQL = with_warehouse(
    f"SELECT reading_id, try_strptime(\"timestamp\", {_TS3}) AS \"timestamp\", value, is_anomaly, "
    f"CAST(trunc(quality_score) AS INTEGER) AS quality_score FROM c_sensor_readings")
ALERT_CATEGORY_SQL = with_warehouse(
    "SELECT alert_id, alert_type, CASE WHEN contains(alert_type, 'threshold') THEN 'Quality' "
    "WHEN contains(alert_type, 'quality') THEN 'Environmental' WHEN contains(alert_type, 'machine') THEN 'Mechanical' "
    "WHEN contains(alert_type, 'offline') THEN 'Electrical' ELSE 'Operational' END AS category FROM c_alerts")
REQUIRES_ACK_SQL = with_warehouse(
    "SELECT alert_id, severity, coalesce(severity IN ('critical', 'high'), false) AS requires_ack FROM c_alerts")
