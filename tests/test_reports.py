"""Data-quality reports on small built tables with NULL, orphan and repeated keys."""

from plantmart.plans import reports
from plantmart.schemas import RAW_SCHEMAS


def test_orphan_and_duplicate_reports(spark):
    machines = spark.createDataFrame(
        [(1, 10, "Press 1", None, None, None, None, None, None, None),
         (1, 10, "Press 1b", None, None, None, None, None, None, None),
         (2, 99, "Press 2", None, None, None, None, None, None, None),
         (3, None, "Press 3", None, None, None, None, None, None, None)], RAW_SCHEMAS["machines"])
    lines = spark.createDataFrame([(10, 1, "L", None, None, None, None)], RAW_SCHEMAS["production_lines"])
    logs = spark.createDataFrame(
        [(100, 1, "corrective", "2024-01-01", None, 1.0, None, None), (101, 7, "corrective", "2024-01-01", None, 1.0, None, None),
         (102, 7, "corrective", "2024-01-02", None, 1.0, None, None), (103, None, None, None, None, None, None, None)],
        RAW_SCHEMAS["maintenance_logs"])
    cleaned = {"machines": machines, "production_lines": lines, "maintenance_logs": logs}
    orphans = {(r.child_table, r.child_column): r for r in reports.orphan_key_report(cleaned).collect()}
    m = orphans[("machines", "line_id")]
    assert (m.child_rows, m.null_refs, m.orphan_refs, m.orphan_values) == (4, 1, 1, 1)
    g = orphans[("maintenance_logs", "machine_id")]
    assert (g.child_rows, g.null_refs, g.orphan_refs, g.orphan_values) == (4, 1, 2, 1)
    nothing = reports.orphan_key_report({**cleaned, "maintenance_logs": logs.limit(0)}).where("child_table = 'maintenance_logs'")
    assert [tuple(r)[3:] for r in nothing.collect()] == [(0, 0, 0, 0)]
    dups = {r.table_name: r for r in reports.duplicate_key_report(cleaned).collect()}
    assert (dups["machines"].rows, dups["machines"].repeated_ids, dups["machines"].rows_with_repeated_ids) == (4, 1, 2)
    assert (dups["production_lines"].repeated_ids, dups["production_lines"].rows_with_repeated_ids) == (0, 0)
