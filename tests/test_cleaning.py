from collections import Counter

from pyspark.sql import functions as F

from plantmart.operators import cleaning


def test_dedup_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (2, None), (3, "c")], "id bigint, name string")
    assert sorted(cleaning.dedup_rows(df).collect()) == sorted([(1, "a"), (2, None), (3, "c")])


def test_drop_null_ids_keeps_null_values(spark):
    df = spark.createDataFrame([(1, None), (None, 2.0), (3, 4.0), (None, None)], "id bigint, value double")
    assert sorted(cleaning.drop_null_ids(df, "id").collect()) == [(1, None), (3, 4.0)]


def test_clean_table_keeps_rows_sharing_an_id(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "a"), (None, "x")], "id bigint, name string")
    assert sorted(cleaning.clean_table(df, "id").collect()) == [(1, "a"), (1, "b")]


def test_large_table_is_cleaned_like_any_other(spark, monkeypatch):
    # Made-up readings: every tenth comes twice, every fifteenth again with another value, and some have no id.
    monkeypatch.setattr(cleaning, "IDS_PER_TASK", 50)
    monkeypatch.setattr(cleaning, "MARKS", 256)  # so few that readings with different ids share a mark
    rows = [(n if n % 7 else None, None if n % 4 else n / 2) for n in range(200)]
    rows += rows[::10] + [(n, -1.0) for n, _ in rows[::15]]
    readings = spark.createDataFrame(rows, "reading_id bigint, value double")
    cleaned = cleaning.clean_whole("sensor_readings", readings)
    assert Counter(map(tuple, cleaned.collect())) == Counter({row for row in rows if row[0] is not None})


def test_dedup_comes_before_fills(spark):
    # A NULL note and the literal default are different rows before the fill, so both survive.
    df = spark.createDataFrame(
        [(1, 1, 1, 1, "2024-01-01", "pass", 10, 0, None), (1, 1, 1, 1, "2024-01-01", "pass", 10, 0, "No notes provided")],
        "check_id bigint, order_id bigint, line_id bigint, inspector_id bigint, check_date string, result string, "
        "sample_size bigint, defects_found bigint, notes string")
    out = cleaning.clean_quality_checks(df).collect()
    assert len(out) == 2 and {r.notes for r in out} == {"No notes provided"}


def _alerts(spark, rows):
    return spark.createDataFrame(rows, "alert_id bigint, sensor_id bigint, machine_id bigint, alert_type string, "
                                       "severity string, triggered_at string, acknowledged_at string, "
                                       "resolved_at string, resolved_by string")


def test_clean_alerts_fills_and_status(spark):
    rows = [
        (1, 1, 1, "t", "low", "2024-01-15 10:30:00", "2024-01-15 10:32:00", "2024-01-15 10:45:00", "crew"),
        (2, 1, 1, "t", "low", "2024-01-15 10:30:00", None, "2024-01-15 10:45:00", None),
        (3, 1, 1, "t", "low", "2024-01-15 10:30:00", "2024-01-15 10:40:00", None, ""),
        (4, 1, 1, "t", "low", "2024-01-15 10:30:00", None, None, None),
        (None, 1, 1, "t", "low", "2024-01-15 10:30:00", None, None, None),
        (4, 1, 1, "t", "low", "2024-01-15 10:30:00", None, None, None),
    ]
    out = {r.alert_id: r for r in cleaning.clean_alerts(_alerts(spark, rows)).collect()}
    assert sorted(out) == [1, 2, 3, 4]
    assert out[2].acknowledged_at == "2024-01-15 10:45:00" and out[2].resolved_by == "unknown"
    assert out[3].resolved_by == "" and out[3].status == "acknowledged"
    assert out[1].status == "resolved" and out[2].status == "resolved" and out[4].status == "pending"
    assert out[4].resolved_by == "unknown"


def test_fill_defaults(spark):
    logs = spark.createDataFrame([(1, None), (2, ""), (None, None), (3, "belt")], "log_id bigint, parts_replaced string")
    out = dict(cleaning.clean_table(logs, "log_id", cleaning.maintenance_logs_rules).collect())
    assert out == {1: "No parts replaced", 2: "", 3: "belt"}
    defects = spark.createDataFrame([(1, None), (2, "scrap")], "defect_id bigint, corrective_action string")
    out = dict(cleaning.clean_table(defects, "defect_id", cleaning.defects_rules).collect())
    assert out == {1: "Corrective action not taken", 2: "scrap"}


def test_alert_status_expression(spark):
    df = spark.createDataFrame([("r", "a"), (None, "a"), (None, None)], "resolved_at string, acknowledged_at string")
    assert [r[0] for r in df.select(cleaning.alert_status()).collect()] == ["resolved", "acknowledged", "pending"]


def test_fill_from_column(spark):
    df = spark.createDataFrame([(None, "x"), ("y", "x"), (None, None)], "acknowledged_at string, resolved_at string")
    got = [r[0] for r in df.select(cleaning.fill_from_column("acknowledged_at", "resolved_at")).collect()]
    assert got == ["x", "y", None]
    assert df.select(F.lit(1)).count() == 3


def test_repeated_ids_are_found_in_few_groups(spark):
    sparse = [-5, 2 ** 62, 2 ** 62, 7, 7, 7, 8, 200, 201, 201, -70, -70]
    ids = spark.createDataFrame([(i,) for i in sparse], "id bigint")
    # 8 stands beside an id that occurs three times, so it may be named too.
    assert sorted(r.id for r in cleaning.repeated_ids(ids, "id", 3).collect()) == [-70, 7, 8, 201, 2 ** 62]
    found = cleaning.repeated_ids(spark.range(6400).union(spark.range(63, 65)), "id", 3)
    assert sorted(r.id for r in found.collect()) == [63, 64]
