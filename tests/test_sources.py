import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from plantmart.schemas import RAW_SCHEMAS
from plantmart.sources import payloads as P
from plantmart.sources.csv import read_csv, write_csv
from plantmart.sources.payloads import payload_split, type_records
from plantmart.sources.snapshots import SnapshotStore


def _payloads(spark, bodies):
    rows = [(i + 1, dt.datetime(2024, 1, 1, 0, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "payload_id bigint, received_at timestamp, body string")


# Made-up payload documents for the tests.
DOC_A = json.dumps({"source": "api", "batch": 0, "tables": {
    "defects": [{"defect_id": 1, "output_id": 10, "defect_type": "dent", "depth_mm": 3},
                {"defect_id": None, "output_id": 11, "depth_mm": 0.5, "corrective_action": "scrap"},
                {"defect_id": 3, "output_id": 12, "severity": " minor ", "corrective_action": None, "extra": 1}],
    "shifts": [], "maintenance_schedules": None, "gauges": [{"gauge_id": 1, "reading": 2.5, "label": "x"}]}})
DOC_B = json.dumps({"tables": {"defects": [{"defect_id": 4, "output_id": 13, "late_field": "y",
                                            "detected_at": "2024-01-02 10:00:00"}]}})


def test_payload_split_rows(spark):
    rows = P.payload_split(_payloads(spark, [DOC_A, DOC_B, DOC_A])).collect()
    assert len(rows) == 2 * 4 + 1
    keys = {(r.payload_id, r.table_name, r.record_index) for r in rows}
    assert (1, "defects", 2) in keys and (3, "gauges", 0) in keys and (2, "defects", 0) in keys
    rec = [r for r in rows if (r.payload_id, r.table_name, r.record_index) == (1, "defects", 0)][0]
    assert json.loads(rec.record) == {"defect_id": 1, "output_id": 10, "defect_type": "dent", "depth_mm": 3}


def test_invalid_json_fails_naming_the_document(spark):
    df = _payloads(spark, [DOC_A, "{not json"])
    with pytest.raises(Exception, match="payload 2 is not valid JSON"):
        P.payload_split(df).collect()
    assert P.payload_split(df, strict=False).count() == 4


def test_records_to_table_declared_schema(spark):
    rows = P.payload_table(_payloads(spark, [DOC_A, DOC_B]), "defects").collect()
    assert len(rows) == 4
    by_id = {r.defect_id: r for r in rows}
    assert by_id[1].depth_mm == 3.0 and by_id[1].corrective_action is None
    assert by_id[3].severity == " minor " and by_id[4].detected_at == "2024-01-02 10:00:00"
    assert None in by_id and by_id[None].corrective_action == "scrap"


def test_unknown_table_keeps_keys_numbers_as_double(spark):
    df = P.payload_table(_payloads(spark, [DOC_A]), "gauges")
    assert dict(df.dtypes) == {"gauge_id": "double", "label": "string", "reading": "double"}
    assert df.first().reading == 2.5


def test_snapshot_versions(spark, scratch):
    store = SnapshotStore(spark, os.path.join(scratch, "raw"))
    df = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    v1 = store.next_version()
    store.write("t", df, v1)
    v2 = store.next_version()
    assert v2 > v1
    store.write("t", df.where("id = 1"), v2)
    os.makedirs(os.path.join(scratch, "raw", "t", "99991231T235959"))
    assert store.versions("t") == [v1, v2] and store.latest_version("t") == v2
    assert store.read("t").count() == 1 and sorted(store.read("t", v1).collect()) == sorted(df.collect())
    with pytest.raises(Exception):
        store.write("t", df, v1)
    with pytest.raises(KeyError, match="'missing'"):
        store.latest_version("missing")
    empty = spark.createDataFrame([], "id bigint, name string")
    store.write("e", empty, v1)
    assert store.read("e").schema == empty.schema and store.read("e").count() == 0


def test_csv_round_trip(spark, scratch):
    # Made-up awkward text for the round trip.
    rows = [(1, "a,b"), (2, 'say "hi"'), (3, "line1\nline2"), (4, "  outer  "), (5, ""), (6, None), (7, "pass "),
            (8, '"'), (9, "x" * 50000)]
    df = spark.createDataFrame(rows, "id bigint, t string")
    path = os.path.join(scratch, "out.csv")
    write_csv(df, path)
    write_csv(df, path)
    assert sorted(read_csv(spark, path, df.schema).collect()) == sorted(df.collect())


def test_csv_round_trip_quality_checks(spark, data_root, scratch):
    from plantmart.sources.raw import read_table

    qc = read_table(spark, os.path.join(data_root, "sf0.01"), "quality_checks")
    path = os.path.join(scratch, "qc.csv")
    write_csv(qc, path)
    back = read_csv(spark, path, RAW_SCHEMAS["quality_checks"])
    assert back.exceptAll(qc).count() == 0 and qc.exceptAll(back).count() == 0
    assert back.where(F.col("result") == "pass ").count() == qc.where(F.col("result") == "pass ").count()


def test_landed_payload_files(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    for i, doc in enumerate([DOC_A, DOC_B]):
        with open(os.path.join(landing, f"doc{i}.json"), "w") as out:
            out.write(doc)
    docs = P.read_payload_files(spark, landing)
    assert docs.count() == 2 and docs.select("payload_id").distinct().count() == 2
    assert P.payload_split(docs).count() == 4 + 1
    with open(os.path.join(scratch, "lines.jsonl"), "w") as out:
        out.write(DOC_A + "\n" + DOC_B + "\n\n")
    lines = P.read_payload_files(spark, os.path.join(scratch, "lines.jsonl"), one_per_line=True)
    assert lines.count() == 2 and P.payload_table(lines, "defects").count() == 4


def _bodies(spark, *bodies):
    return spark.createDataFrame(list(enumerate(bodies)), "payload_id bigint, body string")


def test_split_keeps_good_entries_beside_odd_ones(spark):
    # Made-up documents.
    docs = _bodies(spark, '{"tables": {"g": {"a": 1}, "n": null, "e": [], "defects": [{"x": 1}, {"x": "]"}]}}',
                   '{"source": 1, "source": 2, "tables": {"a": [{"k": {"n": [1, 2]}}]}}', '{"other": 1}')
    found = [tuple(r) for r in payload_split(docs).orderBy("payload_id", "record_index").collect()]
    assert found == [(0, "defects", 0, '{"x":1}'), (0, "defects", 1, '{"x":"]"}'), (1, "a", 0, '{"k":{"n":[1,2]}}')]


@pytest.mark.parametrize("body", ["", '{"tables": {"a": [', '{"tables": {}} more', '{"tables": {}}, {"tables": {}}', "text"])
def test_split_names_documents_that_are_not_json(spark, body):
    with pytest.raises(Exception, match="payload 1 is not valid JSON"):
        payload_split(_bodies(spark, "{}", body)).collect()
    assert payload_split(_bodies(spark, "{}", body), strict=False).count() == 0


def test_bodies_of_any_size_are_read(spark, scratch):
    record = json.dumps({"defect_id": 1, "defect_type": "x" * 150})
    _bodies(spark, "{}").select("payload_id", F.concat(
        F.lit('{"tables": {"defects": ['), F.repeat(F.lit(record + ","), F.lit(760_000) + F.col("payload_id").cast("int")),
        F.lit(record + "]}}")).alias("body")).write.parquet(f"{scratch}/large")
    assert payload_split(spark.read.parquet(f"{scratch}/large")).count() == 760_001


def test_keys_named_like_types_are_kept(spark):
    docs = _bodies(spark, '{"tables": {"new": [{"int": 1, "double": "a", "two words": 2.5, "in": {"bigint": 3}}]}}')
    row = type_records(payload_split(docs), "new").first().asDict(recursive=True)
    assert row == {"int": 1.0, "double": "a", "two words": 2.5, "in": {"bigint": 3.0}}


def test_snapshots_in_a_store_that_spark_mounts(spark, scratch):
    spark.sparkContext._jsc.hadoopConfiguration().set("fs.viewfs.mounttable.plant.link./lake", f"file://{scratch}")
    store = SnapshotStore(spark, "viewfs://plant/lake/output")
    assert store.tables() == [] and store.latest_run() is None
    version = store.next_version()
    store.write("t", spark.range(3), version)
    store.finish_run(version)
    assert store.tables() == ["t"] and store.latest_run() == version
    assert store.read("t").count() == 3
    assert SnapshotStore(spark, f"{scratch}/output").versions("t") == [version]


def test_snapshots_take_less_room_than_spark_gives_them(spark, scratch):
    rows = spark.range(0, 50_000, 1, 1).select("id", F.timestamp_seconds(F.col("id") * 977 % 10**8).alias("at"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.write.parquet(f"{scratch}/plain")
    path = SnapshotStore(spark, f"{scratch}/store").write("rows", rows, "20250301T000000")
    size = {folder: sum(os.path.getsize(f"{folder}/{name}") for name in os.listdir(folder)) for folder in (path, f"{scratch}/plain")}
    assert size[path] < 0.75 * size[f"{scratch}/plain"]
    assert spark.read.parquet(path).exceptAll(rows).isEmpty() and spark.read.parquet(path).count() == 50_000
