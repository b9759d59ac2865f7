import os

from plantmart.__main__ import main


def test_command_line_writes_a_job_result(spark, data_root, scratch):
    out = os.path.join(scratch, "kpis")
    main(["production_kpis", os.path.join(data_root, "sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["year", "factory_name", "line_sk", "total_units", "total_defects", "avg_eff"]
    assert written.count() > 0
