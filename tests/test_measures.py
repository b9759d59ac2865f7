import datetime as dt

from pyspark.sql import functions as F

from plantmart.functions import measures as M
from plantmart.functions.times import parse_time, try_parse_time


def test_cycle_time(spark):
    df = spark.createDataFrame([(30, 500), (0, 0), (500, 10), (10, None)], "downtime_minutes bigint, units_produced bigint")
    assert [r[0] for r in df.select(M.cycle_time_avg()).collect()] == [0.9, None, -2.0, None]


def test_defect_rate(spark):
    df = spark.createDataFrame([(5, 50), (0, 50), (3, 0), (3, None), (None, 10), (7, 100)],
                               "defects_found bigint, sample_size bigint")
    assert [r[0] for r in df.select(M.defect_rate_pct()).collect()] == [10.0, 0.0, 0.0, 0.0, None, (7 / 100) * 100]


def test_check_passed(spark):
    df = spark.createDataFrame([("pass",), ("PASS",), ("pass ",), (None,), ("Fail",)], "result string")
    assert [r[0] for r in df.select(M.check_passed()).collect()] == [True, True, False, False, False]


def test_resolution_time_and_ack(spark):
    df = spark.createDataFrame([("2024-01-15 10:30:00", "2024-01-15 10:45:00"), ("2024-01-15 10:30:00", None),
                                ("2024-01-15 10:30:00", "2024-01-15T10:29:00")], "t string, r string")
    got = [r[0] for r in df.select(M.resolution_time_min(parse_time("t"), parse_time("r"))).collect()]
    assert got == [15.0, None, -1.0]


def test_labor_hours(spark):
    df = spark.createDataFrame([(2.5,), (None,)], "downtime_hours double")
    assert [r[0] for r in df.select(M.labor_hours()).collect()] == [2.5, 0.0]


def test_alert_category(spark):
    df = spark.createDataFrame([("machine_threshold",), ("sensor_offline",), ("Threshold",), (None,),
                                ("quality_drop",), ("machine_offline",)], "alert_type string")
    got = [r[0] for r in df.select(M.alert_category()).collect()]
    assert got == ["Quality", "Electrical", "Operational", "Operational", "Environmental", "Mechanical"]


def test_requires_ack(spark):
    df = spark.createDataFrame([("critical",), ("high",), ("HIGH",), (None,), ("low",)], "severity string")
    assert [r[0] for r in df.select(M.requires_ack()).collect()] == [True, True, False, False, False]


def test_quality_score_truncates(spark):
    df = spark.createDataFrame([(95.9,), (40.0,), (None,)], "quality_score double")
    assert [r[0] for r in df.select(M.quality_score_int()).collect()] == [95, 40, None]


def test_first_digits(spark):
    # Made-up technician names for the test.
    df = spark.createDataFrame([("Technician 5",), ("Tech 007 crew 2",), ("contractor",), (None,),
                                ("Technician 99999999999999999999999",)], "t string")
    assert [r[0] for r in df.select(M.first_digits_as_long("t")).collect()] == [5, 7, None, None, None]


def test_time_parsing_layouts(spark):
    df = spark.createDataFrame([("2024-01-15 10:30:00",), ("2024-01-15T10:30:00",), ("2024-01-15",), (None,),
                                ("15/01/2024",)], "t string")
    got = [r[0] for r in df.select(try_parse_time("t")).collect()]
    assert got == [dt.datetime(2024, 1, 15, 10, 30), dt.datetime(2024, 1, 15, 10, 30), dt.datetime(2024, 1, 15),
                   None, None]


def test_strict_parsing_fails_on_unreadable_time(spark):
    import pytest

    df = spark.createDataFrame([("not a time",)], "t string")
    with pytest.raises(Exception, match="unreadable time"):
        df.select(parse_time("t")).collect()
    assert df.select(parse_time("t", strict=False)).first()[0] is None
    assert df.select(F.lit(1)).count() == 1


def test_time_parsing_rejects_near_misses(spark):
    # Made-up malformed time text.
    bad = ["2024-01-15T10:30:00T", "T2024-01-15", "2024-01-15 10:30", "2024-01-15T", "2024-01-15  10:30:00",
           "2024-13-01", "2024-01-15 25:00:00", " 2024-01-15", "2024-01-15 10:30:00.5"]
    df = spark.createDataFrame([(b,) for b in bad], "t string")
    assert [r[0] for r in df.select(try_parse_time("t")).collect()] == [None] * len(bad)


def _python_parse(text):
    """Brute-force reading of plant time text, for comparison."""
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?", text):
        return None
    fmt = "%Y-%m-%d" if len(text) == 10 else "%Y-%m-%d" + text[10] + "%H:%M:%S"
    try:
        return dt.datetime.strptime(text, fmt)
    except ValueError:
        return None


def test_time_parsing_matches_brute_force(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    two = st.integers(0, 99).map(lambda v: f"{v:02d}")
    year = st.integers(1900, 2100).map(str)
    sep = st.sampled_from([" ", "T", "t", "  ", "_"])
    valid_like = st.builds(lambda y, m, d, s, h, mi, se, tail: f"{y}-{m}-{d}{s}{h}:{mi}:{se}{tail}",
                           year, two, two, sep, two, two, two, st.sampled_from(["", "", "", "Z", ".5", " "]))
    date_like = st.builds(lambda y, m, d: f"{y}-{m}-{d}", year, two, two)
    texts = st.lists(st.one_of(valid_like, date_like, st.text(max_size=12)), min_size=1, max_size=40)

    @settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "t string")
        got = [r[0] for r in df.select(try_parse_time("t")).collect()]
        assert got == [_python_parse(v) for v in values]

    check()
