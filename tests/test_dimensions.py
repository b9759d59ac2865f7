import datetime as dt

import pytest


def test_dense_key_numbers_members_in_order(spark):
    from plantmart.operators.keys import dense_key

    rows = [(f"P{(i * 7919) % 1000:04d}" if i % 13 else None, i % 3) for i in range(3000)]
    df = spark.createDataFrame(rows, "code string, grp int")
    found = [tuple(r) for r in dense_key(df, ["code", "grp"], "k").collect()]
    members = sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or "", r[1]))
    assert sorted(found) == [(i, *member) for i, member in enumerate(members, 1)]
