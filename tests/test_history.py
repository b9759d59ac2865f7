"""Machine history and process signals on rows made up for the tests."""

import random

import numpy as np
import pytest

from plantmart.plans.history import machine_history

SCHEMA = "snapshot_date string, machine_id bigint, line_id bigint, status string"


def test_snapshots_one_by_one_give_the_same_history(spark, scratch):
    draw = random.Random(4)
    days = [f"2024-0{m}-01" for m in range(1, 8)]
    rows = [(day, machine, draw.choice([1, 2, None]), draw.choice(["running", "running", None])) for day in days for machine in range(12) if draw.random() < 0.8]
    rows += [(days[2], None, 1, "running"), (None, 1, 1, "running")]
    snapshots = spark.createDataFrame(rows, SCHEMA)
    whole, history = machine_history(snapshots), None
    for i, day in enumerate([*days[:4], days[2], *days[4:]]):
        machine_history(snapshots.where(f"snapshot_date = '{day}'"), history).write.parquet(f"{scratch}/{i}")
        history = spark.read.parquet(f"{scratch}/{i}")
    assert history.columns == whole.columns and sorted(map(str, history.collect())) == sorted(map(str, whole.collect()))
    assert machine_history(snapshots.limit(0)).count() == 0


def by_definition(values, start=0):
    size, mean, spread = len(values), np.mean(values), np.std(values)
    sums = {k: abs(sum(v - mean for v in values[:k])) for k in range(24, size - 23)}
    if size < 48 or len(set(values)) == 1 or max(sums.values()) <= 2 * spread * size ** 0.5:
        return [start + size]
    cut = max(sums, key=sums.get)
    return by_definition(values[:cut], start) + by_definition(values[cut:], start + cut)
