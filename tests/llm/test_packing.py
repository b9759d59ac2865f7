import numpy as np
from pyspark.sql import functions as F

from plantmart.llm.packing import SIZES, byte_length, pack_best_fit, pack_documents


def test_every_token_has_one_place(spark):
    draw = np.random.default_rng(8)
    rows = [(int(i), int(n), "") for i, n in enumerate(draw.integers(1, 20_000, 400))] + [(900, None, ""), (901, 0, ""), (None, 5, ""), (3, 7, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, length bigint, piece string")
    found = pack_documents(docs, group_length=500_000).toPandas()
    assert found.length.sum() == sum(n or 0 for _, n, _ in rows)
    assert found.sequence_size.isin(list(SIZES)).all()
    ordered = found.sort_values(["sequence_id", "position"])
    ends = ordered.position + ordered.length
    starts = ordered.groupby("sequence_id").position.shift(-1)
    assert ((starts == ends) | starts.isna()).all() and (ends <= ordered.sequence_size).all()
    assert found.length.sum() / found.groupby("sequence_id").sequence_size.first().sum() > 0.95
    assert pack_documents(docs.limit(0)).count() == 0


def test_best_fit_and_downsizing():
    bins, positions, sizes = pack_best_fit(np.array([60, 50, 40, 30, 5]), {64: 74, 100: 110})
    assert bins.tolist() == [0, 1, 0, 1, 1] and positions.tolist() == [0, 0, 60, 50, 80] and sizes.tolist() == [100, 100]
    assert pack_best_fit(np.array([10]), {16: 90.0, 64: 64.0})[2].tolist() == [16]


def test_several_sizes_cost_less_than_one():
    lengths = np.sort(np.random.default_rng(3).lognormal(6.5, 1.2, 20_000).astype(int).clip(1, 8192))[::-1]
    bins, _, sizes = pack_best_fit(lengths, SIZES)
    cost = sum(SIZES[s] for s in sizes.tolist())
    opened = np.bincount(sizes, minlength=8193)
    assert (opened[list(SIZES)] > 0.02 * len(sizes)).sum() >= 3
    assert (np.bincount(bins, lengths) <= sizes).all() and cost < 0.9 * len(pack_best_fit(lengths, {8192: 1.0})[2]) * SIZES[8192]
    for size in SIZES:
        short = lengths[lengths <= size]
        assert sum(SIZES[s] for s in pack_best_fit(short, SIZES)[2].tolist()) <= 1.01 * len(pack_best_fit(short, {size: 1.0})[2]) * SIZES[size]


def test_pieces_carry_their_content(spark):
    text = "é" * 6000 + "end"
    docs = spark.createDataFrame([(1, text), (1, text), (None, "a"), (2, ""), (3, None)], "doc_id bigint, text string")
    docs = docs.select("doc_id", byte_length("text").alias("length"), F.col("text").cast("binary").alias("content"))
    found = sorted(((r.doc_id or 0, r.sequence_id, r.piece, bytes(r.content or b""), r.length) for r in pack_documents(docs).collect()))
    assert b"".join(sorted((f[3] for f in found if f[0] == 1), key=len, reverse=True)) == text.encode()[:8192] * 2 + text.encode()[8192:] * 2
    assert sorted((f[3], f[4]) for f in found if f[0] != 1) == [(b"", 1), (b"", 1), (b"a", 2)]


def test_equal_rows_are_spread_over_groups(spark):
    docs = spark.range(20_000).select(F.lit(7).cast("bigint").alias("doc_id"), F.lit(100).alias("length"))
    groups = pack_documents(docs, group_length=100_000).groupBy(F.shiftright("sequence_id", 32)).count().collect()
    assert len(groups) == 21 and max(r["count"] for r in groups) < 1500
