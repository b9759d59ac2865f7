"""The texts are invented for the tests; bad ones are shouted, repeated or full of symbols."""

import random
from zlib import crc32

import numpy as np
from pyspark.sql import functions as F

from plantmart.llm.jobs import score_quality
from plantmart.llm.quality import describe_documents, fit_quality, score_documents, share_of_good, text_features


def corpus(rows):
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdefghijklmnop", k=draw.randrange(2, 9))) for _ in range(500)]
    for i in range(rows):
        text = " ".join(draw.choices(words, k=draw.randrange(20, 200))).capitalize() + "."
        bad = draw.random() < 0.2
        yield i, draw.choice([text.upper() + "!!", text.replace(" ", "### "), f"{words[i % 500]} " * 50]) if bad else text, int(not bad)


def test_held_out_texts_are_told_apart(spark, scratch):
    rows = list(corpus(2000))
    spark.createDataFrame([(*r[:2], 0.1) for r in rows] + [(None, "no id", 0.1)], "doc_id bigint, text string, score double").write.parquet(
        f"{scratch}/documents.parquet")
    labels = [(r[0], r[2], 0) for r in rows if r[0] % 3] + [(None, 1, 0), (5, None, 0)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {r.doc_id: r for r in score_quality(spark, scratch).collect()}
    assert len(found) == 2001 and all(r.held_out == (i is not None and crc32(str(i).encode()) % 5 == 0) for i, r in found.items())
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in found.values())
    assert np.mean([found[i].predicted == good for i, _, good in rows if found[i].held_out]) > 0.97


def test_all_texts_count_and_bad_labels_do_not(spark):
    """A rare kind of text, 1 in 5,000, must move the means like any other."""
    rows = spark.range(25_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 5000 == 4999, F.repeat(F.lit("RARE#"), 2000)).otherwise(
        F.concat(F.lit("plain words of text "), F.col("id").cast("string"))).alias("text"))
    labels = rows.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    described = describe_documents(rows)
    model = fit_quality(described, labels)
    assert np.allclose(model.mean, np.mean([r.features for r in described.collect()], axis=0))
    assert np.allclose(model.weights, fit_quality(described, labels.where("quality = 1")).weights)


def test_share_of_good_texts():
    draw = np.random.default_rng(1)
    good, bad = draw.beta(6, 2, (2, 20_000)), draw.beta(2, 6, 10_000)
    counts = [np.histogram(x, 200, (0, 1))[0] for x in (np.concatenate([good[0], bad]), good[1])]
    assert abs(share_of_good(*counts) - 2 / 3) < 0.06


def test_odd_texts_have_scores(spark):
    docs = spark.createDataFrame([(1, None, 0.5), (1, "", 0.5), (None, "x" * 3_000_000, None)], "doc_id bigint, text string, score double")
    untrained = fit_quality(describe_documents(docs), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in score_documents(docs, untrained).collect()} == {0.5}
    assert score_documents(docs.limit(0), untrained).count() == 0 and score_documents(docs, untrained).columns == ["doc_id", "text", "score"]
    assert np.isfinite(text_features(None)).all()
