from pyspark.sql import functions as F

from plantmart.llm.fingerprint import compare_versions, delete, fingerprint_texts, insert, likeness


def prints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    return {r.id: r.fingerprint for r in fingerprint_texts(rows, ["id"]).collect()}


def test_order_does_not_matter_and_content_does(spark):
    found = prints(spark, ["a b\nc d\ne", "c d\na b\ne", "a b\nc d\nf", "a b\na b\ne", None, "", "\n"])
    assert found[0] == found[1] and found[4] == found[5]
    assert len({tuple(p) for p in found.values()}) == 5


def test_paragraphs_are_inserted_and_deleted(spark):
    found = prints(spark, ["one two\nthree", "four five six", "one two\nthree\nfour five six"])
    row = spark.createDataFrame([tuple(found.values())], "a array<bigint>, b array<bigint>, whole array<bigint>")
    assert row.select(insert(F.col("a"), F.col("b")) == F.col("whole"), delete(F.col("whole"), F.col("b")) == F.col("a")).first() == (True, True)


def test_likeness_follows_shared_text(spark):
    first, second = (" ".join(f"{c}{i}" for i in range(2000)) for c in "xy")
    found = prints(spark, [first, first[:len(first) // 2] + second[:len(second) // 2], second, ""])
    rows = spark.createDataFrame([(found[0], p) for p in found.values()], "a array<bigint>, b array<bigint>")
    same, half, other, empty = (r[0] for r in rows.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.25 < half < 0.75 and other < 0.35 and empty <= 0.01


def test_versions_are_compared_row_by_row(spark):
    texts = ["one two three\nfour", "one two three\nfour", None, "", "far away " * 50_000]
    rows = [(i, (i + 1) % 5, None if i % 2 else 7, text, texts[0], "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "row bigint, next_row bigint, doc_id bigint, text string, edited string, paragraph string")
    found = compare_versions(docs.withColumn("row_copy", F.col("row"))).orderBy("row_copy").collect()
    assert [r.doc_id for r in found] == [7, None, 7, None, 7] and found[0].fingerprint == found[1].fingerprint == found[4].edited_fingerprint
    assert [r.near_edited == 1 for r in found] == [True, True, False, False, False]
    assert [r.near_next == 1 for r in found] == [True, False, True, False, False]
    assert compare_versions(docs.limit(0)).count() == 0
