import os

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(None, None, None, None, None), (10**6, "", "en", None, 0), (10**6, "", "en", None, 0)], docs.schema)
    docs, empty = docs.union(odd), docs.limit(0)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).checkpoint()
        assert kept.columns == docs.columns, name
        assert 0.7 * docs.count() < kept.count() <= docs.count(), name
        assert stage(spark, empty, folder).count() == 0, name
        docs = kept
    assert not docs.where("text LIKE '%password=%'").count()
    assert corpus_pipeline.pack_sequences(spark, docs, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{word}{i * j % 97}" for j in range(60)) for i, word in enumerate(["oak", "elm", "fir", "ash", "yew"], 1)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]), (9, texts[3]), (8, texts[4]), (5, texts[4])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([rows[i] for i in (0, 1, 3, 4, 8)], key=str)
