import random
import re
from itertools import permutations

import pytest

from plantmart.llm.filter_audit import audit_filters, lattice_edges
from plantmart.llm.jobs import audit_text_filters

DOCUMENTS = "doc_id bigint, text string, lang string, part string, fails int"
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def fails(doc, docs):
    text = doc[1] or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    copy = doc[0] is not None and any(d[0] is not None and d[0] < doc[0] and (d[1] or "") == text for d in docs)
    found = (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
             re.search("[#$%&*|]", text), copy)
    return {letter for letter, failed in zip("ABCDE", found) if failed}


def by_hand(docs, labels):
    failed = [fails(doc, docs) for doc in docs]
    result = {}
    for part in {doc[2] or "" for doc in docs}:
        rows = [(f, labels.get(doc[0], (None, None))) for doc, f in zip(docs, failed) if (doc[2] or "") == part]
        removed_by = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone, left = [r for r in left if letter in r[0]], [r for r in left if letter not in r[0]]
                removed_by[letter] += len(gone)
                result[part, "".join(order), step] = (
                    len(left), len(gone), sum(letter in f for f, _ in rows) - len(gone), sum(f == {letter} for f, _ in rows),
                    sum(mark[0] == 1 for _, mark in gone), sum(mark[1] == 1 for _, mark in gone))
        result |= {key: (*value, removed_by[key[1][key[2] - 1]]) for key, value in result.items() if key[0] == part}
    return result


def test_same_as_filtering_in_every_order(spark, scratch):
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    docs = [(None, None, None), (None, "", "en"), (900, None, "en"), (901, "", None), (902, "a\x85b  É" * 60, "de"), (903, "x " * 30_000, "fr"),
            (903, "x " * 30_000, "fr"), (904, "x " * 30_000, "en")]
    for i in range(60):
        text = " ".join(draw.choices(words[:draw.choice([90, 400])], k=draw.choice([20, 99, 100, 150])))
        docs.append((i, draw.choice([text, text, text.upper(), text + " #", "the same text"]), draw.choice(["en", "de"])))
    labels = {i: (draw.choice([0, 1, None]), draw.choice([0, 1])) for i in range(0, 60, 2)}
    spark.createDataFrame([(*d, "other", 7) for d in docs], DOCUMENTS).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, *v) for k, v in labels.items()] + [(None, 1, 1)], "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {(r.part, r.filter_order, r.step): (*(r[c] for c in COUNTS), r.shapley) for r in audit_text_filters(spark, scratch).collect()}
    assert found == by_hand(docs, labels)


def test_edges_carry_all_orders_and_odd_input(spark):
    for count, orders in ((1, 1), (3, 6), (5, 120)):
        edges = lattice_edges(count)
        assert sum(paths for before, _, paths in edges if not before) == orders and len(edges) == count * 2 ** (count - 1)
    empty = spark.createDataFrame([], "part string, fails int, good boolean, toxic boolean, documents bigint")
    assert audit_filters(empty).count() == 0
    with pytest.raises(ValueError):
        audit_filters(empty, "AA")
