import math
import random
from collections import Counter
from itertools import product
from zlib import crc32

import numpy as np
import pytest

from plantmart.llm.jobs import score_texts
from plantmart.llm.markov import MarkovModel, encode_blocks

WORDS = ["the", "THE", "é", "É\x85x", "a\xa0b", "under", "over", "rare"]


@pytest.fixture(scope="module")
def small_model():
    draw = np.random.default_rng(2)
    tables = draw.dirichlet(np.ones(3)), draw.dirichlet(np.ones(3), 3), draw.dirichlet(np.ones(5), 3).T
    return MarkovModel(*tables, np.ones(5), np.ones(5))


def by_paths(model, sequence):
    """Chance of every path of states through the sequence."""
    return {path: model.start[path[0]] * math.prod(model.emit[c, s] for c, s in zip(sequence, path)) * math.prod(
        model.move[a, b] for a, b in zip(path, path[1:])) for path in product(range(3), repeat=len(sequence))}


def test_likelihood_and_expected_counts_equal_sums_over_all_paths(small_model):
    sequences = [[0, 3, 4, 4, 1], [2], [1, 1, 0], [4, 0, 2, 2, 3, 1]]
    classes, lengths = np.concatenate(sequences), np.array([len(s) for s in sequences])
    counts = np.zeros((5 + 3 + 1, 3))
    for sequence, found in zip(sequences, small_model.forward(classes, lengths)):
        paths = by_paths(small_model, sequence)
        whole = sum(paths.values())
        assert found == pytest.approx(math.log(whole))
        for path, chance in paths.items():
            counts[8, path[0]] += chance / whole
            for place, state in enumerate(path):
                counts[sequence[place], state] += chance / whole
                if place:
                    counts[5 + path[place - 1], state] += chance / whole
    assert small_model.expected(classes, lengths) == pytest.approx(counts, abs=1e-5)


def test_texts_are_encoded_whole(spark, monkeypatch):
    docs = spark.createDataFrame([(1, " The the\x0bÉ\n", True), (1, None, None), (None, "", False)], "doc_id bigint, text string, trained boolean")
    rows = encode_blocks(docs.coalesce(1)).collect()
    assert [(r.doc_ids, r.trained, r.lengths, r.words, r.counts) for r in rows] == [
        ([1, 1, None], [True, True, False], [4, 1, 1], ["the", "É"], [2, 1])]
    assert np.frombuffer(rows[0].tokens, np.int32).tolist() == [0, 0, 1, 2, 2, 2]


def test_scores_of_a_small_corpus(spark, scratch):
    """Made-up texts in two vocabularies: a text's words tell which ones follow, so states must beat single words."""
    draw = random.Random(5)
    kinds = [[f"{k}{i}" for i in range(60)] + WORDS for k in "xy"]
    texts = [" ".join(draw.choices(draw.choice(kinds), k=draw.randrange(5, 200))) for _ in range(600)] + [None, "", " \t", "new words only", "the " * 20_000]
    spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "the x1", 1)], "doc_id bigint, text string, score int").write.parquet(
        f"{scratch}/documents.parquet")
    found = score_texts(spark, scratch).collect()
    held_out = {i: crc32(str(i).encode()) % 5 == 1 for i in range(len(texts))}
    tokens = {i: [*"".join(c.lower() if c.isascii() else c for c in t or "").encode().split(), None] for i, t in enumerate(texts)}
    counts = Counter(w for i, words in tokens.items() if not held_out[i] for w in words) + Counter([b"the", b"x1", None])
    size = counts.total()
    assert len(found) == len(texts) + 1 and {r.train_tokens for r in found} == {size}
    gains = []
    for r in (r for r in found if r.doc_id is not None):
        words = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (size + 0.5 * (len(counts) + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.n_known) == (held_out[r.doc_id], len(words), sum(w in counts for w in words))
        assert r.base_score == pytest.approx(base) and math.isfinite(r.score) and r.score < 0
        gains += [r.score > r.base_score] * (r.held_out and 50 < len(words) < 1000)
    assert np.mean(gains) > 0.95


def test_tables_without_rows_or_training(spark, scratch):
    docs = spark.createDataFrame([(2, "a b")], "doc_id bigint, text string")
    for name, rows in (("none", docs.limit(0)), ("one", docs)):
        rows.write.parquet(f"{scratch}/{name}/documents.parquet")
    assert score_texts(spark, f"{scratch}/none").count() == 0
    assert score_texts(spark, f"{scratch}/one").first().n_tokens == 3
