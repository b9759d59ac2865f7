import random

import numpy as np
import pytest
import xxhash

from plantmart.llm.components import connected_components
from plantmart.llm.simhash import links, near_duplicates, simhash

SCHEMA = "doc_id bigint, text string, fingerprint string"  # one name clashes with a result column


def groups_of(links):
    """The smallest member each node reaches, by repeated merging of sets."""
    found = {}
    for a, b in links:
        merged = found.get(a, {a}) | found.get(b, {b})
        for node in merged:
            found[node] = merged
    return {node: min(members) for node, members in found.items()}


def test_fingerprint_counts_every_shingle():
    text = "One two\tTHREE four one two three \n"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(5)]
    assert simhash(text, 3) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert simhash("Élan VITAL", 3) == xxhash.xxh64_intdigest("Élan vital", 42)
    assert simhash(None, 3) == simhash(" \n", 3) == 0


def test_long_texts_are_hashed_whole(monkeypatch):
    text = " ".join(random.Random(1).choices(["ab", "cd", "ef", "gh"], k=5000))
    whole = simhash(text, 3)
    monkeypatch.setattr("plantmart.llm.words.BLOCK_BYTES", 7)
    assert simhash(text, 3) == whole


@pytest.mark.parametrize("max_bits", [1, 2, 3])
@pytest.mark.parametrize("bucket_limit", [1000, 1])
def test_links_join_the_same_fingerprints_as_all_pairs(spark, max_bits, bucket_limit):
    draw = random.Random(max_bits)
    prints = {draw.getrandbits(64) for _ in range(15)}
    for start in list(prints):
        for _ in range(4):
            start ^= 1 << draw.randrange(64) | 1 << draw.randrange(64)
            prints.add(start)
    prints = sorted(prints)
    near = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= max_bits]
    rows = [(i, int(np.uint64(p).astype(np.int64))) for i, p in enumerate(prints)]
    found = links(spark.createDataFrame(rows, "first bigint, fingerprint bigint"), max_bits, bucket_limit).collect()
    assert groups_of(map(tuple, found)) == groups_of(near)


def test_odd_documents(spark):
    text = "a b c d e f g h"
    rows = [(5, text, "x"), (3, text.upper(), "y"), (3, text.upper(), "y"), (9, None, None), (7, "", "z"), (None, "alone here", None)]
    found = {r.doc_id: r.component_id for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {5: 3, 3: 3, 9: 7, 7: 7, None: None}
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 60)] + [(7, 7), (200, 201), (201, 200)]
    found = connected_components(spark.createDataFrame(pairs, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {*((i, 0) for i in range(41)), *((100 + i, 100) for i in range(60)), (200, 200), (201, 200)}
    assert len(found) == 103
