import os
import random

import pytest
import tiktoken

from plantmart.llm.bpe import SPLIT, Encoder, count_tokens, decode_documents, encode_documents, read_ranks

TEXTS = [None, "", " ", "a", "don't WE'LL  stop", "x \n y\n\n  z", " \n \n", "a\xa0b \u2003c", "漢字かな交じり文" * 60, "ab" * 900, "a" * 1500,
         "<|endoftext|>", "\0\0 \x1c \x85", "1234567 89½², ok.", "naïve façade — “quoted”"]


@pytest.fixture(scope="module")
def tokens():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_same_ids_as_the_reference_tokenizer(tokens):
    known = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    draw = random.Random(3)
    noise = ["".join(chr(draw.choice((draw.randrange(32, 127), draw.randrange(0xA0, 0x3000), 32))) for _ in range(400)) for _ in range(30)]
    texts = TEXTS + noise
    for text, ids in zip(texts, Encoder(tokens).encode(texts), strict=True):
        assert ids == b"".join(i.to_bytes(4, "little") for i in known.encode_ordinary(text or ""))


def test_documents_survive_the_round_trip(spark, tokens):
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, tokens string")
    found = decode_documents(encode_documents(docs, tokens), tokens).collect()
    assert len(found) == len(TEXTS) and all(bytes(r.decoded).decode() == (r.text or "") for r in found)
    assert count_tokens(docs, tokens).where("text IS NULL OR text = ''").select("n_tokens").distinct().collect()[0][0] == 0
    assert encode_documents(docs.limit(0), tokens).count() == 0


def test_whole_pieces_win_over_merges():
    tokens = [bytes([b]) for b in range(256)] + [b"bc", b"ab", b"abc"]
    assert Encoder(tokens[:-1]).encode(["abc"]) == [b"".join(i.to_bytes(4, "little") for i in (97, 256))]
    assert Encoder(tokens).encode(["abc"]) == [(258).to_bytes(4, "little")]
