"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints are cut into two segments.  Two fingerprints within the allowed
distance agree on one segment up to a small Hamming ball, so each looks up the
ball around its own segments in the table of all segments, and every match is
verified on the whole fingerprint.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import add_columns
from .components import connected_components
from .words import LOWER, word_blocks

NULL_ID = -(1 << 63)


def simhash(text: str | None, words: int, seed: int = 42) -> int:
    """64-bit SimHash of all word shingles: a bit is 1 if it is set in over half of their hashes.

    A-Z count as a-z; words are separated by ASCII white space.  A text of
    fewer words than a shingle is one shingle; one without words has the fingerprint 0.
    """
    counts, total, tail = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for block in word_blocks((text or "").encode().translate(LOWER)):
        tail += block
        if len(tail) < words:
            continue
        shingles = map(b" ".join, zip(*(tail[i:] for i in range(words))))
        count = len(tail) - words + 1
        hashes = np.fromiter((digest(s, seed) for s in shingles), np.dtype("<u8"), count)
        for i in range(0, count, 1 << 16):
            bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8), bitorder="little").reshape(-1, 64)
            counts += bits.sum(axis=0, dtype=np.int32)
        total += count
        tail = tail[count:]
    if not total:
        return digest(b" ".join(tail), seed) if tail else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 2, bucket_limit: int = 1000) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs`` (doc_id, text).

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked;
    the component is the smallest doc_id reachable by links.  A null text counts
    as an empty one, and empty texts share the fingerprint 0.  A null doc_id
    counts as the smallest id; its component is null.  Repeated rows stay.
    """
    prints = add_columns(docs.select(F.coalesce("doc_id", F.lit(NULL_ID)).alias("id"), "text"), "text",
                         lambda: lambda texts: [[_signed(simhash(t, words)) for t in texts]],
                         "fingerprint bigint").drop("text").checkpoint()
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    groups = connected_components(links(classes, max_bits, bucket_limit))
    members = (classes.join(groups, F.col("first") == F.col("node"), "left")
               .select("fingerprint", F.coalesce("component", "first").alias("component")))
    return prints.join(members, "fingerprint").select(
        F.nullif("id", F.lit(NULL_ID)).alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.nullif("component", F.lit(NULL_ID)).alias("component_id"))


def links(classes: DataFrame, max_bits: int, bucket_limit: int) -> DataFrame:
    """Links (a, b) between the ids ``first`` of distinct fingerprints that join all within ``max_bits`` bits.

    Segment values shared by more than ``bucket_limit`` fingerprints are not
    paired up; see ``_hub_links`` for how these are linked without loss.
    """
    low, high = F.col("fingerprint").bitwiseAND(0xFFFFFFFF), F.shiftrightunsigned("fingerprint", 32)
    segments = F.inline(F.array(F.struct(F.lit(0).alias("segment"), high.alias("value")),
                                F.struct(F.lit(1).alias("segment"), low.alias("value"))))
    table = classes.select("first", "fingerprint", segments)
    # If the first segment differs in more than max_bits // 2 bits, the second differs in at most (max_bits - 1) // 2.
    balls = F.when(F.col("segment") == 0, _masks(32, max_bits // 2)).otherwise(_masks(32, (max_bits - 1) // 2))
    probes = (table.select("first", "fingerprint", "segment", F.col("value").alias("own"), F.explode(balls).alias("mask"))
              .withColumn("value", F.col("own").bitwiseXOR(F.col("mask"))))
    hot = table.groupBy("segment", "value").count().where(F.col("count") > bucket_limit).select("segment", "value")
    found = (probes.where("value >= own").join(hot, ["segment", "value"], "left_anti").alias("p")
             .join(table.alias("t"), ["segment", "value"])
             .where("(p.own != value OR p.fingerprint < t.fingerprint) "
                    f"AND bit_count(p.fingerprint ^ t.fingerprint) <= {int(max_bits)}")
             .select(F.col("p.first").alias("a"), F.col("t.first").alias("b")))
    crowded = probes.join(hot, ["segment", "value"], "left_semi").select("first", "fingerprint").distinct()
    return found.union(_hub_links(crowded, max_bits))


def _hub_links(classes: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect the same fingerprints as all pairs would, in number linear in the fingerprints.

    Two fingerprints are within ``max_bits`` exactly if some 64-bit point lies
    within half of that (rounded down) of one and half (rounded up) of the
    other.  Around each point, all are linked to the smallest of the nearer ones.
    """
    def around(radius: int) -> DataFrame:
        return (classes.select("first", "fingerprint", F.explode(_masks(64, radius)).alias("mask"))
                .select("first", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("point")))

    hubs = around(max_bits // 2).groupBy("point").agg(F.min("first").alias("a"))
    return around((max_bits + 1) // 2).join(hubs, "point").where("first != a").select("a", F.col("first").alias("b"))


def _masks(bits: int, radius: int) -> Column:
    """All masks of at most ``radius`` set bits."""
    return F.array(*(F.lit(_signed(sum(1 << i for i in chosen))).cast("bigint")
                     for n in range(radius + 1) for chosen in combinations(range(bits), n)))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value
