"""Trie of the openings that conversations share, and the tokens that sharing them saves.

Turns are encoded by a dictionary, so a conversation is a sequence of ids.  The
sorted sequences are cut into range shards, and each shard builds a ternary search tree of its own,
inserting medians first so that it stays balanced.  Only nodes on a shard's first and last path can lie in
other shards too; these are merged in the end.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: Turns of one shard, and the range of conversation ids whose copies are joined before they reach their shard.
SHARD_TURNS, ID_RANGE = 500_000, 4096
WORD = r"[^\x20\x09-\x0D]+"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
SHARD = ("key binary, depth bigint, conv_id bigint, parent_key binary, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
         "saved_tokens bigint, ends_sha256 string")
ENDS = "shard int, first array<bigint>, last array<bigint>, last_words array<bigint>"
NO_ENDS = hashlib.sha256().hexdigest()


def count_openings(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, then by role and a digest of the text; a null role or text is empty.  An
    opening is a node of the trie at ``depth`` turns, from the root at 0, and its members are the conversations that start
    with it.  ``conversations`` (conv_id) adds conversations that may have no turns.  Rows without a conv_id are
    left out; repeated rows are repeated turns.  Returns conv_id, the smallest member; depth; parent_conv_id;
    n_convs, the members; n_children; n_leaves, the nodes below without children, or the node itself; saved_tokens, the words of all
    repeats of the turns below and of its own; and ends_sha256, a digest of the ids of the members that end here.

    One conversation's turns are held by one task, as ids of eight bytes.
    """
    classes = stored(_copies(_sequences(turns, conversations)), "conversations")
    size = classes.agg(F.sum(F.size("ids") + 1)).first()[0] or 0
    sorted_classes = classes.repartitionByRange(size // SHARD_TURNS + 1, "ids").sortWithinPartitions("ids", "range")
    found = stored(sorted_classes.mapInArrow(_shard_nodes, f"{SHARD}, {ENDS}"), "opening-nodes")

    parts = found.where("key IS NOT NULL").select("key", "depth", "conv_id", "parent_key", "ends_sha256", *SUMS)
    previous = Window.orderBy("shard")
    borders = found.where("shard IS NOT NULL").select(F.lag("last").over(previous).alias("last"), F.lag("last_words").over(previous).alias("words"), "first")
    twice = borders.where("last IS NOT NULL").mapInArrow(_counted_twice, ", ".join(["key binary", *(f"{c} bigint" for c in SUMS)]))
    merged = parts.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("depth", "parent_key", "ends_sha256")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
    merged = stored(merged, "shared-nodes")

    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    inner = found.where("key IS NULL AND shard IS NULL")
    below = inner.where("parent_key IS NOT NULL").drop("parent_conv_id").unionByName(merged.where("depth > 0"), allowMissingColumns=True)
    below = below.join(merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id")), "parent_key")
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("bigint"))
    return inner.where("parent_key IS NULL").select(columns).union(below.select(columns)).union(root.select(columns))


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, ids, words): the dictionary ids and word counts of each conversation's turns in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = turns.where("conv_id IS NOT NULL").select("conv_id", F.col("turn").alias("place"), role.alias("role"), F.xxhash64(role, text).alias("key1"),
                                                      F.xxhash64(F.lit(1), role, text).alias("key2"), F.regexp_count(text, F.lit(WORD)).alias("words"))
    dictionary = turns.groupBy("key1", "key2").agg(F.first("words").cast("bigint").alias("words")).withColumn("id", F.monotonically_increasing_id())
    encoded = turns.drop("words").join(stored(dictionary, "turns"), ["key1", "key2"]).select(
        "conv_id", F.struct("place", "role", "key1", "id", "words").alias("turn"))
    if conversations is not None:
        encoded = encoded.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id"), allowMissingColumns=True)
    ordered = encoded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return ordered.select("conv_id", F.col("turns.id").alias("ids"), F.col("turns.words").alias("words"))


def _copies(sequences: DataFrame) -> DataFrame:
    """Equal sequences with conv_ids in one range as a single row with their sorted ids as text."""
    copies = sequences.groupBy("ids", F.expr(f"conv_id DIV {ID_RANGE}").alias("range")).agg(
        F.first("words").alias("words"), F.min("conv_id").alias("least"), F.count("*").alias("count"), F.sort_array(F.collect_list("conv_id")).alias("members"))
    return copies.withColumn("members", F.array_join(F.col("members").cast("array<string>"), ","))


class TernaryTree:
    """A trie of sequences whose siblings form binary search trees; node 0 is the root, and parents precede their children."""

    def __init__(self) -> None:
        self.key, self.less, self.child, self.more, self.parent, self.words = (array("q", [0]) for _ in range(6))

    def insert(self, ids: Sequence[int], words: Sequence[int]) -> list[int]:
        """The nodes on the path of the sequence, from the root."""
        key, at, path = self.key, 0, [0]
        for turn, count in zip(ids, words):
            link, before = self.child, at
            while (after := link[before]) and key[after] != turn:
                link, before = self.less if turn < key[after] else self.more, after
            if not after:
                after = link[before] = len(key)
                for field, value in zip((key, self.less, self.child, self.more, self.parent, self.words), (turn, 0, 0, 0, at, count)):
                    field.append(value)
            path.append(at := after)
        return path


def medians_first(size: int) -> Iterator[int]:
    """Positions of a sorted list in an order that keeps search trees balanced."""
    ranges = [(0, size)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All nodes of a shard's sorted sequences, those on its first and last path with keys, and these two paths."""
    sequences: list[tuple] = []  # ids, words, and for their copies: smallest conv_id, count and digest of the ids
    for batch in batches:
        for row in batch.to_pylist():
            if sequences and sequences[-1][0] == row["ids"]:
                _, _, least, count, digest = sequences.pop()
                digest.update(b",")
            else:
                least, count, digest = row["least"], 0, hashlib.sha256()
            digest.update(row["members"].encode())
            sequences.append((row["ids"], row["words"], min(least, row["least"]), count + row["count"], digest))
    if not sequences:
        return
    tree, ends, edges = TernaryTree(), {}, {}
    for i in medians_first(len(sequences)):
        path = tree.insert(*sequences[i][:2])
        ends[path[-1]] = sequences[i][2:]
        if i in (0, len(sequences) - 1):
            edges |= zip(path, prefix_keys(sequences[i][0]))

    size, parent = len(tree.key), tree.parent
    depth, least, counts, children, leaves, saved = (array("q", bytes(8 * size)) for _ in range(6))
    for node in range(1, size):
        depth[node] = depth[parent[node]] + 1
    for node in range(size):
        least[node], counts[node] = ends[node][:2] if node in ends else (2 ** 63 - 1, 0)
    for node in range(size - 1, -1, -1):
        leaves[node] += not children[node]
        saved[node] += (counts[node] - 1) * tree.words[node]
        if node:
            above = parent[node]
            least[above] = min(least[above], least[node])
            counts[above] += counts[node]
            children[above] += 1
            leaves[above] += leaves[node]
            saved[above] += saved[node]

    schema = pa.schema([("key", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("parent_key", pa.binary()), ("parent_conv_id", pa.int64()),
                        *((c, pa.int64()) for c in SUMS), ("ends_sha256", pa.string()), ("shard", pa.int32()),
                        *((c, pa.list_(pa.int64())) for c in ("first", "last", "last_words"))])
    for start in range(0, size, 10_000):
        rows = range(start, min(start + 10_000, size))
        above = [parent[n] if n else None for n in rows]
        columns = [[edges.get(n) for n in rows], depth[start:rows.stop], least[start:rows.stop], [edges.get(a) for a in above],
                   [None if a is None or a in edges else least[a] for a in above],
                   *(values[start:rows.stop] for values in (counts, children, leaves, saved)), [ends[n][2].hexdigest() if n in ends else None for n in rows]]
        yield pa.RecordBatch.from_arrays([*(pa.array(c, f.type) for c, f in zip(columns, schema)),
                                          *(pa.nulls(len(rows), f.type) for f in list(schema)[len(columns):])], schema=schema)
    (first, *_), (last, last_words, *_) = sequences[0], sequences[-1]
    yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "first": first, "last": last, "last_words": last_words}], schema)


def prefix_keys(ids: Sequence[int]) -> Iterator[bytes]:
    """A digest of every opening of the sequence, from the empty one."""
    digest = hashlib.blake2b(digest_size=16)
    yield digest.digest()
    for turn in ids:
        digest.update(turn.to_bytes(8))
        yield digest.digest()


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the sums of nodes in two neighbouring shards have too much or too little.

    For the nodes shared by the last path of a shard and the first of the next: each was once too often taken as a first use and as
    a child, and the last path may end at a node that only the next shard continues, which is then no leaf.
    """
    for batch in batches:
        for row in batch.to_pylist():
            last, first = row["last"], row["first"]
            shared = next((i for i, (a, b) in enumerate(zip(last, first)) if a != b), min(len(last), len(first)))
            keys, words, rows = list(prefix_keys(last[:shared])), 0, []
            for depth in range(shared, -1, -1):
                words += row["words"][depth - 1] if depth else 0
                rows.append({"key": keys[depth], "n_convs": 0, "n_children": -(depth < shared), "n_leaves": -(shared == len(last)), "saved_tokens": words})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("key", pa.binary()), *((c, pa.int64()) for c in SUMS)]))
