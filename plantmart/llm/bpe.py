"""Byte-level BPE encoding and decoding with padded matrices.

Texts are split into pieces; the pieces that a task has not met before are
grouped by length into padded matrices of token ids.  In each round every row
merges its leftmost pair of minimum rank, found in a hashed pair table, and the
row closes the gap; rows without a pair left are done.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterable, Sequence

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns

#: How a text is split before merging; merges never cross pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NONE = np.iinfo(np.int32).max
LONG_PIECE = 256
CACHED_WORDS = 200_000
GROUP_CHARS = 1 << 20
CELLS = 1 << 18


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id from a local rank file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(bytes.strip, lines))}
    return [ranks[i] for i in range(len(ranks))]


def encode_documents(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``docs`` with ``ids``, the token ids of each whole text as little-endian 32-bit integers.

    Null and empty texts have no ids.  ``docs`` must not have a column ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokens)
    return add_columns(docs, "text", lambda: lambda texts, encoder=Encoder(shared.value): [encoder.encode(texts)], "ids binary")


def decode_documents(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that each row's ``ids`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokens)
    return add_columns(encoded, "ids", lambda: lambda rows: [[decode(ids, shared.value) for ids in rows]], "decoded binary")


def count_tokens(docs: DataFrame, tokens: list[bytes], column: str = "n_tokens") -> DataFrame:
    """``docs`` with the number of tokens of each whole text; null texts have none."""
    return encode_documents(docs, tokens).withColumn(column, (F.octet_length("ids") / 4).cast("bigint")).drop("ids")


def decode(ids: bytes | None, tokens: Sequence[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def _is_text(token: bytes) -> bool:
    try:
        return bool(token.decode())
    except UnicodeDecodeError:
        return False


class Encoder:
    """Encodes texts by token ranks.

    A space between words always starts a new piece, so texts are cut there
    first, and the ids of the words met so far are kept, up to a bound.
    """

    def __init__(self, tokens: Sequence[bytes]):
        self.ranks = {token: i for i, token in enumerate(tokens)}
        self.size = len(tokens)
        self.single = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.pattern = regex.compile(SPLIT)
        self.gap = re.compile(r" \s")
        self.first: dict[str, bytes] = {}
        self.spaced: dict[str, bytes] = {}
        left, right, rank = [], [], []
        for i, token in enumerate(tokens):
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a), right.append(b), rank.append(i)
        self._hash_pairs(np.array(left, np.int64) * self.size + np.array(right, np.int64), np.array(rank, np.int32))
        self.byte_ranks = self._rank(np.repeat(self.single, 256), np.tile(self.single, 256)).reshape(256, 256)
        self.marks = {mark: int(self.single[ord(mark)]).to_bytes(4, "little") for mark in ",.;:!?"}
        self.unmerged: dict[bytes, bytes] = {}  # tokens that merging would not give; as whole pieces they count all the same
        texts = {token: i.to_bytes(4, "little") for i, token in enumerate(tokens) if _is_text(token)}
        merged = self._encode_pieces([token.decode() for token in texts])
        self.unmerged = {token: own for (token, own), ids in zip(texts.items(), merged, strict=True) if own != ids}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers."""
        out: list[bytes] = []
        group, size = [], 0
        for text in texts:
            group.append(self._cut(text or ""))
            size += len(text or "")
            if size > GROUP_CHARS:
                out += self._encode_group(group)
                group, size = [], 0
        return out + self._encode_group(group)

    def _cut(self, text: str) -> tuple[list[str], list[str]]:
        """Parts that can be encoded alone: those at the start, then those that follow a space, without it."""
        if self.gap.search(text):  # longer white space is shared out between pieces: cut into pieces at once
            return self.pattern.findall(text), []
        first, *rest = text.split(" ")
        return [first], rest

    def _encode_group(self, group: list[tuple[list[str], list[str]]]) -> list[bytes]:
        if len(self.first) + len(self.spaced) > CACHED_WORDS:
            self.first.clear(), self.spaced.clear()
        for side, (known, space) in enumerate(((self.first, ""), (self.spaced, " "))):
            new = list(set().union(*(parts[side] for parts in group)).difference(known))
            known.update(zip(new, self._encode_words(space, new), strict=True))
        first, spaced = self.first.__getitem__, self.spaced.__getitem__
        return [b"".join([*map(first, start), *map(spaced, rest)]) for start, rest in group]

    def _encode_words(self, space: str, words: list[str]) -> list[bytes]:
        pieces, ends, mixed = [], [], []
        for i, word in enumerate(words):
            if word.isalpha():
                pieces.append(space + word), ends.append(b"")
            elif (end := self.marks.get(word[-1:])) and word[:-1].isalpha():
                pieces.append(space + word[:-1]), ends.append(end)
            else:
                pieces.append(""), ends.append(b""), mixed.append(i)
        parts = [self.pattern.findall(space + words[i]) for i in mixed]
        ids = self._encode_pieces([*pieces, *(piece for own in parts for piece in own)])
        out, rest = list(map(bytes.__add__, ids, ends)), iter(ids[len(pieces):])
        for i, own in zip(mixed, parts, strict=True):
            out[i] = b"".join(next(rest) for _ in own)
        return out

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        raw = list(map(str.encode, pieces))
        lengths = np.fromiter(map(len, raw), np.int64, len(raw))
        flat, starts = np.frombuffer(b"".join(raw) + bytes(LONG_PIECE), np.uint8), np.cumsum(lengths) - lengths
        out = np.full(len(raw), b"", object)
        for width in range(4, LONG_PIECE + 1, 4):
            members = np.nonzero((lengths > max(width - 4, 0)) & (lengths <= width))[0]
            for at in range(0, len(members), CELLS // width):
                rows = members[at:at + CELLS // width]
                out[rows] = self._merge(flat[starts[rows, None] + np.arange(width)], lengths[rows])
        for i in np.nonzero(lengths > LONG_PIECE)[0]:
            out[i] = self._merge_long(raw[i])
        for i in [i for i, piece in enumerate(raw) if piece in self.unmerged] if self.unmerged else []:
            out[i] = self.unmerged[raw[i]]
        return out.tolist()

    def _merge(self, raw: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The ids of the pieces in the rows of ``raw``; what follows a piece's length is ignored."""
        width = raw.shape[1]
        ids = np.where(np.arange(width) < lengths[:, None], self.single[raw], -1).astype(np.int32)
        done, counts = np.full_like(ids, -1), lengths.copy()
        rows, places = np.arange(len(raw)), np.arange(width - 2)
        ranks = np.where(np.arange(width - 1) < lengths[:, None] - 1, self.byte_ranks[raw[:, :-1], raw[:, 1:]], NONE)
        while len(rows):
            best = ranks.argmin(axis=1)
            lowest = ranks[np.arange(len(rows)), best]
            open_ = lowest != NONE
            if not open_.all():
                done[rows[~open_]] = ids[~open_]
                rows, ids, ranks, best, lowest = rows[open_], ids[open_], ranks[open_], best[open_], lowest[open_]
            counts[rows] -= 1
            each, shifted = np.arange(len(rows)), places >= best[:, None]
            np.copyto(ids[:, 1:-1], ids[:, 2:].copy(), where=shifted)
            np.copyto(ranks[:, :-1], ranks[:, 1:].copy(), where=shifted)
            ids[:, -1], ranks[:, -1], ids[each, best] = -1, NONE, lowest
            before = np.maximum(best - 1, 0)
            found = self._rank(np.concatenate([lowest, ids[each, before]]), np.concatenate([ids[each, best + 1], ids[each, before + 1]]))
            ranks[each, best] = found[:len(rows)]
            ranks[each, before] = found[len(rows):]
        flat, ends = done[done >= 0].astype("<u4").tobytes(), (4 * np.cumsum(counts)).tolist()
        out = np.empty(len(raw), object)
        out[:] = [flat[start:end] for start, end in zip([0, *ends], ends)]
        return out

    def _merge_long(self, piece: bytes) -> bytes:
        """The same merges for one long piece, with a heap of pairs over linked neighbours."""
        ids = self.single[np.frombuffer(piece, np.uint8)].tolist()
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        found = self._rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(found) if rank != NONE]
        heapq.heapify(heap)
        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (new := int(self._rank(np.array([ids[a]]), np.array([ids[b]]))[0])) != NONE:
                    heapq.heappush(heap, (new, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], "<u4").tobytes()

    def _hash_pairs(self, pairs: np.ndarray, ranks: np.ndarray) -> None:
        """An open-addressing table from a pair (left * size + right) to the rank of its merge."""
        bits = max(4, int(4 * len(pairs)).bit_length())
        self.mask, self.shift = (1 << bits) - 1, np.uint64(64 - bits)
        self.keys, self.values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, NONE, np.int32)
        slots, self.probes = self._slot(pairs), 0
        while len(pairs):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = pairs[free]  # of several pairs for a slot, one stays
            placed = self.keys[slots] == pairs
            self.values[slots[placed]] = ranks[placed]
            pairs, ranks, slots = pairs[~placed], ranks[~placed], (slots[~placed] + 1) & self.mask
            self.probes += 1

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge; NONE where there is none or an id is -1."""
        pairs = np.where((left < 0) | (right < 0), -2, left.astype(np.int64) * self.size + right)
        slots = self._slot(pairs)
        found = np.where(self.keys[slots] == pairs, self.values[slots], NONE)
        open_ = (self.keys[slots] != pairs) & (self.keys[slots] != -1) & (pairs >= 0)
        for _ in range(1, self.probes):
            where = np.nonzero(open_)
            if not len(where[0]):
                break
            slots[where] = (slots[where] + 1) & self.mask
            keys = self.keys[slots[where]]
            hit = keys == pairs[where]
            found[where] = np.where(hit, self.values[slots[where]], NONE)
            open_[where] = ~hit & (keys != -1)
        return found
