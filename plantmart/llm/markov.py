"""Hidden Markov language model of words, trained by Baum-Welch steps over all documents.

Documents are encoded once, in blocks that number their own words.  Words fall
into a fixed number of classes by a hash.  The hidden states emit classes, and a
class emits its words by their counts, so that the states' tables stay small however many
words the corpus has, while every word keeps a probability of its own.  Each training step
sums the expected counts of all blocks; the scaled forward recursion then gives the exact
likelihood of every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import parts
from .storage import stored

#: Word classes; the end of a text is one more class of its own.
CLASSES = 1 << 15
STATES, STEPS = 8, 4
BLOCK_ROWS, BLOCK_BYTES = 10_000, 1 << 23
#: Training takes long texts in sequences of this many tokens, and this many tokens at a time.
SEQUENCE, CHUNK = 256, 1 << 17
BLOCK = ("block bigint, tokens binary, doc_ids array<bigint>, trained array<boolean>, lengths array<int>, classes array<int>, "
         "counts array<int>, words array<string>")


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (doc_id, text, trained), stored in the shared work folder.

    A-Z count as a-z, words are separated by ASCII white space, and every text ends with one more
    token, so a null or empty text has one.  ``tokens`` holds positions in the block's ``words`` as 32-bit
    numbers; the end mark's position follows the last word's.  ``counts`` covers the rows that are ``trained``, where null
    counts as true.  Ids may be null or repeated; each row is a text of its own.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for part in (part for batch in batches for part in parts(batch, "text", BLOCK_ROWS, BLOCK_BYTES)):
            trained = pc.fill_null(part.column("trained"), True)
            lengths, tokens, words = encode_texts(part.column("text"))
            counts = np.bincount(tokens[np.repeat(trained.to_numpy(zero_copy_only=False), lengths)], minlength=len(words) + 1)[:-1]
            classes = [xxhash.xxh64_intdigest(word) % CLASSES for word in words.to_pylist()]
            lists = [part.column("doc_id").cast(pa.int64()), trained, *(pa.array(c, pa.int32()) for c in (lengths, classes, counts)), words]
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([tokens.tobytes()]), *(
                pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values) for values in lists)], names)
            number += 1
            del part, trained, lengths, tokens, words, counts, classes, lists
            pa.default_memory_pool().release_unused()  # Python workers live on after their task

    names = ["block", "tokens", "doc_ids", "trained", "lengths", "classes", "counts", "words"]
    return stored(docs.select("doc_id", "text", "trained").mapInArrow(encode, BLOCK), "text-blocks")


def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(tokens of each text, positions of all tokens in the words, distinct words); the end mark is one past the last word."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, owner = split.flatten(), pc.list_parent_indices(split).to_numpy()
    real = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(real).dictionary_encode(), owner[real.to_numpy(zero_copy_only=False)]
    lengths = np.bincount(owner, minlength=len(texts)) + 1
    tokens = np.full(lengths.sum(), len(words.dictionary), np.int32)
    tokens[np.arange(len(owner)) + owner] = words.indices.to_numpy()
    return lengths, tokens, words.dictionary


@dataclass
class MarkovModel:
    """Chances of the first state, the next state and each state's classes (one row a class), and the word counts behind them."""

    start: np.ndarray
    move: np.ndarray
    emit: np.ndarray
    class_tokens: np.ndarray
    class_words: np.ndarray

    @property
    def train_tokens(self) -> int:
        return int(self.class_tokens.sum())

    def forward(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Natural log-likelihood of each sequence of classes; ``lengths`` are all positive."""
        classes, alive, order = _in_step(classes, lengths)
        total, at, now = np.zeros(len(order)), 0, None
        for count in alive:
            now = (now[:count] @ self.move if at else self.start) * self.emit[classes[at:at + count]]
            scale = now.sum(axis=1)
            now /= scale[:, None]
            total[:count] += np.log(scale)
            at += count
        found = np.empty_like(total)
        found[order] = total
        return found

    def expected(self, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Expected counts: one row for each class, for each state that is moved from, and for the first state."""
        start, move, emit = (table.astype(np.float32) for table in (self.start, self.move, self.emit))
        classes, alive, _ = _in_step(classes, lengths)
        ends = np.cumsum(alive)
        chances = emit[classes]  # of each token's state: given the tokens up to it, then given all
        ahead = chances.copy()  # of each token and all after it, by its state
        for t, end in enumerate(ends):
            now = chances[end - alive[t]:end]
            now *= chances[ends[t - 1] - alive[t - 1]:ends[t - 1]][:alive[t]] @ move if t else start
            scale = now.sum(axis=1)[:, None]
            now /= scale
            ahead[end - alive[t]:end] /= scale
        moves = np.zeros_like(self.move)
        for t in range(len(ends) - 1, 0, -1):
            before, after = chances[ends[t - 1] - alive[t - 1]:ends[t - 1]][:alive[t]], ahead[ends[t] - alive[t]:ends[t]]
            moves += before.T @ after
            later = after @ move.T
            before *= later
            ahead[ends[t - 1] - alive[t - 1]:ends[t - 1]][:alive[t]] *= later
        emitted = [np.bincount(classes, column, len(emit)) for column in np.ascontiguousarray(chances.T)]
        return np.concatenate([np.stack(emitted, axis=1), moves * self.move, chances[:alive[0]].sum(axis=0)[None]])


def _in_step(classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first classes of all sequences, then the second ones and so on, longest sequence first; how many each step has; and the sequences' order."""
    order = np.argsort(-lengths, kind="stable")
    alive = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    starts = (np.cumsum(lengths) - lengths)[order]
    return classes[np.concatenate([starts[:count] + t for t, count in enumerate(alive)])], alive, order


def count_words(blocks: DataFrame) -> DataFrame:
    """(block, position, class, count, first) for the words of each block: the training count in all blocks, and whether the row is the word's first."""
    same = Window.partitionBy("words").orderBy("block")
    rows = blocks.select("block", "words", "classes", "counts", F.expr("sequence(0, size(words))").alias("position"))
    rows = rows.select("block", F.inline(F.arrays_zip("words", "classes", "counts", "position"))).where("words IS NOT NULL")
    whole = same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return stored(rows.select("block", "position", F.col("classes").alias("class"), F.sum("counts").over(whole).alias("count"),
                              (F.row_number().over(same) == 1).alias("first")), "word-counts")


def fit_model(blocks: DataFrame, counted: DataFrame, states: int = STATES, steps: int = STEPS, seed: int = 3) -> MarkovModel:
    """Baum-Welch over the trained texts of all blocks, from random tables with states that tend to stay."""
    tokens, words = np.zeros(CLASSES + 1), np.zeros(CLASSES + 1)
    for row in counted.where("first AND count > 0").groupBy("class").agg(F.sum("count").alias("tokens"), F.count("*").alias("words")).collect():
        tokens[row["class"]], words[row["class"]] = row.tokens, row.words
    tokens[-1] = blocks.agg(F.sum(F.size(F.filter("trained", lambda t: t)))).first()[0] or 0
    words[-1] = tokens[-1] > 0
    draw = np.random.default_rng(seed)
    usual = (tokens + 0.5) / (tokens + 0.5).sum()
    emit = usual[:, None] * draw.uniform(0.5, 1.5, (CLASSES + 1, states))
    move = np.full((states, states), 0.05 / states) + 0.95 * np.eye(states)
    model = MarkovModel(np.full(states, 1 / states), move, emit / emit.sum(axis=0), tokens, words)
    names = [f"state{i}" for i in range(states)]

    for _ in range(steps if tokens.any() else 0):
        def expect(batches: Iterator[pa.RecordBatch], model: MarkovModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((CLASSES + 2 + states, states))
            for block in _blocks(batches):
                for classes, lengths in _sequences(block):
                    total += model.expected(classes, lengths)
            rows = np.flatnonzero(total.any(axis=1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(c) for c in total[rows].T)], ["row", *names])

        sums = (blocks.select("trained", "lengths", "tokens", "classes").mapInArrow(expect, ", ".join(["row bigint", *(f"{n} double" for n in names)]))
                .groupBy("row").agg(*(F.sum(n).alias(n) for n in names)).toArrow())
        total = np.zeros((CLASSES + 2 + states, states))
        total[sums.column("row").to_numpy()] = np.stack([sums.column(n).to_numpy() for n in names], axis=1)
        emit = total[:CLASSES + 1] + 20 * usual[:, None]
        move, start = total[CLASSES + 1:-1] + 0.1, total[-1] + 0.1
        model = MarkovModel(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0), tokens, words)
    return model


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Each row's tokens as positions and as classes, and its lists as arrays."""
    for batch in batches:
        for i in range(len(batch)):
            block = {name: batch.column(name)[i].values for name in batch.schema.names if name != "tokens"}
            tokens = np.frombuffer(batch.column("tokens")[i].as_buffer(), np.int32)
            lengths, kinds = block["lengths"].to_numpy(), np.append(block["classes"].to_numpy(), np.int32(CLASSES))
            yield block | {"tokens": tokens, "lengths": lengths, "kinds": kinds, "classes": kinds[tokens]}


def _sequences(block: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The trained texts of a block as classes and lengths of sequences, some at a time."""
    lengths, trained = block["lengths"], block["trained"].to_numpy(zero_copy_only=False)
    classes, lengths = block["classes"][np.repeat(trained, lengths)], lengths[trained]
    pieces = -(-lengths // SEQUENCE)
    sizes = np.full(pieces.sum(), SEQUENCE)
    sizes[np.cumsum(pieces) - 1] = lengths - SEQUENCE * (pieces - 1)
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        start = ends[at] - sizes[at]
        end = int(np.searchsorted(ends, start + CHUNK, side="right"))
        yield classes[start:ends[end - 1]], sizes[at:end]
        at = end


def score_blocks(blocks: DataFrame, counted: DataFrame, model: MarkovModel) -> DataFrame:
    """(doc_id, trained, n_tokens, n_known, train_tokens, base_score, score) for every text of the blocks.

    Both scores are log10 probabilities of the whole text with its end: ``base_score`` by smoothed counts of single
    tokens, ``score`` by the model.  ``n_known`` counts the tokens that occur in training.
    """
    size, types = model.train_tokens, int(model.class_words.sum())

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            lengths, tokens, kinds = block["lengths"], block["tokens"], block["kinds"]
            counts = np.full(len(kinds), model.class_tokens[-1])
            if block["positions"] is not None:
                counts[block["positions"].to_numpy()] = block["found"].to_numpy()
            base = np.log10((counts + 0.5) / (size + 0.5 * (types + 1)))
            within = np.log10((counts + 0.5) / (model.class_tokens + 0.5 * (model.class_words + 1))[kinds])
            within[-1] = 0  # the end mark is alone in its class
            starts = np.cumsum(lengths) - lengths
            known, base, within = (np.add.reduceat(values[tokens], starts) for values in ((counts > 0).astype(np.int64), base, within))
            found = model.forward(block["classes"], lengths) / np.log(10) + within
            yield pa.RecordBatch.from_arrays(
                [block["doc_ids"], block["trained"], pa.array(lengths, pa.int64()), pa.array(known),
                 pa.array(np.full(len(lengths), size)), pa.array(base), pa.array(found)],
                ["doc_id", "trained", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    found = counted.groupBy("block").agg(F.collect_list(F.struct("position", "count")).alias("found"))
    found = found.select("block", F.col("found.position").alias("positions"), F.col("found.count").alias("found"))
    return blocks.select("block", "doc_ids", "trained", "lengths", "tokens", "classes").join(found, "block", "left").drop("block").mapInArrow(
        score, "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
