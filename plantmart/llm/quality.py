"""Text quality classifier learned from trusted good texts and all unlabelled text.

The output layer of a small network on statistics of the whole text is fitted by minimising the
non-negative unbiased risk: with the share ``prior`` of good texts, the risk on
bad ones is the risk on unlabelled text less the part that good texts explain,
and it is never let below zero.  With logistic loss this risk is convex in the output
weights, so a few Newton steps reach its minimum, each from sums that the
partitions of the whole corpus add up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import add_columns
from .storage import stored

BLOCK_CHARS = 1 << 20
#: Bytes whose shares in a text are features: capitals, small letters, digits, spaces, line breaks, sentence marks, other marks.
BYTE_GROUPS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", " \t", "\n\r", ".,;:'\"-()", "!?",
               "#$%&*@^~", "|<>{}[]=+/\\_`")
#: The penalty on squared output weights is DECAY over the number of good texts.
HIDDEN, STEPS, DECAY, BINS = 48, 12, 3.0, 200


def text_features(text: str | None) -> np.ndarray:
    """Statistics of a whole text that do not depend on its language; all are defined for an empty text."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    shares = [counts[list(group.encode())].sum() for group in BYTE_GROUPS] + [counts[128:].sum(), counts[:9].sum() + counts[127]]
    words = distinct = repeated = letters = marked = 0
    for start in range(0, len(text), BLOCK_CHARS):
        block = text[start:start + BLOCK_CHARS].split()
        words += len(block)
        distinct += len(set(block))
        repeated += sum(map(str.__eq__, block, block[1:]))
        letters += sum(map(len, block))
        marked += len(block) - sum(map(str.isalpha, block))
    per_word = np.array([distinct, repeated, marked]) / max(words, 1)
    return np.array([np.log1p(len(text)), np.log1p(letters / max(words, 1)), *per_word,
                     *np.sqrt(np.array(shares) / max(counts.sum(), 1))])


@dataclass
class QualityModel:
    """Scores features by an output layer over the features and fixed random combinations of them."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    seed: int = 7

    def inputs(self, features: np.ndarray) -> np.ndarray:
        """What the output layer sees: one, the centred and scaled features, and the hidden layer."""
        x = np.clip((features - self.mean) / self.scale, -8, 8)
        draw = np.random.default_rng(self.seed)
        hidden = np.tanh(x @ draw.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)) + draw.normal(0, 1, HIDDEN))
        return np.concatenate([np.ones((len(x), 1)), x, hidden], axis=1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Estimated chance that each row is a good text."""
        return 1 / (1 + np.exp(-np.clip(self.inputs(features) @ self.weights, -30, 30)))


def describe_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, features) of every text of ``docs`` (doc_id, text), stored in the shared work folder."""
    return stored(add_columns(docs.select("doc_id", "text"), "text", lambda: lambda texts: [[text_features(t).tolist() for t in texts]],
                              "features array<double>", keep=False), "text-features")


def fit_quality(described: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from all ``described`` documents as unlabelled text and ``labels`` (doc_id, quality), of which only the good ones (1) are used.

    The share of good texts is estimated from the same rows: a first fit tells good texts from unlabelled ones, and no share can be
    above the ratio at which unlabelled texts reach a score that good ones reach.  Repeated labels count once;
    a document is given the labels of its id, and rows without an id are unlabelled.  Without any good text every score is one half.
    """
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id", F.lit(True).alias("good")).distinct()
    rows = stored(described.join(good, "doc_id", "left").select("features", F.coalesce("good", F.lit(False)).alias("good")), "training-features")
    n = len(text_features(""))

    def moments(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        return np.concatenate([[len(good), good.sum()], features.sum(axis=0), (features ** 2).sum(axis=0)])

    sums = _summed(rows, moments, 2 + 2 * n)
    if not sums[1]:
        return QualityModel(np.zeros(n), np.ones(n), np.zeros(1 + n + HIDDEN))
    mean = sums[2:2 + n] / sums[0]
    model = QualityModel(mean, np.sqrt(np.maximum(sums[2 + n:] / sums[0] - mean ** 2, 0)) + 1e-3, np.zeros(1 + n + HIDDEN))
    first = minimise_risk(rows, model, 0.5)

    def reached(features: np.ndarray, good: np.ndarray) -> np.ndarray:
        bins = np.minimum(first.score(features) * BINS, BINS - 1).astype(int)
        return np.concatenate([np.bincount(bins, minlength=BINS), np.bincount(bins[good], minlength=BINS)])

    return minimise_risk(rows, model, share_of_good(*_summed(rows, reached, 2 * BINS).reshape(2, BINS)))


def share_of_good(unlabelled: np.ndarray, good: np.ndarray) -> float:
    """The greatest share of good texts that the counts by rising score allow, with a margin for small counts."""
    above, good_above = (np.cumsum(counts[::-1]) / counts.sum() for counts in (unlabelled, good))
    margin = sum(np.sqrt(np.log(20) / (2 * counts.sum())) for counts in (unlabelled, good))
    seen = good_above > 0
    best = np.argmin((above[seen] + margin) / good_above[seen])
    return float(np.clip(above[seen][best] / good_above[seen][best], 0.01, 0.99))


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score``, the estimated chance (0 to 1) that the whole text is good; null texts count as empty.

    An existing column ``score`` is replaced.
    """
    return add_columns(docs.drop("score"), "text", lambda: lambda texts: [
        model.score(np.stack(list(map(text_features, texts)))) if texts else []], "score double")


def score_described(described: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) from the stored features of the documents."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(_matrix(batch)))], ["doc_id", "score"])

    return described.mapInArrow(score, f"doc_id {described.schema['doc_id'].dataType.simpleString()}, score double")


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(len(batch), -1)


def _summed(rows: DataFrame, sums: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The vector ``sums(features, good)`` added up over all rows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += sums(_matrix(batch), batch.column("good").to_numpy(zero_copy_only=False))
        yield pa.RecordBatch.from_arrays([pa.array(range(size)), pa.array(total)], ["place", "value"])

    found = rows.mapInArrow(add, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    result = np.zeros(size)
    result[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return result


def minimise_risk(rows: DataFrame, model: QualityModel, prior: float) -> QualityModel:
    """Newton steps on the non-negative risk over all ``rows`` (features, good), from the model's weights."""
    size = len(model.weights)

    def slopes(features: np.ndarray, good: np.ndarray, model: QualityModel) -> np.ndarray:
        inputs = model.inputs(features)
        output = inputs @ model.weights
        as_bad, chance = np.logaddexp(0, output), 1 / (1 + np.exp(-np.clip(output, -30, 30)))
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs
        return np.concatenate([[len(good), good.sum(), as_bad.sum(), as_bad[good].sum()], inputs[good].sum(axis=0), chance @ inputs, curve.ravel()])

    best, least = model, np.inf
    for _ in range(STEPS):
        def now(features: np.ndarray, good: np.ndarray, model: QualityModel = model) -> np.ndarray:
            return slopes(features, good, model)

        sums = _summed(rows, now, 4 + 2 * size + size * size)
        every, trusted, as_bad, good_as_bad = sums[:4]
        good_inputs, chances, curve = sums[4:4 + size] / trusted, sums[4 + size:4 + 2 * size] / every, sums[4 + 2 * size:].reshape(size, size) / every
        decay = DECAY / trusted
        bad_risk = as_bad / every - prior * good_as_bad / trusted
        # With logistic loss, calling a good text good rather than bad costs exactly its output less.
        risk = as_bad / every - prior * good_inputs @ model.weights + decay / 2 * model.weights @ model.weights
        if bad_risk < 0 or risk > least:
            model = QualityModel(model.mean, model.scale, (model.weights + best.weights) / 2, model.seed)
            continue
        done, best, least = least - risk < 1e-6, model, risk
        if done:
            break
        step = np.linalg.solve(curve + decay * np.eye(size), chances - prior * good_inputs + decay * model.weights)
        model = QualityModel(model.mean, model.scale, model.weights - step, model.seed)
    return best
