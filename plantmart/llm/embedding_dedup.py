"""Near-duplicate embeddings by spherical-cap filters.

A filter is a random direction; an embedding passes all filters whose direction it exceeds a threshold on.
The directions are products of two small codebooks over two halves of the space, so the exceeding ones are
listed from the best entries of both books, without trying them all.  Close embeddings often pass a common filter, with
a chance that depends on their angle alone, so as many such codes are used as the wanted recall
takes.  Embeddings that pass a common filter are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .storage import stored

#: Filters that an embedding passes in one code on average, and entries of a codebook; larger tables have fuller filters.
PASSED, MOST_ENTRIES = 2, 4096
LEAST_CHANCE = 0.1
GROUP_ROWS = 20_000


def near_duplicates(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.999, bucket_rows: float = 16,
                    chunk_rows: int = 2000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Rows with equal labels and a cosine of at least ``cosine`` are linked; the
    component is the smallest vec_id reachable.  Null labels, and embeddings that
    are null, zero, or hold null or non-finite values, link with nothing; so do
    embeddings of different lengths.  Equal embeddings are compared once and counted each.
    A link at exactly ``cosine`` is found with a chance of about ``recall``, whatever the
    number of rows, and closer ones more surely.  About ``bucket_rows`` distinct random
    embeddings pass a filter.  Filters that over ``chunk_rows`` embeddings pass are compared in blocks.
    Rows that share a vec_id are vectors of their own; rows without one come back with null results.
    """
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = vectors.select("vec_id", "label", "embedding", usable.alias("usable"))
    classes = stored(rows.where("usable").groupBy("label", "embedding").agg(F.min("vec_id").alias("least"), F.count("*").alias("copies"))
                     .withColumn("id", F.monotonically_increasing_id()), "distinct-vectors")
    links = stored(_links(classes, cosine, recall, bucket_rows, chunk_rows), "vector-links")

    copies = classes.select(F.col("id").alias("b"), "copies")
    others = links.union(links.select("b", "a")).join(copies, "b").groupBy("a").agg(F.sum("copies").alias("others"))
    groups = connected_components(links)
    found = (classes.join(others, F.col("id") == F.col("a"), "left").join(groups, F.col("id") == F.col("node"), "left")
             .select("label", "embedding", "least", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component")))
    least = found.groupBy("component").agg(F.min("least").alias("component_id"))
    result = rows.where("usable").join(found.join(least, "component"), ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.when(F.col("vec_id").isNotNull(), 0).cast("bigint").alias("n_links"),
                                            F.col("vec_id").alias("component_id"))
    return result.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _links(classes: DataFrame, cosine: float, recall: float, bucket_rows: float, chunk_rows: int) -> DataFrame:
    """Distinct pairs (a, b) of classes that pass a common filter and reach the cosine."""
    wanted = classes.count() / bucket_rows

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[int, CapFilters] = {}
        for batch in batches:
            lengths = np.asarray(pa.compute.list_value_length(batch.column("embedding")))
            for length in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == length))
                if length not in codes:
                    codes[length] = CapFilters(length, wanted, cosine, recall)
                rows, numbers = codes[length].passed(_matrix(part.column("embedding")))
                for at in range(0, len(numbers), GROUP_ROWS):
                    taken = part.take(pa.array(rows[at:at + GROUP_ROWS]))
                    yield pa.RecordBatch.from_arrays([taken.column("id"), taken.column("label").cast(pa.int64()), taken.column("embedding"),
                                                      pa.array(numbers[at:at + GROUP_ROWS])], names=["id", "label", "embedding", "number"])

    vector = classes.schema["embedding"].dataType.simpleString()
    passed = classes.mapInArrow(decode, f"id bigint, label bigint, embedding {vector}, number bigint")
    passed = stored(passed.select("id", "embedding", F.xxhash64("label", F.size("embedding"), "number").alias("bucket")), "passed-filters")
    # A crowded bucket of k chunks becomes one cell for each two chunks, and one for each chunk with itself.
    crowded = (passed.groupBy("bucket").count().where(F.col("count") > chunk_rows)
               .select("bucket", F.ceil(F.col("count") / chunk_rows).cast("int").alias("chunks")))
    chunk = F.pmod(F.xxhash64("id"), F.col("chunks")).cast("int")
    cells = (passed.join(crowded, "bucket", "left").withColumn("chunks", F.coalesce("chunks", F.lit(1))).withColumn("chunk", chunk)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
             .withColumn("cell", F.xxhash64("bucket", F.least("chunk", "other"), F.greatest("chunk", "other")))
             .withColumn("crossed", F.col("chunk") != F.col("other")))
    groups = ceil(passed.count() / GROUP_ROWS)
    cells = cells.select("id", "embedding", "cell", "chunk", "crossed", F.pmod("cell", F.lit(max(groups, 1))).alias("part"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, chunk, ids = (table.column(c).to_numpy() for c in ("cell", "chunk", "id"))
        crossed = table.column("crossed").to_numpy()
        edges = np.flatnonzero(np.diff(cell, prepend=cell[0] - 1, append=cell[-1] - 1))
        column = table.column("embedding").combine_chunks()
        found = [np.empty((0, 2), np.int64)]
        for start, end in zip(edges, edges[1:]):
            if end - start < 2:
                continue
            unit = _matrix(column[start:end])
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            close = np.triu(unit @ unit.T >= cosine, 1)
            if crossed[start]:
                close &= chunk[start:end, None] != chunk[None, start:end]
            left, right = np.nonzero(close)
            found.append(np.sort(np.stack([ids[start + left], ids[start + right]], axis=1), axis=1))
        pairs = np.unique(np.concatenate(found), axis=0)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return cells.groupBy("part").applyInArrow(compare, "a bigint, b bigint").distinct()


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


class CapFilters:
    """Filters for unit vectors of ``length`` dimensions, each passed by about one in ``wanted`` random ones.

    There are as many independent codes as it takes for two vectors at the cosine to pass a common filter
    of any of them with the chance ``recall``.  Where filters so narrow would part nearly
    all such vectors, as in few dimensions, they are wider.
    """

    def __init__(self, length: int, wanted: float, cosine: float, recall: float, seed: int = 5):
        self.length, self.seed = length, seed
        left, right = _pairs_at(cosine, length, seed)
        # In few dimensions, filters as wide as the cosine's angle cover the sphere with few.
        wanted = min(wanted, MOST_ENTRIES ** 2 / PASSED, 3.0 ** min(length - 1, 100))
        while True:
            self.entries = ceil(sqrt(PASSED * wanted)) if wanted > 1 else 1
            self.codes = [self._codebooks(0)]
            self.threshold = self._threshold(left) if wanted > 1 else -2.0
            chance = self._shared(left, right)
            if chance >= LEAST_CHANCE or wanted <= 1:
                break
            wanted /= 2
        self.codes += map(self._codebooks, range(1, ceil(log(1 - recall) / log(max(1 - chance, 1e-12)))))

    def passed(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, filter) for every filter that each vector passes; codes share no filter numbers."""
        unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        found = [(np.empty(0, np.int64),) * 2]
        for at in range(0, len(unit), 2000):
            for code, books in enumerate(self.codes):
                row, one, other = self._decode(unit[at:at + 2000], *books)
                found.append((at + row, (code * self.entries + one) * self.entries + other))
        return tuple(map(np.concatenate, zip(*found)))

    def _codebooks(self, code: int) -> tuple[np.ndarray, np.ndarray]:
        """Directions over each half of a randomly turned space; a filter's direction is the sum of one of each."""
        draw = np.random.default_rng((self.seed, code))
        turned = np.linalg.qr(draw.standard_normal((self.length, self.length)))[0]
        books = []
        for half in np.array_split(turned, 2, axis=1):
            entries = draw.standard_normal((half.shape[1], self.entries))
            entries /= np.maximum(np.linalg.norm(entries, axis=0), 1e-9) * sqrt(min(2, self.length))
            books.append((half @ entries).astype(np.float32))
        return books[0], books[1]

    def _decode(self, unit: np.ndarray, first: np.ndarray, second: np.ndarray, threshold: float | None = None) -> tuple[np.ndarray, ...]:
        """(row, entry of the first book, entry of the second) wherever both scores add up to the threshold."""
        threshold = self.threshold if threshold is None else threshold
        one, other = unit @ first, unit @ second
        # Only entries that can reach the threshold with the best one of the other book take part.
        row, entry = np.nonzero(one >= threshold - other.max(axis=1, keepdims=True))
        partner_row, partner = np.nonzero(other >= threshold - one.max(axis=1, keepdims=True))
        # Scores lie within -1 and 1, so steps of 4 keep the rows apart in one sorted list.
        scores = 4.0 * partner_row + other[partner_row, partner]
        order = np.argsort(scores)
        start = np.searchsorted(scores[order], 4.0 * row + threshold - one[row, entry])
        count = np.maximum(np.searchsorted(partner_row, row, side="right") - start, 0)
        place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - start, count)
        return np.repeat(row, count), np.repeat(entry, count), partner[order][place]

    def _threshold(self, sample: np.ndarray) -> float:
        """The threshold at which the sample's vectors pass PASSED filters of the first code on average."""
        low, high = -1.0, 1.0
        for _ in range(20):
            middle = max((low + high) / 2, high - 0.1)  # from above, as low thresholds list very many filters
            if len(self._decode(sample[:500].astype(np.float32), *self.codes[0], middle)[0]) > PASSED * len(sample[:500]):
                low = middle
            else:
                high = middle
            if high - low < 1e-3:
                break
        return high

    def _shared(self, left: np.ndarray, right: np.ndarray) -> float:
        """Share of the pairs that pass a common filter."""
        (rows, numbers), (others, other_numbers) = self.passed(left), self.passed(right)
        size = len(self.codes) * self.entries ** 2
        return len(np.unique(np.intersect1d(rows * size + numbers, others * size + other_numbers) // size)) / len(left)


def _pairs_at(cosine: float, length: int, seed: int, count: int = 2000) -> tuple[np.ndarray, np.ndarray]:
    """Random pairs of unit vectors at exactly the cosine; in one dimension, of equal ones."""
    left, other = np.random.default_rng(seed).normal(size=(2, count, length))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    other -= (left * other).sum(axis=1, keepdims=True) * left
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
    return left, cosine * left + max(0.0, 1 - cosine ** 2) ** 0.5 * other
