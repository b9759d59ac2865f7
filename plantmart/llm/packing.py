"""Best-fit packing of documents into training sequences of several permitted lengths.

Pieces are spread evenly over groups of bounded size, and each group is packed
on its own: longest first, each piece goes into the open sequence it fills best.
Where none has room, a sequence of the length with the least cost per token it
can still be filled with is opened.  In the end every sequence is cut down to the
smallest permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Permitted sequence lengths with their costs: a part for each token, attention's part for each pair of tokens, and an overhead for each sequence.
SIZES = {size: size + size ** 2 / 8192 + 256 for size in (1024, 2048, 4096, 8192)}


def byte_length(text: str) -> Column:
    """Length of a text column for byte-level models: its UTF-8 bytes and an end mark; null texts count as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)) + 1


def pack_documents(docs: DataFrame, sizes: Mapping[int, float] = SIZES, group_length: int = 1 << 25, width: int = 1) -> DataFrame:
    """Where each piece of each document (doc_id, length) goes, one row a piece.

    A document longer than the largest size is cut into pieces of that size and
    a rest.  Returns doc_id, piece (from 0), start and length within the document,
    sequence_id, sequence_size and position within the sequence.  If ``docs`` has a binary column ``content`` with
    ``width`` bytes for each token, each piece also carries its own part of it; tokens past its end, such as an end
    mark, have none.  Documents with a null length, or of length 0, take no room and are not returned.  Repeated rows are
    packed as often as they occur.  Groups hold about ``group_length`` tokens.  Rows are spread over them by their place in the input, so
    ``docs`` should come from a stored table, whose rows stay in place when a lost task runs again.
    """
    largest = max(sizes)
    content = "content" in docs.columns
    lengths = docs.select("doc_id", F.col("length").cast("bigint").alias("total"), *(["content"] if content else [])).where("total > 0")
    total = lengths.agg(F.sum("total")).first()[0] or 0
    groups = int(total // group_length) + 1
    start, length = F.col("start"), F.least(F.lit(largest), F.col("total") - F.col("start")).alias("length")
    numbered = lengths.withColumn("place", F.monotonically_increasing_id())
    pieces = numbered.select("*", F.posexplode(F.sequence(F.lit(0).cast("bigint"), F.col("total") - 1, F.lit(largest).cast("bigint"))).alias("piece", "start"))
    parts = [F.substring("content", (start * width + 1).cast("int"), (length * width).cast("int")).alias("content")] if content else []
    pieces = pieces.select("doc_id", "piece", "start", length, F.pmod(F.xxhash64("place", "piece"), F.lit(groups)).alias("group"), *parts)

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")])
        bins, positions, chosen = pack_best_fit(table.column("length").to_numpy(), sizes)
        group = table.column("group")[0].as_py() << 32
        added = {"sequence_id": group + bins, "sequence_size": chosen[bins], "position": positions}
        columns = {name: table.column(name) for name in names if name not in added} | {name: pa.array(values, pa.int64()) for name, values in added.items()}
        return pa.table({name: columns[name] for name in names})

    schema = ("doc_id bigint, piece int, start bigint, length bigint, sequence_id bigint, sequence_size bigint, position bigint"
              + ", content binary" * content)
    names = [field.split()[0] for field in schema.split(", ")]
    return pieces.groupBy("group").applyInArrow(pack, schema)


def pack_best_fit(lengths: np.ndarray, sizes: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bin of each piece, position in it, size of each bin) for lengths in falling order."""
    permitted = sorted(sizes)
    left = int(lengths.sum())
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set while some bin has room r
    sized: list[int] = []
    room_of: list[int] = []
    bins, positions = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i, length in enumerate(lengths.tolist()):
        left -= length
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            size = min((s for s in permitted if s >= length), key=lambda s: (sizes[s] / min(s, length + left), s))
            chosen, room = len(sized), size
            sized.append(size), room_of.append(size)
        bins[i], positions[i] = chosen, sized[chosen] - room
        room_of[chosen] = room = room - length
        if room:
            by_room.setdefault(room, []).append(chosen)
            rooms |= 1 << room
    used = np.array(sized, np.int64) - np.array(room_of, np.int64)
    return bins, positions, np.array(permitted, np.int64)[np.searchsorted(permitted, used)]
