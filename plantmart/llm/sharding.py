"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size, and the shards take turns claiming their next free slot.  Placement is
then one lookup by the hash of a row's key.  When a shard is added or removed,
most slots keep their shard.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def fill_table(shards: Sequence[str], size: int = TABLE_SIZE) -> list[str]:
    """The shard of each slot; ``size`` must be prime and well above the number of shards."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards must be distinct, at least one and no more than slots")
    if size < 2 or any(size % i == 0 for i in range(2, int(size ** 0.5) + 1)):
        raise ValueError("the table size must be prime")
    place, step = {}, {}
    for shard in shards:
        digest = blake2b(shard.encode(), digest_size=16).digest()
        place[shard], step[shard] = int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:]) % (size - 1) + 1
    table: list[str | None] = [None] * size
    free = size
    while free:
        for shard in shards[:free]:
            while table[place[shard]] is not None:
                place[shard] = (place[shard] + step[shard]) % size
            table[place[shard]] = shard
            free -= 1
    return table


def assign_shards(rows: DataFrame, shards: Sequence[str], keys: Sequence[str], size: int = TABLE_SIZE) -> DataFrame:
    """``rows`` with ``shard``, found by the hash of the ``keys``.

    Equal keys, nulls among them, share a shard; give a key that tells rows
    apart to spread a frequent value.  The table has ``size`` rows however many
    rows are placed, and is broadcast.  ``rows`` must not have columns shard or slot.
    """
    table = json.dumps(fill_table(shards, size))
    slots = (rows.sparkSession.range(1).select(F.posexplode(F.from_json(F.lit(table), "array<string>")).alias("slot", "shard")))
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(*keys), F.lit(size)).cast("int"))
    return placed.join(F.broadcast(slots), "slot").drop("slot")
