"""Placement of rows on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime.  Shards take turns, each claiming its next free slot, until the
table is full: all get the same number of slots within one, and when a shard
is added or removed most slots keep their owner.  A row's slot is its key's
hash modulo the size, so placing it is one look into the table, which is small
enough to be broadcast whatever the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import blake2b

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadaudit.llm.tables import unused

SLOTS = 65_537  # prime, so that every step size visits all slots


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The position in ``shards`` of the owner of each slot."""
    if not 0 < len(shards) <= slots or len(set(shards)) < len(shards):
        raise ValueError(f"needs 1 to {slots} different shards")
    seeds = [int.from_bytes(blake2b(s.encode(), digest_size=16).digest(), "big") for s in shards]
    at = [s % slots for s in seeds]
    step = [(s >> 64) % (slots - 1) + 1 for s in seeds]
    table, free = np.full(slots, -1), slots
    while free:
        for i in range(len(shards)):
            while table[at[i]] >= 0:
                at[i] = (at[i] + step[i]) % slots
            table[at[i]] = i
            free -= 1
            if not free:
                break
    return table


def assign_shards(df: DataFrame, key: Column, shards: Sequence[str], column: str = "shard") -> DataFrame:
    """``df`` with the name of each row's shard in ``column``, which it replaces if there.

    Rows with equal keys go to the same shard, those with a null key too; pass
    a key that falls back to another column where many may be null.
    """
    table = lookup_table(shards)
    slot, owner = unused(df, "slot"), unused(df, "owner")
    owners = df.sparkSession.createDataFrame(
        [(i, shards[k]) for i, k in enumerate(table.tolist())], f"`{slot}` int, `{owner}` string")
    kept = [F.col(f"`{c}`") for c in df.columns if c != column]
    return (df.withColumn(slot, F.pmod(F.xxhash64(key), F.lit(len(table))).cast("int"))
            .join(F.broadcast(owners), slot, "left").select(*kept, F.col(owner).alias(column)))
