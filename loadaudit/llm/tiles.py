"""Groups of any size, searched for pairs in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shared_groups(entries: DataFrame, group: str, member: str) -> DataFrame:
    """The entries (``group``, ``member``) of groups with several members, and their number ``members``.

    Of groups with the same members only one is kept: they have the same pairs.
    """
    who = F.sum(F.xxhash64(member).cast("decimal(38,0)")).alias("who")
    shared = (entries.groupBy(group).agg(F.count(F.lit(1)).alias("members"), who).filter("members > 1")
              .groupBy("members", "who").agg(F.min(group).alias(group)))
    return entries.join(shared.select(group, "members"), group)


def in_tiles(rows: DataFrame, size: str, row_id: str, most: int) -> DataFrame:
    """Deal groups of more than ``most`` rows into blocks, and blocks into pairs.

    ``size`` names the column with a row's group size.  Adds ``tile``, which
    numbers the pairs of blocks, and ``block``, the row's own one: every two
    rows of a group meet in a tile of about twice ``most`` rows at most.
    """
    blocks = F.ceil(F.col(size) / most)
    return (rows.withColumn("block", F.pmod(F.xxhash64(row_id), blocks))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .withColumn("tile", F.least("block", "_other") * blocks + F.greatest("block", "_other"))
            .drop("_other"))


def by_group(columns: list[str], found: Callable[[pa.Table], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that calls ``found`` for each run of rows with equal ``columns``.

    The rows must be sorted by these; a group may cross batches.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            if not len(batch):
                continue
            rows = pa.Table.from_batches([batch])
            keys = [rows[c].to_numpy() for c in columns]
            if held and any(held[0][c][0].as_py() != k[0] for c, k in zip(columns, keys)):
                yield found(pa.concat_tables(held))
                held = []
            new = np.zeros(len(rows) - 1, bool)
            for k in keys:
                new |= k[1:] != k[:-1]
            cuts = [0, *(np.flatnonzero(new) + 1), len(rows)]
            for lo, hi in zip(cuts[:-1], cuts[1:]):
                if lo:
                    yield found(pa.concat_tables(held))
                    held = []
                held.append(rows.slice(lo, hi - lo))
        if held:
            yield found(pa.concat_tables(held))
    return run
