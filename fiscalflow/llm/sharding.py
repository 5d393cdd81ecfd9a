"""Placement of rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of
prime size. The shards take turns, each claiming its first free slot, until
the table is full. A row goes to the shard that owns the slot of its key's
hash: placement takes one lookup, shares are even, and adding or removing a
shard moves few rows between the others.
"""

from __future__ import annotations

from collections.abc import Sequence
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; large against the number of shards, so shares differ by about shards/slots.
SLOTS = 65_537


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard index that owns each slot. ``slots`` must be prime and hold every shard."""
    if not shards or len(set(shards)) != len(shards):
        raise ValueError("shards must be named, each name once")
    if slots < len(shards) or slots < 3 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("slots must be a prime of at least 3 and at least the number of shards")
    place = [crc32(f"offset:{s}".encode()) % slots for s in shards]
    step = [crc32(f"step:{s}".encode()) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for i in range(min(len(shards), free)):
            while owner[place[i]] >= 0:
                place[i] = (place[i] + step[i]) % slots
            owner[place[i]] = i
            free -= 1
    return owner


def assign_shards(rows: DataFrame, key: Sequence[str], shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """One row per input row: the key columns, ``slot`` (int) and ``shard`` (string).

    Only the lookup table is broadcast; it has ``slots`` rows whatever the
    input's size. Rows with equal keys share a shard, so the key should be
    nearly unique (a document id, not its source). Nulls in a key are
    values like any other; repeated rows stay repeated; an empty input gives
    an empty result. Other columns, whatever their names, aren't read.
    """
    spark = rows.sparkSession
    owners = F.split(F.lit(",".join(map(str, fill_slots(shards, slots)))), ",")
    names = F.split(F.lit("\n".join(shards)), "\n")
    table = (
        spark.range(1, numPartitions=1)
        .select(F.posexplode(owners).alias("_slot", "_owner"))
        .select("_slot", F.element_at(names, F.col("_owner").cast("int") + 1).alias("_shard"))
    )
    # An empty string marks a null, so that (null, x) and (x, null) hash apart.
    parts = [F.coalesce(F.concat(F.lit("="), F.col(k).cast("string")), F.lit("")) for k in key]
    placed = rows.select(
        F.struct(*key).alias("_key"), F.pmod(F.xxhash64(*parts), F.lit(slots)).cast("int").alias("_at")
    )
    return placed.join(F.broadcast(table), F.col("_at") == F.col("_slot")).select(
        "_key.*", F.col("_slot").alias("slot"), F.col("_shard").alias("shard")
    )
