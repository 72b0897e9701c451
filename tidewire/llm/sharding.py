"""Stable placement of rows on shards through a lookup table filled by permutations.

Every shard has its own order of preference over the slots of a table whose size
is prime. The shards take turns, each claiming its most preferred free slot, until
none is free. So shards get equal numbers of slots (give or take one), and adding or
removing a shard moves few rows between the others. A row's key is hashed to a slot,
and a broadcast join reads the slot's shard in constant time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime; about a hundred slots or more for each shard keep shares even.
SLOTS = 65_537


def _preference(shard: str, slots: int) -> tuple[int, int]:
    """First slot and step of a shard's order; a step below a prime visits every slot."""
    digest = hashlib.blake2b(shard.encode(), digest_size=16).digest()
    return int.from_bytes(digest[:8], "big") % slots, int.from_bytes(digest[8:], "big") % (slots - 1) + 1


def slot_owners(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """For each slot, the position in `shards` of its owner."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("give distinct shard names, at least one and at most as many as slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots**0.5) + 1)):
        raise ValueError("the number of slots must be prime")
    owners = [-1] * slots
    wanted = [list(_preference(s, slots)) for s in shards]
    free = slots
    while True:
        for shard, order in enumerate(wanted):
            at, step = order
            while owners[at] >= 0:
                at = (at + step) % slots
            owners[at] = shard
            order[0] = (at + step) % slots
            free -= 1
            if not free:
                return owners


def place(df: DataFrame, shards: Sequence[str], key: str = "doc_id", otherwise: Sequence[str] = ("text",),
          slots: int = SLOTS) -> DataFrame:
    """df with `slot` and `shard`, both from the key alone, so that equal keys meet.

    Rows without a key are spread by the columns `otherwise`. All rows stay, in
    no new order, and nothing is shuffled. The table that is broadcast has `slots` rows,
    whatever the data. Columns of df named slot or shard are replaced.
    """
    table = df.sparkSession.createDataFrame(
        [(slot, shards[owner]) for slot, owner in enumerate(slot_owners(shards, slots))], "slot int, shard string")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*otherwise)).otherwise(F.xxhash64(key))
    placed = df.drop("shard").withColumn("slot", F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")


def write_shards(placed: DataFrame, path: str) -> None:
    """One folder of Parquet files for each shard; a large shard is written by several tasks."""
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
