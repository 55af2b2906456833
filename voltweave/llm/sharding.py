"""Assign rows to shards using a lookup table populated in weighted round-robin order.

Implements the consistent hashing of Eisenbud et al., "Maglev" (NSDI 2016): slots are distributed
almost evenly across shards, and few are reassigned when a shard is added or removed.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.sources.tables import create_single_row_df

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1 << 21

ShardSpec = int | Mapping[int, float]


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )


def iter_slot_preferences(shard: int, slots: int) -> Iterator[int]:
    """Yield slots in a shard's preference order. Any stride visits all if ``slots`` is prime."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8])
    stride = 1 + int.from_bytes(digest[8:16]) % (slots - 1)
    return ((offset + step * stride) % slots for step in range(slots))


def build_slot_table(shards: ShardSpec, slots: int = DEFAULT_SLOTS) -> list[int]:
    """Return the shard assigned to each slot.

    ``shards`` is a shard count or a mapping of shard to weight. In each round, a shard takes its
    most preferred free slot; a shard with half the maximum weight does so every other round. With
    at least 100 slots per shard, slot counts of equally weighted shards differ by at most 1%.
    """
    weights = (
        dict.fromkeys(range(shards), 1.0) if isinstance(shards, int) else dict(shards)
    )
    if not weights or min(weights.values()) <= 0:
        raise ValueError(
            "there must be at least one shard, and all weights must be positive"
        )
    if not (len(weights) <= slots <= MAX_SLOTS and _is_prime(slots)):
        raise ValueError(
            f"slots must be a prime between the number of shards and {MAX_SLOTS}"
        )
    max_weight = max(weights.values())
    relative_weights = {shard: weights[shard] / max_weight for shard in sorted(weights)}
    schedule = (
        shard
        for round_idx in itertools.count()
        for shard, weight in relative_weights.items()
        if math.ceil((round_idx + 1) * weight) > math.ceil(round_idx * weight)
    )
    preferences = {shard: iter_slot_preferences(shard, slots) for shard in weights}
    assignments: dict[int, int] = {}
    for shard in itertools.islice(schedule, slots):
        assignments[
            next(slot for slot in preferences[shard] if slot not in assignments)
        ] = shard
    return [assignments[slot] for slot in range(slots)]


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key_col: str = "doc_id",
    slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add or overwrite the ``slot`` and ``shard`` columns without a shuffle.

    The lookup table is broadcast and has ``slots`` rows regardless of input size. The shard depends
    only on ``key_col``, so duplicate rows share a shard, as do all rows with a null key. Text
    content is not read, and empty input produces empty output.
    """
    shard_ids = F.split(
        F.lit(",".join(map(str, build_slot_table(shards, slots)))), ","
    ).cast("array<int>")
    lookup = create_single_row_df(df.sparkSession).select(
        F.posexplode(shard_ids).alias("slot", "shard")
    )
    with_slot = df.withColumn(
        "slot", F.pmod(F.xxhash64(key_col), slots).cast("int")
    ).drop("shard")
    sharded = with_slot.join(F.broadcast(lookup), with_slot["slot"] == lookup["slot"])
    return sharded.drop(lookup["slot"])


def repartition_by_shard(df: DataFrame) -> DataFrame:
    """Repartition by shard and sort by slot, an order independent of the rows' source.

    A shard too large for one task, for example due to key skew, is split across several tasks.
    """
    return df.hint("rebalance", "shard").sortWithinPartitions("shard", "slot")


def write_shards(df: DataFrame, output_path: str) -> None:
    """Write Parquet partitioned by ``shard`` to ``output_path``, which must not exist."""
    repartition_by_shard(df).write.partitionBy("shard").parquet(output_path)
