"""Bloom filters and exact filter cascades, built and probed with native Spark functions.

The cascade follows Larisch et al., "CRLite" (IEEE S&P 2017).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.plans.workspace import materialise, scratch_scope

# Filters are embedded in the query plan, so cap their size at the cost of more false positives.
MAX_FILTER_BYTES = 16 << 20

# Use only seven bits per byte so that each byte is a valid character that ``ascii`` can decode.
_BITS_PER_BYTE = 7
_PAGE_BYTES = 4096
_DEEPER_LEVEL_ERROR_RATE = 1 / 8


def _byte_and_bit(key: Column, seed: Column, num_bytes: int) -> tuple[Column, Column]:
    key_hash = F.xxhash64(seed, key)
    return F.pmod(F.shiftright(key_hash, 16), num_bytes), F.pmod(
        key_hash, _BITS_PER_BYTE
    )


def _probe_seeds(level: int, count: int) -> Column:
    return F.array(*(F.lit(64 * level + probe) for probe in range(count)))


@dataclass(frozen=True)
class BloomFilter:
    bits: bytes
    probes: int
    level: int

    @classmethod
    def build(
        cls, keys: DataFrame, count: int, error: float, level: int = 0
    ) -> "BloomFilter":
        """Build a filter from a one-column table of ``count`` keys. Hash seeds differ by level."""
        optimal_bits = -max(count, 1) * math.log(error) / math.log(2) ** 2
        num_bytes = min(math.ceil(optimal_bits / _BITS_PER_BYTE), MAX_FILTER_BYTES)
        probes = min(
            max(round(num_bytes * _BITS_PER_BYTE / max(count, 1) * math.log(2)), 1), 64
        )
        byte, bit = _byte_and_bit(F.col("key"), F.col("probe"), num_bytes)
        pages = (
            keys.toDF("key")
            .withColumn("probe", F.explode(_probe_seeds(level, probes)))
            .groupBy(F.floor(byte / _PAGE_BYTES))
            .agg(F.bitmap_construct_agg(byte % _PAGE_BYTES * 8 + bit))
        )
        bits = bytearray(num_bytes + _PAGE_BYTES)
        for page, bitmap in pages.collect():
            bits[page * _PAGE_BYTES : (page + 1) * _PAGE_BYTES] = bitmap
        return cls(bytes(bits[:num_bytes]), probes, level)

    def might_contain(self, key: Column) -> Column:
        """Return whether ``key`` may be present. Its type must match that of the inserted keys."""

        def is_bit_set(seed: Column) -> Column:
            byte, bit = _byte_and_bit(key, seed, len(self.bits))
            stored_byte = F.substring(F.lit(self.bits), (byte + 1).cast("int"), 1)
            return F.getbit(F.ascii(stored_byte.cast("string")), bit.cast("int")) == 1

        return F.forall(_probe_seeds(self.level, self.probes), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter of member keys, then filters of each preceding level's false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, universe_size: int
    ) -> "Cascade":
        """Encode the distinct keys of ``members`` with no false positives over ``universe``.

        Both tables have one column, ``key``. ``universe`` may contain duplicates and is read once.
        ``universe_size`` is an upper bound on its key count, used to size the first level to yield
        fewer false positives than there are members. Only keys that pass it are shuffled.
        """
        count = members.count()
        if not count:
            return cls(())
        error = min(
            count / (math.sqrt(2) * max(universe_size, 1)), _DEEPER_LEVEL_ERROR_RATE
        )
        levels = [BloomFilter.build(members, count, error)]
        candidates = universe.filter(levels[0].might_contain(F.col("key"))).distinct()
        encoded = members
        false_positives = candidates.join(members, "key", "left_anti")
        with scratch_scope():
            while count := (
                false_positives := materialise(false_positives, "mistaken")
            ).count():
                levels.append(
                    BloomFilter.build(
                        false_positives, count, _DEEPER_LEVEL_ERROR_RATE, len(levels)
                    )
                )
                encoded, false_positives = false_positives, encoded.filter(
                    levels[-1].might_contain(F.col("key"))
                )
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether ``key`` is a member; exact for member keys and keys in the universe."""
        is_member = F.lit(False)
        for level in reversed(self.levels):
            is_member = level.might_contain(key) & ~is_member
        return is_member
