"""Detect hot keys and compute range boundaries that split them across tasks.

Like Spark's range partitioner, this uses a sample of bounded size. The sample only affects how
work is distributed across tasks; results do not depend on the boundaries chosen.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from voltweave.session import get_shuffle_partitions

SEGMENTS_PER_TASK = 4
MAX_SEGMENTS = 20_000
SAMPLES_PER_SEGMENT = 20

_HOT_KEY_SAMPLE_THRESHOLD = 2 * SAMPLES_PER_SEGMENT
_BOUNDARY_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class Segments:
    """Expressions that split hot keys into contiguous ranges of roughly equal size."""

    is_heavy: Column
    number: Column


def _bounded_sample(df: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform sample of about ``sample_size`` rows, or all rows if there are fewer."""
    return df.sample(fraction=sample_size / max(df.count(), sample_size), seed=0)


def _sample_for_boundaries(df: DataFrame) -> DataFrame:
    num_segments = min(
        SEGMENTS_PER_TASK * get_shuffle_partitions(df.sparkSession), MAX_SEGMENTS
    )
    return _bounded_sample(df, num_segments * SAMPLES_PER_SEGMENT)


def find_hot_key_hashes(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the ``xxhash64`` of each key estimated to exceed half the average rows per task."""
    sample_df = _sample_for_boundaries(df.select(F.xxhash64(*key).alias("digest")))
    hot_keys_df = (
        sample_df.groupBy("digest")
        .count()
        .filter(F.col("count") >= _HOT_KEY_SAMPLE_THRESHOLD)
    )
    return [row.digest for row in hot_keys_df.collect()]


def search_sorted(boundaries: Column, num_boundaries: int, value: Column) -> Column:
    """Count the boundaries less than or equal to ``value`` using binary search."""
    strides = [1 << bit for bit in reversed(range(num_boundaries.bit_length()))]

    def advance(rank: Column, stride: Column) -> Column:
        next_rank = rank + stride
        return F.when(
            F.try_element_at(boundaries, next_rank) <= value, next_rank
        ).otherwise(rank)

    return F.aggregate(F.lit(strides), F.lit(0), advance)


def segment_hot_keys(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> Segments:
    """Split hot keys into ranges by ``order``; assign all other keys to segment -1.

    Within a key, segment numbers are non-decreasing in ``order``. Boundaries are sampled from the
    data and use all sort columns, so a sub-second burst is split as evenly as steady traffic.
    The sample size bounds the number of segments, regardless of the size of ``df``.
    """
    key_hash = F.xxhash64(*key)
    sort_key = F.struct(key_hash.alias("digest"), *order)
    sample_df = _sample_for_boundaries(df.select(sort_key.alias("position")))
    evenly_spaced = F.filter(
        "seen", lambda _, index: (index + 1) % SAMPLES_PER_SEGMENT == 0
    )
    boundaries = (
        sample_df.groupBy(F.col("position.digest").alias("digest"))
        .agg(F.sort_array(F.collect_list("position")).alias("seen"))
        .filter(F.size("seen") >= _HOT_KEY_SAMPLE_THRESHOLD)
        .select("digest", F.posexplode(evenly_spaced).alias("place", "cut"))
        .select(
            "digest", "place", F.to_json("cut", _BOUNDARY_FORMAT_OPTIONS).alias("cut")
        )
        .collect()
    )
    if not boundaries:
        return Segments(is_heavy=F.lit(False), number=F.lit(-1))

    boundaries_json = "[" + ",".join(row.cut for row in sorted(boundaries)) + "]"
    boundaries_schema = ArrayType(sample_df.schema["position"].dataType)
    rank = search_sorted(
        F.from_json(
            F.lit(boundaries_json), boundaries_schema, _BOUNDARY_FORMAT_OPTIONS
        ),
        len(boundaries),
        sort_key,
    )
    is_hot_key = key_hash.isin(sorted({row.digest for row in boundaries}))
    return Segments(is_heavy=is_hot_key, number=F.when(is_hot_key, rank).otherwise(-1))
