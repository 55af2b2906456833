"""Join a fact table to a lookup table of any size that has one row per key."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.operators.skew import SEGMENTS_PER_TASK, find_hot_key_hashes
from voltweave.plans.inspection import fits_broadcast
from voltweave.plans.workspace import materialise_if_needed
from voltweave.session import get_shuffle_partitions

MAX_SALTS = 4096
# Streams cannot be sampled, so every key gets this many salts unless hot keys are annotated.
DEFAULT_SALTS = 16

_HOT_KEYS_METADATA_KEY = "heavy_digests"


def annotate_hot_keys(
    lookup_df: DataFrame, key: str, history_df: DataFrame
) -> DataFrame:
    """Record the hot keys of ``history_df`` in the metadata of the lookup's key column.

    A shuffle join between a stream and the lookup then salts only these keys.
    """
    return lookup_df.withMetadata(
        key, {_HOT_KEYS_METADATA_KEY: find_hot_key_hashes(history_df, [key])}
    )


def _salt_hot_keys(
    fact_df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Salt the fact rows of hot keys and replicate their lookup rows for each salt."""
    if fact_df.isStreaming:
        hot_key_hashes = lookup_df.schema[key].metadata.get(_HOT_KEYS_METADATA_KEY)
    else:
        fact_df = materialise_if_needed(fact_df, "facts")
        hot_key_hashes = find_hot_key_hashes(fact_df, [key])
    if hot_key_hashes is None:
        num_salts = F.lit(DEFAULT_SALTS)
    else:
        salts_per_hot_key = min(
            SEGMENTS_PER_TASK * get_shuffle_partitions(fact_df.sparkSession), MAX_SALTS
        )
        num_salts = F.when(
            F.xxhash64(key).isin(hot_key_hashes), salts_per_hot_key
        ).otherwise(1)
    # Hashing keeps salts stable across task retries; the partition ID spreads exact duplicates.
    row_hash = F.xxhash64(F.spark_partition_id(), *fact_df.columns)
    return (
        fact_df.withColumn("_salt", F.pmod(row_hash, num_salts).cast("int")),
        lookup_df.withColumn(
            "_lookup_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
        ),
    )


def _join_condition(key: str, match_nulls: bool) -> Column:
    left, right = F.col(key), F.col("_lookup_key")
    return left.eqNullSafe(right) if match_nulls else left == right


def join_lookup(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    match_nulls: bool = False,
) -> DataFrame:
    """Join a batch or streaming ``fact_df`` to ``lookup_df``; ``how`` is inner or left.

    Per-node tables grow with the grid, so ``lookup_df`` is broadcast only after a size check.
    A derived lookup whose estimate is too large is materialised to get its actual size.
    Above the broadcast threshold, this falls back to a shuffle join with hot keys salted.
    """
    condition = _join_condition(key, match_nulls)
    if fits_broadcast(lookup_df) or fits_broadcast(
        lookup_df := materialise_if_needed(lookup_df, "lookup")
    ):
        lookup_df = F.broadcast(lookup_df)
    else:
        fact_df, lookup_df = _salt_hot_keys(fact_df, lookup_df, key)
        condition &= F.col("_salt") == F.col("_lookup_salt")
    joined_df = fact_df.join(
        lookup_df.withColumnRenamed(key, "_lookup_key"), condition, how
    )
    return joined_df.drop("_lookup_key", "_salt", "_lookup_salt")
