"""Join helpers that reduce shuffling of wide rows and handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.llm.bloom import BloomFilter
from voltweave.plans.barrier import with_pushdown_barrier


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_skewed_aggregate(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to its own per-key aggregate, where the join key may be heavily skewed.

    Adaptive query execution only splits a skewed partition if neither side is aggregated in the
    join's stage. Passing the key through a generator forces the aggregate into a separate stage.
    """
    return df.join(agg_df.withColumn(key, with_pushdown_barrier(F.col(key))), key, how)


def join_with_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a materialised ``lookup_df``; ``how`` is inner, left or left_anti.

    A Bloom filter on the first join key restricts the join to likely matches. The filter's size is
    bounded, so a very large ``lookup_df`` only raises the false positive rate. The columns of
    ``df`` come first in the result.
    """
    bloom_filter = BloomFilter.build(
        lookup_df.select(keys[0]), lookup_df.count(), error=0.02
    )
    might_match = bloom_filter.might_contain(
        F.col(keys[0]).cast(lookup_df.schema[keys[0]].dataType)
    )
    key_aliases = {
        key: unique_column_name(df, f"found_{index}") for index, key in enumerate(keys)
    }
    conditions = [F.col(key) == F.col(alias) for key, alias in key_aliases.items()]
    joined = df.filter(might_match).join(
        lookup_df.withColumnsRenamed(key_aliases), conditions, how
    )
    joined = joined.drop(*key_aliases.values())
    if how == "inner":
        return joined
    null_columns = [
        F.lit(None).cast(field.dataType) for field in joined.schema[len(df.columns) :]
    ]
    return joined.union(df.filter(~might_match).select("*", *null_columns))
