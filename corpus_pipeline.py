"""Five-stage pipeline that turns raw documents into sharded training data.

Each stage takes the Spark session, the previous stage's output, and the data directory.
Its output is written to Parquet before the next stage starts, so executor loss never forces a
completed stage to be recomputed.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from voltweave.llm import decontamination, language, mixing, near_duplicates, sharding
from voltweave.llm.queries import NUM_SHARDS, read_corpus_table
from voltweave.plans.workspace import materialise_result


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return language.filter_by_language(docs, language.train_language_model(docs))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (five-word shingle similarity >= 80%)."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that copy, quote or paraphrase a benchmark item."""
    return decontamination.drop_contaminated_documents(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Rebalance the corpus by downsampling large sources and upsampling small ones."""
    return mixing.mix_sources(docs).select(docs.columns)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a slot and a shard, then repartition by shard."""
    return sharding.repartition_by_shard(sharding.assign_shards(docs, NUM_SHARDS))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_by_temperature),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise_result(spark, partial(stage, spark, docs, sf_dir), name)
    return docs
