"""Predefined corpus queries. Each applies one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voltweave.llm import (
    decontamination,
    language,
    mixing,
    near_duplicates,
    privacy,
    repeats,
    sharding,
    toxicity,
    url_filter,
)
from voltweave.llm.identifiers import IDENTIFIERS
from voltweave.llm.minhash import SimilarityConfig
from voltweave.llm.neighbours import VectorIndex
from voltweave.sources.tables import create_single_row_df

NUM_SHARDS = 64

# Each URL rule is a (verdict, host, path) tuple.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Return a predicate for a deterministic 20% holdout, whose labels must not be trained on."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the five nearest to each one whose ID is divisible by 50."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 50 == 0), k=5
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = language.train_language_model(docs.filter(~held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "lang_pred",
        "score",
        "runner_up",
        "ambiguous",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaked benchmark items and its maximum coverage of any one item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    leaks = decontamination.find_leaks(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        F.sort_array(F.collect_list("item_id")).alias("item_ids"),
        F.max("coverage").alias("coverage"),
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity with a model trained without the holdout labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out())
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose sets of three-word shingles are at least 85% similar."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(
        docs, SimilarityConfig(shingle_words=3, percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words shared across documents and remove later copies."""
    deduplicated = repeats.remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id",
        (F.col("repeated_words") > 0).alias("has_repeats"),
        "n_words",
        "repeated_words",
        "removed_words",
        "repeated_spans",
        "removed_spans",
        "clean_text",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the corpus into a training mix of the same size with more balanced sources."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page according to the longest rule matching its URL."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        create_single_row_df(spark)
        .select(F.inline(rule_array))
        .toDF("verdict", "host", "path")
    )
    verdicts = url_filter.apply_url_rules(
        read_corpus_table(spark, data_dir, "pages"), rules
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask personal identifiers, and terms that could reveal them, in every document."""

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kind_names = [kind.name for kind in IDENTIFIERS]
    return privacy.sanitise(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans_by_kind(name)).cast("long").alias(f"n_{name}")
            for name in kind_names
        ),
        F.sha2(format_spans(filter_spans_by_kind(*kind_names)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.size(filter_spans_by_kind(privacy.TERM_KIND)).cast("long").alias("n_terms"),
        "sanitised_text",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a shard and repartition by shard."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return sharding.repartition_by_shard(sharding.assign_shards(docs, NUM_SHARDS))
