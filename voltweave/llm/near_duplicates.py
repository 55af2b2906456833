"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Every distinct shingle set is indexed under each (coordinate, value) pair of its signature. Two
documents that collide in at least T of K posting lists must share one of the K - T + 1 shortest
lists of each: their prefixes (Chaudhuri, Ganti and Kaushik, ICDE 2006). Only those lists are
merged, while the long ones are skipped and probed (Li, Lu and Lu, ICDE 2008).

Lists are merged in tiles of bounded size, which emit spanning edges rather than all pairs. The
first pass merges documents that share their longest list, block by block, which resolves most of
each near-duplicate group. The second pass covers every list that still contains several groups,
skipping only pairs already known to be connected. No posting list is truncated.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import matrix_to_lists, to_struct_array, to_lists
from voltweave.llm.grouping import connected_components, relabel
from voltweave.llm.joins import (
    join_with_bloom_filter,
    join_skewed_aggregate,
    unique_column_name,
)
from voltweave.llm.minhash import ShingleSets, SimilarityConfig, link_tile
from voltweave.llm.shuffles import eager_shuffle_cleanup
from voltweave.llm.words import make_text_udf
from voltweave.plans.workspace import materialise, materialise_result

# A tile holds two blocks. A document's weight is its shingle count plus a fixed overhead, which
# bounds both the memory use and the document count of a block.
BLOCK_WEIGHT = 1_000_000
_DOCUMENT_WEIGHT = 2_000


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, with_sets: bool
) -> DataFrame:
    """Replace ``text`` with its shingle count, fingerprint, signature and optional shingle set."""

    def sketch_batch(batch: pa.Array) -> pa.StructArray:
        sets = ShingleSets.of(batch, similarity.shingle_words)
        shingles = to_lists(sets.offsets, sets.values.view(np.int64))
        return to_struct_array(
            n_shingles=np.diff(sets.offsets),
            fingerprint=sets.fingerprints(),
            signature=matrix_to_lists(sets.signatures(similarity.coordinates)),
            **({"shingles": shingles} if with_sets else {}),
        )

    schema = "n_shingles long, fingerprint binary, signature array<long>"
    sketch_udf = make_text_udf(
        sketch_batch, schema + ", shingles array<long>" * with_sets
    )
    sketches = texts.withColumn("sketch", sketch_udf("text"))
    return sketches.select("*", "sketch.*").drop("text", "sketch")


def _version() -> Column:
    """Return a hash that distinguishes different texts with the same document id."""
    return F.hash("fingerprint")


def _compute_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the ``prefix`` of each set that shares enough posting lists to be a candidate.

    ``home`` is the smallest document id in the set's longest list. ``guest`` is the leader of its
    longest prefix list: a representative chosen pseudo-randomly by hash.
    """
    keys = F.explode("signature").alias("key")
    postings = sets.select("doc_id", _version().alias("version"), keys)
    list_stats = postings.groupBy("key").agg(
        F.count("*").alias("length"),
        F.min("doc_id").alias("first"),
        F.min_by("doc_id", F.xxhash64("key", "doc_id")).alias("leader"),
    )
    lists_by_length = F.sort_array(
        F.collect_list(F.struct("length", "key", "first", "leader"))
    )
    prefix = F.slice("lists", 1, F.size("lists") - similarity.min_collisions + 1)
    return (
        join_skewed_aggregate(postings, list_stats.filter("length > 1"), "key")
        .groupBy("doc_id", "version")
        .agg(lists_by_length.alias("lists"))
        .filter(F.size("lists") >= similarity.min_collisions)
        .select(
            "doc_id",
            "version",
            prefix["key"].alias("prefix"),
            F.element_at("lists", -1)["first"].alias("home"),
            F.element_at(prefix, -1)["leader"].alias("guest"),
        )
    )


def _assign_blocks(documents: DataFrame, block_weight: int) -> DataFrame:
    """Hash the documents of each ``home`` key into blocks of up to roughly ``block_weight``."""
    total_weight = F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT)
    block_counts = documents.groupBy("home").agg(
        F.ceil(total_weight / block_weight).alias("pieces")
    )
    joined = documents.join(
        materialise(block_counts.filter("pieces > 1"), "pieces"), "home", "left"
    )
    return joined.withColumn(
        "block", F.xxhash64("home", F.pmod(F.xxhash64("doc_id"), "pieces"))
    )


def _build_primary_tiles(candidates: DataFrame, block_weight: int) -> DataFrame:
    """Build one tile per block, adding its ``guest`` documents to connect a group's blocks."""
    member_id = F.explode(F.array("doc_id", "guest"))
    assignments = (
        _assign_blocks(candidates, block_weight)
        .select("block", member_id)
        .toDF("tile", "doc_id")
    )
    return assignments.distinct().join(
        candidates.withColumn("group", F.col("doc_id")), "doc_id"
    )


def _build_cross_group_tiles(
    candidates: DataFrame, groups: DataFrame, block_weight: int
) -> DataFrame:
    """Build tiles covering every pair of documents that share a posting list but not a group.

    Large groups get dedicated blocks, and each list is split into one entry per block. An entry
    with a document outside the list's main group is paired with every entry of that list. Entries
    entirely within the main group are never paired with each other.
    """
    grouped = candidates.join(
        groups.withColumnRenamed("member", "doc_id"), "doc_id", "left"
    )
    is_large_group = (
        F.col("size") * (F.col("n_shingles") + _DOCUMENT_WEIGHT) > block_weight / 2
    )
    blocking_key = F.when(is_large_group, F.xxhash64("group")).otherwise(F.col("home"))
    grouped = grouped.withColumns(
        {"home": blocking_key, "group": F.coalesce("group", "doc_id")}
    )
    entries = (
        _assign_blocks(grouped, block_weight)
        .select("block", "doc_id", "group", F.explode("prefix").alias("key"))
        .groupBy("key", "block")
        .agg(
            F.min("group").alias("low"),
            F.max("group").alias("high"),
            F.collect_list("doc_id").alias("seats"),
        )
    )
    entries = materialise(entries, "entries")
    is_single_group = F.col("low") == F.col("high")
    main_group = F.max(F.struct(is_single_group, F.size("seats"), "low"))["low"].alias(
        "main"
    )
    unresolved = entries.join(entries.groupBy("key").agg(main_group), "key")
    unresolved = unresolved.filter(~is_single_group | (F.col("low") != F.col("main")))
    other_entries = entries.select("key", "block", "seats").toDF(
        "key", "other_block", "other_seats"
    )
    tile_id = F.xxhash64(
        F.least("block", "other_block"), F.greatest("block", "other_block")
    )
    member_ids = F.array_distinct(
        F.flatten(F.collect_list(F.concat("seats", "other_seats")))
    )
    return (
        unresolved.join(other_entries, "key")
        .groupBy(tile_id.alias("tile"))
        .agg(member_ids.alias("seats"))
        .select("tile", F.explode("seats").alias("doc_id"))
        .join(grouped, "doc_id")
    )


def _merge_tile_groups(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Link similar documents within each tile and return the new label of each merged group."""
    grouped_tiles = tiles.select(
        "tile", "group", "prefix", "signature", "shingles"
    ).groupBy("tile")
    return connected_components(
        grouped_tiles.applyInArrow(
            lambda tile: link_tile(tile, similarity), "left long, right long"
        )
    )


def _assign_groups(
    texts: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    Identical sets are indexed once, under their smallest document id. Only candidates are re-read.
    """
    sketches = materialise(
        _compute_sketches(texts, similarity, with_sets=False), "sketches"
    )
    sets = sketches.filter("n_shingles > 0").groupBy("fingerprint")
    sets = sets.agg(
        F.min("doc_id").alias("doc_id"), F.any_value("signature").alias("signature")
    )
    sets = materialise(sets, "sets")
    candidate_texts = join_with_bloom_filter(
        texts, materialise(_compute_prefixes(sets, similarity), "prefixes"), ["doc_id"]
    )
    candidates = _compute_sketches(candidate_texts, similarity, with_sets=True).filter(
        F.col("version") == _version()
    )
    candidates = materialise(
        candidates.dropDuplicates(["doc_id", "version"]), "candidates"
    )

    first_pass = _merge_tile_groups(
        _build_primary_tiles(candidates, block_weight), similarity
    )
    second_pass = _merge_tile_groups(
        _build_cross_group_tiles(candidates, first_pass, block_weight), similarity
    )

    labels = sets.select("fingerprint", F.col("doc_id").alias("group"))
    labels = relabel(relabel(labels, "group", first_pass), "group", second_pass)
    component_id = F.coalesce("group", "doc_id")
    return sketches.join(labels, "fingerprint", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's integer ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Texts are processed in full and tokenised on ASCII whitespace, with A-Z lower-cased. Each
    connected component is labelled with its smallest id, and only that id is marked as kept.

    Texts that are null or have no words match nothing. Duplicate rows each produce an output row,
    and different texts with the same smallest key are treated as linked. Rows with a null key are
    excluded. No other column is read, and empty input returns no rows.
    """
    texts = docs.select(F.col(key).cast("long"), text).toDF("doc_id", "text")
    texts = texts.dropna(subset="doc_id")
    with eager_shuffle_cleanup(docs.sparkSession):
        return materialise_result(
            docs.sparkSession,
            lambda: _assign_groups(texts, similarity, block_weight),
            "components",
        )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Deduplicate to one unchanged row per component, by smallest key and then longest text.

    All rows with a null key are retained.
    """
    key_stats = near_duplicate_groups(docs, similarity, key, text).groupBy("doc_id")
    key_stats = key_stats.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_keys = materialise(key_stats.filter("NOT kept OR rows > 1"), "doubtful")
    unique_docs = join_with_bloom_filter(
        docs, duplicate_keys.select("doc_id").toDF(key), [key], "left_anti"
    )
    keys_to_deduplicate = duplicate_keys.filter("kept").select("doc_id").toDF(key)
    if keys_to_deduplicate.isEmpty():
        return unique_docs
    row_col = unique_column_name(docs, "row")
    longest_row = F.max_by(F.struct("*"), F.struct(F.length(text), text)).alias(row_col)
    deduplicated = (
        join_with_bloom_filter(docs, keys_to_deduplicate, [key])
        .groupBy(key)
        .agg(longest_row)
    )
    return unique_docs.union(deduplicated.select(f"{row_col}.*"))
