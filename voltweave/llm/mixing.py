"""Temperature-based sampling of the sources in a corpus.

A source's weight is its share of all tokens raised to an exponent, then normalised. Exponent 1
preserves the original distribution, and 0 weights all sources equally.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voltweave.llm.words import word_count
from voltweave.operators.lookup import join_lookup
from voltweave.plans.workspace import materialise, materialise_result

# Maps a source size in tokens to the number of sources of that size.
SizeCounts = Mapping[int, int]

_SCHEDULE_COLUMNS = ("epoch", "position", "weight", "exponent")


@dataclass(frozen=True)
class MixTarget:
    """Entropy target, repetition limit and token budget for a mix.

    ``entropy_bits`` is the minimum entropy of the source weights. If it is None, ``flattening``
    interpolates the target between the corpus's original entropy and that of uniform weights.
    ``max_epochs`` limits how often a source is repeated, and takes precedence over the entropy.
    ``budget`` is the size of the mix as a multiple of the corpus's token count.
    """

    entropy_bits: float | None = None
    flattening: float = 0.75
    max_epochs: float = 4.0
    budget: float = 1.0

    def __post_init__(self):
        if not 0 < self.budget <= self.max_epochs:
            raise ValueError("the budget must be positive and cannot exceed max_epochs")


def compute_source_weights(exponent: float, sizes: SizeCounts) -> dict[int, float]:
    """Return the normalised weight of a single source of each size."""
    total = math.fsum(count * size**exponent for size, count in sizes.items())
    return {size: size**exponent / total for size in sizes}


def compute_entropy(exponent: float, sizes: SizeCounts) -> float:
    weights = compute_source_weights(exponent, sizes)
    return -math.fsum(
        sizes[size] * weight * math.log2(weight) for size, weight in weights.items()
    )


def _bisect(predicate: Callable[[float], bool], safe: float, wanted: float) -> float:
    """Bisect from ``safe`` to find the value closest to ``wanted`` that satisfies ``predicate``."""
    if predicate(wanted):
        return wanted
    for _ in range(50):
        midpoint = (safe + wanted) / 2
        safe, wanted = (midpoint, wanted) if predicate(midpoint) else (safe, midpoint)
    return safe


def choose_exponent(sizes: SizeCounts, target: MixTarget) -> float:
    """Return the largest exponent meeting the entropy target, raised if ``max_epochs`` requires.

    Entropy and repetition both fall as the exponent rises, and the smallest source repeats most.
    """
    if not sizes:
        return 1.0
    min_entropy = target.entropy_bits
    if min_entropy is None:
        corpus_entropy = compute_entropy(1.0, sizes)
        uniform_entropy = compute_entropy(0.0, sizes)
        min_entropy = corpus_entropy + target.flattening * (
            uniform_entropy - corpus_entropy
        )
    token_budget = target.budget * sum(size * n for size, n in sizes.items())
    min_size = min(sizes)

    def is_within_max_epochs(exponent: float) -> bool:
        return (
            token_budget * compute_source_weights(exponent, sizes)[min_size]
            <= target.max_epochs * min_size
        )

    return max(
        _bisect(
            lambda exponent: compute_entropy(exponent, sizes) >= min_entropy,
            safe=0.0,
            wanted=1.0,
        ),
        _bisect(is_within_max_epochs, safe=1.0, wanted=0.0),
    )


def plan_sources(token_counts: DataFrame, target: MixTarget = MixTarget()) -> DataFrame:
    """Return each source's document and token counts, weight and budget from (source, tokens) rows.

    Only the distinct source sizes are collected to the driver. There are fewer than
    sqrt(2 * total tokens) of them, regardless of the number of sources.
    """
    totals = token_counts.groupBy("source").agg(
        F.count("*").alias("documents"), F.sum("tokens").alias("source_tokens")
    )
    sources = materialise(totals, "sources")
    sizes = dict(sources.groupBy("source_tokens").count().collect())
    exponent = choose_exponent(sizes, target)
    normaliser = math.fsum(count * size**exponent for size, count in sizes.items())
    token_budget = target.budget * sum(size * count for size, count in sizes.items())
    weight = F.try_divide(F.pow("source_tokens", exponent), F.lit(normaliser))
    budget = F.round(weight * token_budget).cast("long")
    return sources.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def _shuffled_token_offset(partition_cols: list[str], id_col: str, seed: int) -> Column:
    """Return a row's token offset in its window partition, which is reshuffled for each epoch."""
    window = Window.partitionBy(*partition_cols).orderBy(
        F.xxhash64(F.lit(seed), *partition_cols, id_col), id_col
    )
    return F.sum("tokens").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("tokens")


def _build_schedule(token_counts: DataFrame, target: MixTarget, seed: int) -> DataFrame:
    """Return one row for each time a document is sampled.

    A source of n documents is hashed into √n blocks. Each epoch permutes the blocks and the
    documents within each block, so no sort exceeds about √n rows, even for the largest source.
    """
    documents = token_counts.groupBy("id", "source").agg(
        F.sum("tokens").alias("tokens")
    )
    documents = materialise(documents.filter(F.col("tokens") > 0), "documents")
    planned_docs = join_lookup(
        documents, plan_sources(documents, target), "source", match_nulls=True
    )
    planned_docs = planned_docs.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "id"), F.ceil(F.sqrt("documents")))
    )
    last_epoch = F.floor(F.col("budget") / F.col("source_tokens")).cast("int")
    epoch_start = F.col("epoch") * F.col("source_tokens")
    blocks = (
        planned_docs.groupBy("source", "block", "source_tokens", "budget")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn(
            "start",
            epoch_start + _shuffled_token_offset(["source", "epoch"], "block", seed),
        )
        .filter(F.col("start") < F.col("budget"))
        .select(F.struct("source", "block").alias("home"), "epoch", "start")
    )
    midpoint = (
        F.col("start")
        + _shuffled_token_offset(["home", "epoch"], "id", seed)
        + F.col("tokens") / 2
    )
    return (
        planned_docs.withColumn("home", F.struct("source", "block"))
        .join(blocks, "home")
        .withColumn("position", midpoint / F.col("budget"))
        .filter(F.col("position") < 1)
        .select("id", "source", *_SCHEDULE_COLUMNS)
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget = MixTarget(),
    tokens: Column | None = None,
    key: str = "doc_id",
    source: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Resample ``docs`` to the target mix, returning each row zero or more times.

    Each source is read in shuffled epochs until its token budget is met to within half a
    document. The added columns, which replace any of the same name, are the sample's ``epoch``,
    its ``position`` between 0 and 1, the source's ``weight`` and the ``exponent``. When sorted by
    position, sources are interleaved throughout in proportion to their weights.

    ``tokens`` is a row's token count, by default the word count of ``text``; documents without
    tokens are never sampled. Null sources and keys are treated as ordinary values. Rows with the
    same source and key are sampled together as one document. Empty input returns an empty mix.
    """
    token_count = word_count("text") if tokens is None else tokens.cast("long")
    token_counts = docs.select(key, source, token_count).toDF("id", "source", "tokens")
    schedule = materialise_result(
        docs.sparkSession, lambda: _build_schedule(token_counts, target, seed), "draws"
    )
    join_condition = docs[key].eqNullSafe(schedule["id"]) & docs[source].eqNullSafe(
        schedule["source"]
    )
    return (
        docs.drop(*_SCHEDULE_COLUMNS)
        .join(schedule, join_condition)
        .drop(schedule["id"], schedule["source"])
    )
