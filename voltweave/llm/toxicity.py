"""Score toxicity using weak supervision.

1. Mine lexicons from the labelled documents. These act as voters (labelling functions) alongside
   static word lists and patterns.
2. Count the vote patterns across all documents and fit a generative label model on the counts to
   estimate voter accuracies and correlations.
3. Label all documents with the model's posterior and mine a second, richer lexicon. Train a linear
   classifier on the posteriors of a sample, with features from this lexicon and the static lists
   and patterns. Only the classifier is used for scoring.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import lengths_to_offsets
from voltweave.llm.joins import join_with_bloom_filter
from voltweave.llm.label_model import LabelModel
from voltweave.llm.lexicons import (
    GRADE_THRESHOLDS,
    GradedLexicon,
    minhash_signature,
    count_matched_words,
    mine_lexicon,
    find_canonical_ids,
    deduplicate_sample,
)
from voltweave.llm.linear import (
    SPARSE_ROW_SCHEMA,
    LinearModel,
    SparseRows,
    fit_logistic,
    sigmoid,
)
from voltweave.llm.shuffles import eager_shuffle_cleanup
from voltweave.llm.voters import (
    STATIC_ABUSE_VOTERS,
    POLARITIES,
    Voters,
    find_abusive_word_positions,
    count_pattern_matches,
)
from voltweave.llm.words import Words, make_text_udf
from voltweave.plans.workspace import materialise, materialise_result, scratch_scope

_POOLED_FEATURE_COUNT = 2 * len(GRADE_THRESHOLDS) + len(STATIC_ABUSE_VOTERS)
_TERM_SCALE = 0.25
_VOTER_BITS = 1 << np.arange(len(POLARITIES))


def extract_lexicon_features(texts: pa.Array, lexicon: GradedLexicon) -> SparseRows:
    """Return each text's hit count and density features per grade, followed by per-term features.

    Static list and pattern hits count towards every grade, so they carry weight even if absent from
    the training data. Each list and pattern also has its own feature, so a misleading one can be
    down-weighted.
    """
    words = Words.folded(texts)
    hits = lexicon.hits(words)
    wordlist_hits = find_abusive_word_positions(words)
    pattern_counts = count_pattern_matches(texts)
    pooled = []
    for grade in range(len(GRADE_THRESHOLDS)):
        grade_hits = hits.places[lexicon.grades[hits.terms] > grade]
        hit_counts = count_matched_words(
            words, np.concatenate([grade_hits, *wordlist_hits])
        ) + sum(pattern_counts)
        pooled += [
            np.log1p(hit_counts),
            np.minimum(100 * hit_counts / np.maximum(words.counts, 1), 2),
        ]
    static_counts = [
        *(count_matched_words(words, positions) for positions in wordlist_hits),
        *pattern_counts,
    ]
    pooled = np.column_stack(
        [*pooled, *(_TERM_SCALE * np.log1p(counts) for counts in static_counts)]
    )
    num_features = _POOLED_FEATURE_COUNT + len(lexicon.vocabulary)
    text_idx = np.searchsorted(words.offsets, hits.places, "right") - 1
    flat_idx, term_counts = np.unique(
        text_idx * num_features + _POOLED_FEATURE_COUNT + hits.terms, return_counts=True
    )
    rows, columns = map(
        np.concatenate, zip(np.nonzero(pooled), np.divmod(flat_idx, num_features))
    )
    values = np.concatenate((pooled[pooled != 0], _TERM_SCALE * np.log1p(term_counts)))
    order = np.argsort(rows, kind="stable")
    offsets = lengths_to_offsets(np.bincount(rows, minlength=len(texts)))
    return SparseRows(offsets, columns[order], values[order])


@dataclass(frozen=True)
class ToxicityModel:
    label_model: LabelModel
    lexicon: GradedLexicon
    classifier: LinearModel

    def voter_accuracies(self) -> dict[str, float]:
        return dict(zip(POLARITIES, self.label_model.accuracies().tolist()))

    def score(self, texts: pa.Array) -> pa.Array:
        margins = self.classifier.margins(extract_lexicon_features(texts, self.lexicon))
        return pa.array(sigmoid(margins[:, 0]))


def _sample_texts(
    texts: DataFrame, doc_labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample up to about ``sample_size`` rows of a materialised table and join their texts."""
    sampled = doc_labels.filter(
        F.pmod(F.xxhash64("doc_id"), max(doc_labels.count(), 1)) < sample_size
    )
    return materialise_result(
        texts.sparkSession,
        lambda: deduplicate_sample(
            materialise(join_with_bloom_filter(texts, sampled, ["doc_id"]), "drawn")
        ),
        "sample",
    )


def _fit_label_model(doc_votes: DataFrame) -> LabelModel:
    """Fit on vote pattern counts: at most three rows per voter subset, at any corpus size."""
    patterns = doc_votes.groupBy("votes", "label").count().toArrow()
    patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
    votes, labels, counts = (column.to_numpy() for column in patterns.columns)
    polarities = np.array(list(POLARITIES.values()))
    return LabelModel.fit(votes[:, None] & _VOTER_BITS > 0, counts, labels, polarities)


def _mine_lexicon(texts: DataFrame, soft_labels: DataFrame) -> GradedLexicon:
    """Mine a lexicon from deduplicated texts. Only positive or duplicated texts are shuffled."""
    hashed = texts.withColumn("ticket", F.xxhash64("text"))
    signatures = hashed.select(
        "doc_id", "ticket", minhash_signature("text").alias("signature")
    )
    signatures = materialise(signatures, "signatures")
    positive_or_duplicate = (
        signatures.join(soft_labels, "doc_id")
        .groupBy("ticket")
        .agg((F.max("belief") >= 0.5).alias("positive"), F.count("*").alias("copies"))
        .join(
            find_canonical_ids(signatures).withColumn("original", F.lit(True)),
            "ticket",
            "left",
        )
        .filter(F.col("positive") | (F.col("copies") > 1) | F.col("original").isNull())
    )
    positive_or_duplicate = materialise(positive_or_duplicate, "special")
    unique_negatives = join_with_bloom_filter(
        hashed, positive_or_duplicate.select("ticket"), ["ticket"], "left_anti"
    )
    canonical = join_with_bloom_filter(
        hashed, positive_or_duplicate.filter("original"), ["ticket"]
    ).dropDuplicates(["ticket"])
    return mine_lexicon(
        canonical.select("text", "positive").union(
            unique_negatives.select("text", F.lit(False))
        )
    )


def _train(texts: DataFrame, labels: DataFrame, sample_size: int) -> ToxicityModel:
    with scratch_scope():
        labelled = _sample_texts(texts, labels, sample_size)
        voters = Voters(
            mine_lexicon(labelled.withColumn("positive", F.col("label") > 0.5))
        )
    vote_udf = make_text_udf(
        lambda block: pa.array(voters.vote(block) @ _VOTER_BITS), "long"
    )
    doc_votes = texts.select("doc_id", vote_udf("text").alias("votes")).distinct()
    doc_votes = materialise(doc_votes.join(labels, "doc_id", "left"), "votes")
    label_model = _fit_label_model(doc_votes)

    @F.arrow_udf("double")
    def posterior(votes: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(votes.to_numpy()[:, None] & _VOTER_BITS > 0)
        )

    soft_labels = doc_votes.select(
        "doc_id", F.coalesce("label", posterior("votes")).alias("belief")
    )
    soft_labels = materialise(soft_labels, "beliefs")
    with scratch_scope():
        lexicon = _mine_lexicon(texts, soft_labels)
    sample = _sample_texts(texts, soft_labels, sample_size)
    features_udf = make_text_udf(
        lambda block: extract_lexicon_features(block, lexicon).to_arrow(),
        SPARSE_ROW_SCHEMA,
    )
    examples = sample.withColumn("features", features_udf("text")).select(
        "ticket", F.array("belief").alias("targets"), "features.*"
    )
    num_features = _POOLED_FEATURE_COUNT + len(lexicon.vocabulary)
    classifier = fit_logistic(
        materialise(examples, "examples"), num_features, 1, 8, rate=0.5
    )
    return ToxicityModel(label_model, lexicon, classifier)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    key_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_size: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, given 0/1 ``labels`` for a possibly empty subset.

    The label model and the scoring lexicon are fitted on all documents. The voters' lexicon and the
    classifier's weights are each fitted on up to about ``sample_size`` documents. Rows with a null
    key are ignored, null labels are treated as missing, and conflicting labels resolve to 1.
    """
    texts = (
        docs.select(key_col, text_col).toDF("doc_id", "text").dropna(subset="doc_id")
    )
    valid_labels = (
        labels.select(key_col, F.col(label_col).cast("double"))
        .toDF("doc_id", "label")
        .dropna()
    )
    with eager_shuffle_cleanup(docs.sparkSession), scratch_scope():
        valid_labels = materialise(
            valid_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
        )
        return _train(texts, valid_labels, sample_size)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or overwrite ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5).

    The score depends only on the full text. Null or empty texts score the same as any text with no
    matching terms. Returns one row per input row, including duplicates, without a shuffle.
    """
    scored = docs.withColumn("score", make_text_udf(model.score, "double")(text_col))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
