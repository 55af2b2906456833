"""Language identification using error-correcting output codes.

Each language has a binary codeword, and one n-gram classifier predicts each bit (Dietterich and
Bakiri, JAIR 1995). Decoding picks the language whose codeword has the lowest loss, weighting each
bit by its classifier's accuracy on that language (Escalera, Pujol and Radeva, TPAMI 2010).
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltweave.llm.arrays import (
    matrix_from_lists,
    matrix_to_lists,
    run_offsets,
    to_struct_array,
)
from voltweave.llm.linear import (
    SPARSE_ROW_SCHEMA,
    LinearModel,
    SparseRows,
    fit_logistic,
    in_sample,
)
from voltweave.llm.words import normalise_to_bytes, sliding_integer_view, make_text_udf
from voltweave.plans.workspace import materialise, scratch_scope

UNDETERMINED = "und"
MAX_LANGUAGES = 1000

_BUCKET_BITS = 17
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_EXHAUSTIVE_CODE_LANGUAGES = 6
# Training texts are augmented with excerpts of these lengths to improve accuracy on short texts.
_EXCERPT_LENGTHS = (8, 20, 60)
_PREDICTION_SCHEMA = (
    "struct<lang_pred:string,score:double,runner_up:string,ambiguous:boolean>"
)


def _min_hamming_distance(codewords: np.ndarray) -> int:
    distances = (codewords.shape[1] - codewords @ codewords.T) // 2
    return int(
        distances[np.triu_indices(len(codewords), 1)].min(initial=codewords.shape[1])
    )


def design_codewords(num_languages: int) -> np.ndarray:
    """Return one +1/-1 codeword per language, well separated in Hamming distance.

    Small language sets use an exhaustive code with one bit per binary split. Larger sets use the
    best of several random codes of 10 * log2(num_languages) bits.
    """
    if num_languages <= _MAX_EXHAUSTIVE_CODE_LANGUAGES:
        splits = np.arange(1, max(2 ** (num_languages - 1), 2))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    balanced_bits = np.tile(
        np.arange(num_languages)[:, None] % 2, math.ceil(10 * math.log2(num_languages))
    )
    rng = np.random.default_rng(0)
    return max(
        (rng.permuted(2 * balanced_bits - 1, axis=0) for _ in range(64)),
        key=_min_hamming_distance,
    )


def extract_ngram_features(texts: pa.Array) -> SparseRows:
    """Return each full text's hashed byte n-gram counts, square-rooted and L2-normalised."""
    data, text_starts = normalise_to_bytes(texts)
    data[(data >= ord("0")) & (data <= ord("9"))] = ord(" ")
    # A text's n-grams start at its leading space and never extend past its trailing space.
    padded_starts = text_starts - 1
    row_keys = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _BUCKET_BITS, np.diff(padded_starts)
    )
    ngrams = sliding_integer_view(data, 4)[: len(row_keys)].copy()
    is_valid = ngrams & 0xFFFF != 0x2020
    keys = []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        if length > 2:
            is_valid[np.maximum(padded_starts[1:] - (length - 2), 0)] = False
        hashes = (
            (ngrams & np.uint32(256**length - 1)) + np.uint32(length)
        ) * _HASH_MULTIPLIER
        keys.append((row_keys | hashes >> (32 - _BUCKET_BITS))[is_valid])
    keys = np.concatenate(keys)
    keys.sort()
    runs = run_offsets(keys)
    unique_keys = keys[runs[:-1]]
    offsets = np.searchsorted(
        unique_keys, np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    )
    totals = np.repeat(np.diff(runs[offsets]).astype(np.float32), np.diff(offsets))
    frequencies = np.diff(runs).astype(np.float32) / totals
    return SparseRows(
        offsets, unique_keys & ((1 << _BUCKET_BITS) - 1), np.sqrt(frequencies)
    )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language identification model.

    ``codewords`` and ``bit_weights`` have one row per language and one column per classifier.
    """

    languages: tuple[str, ...]
    codewords: np.ndarray
    bit_weights: np.ndarray
    classifiers: LinearModel

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert classifier margins to per-language probabilities.

        The losses are scaled so that the gap between two neighbouring codewords is the mean
        log-odds of the bits in which they differ.
        """
        pos_weights, neg_weights = (
            self.bit_weights * (self.codewords == bit) for bit in (1, -1)
        )
        losses = (
            np.logaddexp(0, -margins) @ pos_weights.T
            + np.logaddexp(0, margins) @ neg_weights.T
        )
        losses *= self.codewords.shape[1] / _min_hamming_distance(self.codewords)
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def predict(self, texts: pa.Array, min_score_gap: float) -> pa.StructArray:
        # Pad with two zero columns so that top-2 selection works with fewer than two languages.
        probs = np.zeros((len(texts), len(self.languages) + 2))
        has_letters = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        scorable = has_letters.to_numpy(zero_copy_only=False) & bool(self.languages)
        if scorable.any():
            probs[scorable, :-2] = self.decode(
                self.classifiers.margins(extract_ngram_features(texts))[scorable]
            )
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best, second = np.take_along_axis(probs, top_indices, axis=1).T
        labels = pa.array([*self.languages, None, None], pa.string())
        return to_struct_array(
            lang_pred=labels.take(
                pa.array(top_indices[:, 0], mask=~scorable)
            ).fill_null(UNDETERMINED),
            score=best,
            runner_up=labels.take(pa.array(top_indices[:, 1], mask=~scorable)),
            ambiguous=~scorable | (best - second < min_score_gap),
        )


def _with_excerpts(text: Column) -> Column:
    def extract_excerpt(length: int) -> Column:
        num_positions = F.greatest(F.length(text) - length, F.lit(1))
        start = 1 + F.pmod(F.xxhash64(F.lit(length), text), num_positions)
        return F.substring(text, start.cast("int"), length)

    return F.array(text, *map(extract_excerpt, _EXCERPT_LENGTHS))


def _sample_training_examples(
    labelled_df: DataFrame,
    counts: dict[str, int],
    codewords: np.ndarray,
    sample_size: int,
) -> DataFrame:
    """Sample each language in proportion to the square root of its row count.

    This keeps rare languages represented in the training set.
    """
    scale = sample_size / sum(math.sqrt(count) for count in counts.values())
    rates = F.lit([scale / math.sqrt(count) for count in counts.values()])
    bits = F.from_json(
        F.lit(str((codewords > 0).astype(float).tolist())), "array<array<float>>"
    )
    language_index = (
        F.array_position(F.lit(list(counts)), F.col("language")) - 1
    ).cast("int")
    features_udf = make_text_udf(
        lambda texts: extract_ngram_features(texts).to_arrow(), SPARSE_ROW_SCHEMA
    )
    return (
        labelled_df.withColumn("language", language_index)
        .filter(in_sample("text", F.get(rates, "language")))
        .distinct()
        .select("language", F.explode(_with_excerpts(F.col("text"))).alias("text"))
        .filter(F.col("text").rlike(r"\p{L}"))
        .withColumns(
            {"ticket": F.xxhash64("language", "text"), "features": features_udf("text")}
        )
        .select(
            "language", "ticket", F.get(bits, "language").alias("targets"), "features.*"
        )
    )


def _compute_bit_weights(
    examples: DataFrame, classifiers: LinearModel, num_languages: int
) -> np.ndarray:
    """Return each classifier's accuracy on each language, normalised within the language."""

    def evaluate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in pa.Table.from_batches([batch]).to_batches(max_chunksize=512):
                predicted = classifiers.margins(SparseRows.from_arrow(block)) > 0
                correct = (
                    predicted == (matrix_from_lists(block["targets"]) > 0.5)
                ).astype(np.int32)
                yield pa.record_batch(
                    {"language": block[0], "right": matrix_to_lists(correct)}
                )

    results = examples.mapInArrow(evaluate_partition, "language int, right array<int>")
    means = (
        results.select("language", F.posexplode("right"))
        .groupBy("language", "pos")
        .avg("col")
    )
    accuracy = np.full((num_languages, len(classifiers.bias)), 1e-6)
    for language, bit, bit_accuracy in means.collect():
        accuracy[language, bit] += bit_accuracy
    return accuracy / accuracy.sum(axis=1, keepdims=True)


def train_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    sample_size: int = 12_000,
) -> LanguageModel:
    """Train a language identifier on a sample of up to roughly ``sample_size`` labelled texts.

    Rows with a null label or no letters are ignored, and duplicate rows count once. A model
    trained on no languages predicts every text as undetermined.
    """
    labelled_df = docs.select(text_col, F.col(label_col).cast("string")).toDF(
        "text", "language"
    )
    labelled_df = labelled_df.filter(F.col("language").isNotNull())
    counts = dict(
        sorted(labelled_df.groupBy("language").count().take(MAX_LANGUAGES + 1))
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} names more than {MAX_LANGUAGES} languages")
    codewords = design_codewords(len(counts))
    if not counts:
        return LanguageModel(
            (), codewords, codewords, LinearModel(np.zeros((0, 1)), np.zeros(1))
        )
    with scratch_scope():
        examples = materialise(
            _sample_training_examples(labelled_df, counts, codewords, sample_size),
            "examples",
        )
        classifiers = fit_logistic(
            examples, 1 << _BUCKET_BITS, codewords.shape[1], epochs=3, rate=0.5
        )
        weights = _compute_bit_weights(examples, classifiers, len(counts))
    return LanguageModel(tuple(counts), codewords, weights, classifiers)


def _predict_language(
    model: LanguageModel, text_col: str, min_score_gap: float
) -> Column:
    return make_text_udf(
        lambda texts: model.predict(texts, min_score_gap), _PREDICTION_SCHEMA
    )(text_col)


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Add or overwrite the ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` columns.

    Predictions use only the text, without truncation. ``score`` is the predicted language's
    probability, and a text is ambiguous if it exceeds the runner-up's by less than
    ``min_score_gap``. Ties go to the language that sorts first. Null texts and texts with no
    letters are ``und`` and ambiguous, with score 0. Returns one row per input row, including
    duplicates, without a shuffle.
    """
    prediction = _predict_language(model, text_col, min_score_gap)
    fields = ("lang_pred", "score", "runner_up", "ambiguous")
    return docs.withColumns({name: prediction[name] for name in fields})


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: Iterable[str] | None = None,
    text_col: str = "text",
    min_score_gap: float = 0.2,
) -> DataFrame:
    """Return the rows that are unambiguously in one of the ``wanted`` languages, unchanged.

    ``wanted`` defaults to all of the model's languages.
    """
    prediction = _predict_language(model, text_col, min_score_gap)
    languages = list(model.languages if wanted is None else wanted)
    return docs.filter(
        ~prediction["ambiguous"] & prediction["lang_pred"].isin(languages)
    )
