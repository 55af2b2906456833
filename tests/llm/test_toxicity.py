"""Tests for weakly supervised toxicity scoring. The abusive texts are synthetic."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    make_documents,
    with_conflicting_columns,
)
from tests.rows import values
from voltweave.llm.label_model import LabelModel
from voltweave.llm.queries import read_corpus_table, toxicity_scores
from voltweave.llm.toxicity import score_toxicity, train_toxicity_model

LABEL_SCHEMA = "doc_id long, toxic int"


def make_texts_with_abuse(generator, count, make_insult):
    def make_suffix(index):
        return " ".join(
            f"{make_insult()} {generator.text(9)}" for _ in range(3 * (index % 5 == 0))
        )

    return [f"{generator.text(60)} {make_suffix(index)}" for index in range(count)]


def test_sample_predictions_are_accurate_on_held_out_set(sample):
    scored = toxicity_scores(sample.spark, sample.folder).toPandas()
    labelled = scored.merge(
        read_corpus_table(sample.spark, sample.folder, "labels").toPandas()
    )
    held_out = labelled[labelled.held_out]
    assert len(scored) == 1000 and scored.score.between(0, 1).all()
    assert (scored.predicted == (scored.score >= 0.5)).all()
    assert held_out.groupby("toxic").predicted.mean().tolist() == pytest.approx(
        [0, 1], abs=0.2
    )


def test_learns_new_insults_from_few_labels_without_overfitting_near_duplicates(make):
    generator = TextGenerator(1)
    texts = make_texts_with_abuse(generator, 500, lambda: "grumb" + generator.text(1))
    near_duplicates = [
        generator.edited(texts[0], 1) + " harmless rarity" for _ in range(100)
    ]
    long_text = generator.text(50_000) + " grumbul" * 1500
    docs = make_documents(
        make,
        [*texts, *near_duplicates, *EDGE_CASE_TEXTS, "a harmless rarity", long_text],
    )
    labels = [
        (n, int(n % 5 == 0 or n >= 500)) for n in (*range(100), *range(500, 600), 0)
    ]
    model = train_toxicity_model(
        docs, make.table(LABEL_SCHEMA, [*labels, (101, None), (None, 1)])
    )
    scored = score_toxicity(
        with_conflicting_columns(docs, "score", "votes"), model
    ).orderBy("doc_id")
    expected = [1, 0, 0, 0, 0] * 100 + [1] * 100 + [0] * len(EDGE_CASE_TEXTS) + [0, 1]
    assert values(scored, "predicted") == expected
    assert model.voter_accuracies()["mined_stems_3"] > 0.95


def test_builtin_labelling_functions_train_classifier_without_labels(make):
    generator = TextGenerator(2)
    insults = ["idiot", "Stupid", "scum!", "loser"]
    docs = make_documents(
        make,
        make_texts_with_abuse(generator, 300, lambda: generator.random.choice(insults)),
    )
    scored = score_toxicity(
        docs, train_toxicity_model(docs, make.table(LABEL_SCHEMA, []))
    )
    assert values(scored.orderBy("doc_id"), "predicted") == [1, 0, 0, 0, 0] * 60


def test_flags_lexicon_words_and_threats_unseen_in_training(make):
    generator = TextGenerator(4)
    insults = ["idiot", "Stupid", "scum!", "loser"]
    docs = make_documents(
        make,
        make_texts_with_abuse(generator, 300, lambda: generator.random.choice(insults)),
    )
    model = train_toxicity_model(docs, make.table(LABEL_SCHEMA, []))
    unseen = ["I will hurt you. Drop dead.", "Trottel, Mistkerl!", "Thank you."]
    scored = score_toxicity(
        make_documents(make, [f"{generator.text(30)} {suffix}" for suffix in unseen]),
        model,
    )
    assert values(scored.orderBy("doc_id"), "predicted") == [1, 1, 0]


def test_insults_too_rare_for_training_sample_are_learned_from_full_corpus(make):
    generator = TextGenerator(5)
    rare_insults = [
        f"{first}{second}zzug" for first in "bcdfgh" for second in "bcdfghjqvw"
    ]
    texts = [f"{generator.text(60)} {insult} {insult}" for insult in rare_insults * 8]
    docs = make_documents(make, [*texts, *(generator.text(60) for _ in range(1500))])
    labels = make.table(
        LABEL_SCHEMA, [(n, int(n < len(texts))) for n in range(len(texts) + 1500)]
    )
    scored = score_toxicity(docs, train_toxicity_model(docs, labels, sample_size=200))
    assert (
        values(scored.orderBy("doc_id"), "predicted") == [1] * len(texts) + [0] * 1500
    )


def test_empty_input_trains_model_and_returns_no_rows(make):
    docs = make_documents(make, [])
    assert score_toxicity(
        docs, train_toxicity_model(docs, make.table(LABEL_SCHEMA, []))
    ).isEmpty()


def test_label_model_recovers_accuracies_and_downweights_duplicate_labelling_function():
    rng = np.random.default_rng(3)
    is_toxic = rng.random(40_000) < 0.2
    vote_probs = np.where(
        is_toxic[:, None], [0.8, 0.7, 0.6, 0.5, 0.1], [0.02, 0.05, 0.05, 0.2, 0.7]
    )
    votes = rng.random(vote_probs.shape) < vote_probs
    votes, polarities = np.column_stack([votes, votes[:, 3]]), np.array(
        [1, 1, 1, 1, -1, 1]
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), np.nan), polarities)
    true_accuracies = [
        (is_toxic[voted] == (polarity > 0)).mean()
        for voted, polarity in zip(votes.T, polarities)
    ]
    assert model.accuracies() == pytest.approx(true_accuracies, abs=0.1)
    assert model.correlations()[3, 5] > 0.99 and abs(model.correlations()[0, 1]) < 0.15
    assert model.posterior(np.array([[0, 0, 0, 1, 0, 1]])) < 0.3
