"""Tests for language identification, evaluated by held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    TextGenerator,
    make_documents,
    with_conflicting_columns,
)
from tests.rows import values
from voltweave.llm import language
from voltweave.llm.queries import read_corpus_table, document_languages

LABELLED_SCHEMA = "text string, lang string"


def make_multilingual_texts(seed, each, words):
    generators = {lang: TextGenerator(seed, lang) for lang in SYLLABLES}
    return [
        (generator.text(words), lang)
        for lang, generator in generators.items()
        for _ in range(each)
    ]


@pytest.fixture(scope="module")
def model(make):
    invalid_rows = [(None, "aa"), ("", "bb"), ("unlabelled", None)]
    rows = make_multilingual_texts(seed=0, each=40, words=40)
    return language.train_language_model(
        make.table(LABELLED_SCHEMA, rows + rows[:3] * 50 + invalid_rows)
    )


def test_held_out_accuracy_on_sample(sample):
    docs = read_corpus_table(sample.spark, sample.folder, "documents")
    predictions = (
        document_languages(sample.spark, sample.folder).join(docs, "doc_id").toPandas()
    )
    assert (
        len(predictions) == docs.count() and 0.15 < predictions.held_out.mean() < 0.25
    )
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_classifies_short_unseen_texts_in_seven_languages(make, model):
    unseen_docs = make.table(
        LABELLED_SCHEMA, make_multilingual_texts(seed=1, each=30, words=3)
    )
    assert (
        language.identify_languages(unseen_docs, model)
        .where("lang != lang_pred")
        .count()
        <= 4
    )


def test_edge_case_texts_are_undetermined_and_long_texts_are_not_truncated(make, model):
    long_text = (
        TextGenerator(2, "aa").text(2000) + " " + TextGenerator(2, "bb").text(100_000)
    )
    docs = with_conflicting_columns(
        make_documents(make, [*EDGE_CASE_TEXTS, long_text, long_text]),
        "score",
        "features",
    )
    predictions = language.identify_languages(docs, model).orderBy("doc_id")
    *edge_case_rows, first, second = values(
        predictions, "lang_pred", "score", "runner_up", "ambiguous"
    )
    assert edge_case_rows == [("und", 0.0, None, True)] * len(EDGE_CASE_TEXTS)
    assert first == second and first[0] == "bb"
    assert language.identify_languages(docs.limit(0), model).isEmpty()


def test_evenly_mixed_languages_are_ambiguous_and_filtered_out(make, model):
    aa_generator = TextGenerator(3, "aa")
    ee_generator = TextGenerator(3, "ee")
    docs = make_documents(
        make,
        [
            f"{aa_generator.text(n)} {ee_generator.text(200 - n)}"
            for n in range(0, 201, 2)
        ],
    )
    ambiguous_docs = language.identify_languages(docs, model).where("ambiguous")
    assert set(
        values(ambiguous_docs, F.sort_array(F.array("lang_pred", "runner_up"))[0])
    ) == {"aa"}
    filtered_docs = language.filter_by_language(docs, model, wanted=["ee"])
    assert filtered_docs.columns == docs.columns and 0 in values(
        filtered_docs, "doc_id"
    )
    assert not {100, *values(ambiguous_docs, "doc_id")} & set(
        values(filtered_docs, "doc_id")
    )


@pytest.mark.parametrize(
    "rows, expected", [([], ("und", 0.0)), ([("ab", "aa")], ("aa", 1.0))]
)
def test_model_trained_on_zero_or_one_language(make, rows, expected):
    degenerate_model = language.train_language_model(make.table(LABELLED_SCHEMA, rows))
    predictions = language.identify_languages(
        make_documents(make, ["any text"]), degenerate_model
    )
    assert values(predictions, "lang_pred", "score") == [expected]


@pytest.mark.parametrize("languages", [4, 6, 50])
def test_decoding_corrects_single_bit_errors_and_breaks_ties_by_order(languages):
    codewords = language.design_codewords(languages)
    weights = np.full(codewords.shape, 1 / codewords.shape[1])
    decoder = language.LanguageModel((), codewords, weights, classifiers=None)
    for bit in range(codewords.shape[1]):
        margins = 3.0 * codewords
        margins[:, bit] *= -1
        assert decoder.decode(margins).argmax(axis=1).tolist() == list(range(languages))
    assert decoder.decode(0.0 * codewords) == pytest.approx(1 / languages)


def test_ngram_features_are_independent_of_other_texts_in_batch():
    single_features = language.extract_ngram_features(pa.array(["a bé"])).to_arrow()
    batch_features = language.extract_ngram_features(
        pa.array(["xyz", None, "a bé", "", "uvw"])
    ).to_arrow()
    assert batch_features[2] == single_features[0]
