"""Test GRU gradients, and the accuracy and edge cases of language identification."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, rows
from tests.llm.corpus import (
    documents,
    generate_text,
    read_sample_rows,
    with_edge_case_rows,
)
from wardbook.llm import gru, queries
from wardbook.llm.language import (
    identify_languages,
    keep_identified,
    train_language_model,
)

# Alphabets of two synthetic languages.
ALPHABETS = {"aa": "aeiklmn", "zz": "ouöstvz"}


@pytest.fixture(scope="module")
def model(spark):
    labelled_rows = [
        (seed, generate_text(40, seed, ALPHABETS[lang]), lang)
        for lang in ALPHABETS
        for seed in range(20)
    ]
    invalid_rows = [(1, None, "none"), (2, "123", "digits"), (3, "no label", None)]
    return train_language_model(
        documents(spark, labelled_rows + invalid_rows, clashing=True), steps=40
    )


def make_small_network():
    rng = np.random.default_rng(1)
    weights = gru.Weights(
        *(param.astype(float) for param in gru.init_weights(3, 2, rng))
    )
    symbols = rng.integers(0, 4, (6, 5))
    symbols[4:, 1] = gru.PADDING
    return weights, symbols, np.array([0, 1, 1, 0, 1])


def test_backpropagation_matches_finite_differences():
    weights, symbols, labels = make_small_network()
    _, gradient = gru.compute_loss_and_gradient(weights, symbols, labels)
    for name, param_grad in gradient._asdict().items():
        perturbation = np.random.default_rng(2).normal(0, 1e-6, param_grad.shape)
        loss_plus, loss_minus = (
            gru.compute_loss_and_gradient(
                weights._replace(**{name: getattr(weights, name) + step}),
                symbols,
                labels,
            )[0]
            for step in (perturbation, -perturbation)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (param_grad * perturbation).sum(), rel=1e-5
        )


def test_predictions_use_bidirectional_context_and_ignore_padding():
    weights, symbols, _ = make_small_network()
    probabilities = gru.predict_position_probabilities(weights, symbols)
    assert np.allclose(probabilities.sum(axis=1), symbols != gru.PADDING)
    assert np.allclose(
        probabilities[:4, :, 1:2],
        gru.predict_position_probabilities(weights, symbols[:4, 1:2]),
    )
    for position in (0, 5):
        modified_symbols = symbols.copy()
        modified_symbols[position, 0] += 1
        assert not np.allclose(
            gru.predict_position_probabilities(weights, modified_symbols)[3, :, 0],
            probabilities[3, :, 0],
        )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = dict(read_sample_rows(sample_dir, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0)
        and 0 <= row.score <= 1
        for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_prediction_uses_full_text_not_just_prefix(model):
    text = (
        generate_text(10_000, 1, ALPHABETS["aa"])
        + " "
        + generate_text(30_000, 2, ALPHABETS["zz"])
    )
    languages, scores = model.predict(pa.array([text, text.upper()]))
    assert languages.tolist() == ["zz", "zz"] and scores == pytest.approx(
        0.75, abs=0.05
    )


def test_handles_edge_case_rows(spark, model):
    input_rows = with_edge_case_rows([])
    predictions = identify_languages(
        documents(spark, input_rows, clashing=True), model
    ).collect()
    assert model.languages == ("aa", "zz")
    expected = [
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in input_rows
    ]
    assert_same_rows(
        [(row.doc_id, (row.lang_pred, row.score) == ("und", 0)) for row in predictions],
        expected,
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_filter_returns_matching_rows_unchanged(spark, model):
    texts = [
        generate_text(30, 7, ALPHABETS["aa"]),
        generate_text(30, 7, ALPHABETS["zz"]),
        "12 34",
        None,
    ]
    docs = documents(
        spark, list(enumerate([*texts, f"{texts[0]} {texts[1]}"])), clashing=True
    )
    assert rows(keep_identified(docs, model)) == rows(docs.where("doc_id IN (0, 1, 4)"))
    assert rows(keep_identified(docs, model, 0.8, ["zz"]), "doc_id") == [(1,)]


def test_model_without_labels_predicts_undetermined_and_drops_only_texts_without_letters(
    spark,
):
    docs = documents(spark, [(1, "some words"), (2, "42")])
    untrained_model = train_language_model(docs)
    assert rows(identify_languages(docs, untrained_model)) == [
        (1, "und", 0),
        (2, "und", 0),
    ]
    assert rows(keep_identified(docs, untrained_model), "doc_id") == [(1,)]
