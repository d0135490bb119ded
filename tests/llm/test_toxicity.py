"""Test the toxicity model using synthetic insults and group names."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import get_physical_plan, collect_rows
from tests.llm.corpus import (
    TOXIC_WORDS,
    make_documents_df,
    make_edge_case_documents,
    make_clean_text,
    make_toxic_text,
    table,
)
from topicloom.llm.factorization import FactorizationMachine
from topicloom.llm.toxicity import (
    TOXICITY_THRESHOLD,
    fit_toxicity,
    hash_terms,
    score_toxicity,
)

LABEL_SCHEMA = {"doc_id": pa.int64(), "toxic": pa.int32()}


def accuracy(spark, model, texts, labels):
    scored_df = score_toxicity(
        make_documents_df(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")
    return np.mean(
        (np.ravel(collect_rows(scored_df.select("score"))) >= TOXICITY_THRESHOLD)
        == labels
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1000 + i, make_toxic_text(i) if i % 8 == 0 else make_clean_text(i, 60))
        for i in range(400)
    ]
    labels = [(i, int(i % 8 == 0)) for i, _ in rows]
    labels += [
        (1000, 0),
        (1001, None),
        (1002, 0),
        (None, 1),
        (0, 0),
        (1, 0),
        (100, 0),
        (10**9, 1),
    ]
    return fit_toxicity(
        make_documents_df(spark, rows + make_edge_case_documents()),
        table(spark, labels, LABEL_SCHEMA),
    )


def test_hash_terms_ignores_case_and_punctuation():
    actual = hash_terms(pa.array(["", "Ab, ab—ÉCOLES!\n42", " . "])).to_pylist()
    expected = sorted(
        zlib.crc32(term.encode()) for term in ("ab", "écoles", "école", "42")
    )
    assert actual == [[], expected, []]


def test_prediction_matches_explicit_sum_of_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(
        np.array([0.3]), rng.normal(size=5), rng.normal(size=(3, 5))
    )
    active_features, factors = [0, 2, 3], fm.factors
    interaction_sum = sum(
        factors[:, i] @ factors[:, j]
        for i in active_features
        for j in active_features
        if i < j
    )
    expected = 1 / (
        1 + np.exp([-0.3 - fm.weights[active_features].sum() - interaction_sum, -0.3])
    )
    assert np.allclose(
        fm.predict(np.zeros(3, int), np.array(active_features), 2)[0], expected
    )


def test_classifies_held_out_texts_without_truncation(spark, model):
    texts = [
        make_toxic_text(i) if i % 2 else make_clean_text(i) for i in range(500, 600)
    ]
    texts += [make_clean_text(7, 30_000), make_toxic_text(7, 30_000)]
    assert accuracy(spark, model, texts, np.arange(len(texts)) % 2) == 1


def test_learns_interactions_that_a_linear_model_cannot(spark):
    """Labels follow an XOR pattern: each word is toxic with one group and benign with the other."""
    pairs = [(word, group) for word in range(2) for group in range(2)] * 200
    texts = [
        f"{make_clean_text(i, 20)} {TOXIC_WORDS[word]} {['zorkians', 'plimps'][group]}"
        for i, (word, group) in enumerate(pairs)
    ]
    labels = [int(word == group) for word, group in pairs]
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    labels_df = table(spark, list(enumerate(labels[:600])), LABEL_SCHEMA)
    fm_accuracy, linear_accuracy = (
        accuracy(
            spark,
            fit_toxicity(docs_df, labels_df, 500, rank=rank),
            texts[600:],
            labels[600:],
        )
        for rank in (8, 0)
    )
    assert fm_accuracy > 0.95 and linear_accuracy <= 0.75


def test_learns_interactions_between_rare_words(spark):
    """Each of the four words occurs in 1.5% of the texts and is toxic at the 50% base rate."""
    pairs = [(word, group) for word in range(2) for group in range(2)] * 80
    texts = [
        f"{make_clean_text(i, 100)} {['fleeb', 'quonk'][word]} {['zorkians', 'plimps'][group]}"
        for i, (word, group) in enumerate(pairs)
    ]
    labels = [int(word == group) for word, group in pairs]
    background_ids = range(len(pairs), 4200)
    texts += [
        make_toxic_text(i, 100) if i % 2 else make_clean_text(i, 100)
        for i in background_ids
    ]
    labels += [i % 2 for i in background_ids]
    labels_df = table(spark, list(enumerate(labels))[200:], LABEL_SCHEMA)
    model = fit_toxicity(make_documents_df(spark, list(enumerate(texts))), labels_df)
    assert accuracy(spark, model, texts[:200], labels[:200]) > 0.95


def test_every_row_is_scored_and_score_depends_only_on_text(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_documents())
    scored_df = score_toxicity(docs_df, model)
    text_scores = collect_rows(scored_df.selectExpr("coalesce(text, '')", "score"))
    assert scored_df.columns == docs_df.columns and len(text_scores) == len(
        make_edge_case_documents()
    )
    assert len(set(text_scores)) == len(dict(text_scores))
    assert all(0 <= score < TOXICITY_THRESHOLD for _, score in text_scores)
    assert (
        get_physical_plan(scored_df.filter("score < 0.7")).count("ArrowEvalPython") == 1
    )


def test_model_fitted_without_labels_predicts_non_toxic(spark):
    empty_df = make_documents_df(spark, [])
    model = fit_toxicity(empty_df, table(spark, [], LABEL_SCHEMA))
    assert accuracy(spark, model, [make_toxic_text(1), None], [0, 0]) == 1
    assert score_toxicity(empty_df, model).isEmpty()
