"""Tests that text signals are exact and that the label model learns each rule's accuracy."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tests.helpers import assert_same_rows, get_physical_plan, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_documents,
    make_clean_text,
    split_words,
)
from topicloom.llm.quality import BAD, fit_label_model, score_quality
from topicloom.llm.signals import compute_text_signals

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_base_counts_match_brute_force(spark):
    ngram = "a b c d e f g h"
    filler = " ".join(f"w{i}" for i in range(42))
    texts = [
        *(" ".join(["x"] * n) for n in (7, 8, 9, 19, 20)),
        f"{ngram} i {ngram}\n{ngram} j k",
        f"{ngram} i {filler} {ngram} i",
        f"{ngram} i {filler[3:]} {ngram} i",
        "same\nsame\r\nsame\n \n \n\n\nsame \n \n \n#*$%&|<>é#",
        "ab c d e f g h i a bc d e f g h i",
        "go " * 50_000,
    ]
    rows = make_edge_case_documents() + list(enumerate(texts, 200))
    quality_df, _ = score_quality(make_documents_df(spark, rows))
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [(i, *expected_base_counts(text)) for i, text in rows],
    )
    assert quality_df.filter("kept is null or (kept and base_failed)").isEmpty()


def test_rejects_low_quality_text_but_tolerates_one_failed_rule(spark):
    unpunctuated = [make_clean_text(i).replace(".", "") for i in range(5)]
    good = [make_clean_text(i) for i in range(150)] + unpunctuated
    bad = [make_low_quality_text(i) for i in range(32)]
    quality_df, model = score_quality(
        make_documents_df(spark, list(enumerate(good + bad + bad[:1] * 200)))
    )
    actual = collect_rows(quality_df.orderBy("doc_id").select("kept", "votes"))
    assert [kept for kept, _ in actual] == [True] * len(good) + [False] * (
        len(bad) + 200
    )
    assert all(BAD in votes for _, votes in actual[150:155])
    assert abs(model.good_share - len(good) / len(good + bad)) < 0.02


def test_keeps_all_documents_in_clean_corpus(spark):
    texts = [make_clean_text(i, 20 + 5 * i) for i in range(100)] + [
        make_clean_text(1).replace(".", "")
    ]
    quality_df, _ = score_quality(make_documents_df(spark, list(enumerate(texts))))
    assert quality_df.filter("not kept").isEmpty()


def test_label_model_recovers_true_accuracies_without_labels(spark):
    rng = np.random.default_rng(0)
    accuracy_on_good, accuracy_on_bad = np.array(
        [[0.95, 0.9, 0.85, 0.6, 0.5], [0.9, 0.7, 0.85, 0.8, 0.5]]
    )
    is_good = rng.random((20_000, 1)) < 0.75
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    votes_df = spark.createDataFrame(
        pa.table({"votes": list(votes), "text_hash": range(20_000)})
    )
    model = fit_label_model(votes_df, 5)
    assert abs(model.good_share - 0.75) < 0.03
    assert np.allclose(model.accuracy_on_good, accuracy_on_good, atol=0.04)
    assert np.allclose(model.accuracy_on_bad, accuracy_on_bad, atol=0.04)


def test_empty_input_returns_no_scores(spark):
    assert score_quality(make_documents_df(spark, []))[0].isEmpty()


def test_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = get_physical_plan(
        compute_text_signals(spark.range(3).selectExpr("id doc_id", "string(id) text"))
    )
    assert not re.search("Exchange|Python|Arrow", plan)
