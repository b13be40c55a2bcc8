import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm import corpus
from tests.llm.corpus import documents, generate_text, tokenize
from tests.support import get_data_folder
from tradebars.llm import tables
from tradebars.llm.quality import (
    METRIC_COLUMNS,
    fit_log_ratios,
    evaluate_quality,
    drop_low_quality,
)

NEUTRAL_LOG_RATIOS = np.zeros(8)


def brute_force_metrics(text: str | None) -> tuple:
    words = tokenize(text)
    lines = [line for line in (text or "").split("\n") if tokenize(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * num_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = random.Random(4)
    threshold_text = "a b c d e " + " ".join(map(str, range(40))) + " a b c d e"
    edge_cases = [
        "x\nx\n x\nx\r\n \n \nx",
        "<a> #*$%&| é",
        threshold_text,
        threshold_text.replace(" 7 ", " "),
    ]
    edge_cases.append(generate_text(rng, 70_000))
    rows = corpus.generate_overlapping_documents(4) + [
        (None, text) for text in edge_cases * 2
    ]
    scored_df = evaluate_quality(documents(spark, rows), NEUTRAL_LOG_RATIOS)
    actual = scored_df.select(
        "doc_id", *METRIC_COLUMNS, "base_failed", ~scored_df.kept
    ).collect()
    expected = [
        (doc_id, *brute_force_metrics(text), brute_force_metrics(text)[-1])
        for doc_id, text in rows
    ]
    assert corpus.has_same_rows(actual, expected)


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    def extract_ngrams(text: str) -> list:
        tokens = re.findall(r"[a-z]+|[!.]+", text)
        return [*tokens, *zip(tokens, tokens[1:])]

    rows = list(enumerate(["a b. c", "a b a", "a!! b!! d!!", ""]))
    trusted_counts, raw_counts = (
        Counter(g for _, t in subset for g in extract_ngrams(t))
        for subset in (rows[:2], rows)
    )
    scale = trusted_counts.total() / raw_counts.total()
    log_ratios = fit_log_ratios(
        documents(spark, rows[:2]), documents(spark, rows), smoothing=0.5
    )
    for row in evaluate_quality(documents(spark, rows), log_ratios).collect():
        expected_ratios = [
            math.log((trusted_counts[g] + 0.5) / (scale * raw_counts[g] + 0.5))
            for g in extract_ngrams(row.text)
        ]
        assert row.score == pytest.approx(
            sum(expected_ratios) / max(len(expected_ratios), 1)
        )


def test_predictions_match_held_out_labels(spark):
    docs_df, labels_df = (
        tables.read(spark, get_data_folder("sf0.1"), t) for t in ("documents", "labels")
    )
    log_ratios = tables.fit_ratios_from_labels(
        docs_df, labels_df.filter("doc_id % 2 = 0")
    )
    held_out_df = evaluate_quality(docs_df, log_ratios).join(
        labels_df.filter("doc_id % 2 = 1"), "doc_id"
    )
    rows = (
        held_out_df.filter("NOT base_failed AND toxic = 0")
        .select("quality", "kept")
        .collect()
    )
    assert np.mean([row.kept for row in rows if row.quality == 1]) > 0.99
    assert np.mean([row.kept for row in rows if row.quality == 0]) < 0.1


def test_passing_rows_are_unchanged(spark):
    rows = [(1, "a b c d e f g h i j"), (2, "too short"), (3, None)]
    docs_df = corpus.with_conflicting_columns(documents(spark, rows)).selectExpr(
        "*", "5 AS kept"
    )
    passing_rows = drop_low_quality(docs_df, NEUTRAL_LOG_RATIOS).collect()
    assert [(row.doc_id, row.kept) for row in passing_rows] == [
        (1, 5)
    ] and corpus.preserves_conflicting_columns(passing_rows)
    assert {
        row.doc_id
        for row in evaluate_quality(docs_df, NEUTRAL_LOG_RATIOS)
        .filter("kept")
        .collect()
    } == {1}


def test_handles_empty_trusted_set_and_empty_corpus(spark):
    docs_df = documents(spark, [(1, "a b")])
    empty_df = documents(spark, [])
    assert not fit_log_ratios(empty_df, docs_df).any()
    assert (
        evaluate_quality(empty_df, fit_log_ratios(empty_df, empty_df)).collect() == []
    )
