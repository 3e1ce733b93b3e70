"""Test text statistics against a brute-force reference, and the label model against known accuracies and labels."""

import random
import re
from collections import Counter

import pytest

from inkledger.llm.quality import assess_quality, fit_label_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_text,
    sample_rows,
    word_ngrams,
    split_words,
)
from tests.support import make_df

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_base_statistics(doc_id: int | None, text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = word_ngrams(words, 8)
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_statistics_match_brute_force(spark, sample_data):
    phrase = generate_text(15, seed=1)
    edge_cases = [
        (1001, "a " * 8),
        (1002, "a " * 9),
        (1003, "x\n \n \nx\nx\r\n\n<y>"),
        (1004, f"{phrase} {generate_text(70, seed=2)} {phrase}"),
        (1005, f"{phrase} {generate_text(69, seed=2)} {phrase}"),
        (1006, "b a " * 20_000),
    ]
    rows = [*sample_rows(sample_data, "sf0.001"), *edge_cases, *EDGE_CASE_ROWS]
    quality_df = assess_quality(documents(spark, rows))
    assert_same_rows(
        quality_df.select(*BASE_COLUMNS),
        [compute_base_statistics(*row) for row in rows],
    )
    assert quality_df.where(
        "base_failed and kept or quality not between 0 and 1 or quality is null"
    ).isEmpty()


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = random.Random(0)
    accuracies = (0.95, 0.85, 0.7, 0.55)

    def simulate_votes(label: int) -> list[int]:
        return [
            (label if rng.random() < accuracy else -label) * (rng.random() < 0.8)
            for accuracy in accuracies
        ]

    rows = [(simulate_votes(1 if rng.random() < 0.7 else -1),) for _ in range(20_000)]
    model = fit_label_model(make_df(spark, "votes array<int>", rows), 4)
    assert (model.balance, *model.accuracies) == pytest.approx(
        (0.7, *accuracies), abs=0.02
    )


def test_predictions_match_unseen_labels_and_tolerate_one_negative_vote(
    spark, sample_data
):
    price_text = " ".join(
        f"The {generate_text(4, n)} of the shop cost ${n} and not a {generate_text(4, n + 10)}."
        for n in range(1, 9)
    )
    rows = [
        *sample_rows(sample_data, "sf0.01"),
        (-1, price_text.replace(" and ", " & ")),
    ]
    results = {
        row.doc_id: row for row in assess_quality(documents(spark, rows)).collect()
    }
    labels = sample_rows(sample_data, "sf0.01", "labels", "doc_id quality")
    matches = [
        results[doc_id].kept == label
        for doc_id, label in labels
        if results[doc_id].n_words >= 20
    ]
    assert sum(matches) / len(matches) > 0.95
    assert -1 in results[-1].votes and results[-1].kept
