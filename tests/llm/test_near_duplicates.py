"""Test signatures against exact weighted Jaccard similarity, and clusters against an all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from inkledger.llm import near_duplicates
from inkledger.llm.kernels.bagminhash import Bags, signatures
from inkledger.llm.kernels.hashing import mix
from inkledger.llm.kernels.ragged import lengths_to_offsets
from inkledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from inkledger.operators import skew
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    replace_words,
    generate_text,
    sample_rows,
    word_ngrams,
    split_words,
)


def make_bags(*weights: dict[int, int]) -> Bags:
    elements = mix(
        np.array([element + 1 for bag in weights for element in bag], np.uint64)
    )
    return Bags(
        elements,
        np.array([n for bag in weights for n in bag.values()]),
        lengths_to_offsets(list(map(len, weights))),
    )


def brute_force_clusters(rows: list[tuple]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    doc_words = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    bags = [Counter(word_ngrams(words, 5) or [tuple(words)]) for words in doc_words]
    shingle_hashes = [
        {hash((shingle, n)) for shingle, count in bag.items() for n in range(count)}
        for bag in bags
    ]
    labels = list(range(len(rows)))
    for i, j in combinations(range(len(rows)), 2):
        if 9 * len(shingle_hashes[i] & shingle_hashes[j]) >= 4 * (
            len(shingle_hashes[i]) + len(shingle_hashes[j])
        ):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (rows[i][0], rows[label][0], labels.count(label), i == label)
        for i, label in enumerate(labels)
    ]


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({0: 1}, {0: 10}),
        ({0: 5, 1: 6}, {0: 6, 1: 4}),
        ({0: 700_000, 1: 3}, {0: 1_000_000, 2: 1}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: n % 7 + 1 for n in range(200)}, {n: n % 5 + 1 for n in range(200)}),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    first_sig, second_sig = signatures(make_bags(first, second), 16_384)
    intersection = Counter(first) & Counter(second)
    union = Counter(first) | Counter(second)
    assert np.mean(first_sig == second_sig) == pytest.approx(
        intersection.total() / union.total(), abs=0.012
    )


def test_signatures_are_independent_of_batching():
    weights = [{n: n % size + 1 for n in range(size * size)} for size in range(1, 40)]
    batch_signatures = signatures(make_bags(*weights), 128)
    assert all(
        (signatures(make_bags(bag), 128) == row).all()
        for bag, row in zip(weights, batch_signatures)
    )


def test_clusters_match_brute_force(spark, sample_data):
    words = generate_text(400, seed=1).split(" ")
    phrase = generate_text(10, seed=2) + " "
    chain = [
        (1000 + step, " ".join(words[step * 9 : step * 9 + 104])) for step in range(12)
    ]
    near_threshold = [
        (1100 + size, " ".join(words[250 : 250 + size])) for size in (67, 84, 104)
    ]
    weighted = [
        (1300, phrase * 10),
        (1301, phrase * 11),
        (1302, phrase.upper() * 11),
        (1303, phrase * 30),
    ]
    rows = [
        *sample_rows(sample_data, "sf0.001"),
        *chain,
        *near_threshold,
        *weighted,
        *EDGE_CASE_ROWS,
    ]
    assert_same_rows(
        find_near_duplicates(documents(spark, rows)), brute_force_clusters(rows)
    )


def test_finds_pairs_missed_by_bucket_hub_with_broadcast_disabled(spark, monkeypatch):
    # Force all documents into one LSH bucket so that comparing against its hub finds almost no matches.
    monkeypatch.setattr(
        near_duplicates,
        "band_keys",
        lambda rows, bands: np.zeros((len(rows), 1), np.int64),
    )
    monkeypatch.setattr(near_duplicates, "BLOCK_UNITS", 1500)
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    template = generate_text(120, seed=1)
    boilerplate = generate_text(60, seed=2)
    rows = [(n, replace_words(template, 1 + n % 3, n)) for n in range(60)]
    rows += [
        (
            100 + n,
            f"{boilerplate} {generate_text(2 + n // 2, n // 2)} {generate_text(n % 2, n)}",
        )
        for n in range(60)
    ]
    clusters_df = find_near_duplicates(
        documents(spark, [*rows, (999, "hub")]), SimilarityConfig(bands=1)
    )
    assert_same_rows(clusters_df, brute_force_clusters([*rows, (999, "hub")]))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(200, seed=1)
    other = generate_text(200, seed=2)
    rows = [
        (3, text),
        (2, replace_words(text, 1, 0)),
        (None, text),
        (5, other),
        (5, other),
        (5, "alone"),
        (None, "no id"),
    ]
    expected = [
        (*row, *CONFLICTING_COLUMN_NAMES)
        for row in (rows[1], rows[3], rows[5], rows[6])
    ]
    assert_same_rows(drop_near_duplicates(documents(spark, rows)), expected)
