"""Test substring deduplication by window doubling against a brute-force reference."""

import re
from collections import Counter

import pytest

from inkledger.llm.shards import Shards
from inkledger.llm.substring_dedup import (
    measure_repeated_passages,
    remove_repeated_passages,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    replace_words,
    generate_text,
    find_consecutive_runs,
    sample_rows,
    word_ngrams,
    split_words,
)
from tests.support import get_plan_operators, get_formatted_plan


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed_indices = split_words(text), set()
        for start, ngram in enumerate(word_ngrams(words, window_size)):
            if ngram in seen:
                removed_indices.update(range(start, start + window_size))
            seen.add(ngram)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(words),
                len(removed_indices),
                find_consecutive_runs(removed_indices),
                kept_text,
            )
        )
    return results


def brute_force_match_lengths(rows: list[tuple], window_size: int) -> list[tuple]:
    doc_words = [split_words(text) for _, text in rows]
    match_lengths = [0] * len(rows)
    while any(len(words) >= window_size for words in doc_words):
        counts = Counter(
            ngram for words in doc_words for ngram in word_ngrams(words, window_size)
        )
        for i, words in enumerate(doc_words):
            if any(counts[ngram] > 1 for ngram in word_ngrams(words, window_size)):
                match_lengths[i] = window_size
        window_size *= 2
    return [
        (doc_id, len(words), length)
        for (doc_id, _), words, length in zip(rows, doc_words, match_lengths)
    ]


def test_default_window_matches_brute_force(spark, sample_data):
    shared = generate_text(60, seed=1).split(" ")
    synthetic_rows = [(1100 - size, "\n".join(shared[:size])) for size in (19, 20, 21)]
    synthetic_rows += [
        (1200, " ".join(shared[30:45])),
        (1201, " ".join(shared[45:])),
        (None, " ".join(shared)),
    ]
    synthetic_rows += [
        (1300, "la " * 5000),
        *(
            (1400 + n, replace_words(generate_text(80, seed=2), n % 4, n))
            for n in range(60)
        ),
    ]
    rows = [*sample_rows(sample_data, "sf0.001"), *synthetic_rows, *EDGE_CASE_ROWS]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), shard_bytes=60_000),
        brute_force_dedup(rows, 20),
    )


@pytest.mark.parametrize(("window", "seed"), [(13, 2), (9, 9)])
def test_finds_all_duplicates_in_repetitive_text_for_any_seed_length(
    spark, window, seed
):
    rows = [(n, generate_text(n % 90, n, vocabulary=2)) for n in range(100)]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), window, seed, shard_bytes=1500
    )
    assert_same_rows(deduplicated_df, brute_force_dedup(rows, window))


def test_doubling_stops_without_candidates_and_does_not_shuffle_text(
    spark, monkeypatch
):
    calls, original = [], Shards.repeats
    monkeypatch.setattr(
        Shards,
        "repeats",
        lambda *args, **kwargs: calls.append(1) or original(*args, **kwargs),
    )
    rows = [(n, generate_text(50, n)) for n in range(10)]
    deduplicated_df = remove_repeated_passages(documents(spark, rows))
    assert len(calls) == 1
    assert (
        re.search("Bucketed: true", get_formatted_plan(deduplicated_df))
        and get_plan_operators(deduplicated_df).count("Exchange") == 1
    )
    assert_same_rows(deduplicated_df, brute_force_dedup(rows, 20))
    assert not spark.catalog.listTables(pattern="inkledger_shards_*")


def test_measurement_doubles_window_until_no_candidates_remain(spark):
    shared = generate_text(200, seed=1).split(" ")
    rows = [(size, " ".join(shared[:size])) for size in (19, 20, 39, 40, 159, 160, 200)]
    rows += [
        (300, "la " * 81),
        (301, "ha " * 80),
        (302, generate_text(90, seed=2)),
        *EDGE_CASE_ROWS,
    ]
    expected = brute_force_match_lengths(rows, 20)
    assert [length for _, _, length in expected[:10]] == [
        0,
        20,
        20,
        40,
        80,
        160,
        160,
        80,
        40,
        0,
    ]
    assert_same_rows(
        measure_repeated_passages(documents(spark, rows), shard_bytes=1500), expected
    )
    assert measure_repeated_passages(documents(spark, [])).isEmpty()


def test_distinguishes_long_windows_with_colliding_polynomial_hashes(spark):
    rows = [
        (n, " ".join(("yes", "no")[(i.bit_count() + n) % 2] for i in range(2048)))
        for n in (0, 1)
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows), 2048, 2048),
        brute_force_dedup(rows, 2048),
    )
