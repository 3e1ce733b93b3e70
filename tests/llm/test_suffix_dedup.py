"""Test hash-based suffix sorting and repeated substring removal against brute-force references."""

from collections import Counter

import numpy as np
import pytest

from inkledger.llm.kernels.suffix_sort import HASH_BASES, sort_suffixes
from inkledger.llm.suffix_dedup import remove_repeated_strings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    replace_words,
    generate_text,
    find_consecutive_runs,
    sample_rows,
)


def brute_force_dedup(rows: list[tuple], min_length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    hash_counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        starts = {
            i
            for i in range(len(text) - min_length + 1)
            if hash_counts[hash(text[i : i + min_length])] > 1
        }
        removed_indices = {
            i
            for start, end in find_consecutive_runs(starts)
            for i in range(start, end - 1 + min_length)
        }
        kept_bytes = bytes(
            byte for i, byte in enumerate(text) if i not in removed_indices
        )
        results.append(
            (
                doc_id,
                len(text),
                len(removed_indices),
                find_consecutive_runs(removed_indices),
                kept_bytes,
            )
        )
    return results


def test_sort_is_exact_despite_hash_collisions():
    symbols = np.pad(
        np.random.default_rng(0).integers(1, 3, (300, 9), np.uint16), ((0, 0), (0, 1))
    )
    group_offsets = np.array([0, 1, 100, 300])
    # With hash base 1, prefixes that are permutations of each other collide.
    with pytest.raises(ArithmeticError):
        sort_suffixes(symbols, group_offsets, bases=[1])
    result = sort_suffixes(symbols, group_offsets, bases=[1, HASH_BASES[0]])
    ordered = symbols[np.argsort(result.rank)]
    for start, end in zip(group_offsets, group_offsets[1:]):
        assert ordered[start:end].tolist() == sorted(symbols[start:end].tolist())
    assert (
        result.common[101:]
        == np.cumprod(ordered[101:, :9] == ordered[100:-1, :9], axis=1).sum(axis=1)
    ).all()


def test_default_min_length_matches_brute_force(spark, sample_data):
    shared = generate_text(400, seed=1)
    synthetic_rows = [
        (1000 + size, f"{size}<{shared[:size]}>") for size in (399, 400, 401)
    ]
    synthetic_rows += [
        (1500, shared[500:800]),
        (1501, shared[800:1100]),
        (1502, shared[500:1100]),
    ]
    synthetic_rows += [
        (1600, "é" * 200 + "x"),
        (1601, "é" * 201),
        (1602, "ab" * 3000),
        (1603, generate_text(99, 2) * 2),
    ]
    rows = [*sample_rows(sample_data, "sf0.001"), *synthetic_rows, *EDGE_CASE_ROWS]
    assert_same_rows(
        remove_repeated_strings(documents(spark, rows), shard_bytes=100_000),
        brute_force_dedup(rows, 400),
    )


def test_splits_skewed_keys_without_missing_duplicates(spark):
    passage = generate_text(30, seed=1)
    rows = [
        (
            n,
            f"{generate_text(8, n, 3)} {replace_words(passage, n % 3, n)} {generate_text(8, -n, 2)}",
        )
        for n in range(150)
    ]
    rows += [(200 + n, generate_text(150, n, vocabulary=2)) for n in range(30)]
    deduplicated_df = remove_repeated_strings(
        documents(spark, rows), min_length=48, shard_bytes=1500, sort_rows=12
    )
    assert_same_rows(deduplicated_df, brute_force_dedup(rows, 48))
