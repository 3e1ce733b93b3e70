"""Test suffix arrays and benchmark contamination matching against brute-force implementations."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from inkledger.llm.decontamination import BLOCK_BYTES, decontaminate, find_contamination
from inkledger.llm.kernels.suffix_search import build_suffix_array
from tests.llm.support import (
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_text,
    sample_rows,
    word_ngrams,
)
from tests.support import make_df, collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    item_ids_by_ngram = {}
    for item_id, text in items:
        if words := split_words(text):
            for ngram in word_ngrams(words, min(10, len(words))):
                item_ids_by_ngram.setdefault(ngram, set()).add(item_id)
    results = []
    for doc_id, text in rows:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for n in set(map(len, item_ids_by_ngram)):
            for start, ngram in enumerate(word_ngrams(words, n)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + n))
                    matched_item_ids |= item_ids_by_ngram[ngram]
        results.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(map(str, matched_item_ids - {None})),
            )
        )
    return results


@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_suffixes_up_to_sentinel(values):
    tokens = [*values, 0]
    suffixes = [
        tokens[start : tokens.index(0, start)]
        for start in build_suffix_array(np.array(tokens), len(tokens))
    ]
    assert suffixes == sorted(suffixes) and len(suffixes) == np.count_nonzero(tokens)


@pytest.mark.parametrize("block_bytes", [BLOCK_BYTES, 4000])
def test_single_and_multi_pass_contamination_matches_brute_force(
    spark, sample_data, block_bytes
):
    quote = generate_text(25, seed=1)
    items = [
        *sample_rows(sample_data, "sf0.001", "benchmark", "item_id text"),
        (100, quote),
        (20, quote),
    ]
    items += [
        (100, "Café 東京"),
        (None, "one"),
        (101, None),
        (102, "?!"),
        (103, "k " * 14),
    ]
    items += [
        (200 + seed, generate_text(seed, seed, vocabulary=2)) for seed in range(7, 16)
    ]
    first_chunk = quote.split(" ")[:9]
    second_chunk = quote.split(" ")[9:18]
    rows = [
        *sample_rows(sample_data, "sf0.001"),
        *EDGE_CASE_ROWS,
        (1001, quote.upper().replace(" ", ", ")),
    ]
    rows += [
        (1002, " ".join(first_chunk)),
        (1002, " ".join(second_chunk)),
        (1003, "cAFé 東京, CAFÉ 東京"),
    ]
    rows += [
        (1004, "k " * 300),
        *(
            (2000 + seed, generate_text(200, seed, vocabulary=2))
            for seed in range(20, 30)
        ),
    ]
    actual = find_contamination(
        documents(spark, rows),
        make_df(spark, ITEMS_SCHEMA, items),
        block_bytes=block_bytes,
    )
    assert_same_rows(
        actual.select("doc_id", "n_words", "n_hit", "items"),
        brute_force_contamination(rows, items),
    )


def test_finds_longest_matches_and_drops_contaminated_documents(spark):
    item_words = generate_text(40, seed=1).split(" ")
    docs = documents(
        spark,
        [
            (1, " ".join(["a", "b", *item_words[5:30], "c", *item_words[28:]])),
            (2, "clean"),
            (3, None),
        ],
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(7, " ".join(item_words))])
    matches = find_contamination(docs, benchmark).select("doc_id", "matches")
    assert_same_rows(
        matches, [(1, [(2, 27, "7", 5), (28, 40, "7", 28)]), (2, []), (3, [])]
    )
    assert_same_rows(
        decontaminate(docs, benchmark), collect_rows(docs.where("doc_id > 1"))
    )
    assert decontaminate(docs, make_df(spark, ITEMS_SCHEMA, [])).count() == 3
