"""Test token counts against the reference tokenizer's encoding of each full text."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from inkledger.llm import token_counts
from inkledger.llm.kernels.pretokens import (
    LengthTable,
    PreTokenizer,
    TokenCounter,
    merge_top_counts,
    count_pretokens,
)
from inkledger.llm.kernels.texts import Texts
from inkledger.llm.token_counts import (
    count_tokens,
    find_frequent_pretokens,
    get_tokenizer_path,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_same_rows, documents, sample_rows
from tests.support import get_plan_operators

FILE = get_tokenizer_path("byte_bpe_50k.json")
REFERENCE_TOKENIZER = Tokenizer.from_file(str(FILE))
PRE_TOKENIZER = PreTokenizer(FILE.read_text("utf-8"))

TEXT_FRAGMENTS = [
    *" \n\t\u00a0\u2003\x85\x1c'!.a1é東😀\x00²",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
    "x" * 15,
]


def expected_token_count(text: str | None) -> int:
    return len(REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False))


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=12
        ).map("".join),
        min_size=1,
    )
)
def test_lookup_table_and_cache_match_reference_tokenizer(strings):
    texts = Texts.of(pa.array(strings))
    table = LengthTable.of(
        merge_top_counts([count_pretokens(PRE_TOKENIZER.split(texts)[0])], 4)["piece"],
        PRE_TOKENIZER,
    )
    counter = TokenCounter(PRE_TOKENIZER, table, cache_size=5)
    for _ in range(2):
        assert counter.count(texts).tolist() == [
            expected_token_count(text) for text in strings
        ]


def test_counts_are_exact_for_documents_and_edge_cases(spark, sample_data):
    rows = [*sample_rows(sample_data, "sf0.001"), *EDGE_CASE_ROWS]
    expected = [
        (doc_id, len((text or "").encode()), expected_token_count(text))
        for doc_id, text in rows
    ]
    assert_same_rows(count_tokens(documents(spark, rows), FILE), expected)


def test_count_tokens_does_not_shuffle(spark, sample_data):
    counts_df = count_tokens(
        spark.read.parquet(str(sample_data / "sf0.001/documents.parquet")), FILE
    )
    assert "Exchange" not in get_plan_operators(counts_df)


def test_tree_aggregation_merges_partition_counts(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "FAN_IN", 2)
    docs_df = documents(
        spark, [(doc_id, f" a a a b b c {doc_id}") for doc_id in range(30)]
    ).repartition(5)
    assert find_frequent_pretokens(docs_df, PRE_TOKENIZER, 2).to_pydict() == {
        "piece": [b" a", b" b"],
        "count": [90, 60],
    }


def test_rejects_tokenizer_that_can_merge_across_pretokens():
    with pytest.raises(ValueError, match="byte-level"):
        PreTokenizer(get_tokenizer_path("word_bpe_49k.json").read_text("utf-8"))
