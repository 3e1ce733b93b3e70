"""Compute exact token counts without shuffling the text or encoding most of it.

A text's token count is the sum over its pre-tokens, and a few pre-tokens make up most of any corpus. Their token
counts are broadcast in a small lookup table. All other pre-tokens are encoded locally, using a per-worker cache.
"""

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.llm.corpus import SLICE_BYTES, map_texts, share, text_as_utf8
from inkledger.llm.kernels.pretokens import (
    LengthTable,
    PreTokenizer,
    TokenCounter,
    merge_top_counts,
    count_pretokens,
)
from inkledger.llm.kernels.texts import iter_text_slices

TABLE_SIZE = 60_000
CACHE_SIZE = 500_000

# Maximum number of summaries merged by a single task or by the driver.
FAN_IN = 64

_PRETOKEN_COUNT_SCHEMA = "piece binary, count long"


def get_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], name)


def find_frequent_pretokens(
    docs: DataFrame, pretokenizer: PreTokenizer, size: int
) -> pa.Table:
    """Return the approximate top ``size`` pre-tokens in the corpus, in descending order of frequency.

    Each task builds a fixed-size summary of its partition. Large numbers of summaries are merged by tree aggregation.
    """

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = (
            count_pretokens(pretokenizer.split(texts)[0])
            for _, texts in iter_text_slices(batches, 2 * SLICE_BYTES)
        )
        yield from merge_top_counts(counts, size).to_batches()

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from merge_top_counts(map(pa.table, batches), size).to_batches()

    texts = docs.select(text_as_utf8())
    summaries = texts.mapInArrow(summarise_partition, _PRETOKEN_COUNT_SCHEMA)
    num_parts = texts.rdd.getNumPartitions()
    while num_parts > FAN_IN:
        num_parts = -(-num_parts // FAN_IN)
        shuffled = summaries.withColumn(
            "parent", F.spark_partition_id() % num_parts
        ).repartitionById(num_parts, "parent")
        summaries = shuffled.drop("parent").mapInArrow(
            merge_partial_counts, _PRETOKEN_COUNT_SCHEMA
        )
    return merge_top_counts(map(pa.table, summaries.toArrow().to_batches()), size)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: Path | str,
    table_size: int = TABLE_SIZE,
    cache_size: int = CACHE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per row, using a byte-level BPE ``tokenizers`` file.

    Counts match the library's encoding of the full text with no special tokens added; a special token that appears
    in the text counts as one token. ``table_size`` and ``cache_size`` only affect performance. Null and empty texts
    have a count of 0, duplicate rows are counted separately, and empty input returns no rows.
    """
    pretokenizer = PreTokenizer(Path(tokenizer_path).read_text(encoding="utf-8"))
    length_table = LengthTable.of(
        find_frequent_pretokens(docs, pretokenizer, table_size)["piece"], pretokenizer
    )
    counter = share(
        docs.sparkSession, TokenCounter(pretokenizer, length_table, cache_size)
    )
    return map_texts(
        docs,
        F.col("doc_id"),
        lambda texts: (np.diff(texts.bounds), counter.value.count(texts)),
        "n_bytes long, n_tokens long",
    )
