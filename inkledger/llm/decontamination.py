"""Detect and remove training documents that overlap with a benchmark.

Each task builds a word-level suffix array for every few megabytes of training text it reads, then binary-searches
it for every suffix of every benchmark item. The training text is never shuffled. Words are runs of letters, digits
and non-ASCII characters, with A to Z lowercased, so matching ignores ASCII punctuation and case.
"""

from collections.abc import Callable, Iterable, Iterator

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.llm.corpus import filter_by_kernel, map_texts, share, text_as_utf8
from inkledger.llm.kernels.suffix_search import BenchmarkIndex
from inkledger.llm.kernels.texts import Texts
from inkledger.operators.ranking import running_totals
from inkledger.sources.workspace import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20

# Maximum benchmark text per broadcast, give or take one item. Larger benchmarks require multiple passes.
BLOCK_BYTES = 8 << 20

_MATCH_TYPE = "struct<start: long, end: long, item_id: string, item_start: long>"
_RESULT_SCHEMA = f"n_words long, matches array<{_MATCH_TYPE}>, items array<string>"


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> Iterator[DataFrame]:
    items_df = benchmark.select(F.col("item_id").cast("string"), text_as_utf8()).where(
        F.length("text") > 0
    )
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    n_blocks = (items_df.agg(F.sum(item_bytes)).first()[0] or 0) // block_bytes + 1
    if n_blocks == 1:
        yield items_df
        return
    cumulative_df = materialize(
        running_totals(
            items_df, [], [F.xxhash64("item_id", "text")], {"bytes": item_bytes}
        ),
        "benchmark",
    )
    for block_idx in range(n_blocks):
        yield cumulative_df.where(F.floor(F.col("bytes") / block_bytes) == block_idx)


def _apply_per_block(
    df: DataFrame,
    transform: Callable[[DataFrame, Broadcast], DataFrame],
    blocks: Iterable[DataFrame],
    window: int,
) -> DataFrame:
    """Apply ``transform`` once per block, materializing between passes so each task holds only one block."""
    for block_idx, block_df in enumerate(blocks):
        items = block_df.toArrow()
        broadcast_index = share(
            df.sparkSession,
            BenchmarkIndex(items["item_id"], Texts.of(items["text"]), window),
        )
        df = transform(
            materialize(df, "searched") if block_idx else df, broadcast_index
        )
    return df


def _count_covered_words(matches: Column) -> Column:
    def merge_match(acc: Column, match: Column) -> Column:
        max_end = F.greatest(acc["reach"], match["end"])
        n_covered = acc["words"] + max_end - F.greatest(acc["reach"], match["start"])
        return F.struct(max_end.alias("reach"), n_covered.alias("words"))

    initial = F.struct(
        F.lit(0).cast("long").alias("reach"), F.lit(0).cast("long").alias("words")
    )
    return F.aggregate(matches, initial, merge_match)["words"]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches``, ``n_hit`` (matched word count) and ``items`` for each document.

    A match is ``window`` or more consecutive words of an item, or all words of a shorter item. ``matches`` holds
    the maximal matches with their word offsets in the document and in one item; ``items`` holds the sorted,
    distinct ids of all matched items as strings. Documents and items without words never match. An item with a null
    id produces matches but is omitted from ``items``. Duplicate documents get the same result. An empty benchmark
    matches nothing, and an empty corpus returns no rows.
    """
    blocks = list(_split_benchmark(benchmark, block_bytes))
    array_cols = ("matches", "items")
    passthrough_cols = ("doc_id", "text") if len(blocks) > 1 else ("doc_id",)

    def add_matches(df: DataFrame, broadcast_index: Broadcast) -> DataFrame:
        existing_cols = [name for name in array_cols if name in df.columns]
        previous = F.struct(*passthrough_cols, *existing_cols).alias("before")
        matches_df = map_texts(
            df,
            previous,
            lambda texts: broadcast_index.value.search(texts),
            _RESULT_SCHEMA,
            SHARD_BYTES,
        )
        merged_df = matches_df.withColumns(
            {name: F.concat(f"before.{name}", name) for name in existing_cols}
        )
        return merged_df.select(
            *(f"before.{name}" for name in passthrough_cols), "n_words", *array_cols
        )

    result_df = _apply_per_block(
        docs.select("doc_id", "text"), add_matches, blocks, window
    )
    return result_df.withColumn("matches", F.sort_array("matches")).select(
        "doc_id",
        "n_words",
        "matches",
        _count_covered_words(F.col("matches")).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact("items"))).alias("items"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the documents for which :func:`find_contamination` finds no match, preserving all columns."""

    def drop_contaminated(df: DataFrame, broadcast_index: Broadcast) -> DataFrame:
        return filter_by_kernel(
            df, lambda texts: broadcast_index.value.is_clean(texts), SHARD_BYTES
        )

    return _apply_per_block(
        docs, drop_contaminated, _split_benchmark(benchmark, block_bytes), window
    )
