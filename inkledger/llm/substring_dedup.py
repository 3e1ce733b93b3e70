"""Deduplicate passages that occur earlier in the corpus, using level-wise length doubling.

A window can only be a duplicate if its substrings are. The first level therefore compares short seeds, each
representing several adjacent windows, and each later level extends only the repeated ranges to twice their length.
The first level prunes most of the corpus at a cost of about one hash per eight words. Measurement keeps doubling
until no candidates remain. Removal stops at the full window size, since a longer repeat is a run of full windows.
"""

from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.llm.kernels.doubling import Level, longest_marked, remove_marked_windows
from inkledger.llm.shards import SHARD_BYTES, Shards
from inkledger.operators.combine import union_by_name

WINDOW_WORDS = 20
SEED_WORDS = 5

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: int, end: int>>, text string"


def _first_level(seed: int, window: int) -> Level:
    if not 1 <= seed <= window:
        raise ValueError(f"the seed must have between 1 and {window} words, not {seed}")
    return Level(seed, seed, window)


def _iter_doubling_levels(
    shards: Shards, level: Level, removing: bool
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each level's length and repeats. If ``removing``, stop at the full window and omit first occurrences."""
    candidates = None
    while True:
        is_final = removing and level.length == level.window
        repeats = shards.repeats(
            partial(level.windows, ranked=is_final),
            level.density,
            candidates,
            spare_first=is_final,
        )
        yield level.length, repeats.rows
        if is_final or not repeats.at_most:
            return
        level, candidates = level.doubled(), repeats.rows


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    seed: int = SEED_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_removed``, the ``removed`` word spans and the remaining ``text`` per row.

    A word is removed if it is part of ``window`` consecutive words that also occur earlier, either in a document
    with a smaller id or at an earlier position in the same document. Windows are taken from the original input and
    compared by 96-bit hash. The remaining words are joined by single spaces. ``seed`` and ``shard_bytes`` do not
    affect the result.

    Null text has no words, and null ids sort last. Rows with the same id are ordered by text hash, and one of each
    set of identical rows is treated as the first occurrence. Empty input returns no rows.
    """
    level = _first_level(seed, window)
    shards = Shards.store(docs, shard_bytes)
    *_, (_, duplicates) = _iter_doubling_levels(shards, level, removing=True)
    return shards.apply(
        lambda shard, marks: remove_marked_windows(shard, marks, window),
        _RESULT_SCHEMA,
        duplicates,
    )


def measure_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    seed: int = SEED_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``repeat_length`` per row, to show what a larger ``window`` would match.

    ``repeat_length`` is the largest ``window * 2**k`` such that a passage of that many words also occurs at another
    position in the corpus, or 0 if there is none. Each level scans the corpus once and compares 64-bit hashes.
    Null text has no words, duplicate rows count as repeats of each other, and empty input returns no rows.
    """
    level = _first_level(seed, window)
    shards = Shards.store(docs, shard_bytes)
    levels = _iter_doubling_levels(shards, level, removing=False)
    marks = union_by_name(
        repeats.withColumn("length", F.lit(length)) for length, repeats in levels
    )
    schema = "doc_id long, n_words long, repeat_length long"
    return shards.apply(longest_marked, schema, marks.where(F.col("length") >= window))
