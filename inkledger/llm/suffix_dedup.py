"""Remove every long byte string that occurs more than once (Lee et al., "Deduplicating training data", 2022).

Sorting suffixes makes duplicates adjacent. A full suffix array would be many times the size of the corpus, so this
module sorts a sparse subset that still finds every duplicate: the suffixes at anchors, about one per 150 bytes.
They are partitioned by prefix, and only those that share a prefix with another suffix are fetched and sorted.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.llm.kernels.anchors import ANCHOR_BYTES, AnchoredWindows, without_spans
from inkledger.llm.shards import SHARD_BYTES, Shards
from inkledger.operators.combine import union_by_name
from inkledger.operators.skew import salted_join
from inkledger.sources.workspace import CountedFrame, materialize_with_count

MIN_LENGTH = 400

# Maximum number of suffixes sorted together for one key, and the approximate sort batch size of a task.
SORT_ROWS = 4096

_NARROWING_FACTOR = 16
_BYTES_PER_WORD = 6

_PIECE_SCHEMA = "key long, lead int, content binary, shard long, places array<int>"
_SPAN_SCHEMA = "shard long, places array<int>, start int, end int"
_RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, removed array<struct<start: int, end: int>>, kept binary"


def _split_by_offset_band(
    segments: DataFrame, window_length: int, band_width: int
) -> DataFrame:
    """Split segments into bands of ``band_width`` by each window's offset from the anchor.

    Windows in a band share all but ``band_width - 1`` bytes, and the shared bytes form a more selective key.
    Identical windows still get the same key.
    """
    lead, band = F.col("lead"), F.col("band")
    min_offset = lead - (F.length("content") - window_length)
    bands = F.sequence(
        (min_offset / band_width).cast("int"), (lead / band_width).cast("int")
    )
    lower = F.greatest(min_offset, band * band_width)
    upper = F.least(lead, band * band_width + band_width - 1)
    shared_bytes = F.substring(
        "content", lead - band * band_width + 1, F.lit(window_length - band_width + 1)
    )
    updates = {
        "key": F.xxhash64("key", band, shared_bytes),
        "content": F.substring(
            "content", lead - upper + 1, upper - lower + window_length
        ),
        "places": F.transform("places", lambda position: position + lead - upper),
    }
    # Update "lead" last; otherwise Spark would resolve it to the new value inside the lambda.
    return (
        segments.withColumn("band", F.explode(bands))
        .withColumns(updates)
        .withColumn("lead", upper)
        .drop("band")
    )


def _find_spans_by_suffix_sort(
    segments: DataFrame, max_rows: int, windows: AnchoredWindows, sort_rows: int
) -> DataFrame:
    buckets = segments.withColumn(
        "bundle", F.pmod("key", max_rows // sort_rows + 1)
    ).groupBy("bundle")
    return buckets.applyInArrow(lambda rows: windows.repeated_spans(rows), _SPAN_SCHEMA)


def _find_repeated_spans(
    segments: CountedFrame, windows: AnchoredWindows, sort_rows: int
) -> Iterator[DataFrame]:
    """Yield repeated spans by sorting each key's segments. Hot keys are split until each group is small or uniform."""
    band_width = windows.choices
    while True:
        all_identical = F.min(F.xxhash64("content")) == F.max(F.xxhash64("content"))
        key_stats = segments.rows.groupBy("key").agg(
            F.count("*").alias("n"), all_identical.alias("alike")
        )
        # At width 1, windows with the same key differ only on a hash collision, which the sort resolves.
        is_hot_key = (F.col("n") > sort_rows) & (F.col("alike") | F.lit(band_width > 1))
        hot_keys = materialize_with_count(
            key_stats.where(is_hot_key).drop("n"), "crowded-keys"
        )
        if not hot_keys.at_most:
            yield _find_spans_by_suffix_sort(
                segments.rows, segments.at_most, windows, sort_rows
            )
            return
        flagged = salted_join(
            segments.rows,
            hot_keys.rows,
            ["key"],
            ["shard", "places"],
            "left",
            hot_keys.at_most,
        )
        yield _find_spans_by_suffix_sort(
            flagged.where(F.col("alike").isNull()), segments.at_most, windows, sort_rows
        )
        yield flagged.where("alike").select(
            "shard", "places", F.lit(0).alias("start"), F.length("content").alias("end")
        )
        band_width = max(band_width // _NARROWING_FACTOR, 1)
        unresolved = flagged.where(~F.col("alike")).drop("alike")
        segments = materialize_with_count(
            _split_by_offset_band(unresolved, windows.length, band_width), "pieces"
        )
        if not segments.at_most:
            return


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    shard_bytes: int = SHARD_BYTES,
    sort_rows: int = SORT_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_removed``, the ``removed`` byte spans and the ``kept`` bytes per row.

    A byte is removed if it is part of ``min_length`` consecutive UTF-8 bytes that also occur at another position,
    in the same or any other document, including overlapping occurrences. All occurrences are removed. ``kept`` is
    binary because a span boundary may fall inside a character. ``shard_bytes`` and ``sort_rows`` limit memory use
    and do not affect the result.

    Null text is treated as empty. Ids are not used for matching, so they may be null or non-unique, and duplicate
    rows are handled like any other repeat. Empty input returns no rows.
    """
    if min_length < ANCHOR_BYTES:
        raise ValueError(
            f"min_length must be at least {ANCHOR_BYTES}, not {min_length}"
        )
    shards = Shards.store(docs, shard_bytes)
    windows = AnchoredWindows(min_length)
    candidates = shards.repeats(
        windows.keys, density=2 * _BYTES_PER_WORD / windows.choices
    )
    segments = materialize_with_count(
        shards.apply(windows.pieces, _PIECE_SCHEMA, candidates.rows), "pieces"
    )
    return shards.apply(
        without_spans,
        _RESULT_SCHEMA,
        union_by_name(_find_repeated_spans(segments, windows, sort_rows)),
    )
