"""Mix data sources according to target weights that change over the course of training.

Training time runs from 0 to 1. Each source has a ``schedule``: its weights at equally spaced times, linearly
interpolated. The schedule's integral determines how many words the source contributes, and the cumulative integral
how many it should have contributed by a given time. Inverting the latter gives each document's training position
without looping over training steps, and sorting by position interleaves the sources.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkledger.llm.arrays import let, running
from inkledger.llm.corpus import WORD_PATTERN, text_or_empty, document_struct
from inkledger.operators.ranking import row_number_per_group, running_totals
from inkledger.operators.skew import shuffle_join, get_shuffle_partitions
from inkledger.sources.workspace import materialize, materialize_with_metrics

# Takes one row per ``source`` and adds a ``schedule`` column, an array of two or more non-negative weights.
Scheduler = Callable[[DataFrame], DataFrame]

# Mean weights of 1, 2 and 3: one schedule ramps down, one peaks halfway, and one ramps up.
DEFAULT_SCHEDULES = ((1.5, 1.0, 0.5), (1.5, 2.5, 1.5), (2.0, 3.0, 4.0))

_SLICES_PER_TASK = 4


def round_robin_scheduler(
    schedules: Sequence[Sequence[float]] = DEFAULT_SCHEDULES,
) -> Scheduler:
    """Return a scheduler that assigns schedules round-robin to the sources in code point order, nulls last."""

    def assign_schedules(sources_df: DataFrame) -> DataFrame:
        choices = F.array(
            *(F.lit([float(weight) for weight in schedule]) for schedule in schedules)
        )
        ranked_df = row_number_per_group(sources_df, [], [F.asc_nulls_last("source")])
        return ranked_df.withColumn(
            "schedule", choices[(F.col("position") - 1) % len(schedules)]
        ).drop("position")

    return assign_schedules


@dataclass(frozen=True)
class Curriculum:
    """Mixing configuration. ``budget`` is the mix size as a multiple of the corpus size; ``max_epochs`` caps uses per document."""

    scheduler: Scheduler = round_robin_scheduler()
    budget: float = 1.0
    max_epochs: int = 3
    seed: int = 0


def _cumulative_integral(schedule: Column) -> Column:
    """Integrate a schedule from time 0 to the end of each of its segments."""
    num_segments = F.size(schedule) - 1
    starts = F.slice(schedule, 1, num_segments)
    ends = F.slice(schedule, 2, num_segments)
    return running(
        F.zip_with(starts, ends, lambda start, end: (start + end) / (2 * num_segments)),
        add,
    )


def _inverse_cdf(fraction: Column, schedule: Column, integrals: Column) -> Column:
    """Return the time at which a schedule's cumulative integral reaches a positive ``fraction`` of its total."""
    target_area = fraction * F.element_at(integrals, -1)

    def solve_in_segment(segment: Column) -> Column:
        area = (
            target_area - F.coalesce(F.get(integrals, segment - 1), F.lit(0.0))
        ) * F.size(integrals)
        weight = schedule[segment]
        slope = schedule[segment + 1] - schedule[segment]
        # This form of the quadratic formula also works when the slope is zero.
        offset = F.try_divide(
            2 * area,
            weight + F.sqrt(F.greatest(weight * weight + 2 * slope * area, F.lit(0.0))),
        )
        return (segment + offset) / F.size(integrals)

    return let(
        F.size(F.filter(integrals, lambda integral: integral < target_area)),
        solve_in_segment,
    )


def source_targets(sources_df: DataFrame, curriculum: Curriculum) -> DataFrame:
    """Add ``schedule``, ``integrals`` and a ``target`` word count to each row of ``source`` and ``source_size``.

    The budget is allocated in proportion to mean weight. Each source is capped at ``max_epochs`` times its size, and
    the excess is redistributed to the others (water-filling). Sources saturate in order of capacity per unit weight,
    so running totals along that order give the final words per unit weight in one pass, for any number of sources.
    """
    weight = F.element_at("integrals", -1)
    capacity = curriculum.max_epochs * F.col("source_size")
    scheduled_df = curriculum.scheduler(sources_df).withColumn(
        "integrals", _cumulative_integral(F.col("schedule"))
    )
    usable_capacity = F.when(weight > 0, capacity).otherwise(0)
    # In this order, a row's running totals cover the sources that are still unsaturated when its own source reaches its cap.
    order_by = [F.try_divide(capacity, weight).desc_nulls_first(), "source"]
    totals_df = running_totals(
        scheduled_df,
        [],
        order_by,
        {"open": weight, "room": usable_capacity, "words": F.col("source_size")},
    )
    remaining_budget = curriculum.budget * F.col("words_total") - (
        F.col("room_total") - F.col("room")
    )
    materialized_df, metrics = materialize_with_metrics(
        totals_df,
        "source-targets",
        level=F.max(F.try_divide(remaining_budget, F.col("open"))),
    )
    target = F.least(capacity.cast("double"), weight * (metrics["level"] or 0.0))
    return materialized_df.select(
        "source", "source_size", "schedule", "integrals", target.alias("target")
    )


def _build_mix_plan(
    docs: DataFrame, payload: Column, curriculum: Curriculum
) -> DataFrame:
    """Order each source's documents by hash and derive the position of each use from the cumulative word count.

    Each source is split by hash range into slices that are summed separately, so a large source does not cause skew.
    """
    sort_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(curriculum.seed), "doc_id", text_or_empty()), 1
    )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct(F.col("source").cast("string").alias("source")).alias(
        "origin"
    )
    sized_df = docs.select(
        payload,
        source_key,
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        sort_hash.alias("turn"),
        F.floor(
            sort_hash / 2.0**63 * _SLICES_PER_TASK * get_shuffle_partitions(docs)
        ).alias("slice"),
    )
    slices_df = materialize(
        sized_df.groupBy("origin", "slice").agg(F.sum("size").alias("words")),
        "source-slices",
    )
    sources_df = slices_df.groupBy("origin.source").agg(
        F.sum("words").alias("source_size")
    )
    targets_df = source_targets(sources_df, curriculum).select(source_key, "*")

    def exclusive_cumsum(column: str, window: Window) -> Column:
        return F.sum(column).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col(column)

    slice_offset = exclusive_cumsum(
        "words", Window.partitionBy("origin").orderBy("slice")
    )
    slice_offsets_df = shuffle_join(
        slices_df.withColumn("opening", slice_offset), targets_df, ["origin"]
    )
    slice_window = Window.partitionBy("origin", "slice").orderBy("turn", "size")
    midpoint = (
        F.col("opening") + exclusive_cumsum("size", slice_window) + F.col("size") / 2
    )
    midpoints_df = shuffle_join(
        sized_df, slice_offsets_df, ["origin", "slice"]
    ).withColumn("middle", midpoint)

    epoch_offsets = F.array(
        *(
            F.col("middle") + epoch * F.col("source_size")
            for epoch in range(curriculum.max_epochs)
        )
    )
    selected_offsets = F.filter(
        epoch_offsets, lambda offset: (F.col("size") > 0) & (offset <= F.col("target"))
    )
    positions = F.transform(
        selected_offsets,
        lambda offset: _inverse_cdf(
            offset / F.col("target"), F.col("schedule"), F.col("integrals")
        ),
    )
    return midpoints_df.select(
        "document",
        "source",
        "size",
        "source_size",
        "target",
        positions.alias("positions"),
    )


def plan_mix(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target`` and training ``positions``.

    Rows are range-sorted by first position, with unused rows last. Documents are never split, so a source misses
    its target by at most half a document. Null is treated as its own source, and texts with no words are never
    selected. Duplicate rows count as separate documents. The plan depends only on the rows and the seed, not on
    partitioning. Empty input returns no rows.
    """
    plan_df = _build_mix_plan(docs, F.struct("doc_id").alias("document"), curriculum)
    sorted_df = plan_df.orderBy(
        F.get("positions", 0).asc_nulls_last(), "document.doc_id"
    )
    return sorted_df.select("document.doc_id", *plan_df.columns[1:])


def mix_sources(docs: DataFrame, curriculum: Curriculum = Curriculum()) -> DataFrame:
    """Return the training stream for :func:`plan_mix`: one row per use of a document, range-sorted by position.

    All input columns are preserved. ``epoch`` (0-based) and ``position`` are added, replacing any columns with those names.
    """
    plan_df = _build_mix_plan(docs, document_struct(), curriculum)
    exploded_df = plan_df.select(
        "document", "source", F.posexplode("positions").alias("epoch", "position")
    )
    document_with_position = (
        F.col("document")
        .withField("epoch", F.col("epoch"))
        .withField("position", F.col("position"))
    )
    return (
        exploded_df.orderBy("position", "source")
        .select(document_with_position.alias("document"))
        .select("document.*")
    )
