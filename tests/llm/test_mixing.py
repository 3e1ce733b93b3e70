"""Test source targets against iterative reallocation, and stream positions against the curriculum schedules."""

from collections import Counter

import pytest

from inkledger.llm.mixing import (
    Curriculum,
    round_robin_scheduler,
    mix_sources,
    plan_mix,
)
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_text,
    split_words,
)
from tests.support import settings

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * size_per_weight > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * size_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def test_sources_meet_targets_regardless_of_partitioning(spark):
    doc_counts = {"big": 900, "Z": 2, "b": 60, "é": 250, "\uffff": 1, "😀": 400, "": 30}
    rows = [
        (n, generate_text(5 + n % 40, n), source)
        for source, count in doc_counts.items()
        for n in range(count)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [(1, "", "wordless")]
    plan = plan_mix(documents(spark, rows, DOCUMENTS_SCHEMA)).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.size * len(row.positions)
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    targets = compute_expected_targets(sizes)
    assert Counter(row[:3] for row in plan) == Counter(
        (n, source, len(split_words(text))) for n, text, source in rows
    )
    assert all(
        row.source_size == sizes[row.source] and len(row.positions) <= 3 for row in plan
    )
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(
        abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2
        for source, target in targets.items()
    )
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_rows(
            plan_mix(documents(spark, rows[::-1], DOCUMENTS_SCHEMA).repartition(5)),
            plan,
        )


def test_stream_is_sorted_and_follows_source_schedules(spark):
    rows = [
        (n, generate_text(10, n), source)
        for source in ("fading", "late", "off")
        for n in range(500)
    ]
    curriculum = Curriculum(round_robin_scheduler([(2, 0), (0, 0, 4), (0, 0)]))
    docs_df = documents(spark, rows, DOCUMENTS_SCHEMA)
    mixed_df = mix_sources(docs_df, curriculum)
    stream = mixed_df.collect()
    assert (
        mixed_df.columns == docs_df.columns
        and stream[0].document == CONFLICTING_COLUMN_NAMES[0]
    )
    assert [row.position for row in stream] == sorted(row.position for row in stream)
    assert Counter((row.source, row.epoch) for row in stream) == {
        (source, epoch): count
        for source in ("fading", "late")
        for epoch, count in enumerate((500, 250))
    }
    for progress in (0.1, 0.5, 0.6, 0.9):
        cumulative_counts = Counter(
            row.source for row in stream if row.position <= progress
        )
        assert cumulative_counts["fading"] == pytest.approx(
            750 * (2 * progress - progress**2), abs=1
        )
        assert cumulative_counts["late"] == pytest.approx(
            750 * (2 * max(progress - 0.5, 0)) ** 2, abs=1
        )
