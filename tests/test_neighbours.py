"""Tests for the k-nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from inkledger.jobs import get_reference_sql
from inkledger.kernels.cells import CellTree
from inkledger.operators import neighbours
from inkledger.operators.neighbours import CellSearch, nearest_neighbours
from inkledger.plans.models.traffic_profiles import run_traffic_profiles
from inkledger.plans.risk.related_accounts import run_removed_account_lookalikes
from tests.support import assert_rows_equal, query_duckdb_rows, make_df


def brute_force_knn(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    if not candidates:
        return []
    ids = [row[0] for row in candidates]
    points = np.array([row[1:] for row in candidates])
    return [
        (query_id, rank, neighbour_id, float(distance))
        for query_id, *point in queries
        for rank, (distance, neighbour_id) in enumerate(
            sorted(zip(np.sqrt(sum((points - point).T ** 2)), ids))[:k], 1
        )
    ]


def assert_matches_brute_force(
    spark, queries: np.ndarray, candidates: np.ndarray, **options
) -> None:
    inputs = [
        [(n, *point) for n, point in enumerate(points.tolist())]
        for points in (queries, candidates)
    ]
    dfs = (
        make_df(spark, "id long, x double, y double, z double", rows) for rows in inputs
    )
    assert_rows_equal(
        nearest_neighbours(*dfs, "id", ["x", "y", "z"], 10, **options),
        brute_force_knn(*inputs, 10),
    )


@pytest.mark.parametrize(
    "options",
    [{"cell_rows": 16}, {"cell_rows": 256}, {"cell_rows": 16, "sample_rows": 200}],
)
def test_knn_handles_clusters_duplicates_ties_and_outliers(
    spark, many_tasks, monkeypatch, options
):
    monkeypatch.setattr(neighbours, "_TASK_POINTS", 1000)
    rng = np.random.default_rng(5)

    def generate_points(size: int) -> np.ndarray:
        uniform = rng.random((size, 3))
        cluster = rng.normal(0.5, 1e-4, (size, 3))
        lattice = rng.integers(0, 4, (size, 3)) / 4
        duplicates = np.zeros((size, 3))
        return rng.permutation(
            np.vstack(
                [uniform, cluster, lattice, duplicates, rng.normal(0, 1e3, (3, 3))]
            )
        )

    assert_matches_brute_force(
        spark, generate_points(50), generate_points(800), **options
    )


@pytest.mark.parametrize("candidates", [0, 3, 40])
def test_knn_handles_few_candidates(spark, candidates):
    rng = np.random.default_rng(6)
    assert_matches_brute_force(spark, rng.random((5, 3)), rng.random((candidates, 3)))


def test_cell_tree_prunes_most_cells_per_query():
    rng = np.random.default_rng(7)
    tree = CellTree.build(rng.random((64_000, 4)), 64)
    queries = rng.random((500, 4))
    query_indices, _ = tree.cells_within(queries, tree.reach(queries, 10))
    assert len(np.unique(tree.cell_of(tree.sample))) >= 1000
    assert len(query_indices) / len(queries) < 15


def test_comparisons_per_query_stay_bounded_when_candidates_exceed_sample_size(spark):
    def count_comparisons_per_query(num_candidates: int) -> float:
        axes = {axis: F.xxhash64("id", F.lit(axis)) / 2.0**63 for axis in "xyz"}
        points = spark.range(-300, num_candidates).withColumns(
            axes | {"seeks": F.col("id") < 0}
        )
        cells = (
            CellSearch(list(axes), k=10, cell_rows=64, sample_rows=2000)
            .place(points)
            .groupBy("cell")
        )
        pair_counts = cells.agg(
            (F.count_if("seeks") * F.count_if(~F.col("seeks"))).alias("pairs")
        )
        return pair_counts.agg(F.sum("pairs")).first()[0] / 300

    # Splitting cells in half leaves them at 50-100% capacity. A fixed cell count would need about 10x the comparisons.
    assert count_comparisons_per_query(100_000) < 2 * count_comparisons_per_query(
        10_000
    )


def test_lookalikes_match_exact_nearest_neighbours(spark, sample_data):
    data_dir = sample_data / "sf0.1"
    profiles = query_duckdb_rows(data_dir, get_reference_sql(run_traffic_profiles))
    removed_ids = {
        user
        for (user,) in query_duckdb_rows(
            data_dir, "SELECT user_id FROM activity WHERE audit_status = '7'"
        )
    }
    queries = [row for row in profiles if row[0] in removed_ids]
    expected = brute_force_knn(
        queries, [row for row in profiles if row[0] not in removed_ids], 10
    )
    assert expected
    assert_rows_equal(run_removed_account_lookalikes(spark, str(data_dir)), expected)
