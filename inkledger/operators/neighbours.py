"""An exact k-nearest-neighbour join for low-dimensional points.

The space is partitioned into cells using a sample of the candidates, and oversized cells are split recursively
using their own samples, so the number of cells scales with the input. Each query point first searches its own cell
to get an upper bound on the distance to its neighbours, and is then routed to every cell within that radius.
Sampling affects only performance, never the result: every candidate that could be a neighbour is compared.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inkledger.functions.hashing import uniform_hash
from inkledger.kernels.cells import (
    to_feature_matrix,
    assign_subcells,
    squared_distances,
)
from inkledger.operators.combine import union_by_name
from inkledger.operators.ranking import top_n_per_group
from inkledger.operators.skew import shuffle_join, salted_join
from inkledger.sources.workspace import (
    CountedFrame,
    materialize,
    materialize_with_count,
)

_SAMPLE_PER_CELL = 64

# Approximate number of points from one cell that a task assigns to subcells at a time.
_TASK_POINTS = 200_000


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    id_column: str,
    features: Sequence[str],
    k: int,
    cell_rows: int = 1024,
    sample_rows: int = 32_768,
) -> DataFrame:
    """Return each query's ``k`` nearest candidates as ``id_column``, ``position``, ``neighbour`` and ``distance``.

    Distance is Euclidean over ``features``, which must be finite and non-null. Ties go to the lower id, and ids
    must be unique integers. ``cell_rows`` is the target number of candidates per cell, and ``sample_rows`` is the
    approximate maximum sample size used to split one cell.
    """
    # Among candidates with identical coordinates, only the k lowest ids can appear in a result.
    eligible = top_n_per_group(candidates, features, [id_column], k)
    points = union_by_name(
        df.select(
            F.col(id_column).cast("long").alias("id"),
            *features,
            F.lit(is_query).alias("seeks"),
        )
        for df, is_query in ((queries, True), (eligible, False))
    )
    search = CellSearch(list(features), k, cell_rows, sample_rows)
    nearest = search.compare(search.place(points))
    return nearest.select(
        F.col("id").alias(id_column), "position", "neighbour", "distance"
    )


@dataclass(frozen=True)
class CellSearch:
    """The stages of the join. Points have an ``id``, the ``features`` and a ``seeks`` flag that marks queries."""

    features: list[str]
    k: int
    cell_rows: int
    sample_rows: int

    def place(self, points: DataFrame) -> DataFrame:
        """Assign each candidate to its own ``cell``, and each query to every cell within its squared radius ``reach``."""
        root_cell = F.lit(0).cast("long")
        points = materialize(
            points.withColumns({"cell": root_cell, "reach": F.lit(np.inf)}), "points"
        )
        level_samples = []
        while (samples := self._guides(points)).at_most:
            level_samples.append(samples.rows)
            points = self._descend(points, samples.rows, within_reach=False)
        if not level_samples:
            return points
        local_kth_distances = (
            self.compare(points)
            .where(F.col("position") == self.k)
            .select("id", "squared")
        )
        queries = shuffle_join(
            points.where("seeks"), local_kth_distances, ["id"], "left"
        )
        queries = queries.withColumns(
            {"cell": root_cell, "reach": F.least("reach", "squared")}
        ).drop("squared")
        for level_sample in level_samples:
            queries = self._descend(queries, level_sample, within_reach=True)
        return union_by_name([queries, points.where(~F.col("seeks"))])

    def _guides(self, points: DataFrame) -> CountedFrame:
        """Sample the candidates of every oversized cell."""
        candidates = points.where(~F.col("seeks"))
        max_cell_size = 4 * max(self.cell_rows, self.k, _SAMPLE_PER_CELL)
        oversized_cells = materialize_with_count(
            candidates.groupBy("cell").count().where(F.col("count") > max_cell_size),
            "crowded",
        )
        if not oversized_cells.at_most:
            return oversized_cells
        max_sample_size = max(self.sample_rows, 2 * _SAMPLE_PER_CELL)
        fraction = F.least(
            F.lit(_SAMPLE_PER_CELL / self.cell_rows), max_sample_size / F.col("count")
        )
        with_cell_counts = salted_join(
            candidates,
            oversized_cells.rows,
            ["cell"],
            ["id"],
            few_rows=oversized_cells.at_most,
        )
        sampled = with_cell_counts.where(uniform_hash(["cell", "id"], 0) < fraction)
        return materialize_with_count(
            sampled.select("cell", "id", *self.features), "guides"
        )

    def _descend(
        self, points: DataFrame, samples: DataFrame, within_reach: bool
    ) -> DataFrame:
        """Assign points to subcells. All tasks of a cell receive the same sample, so they split it identically."""
        features, k = self.features, self.k
        tasks_per_cell = points.groupBy("cell").agg(
            F.ceil(F.count("*") / _TASK_POINTS).alias("tasks")
        )
        task_counts = materialize_with_count(tasks_per_cell, "cell-sizes")

        def group_by_task(df: DataFrame, task_id: Column):
            with_task_counts = salted_join(
                df, task_counts.rows, ["cell"], ["id"], few_rows=task_counts.at_most
            )
            return (
                with_task_counts.withColumn("task", task_id)
                .drop("tasks")
                .groupBy("cell", "task")
            )

        def split_cell(cell_points: pa.Table, sample: pa.Table) -> pa.Table:
            return assign_subcells(
                cell_points.drop_columns("task"),
                sample,
                features,
                k,
                _SAMPLE_PER_CELL,
                within_reach,
            )

        hashed_task = F.pmod(F.xxhash64("id"), "tasks")
        all_tasks = F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
        cogrouped = group_by_task(points, hashed_task).cogroup(
            group_by_task(samples, all_tasks)
        )
        routed = cogrouped.applyInArrow(
            split_cell, f"{points.schema.toNullable().toDDL()}, part long"
        )
        return materialize(
            routed.withColumn("cell", F.xxhash64("cell", "part")).drop("part"), "cells"
        )

    def compare(self, assigned_points: DataFrame) -> DataFrame:
        """Return each query's ``k`` nearest candidates in its cells. Cells are tiled to bound the group size."""
        features = self.features
        k = self.k
        is_query = F.col("seeks")
        tile_rows = 2 * self.cell_rows
        grid_sizes = assigned_points.groupBy("cell").agg(
            F.ceil(F.count_if(is_query) / tile_rows).alias("rows"),
            F.ceil(F.count_if(~is_query) / tile_rows).alias("columns"),
        )
        grids = materialize_with_count(
            grid_sizes.where((F.col("rows") > 0) & (F.col("columns") > 0)), "grids"
        )

        def explode_tile_indices(count_column: str, use_single_index: Column) -> Column:
            hashed_index = F.array(F.pmod(F.xxhash64("id"), count_column))
            return F.explode(
                F.when(use_single_index, hashed_index).otherwise(
                    F.sequence(F.lit(0), F.col(count_column) - 1)
                )
            )

        tiled = (
            salted_join(
                assigned_points, grids.rows, ["cell"], ["id"], few_rows=grids.at_most
            )
            .withColumn("row", explode_tile_indices("rows", is_query))
            .withColumn("column", explode_tile_indices("columns", ~is_query))
            .drop("rows", "columns")
        )

        def compare_tile(tile: pa.Table) -> pa.Table:
            coords = to_feature_matrix(tile, features)
            ids = tile["id"].to_numpy()
            query_mask = tile["seeks"].to_numpy()
            sq_distances = squared_distances(coords[query_mask], coords[~query_mask])
            sq_radius = tile["reach"].to_numpy()[query_mask]
            if sq_distances.shape[1] > k:
                sq_radius = np.minimum(
                    sq_radius, np.partition(sq_distances, k - 1, axis=1)[:, k - 1]
                )
            query_idx, candidate_idx = np.nonzero(sq_distances <= sq_radius[:, None])
            return pa.table(
                {
                    "id": ids[query_mask][query_idx],
                    "neighbour": ids[~query_mask][candidate_idx],
                    "squared": sq_distances[query_idx, candidate_idx],
                }
            )

        grouped = tiled.groupBy("cell", "row", "column")
        tile_neighbours = grouped.applyInArrow(
            compare_tile, "id long, neighbour long, squared double"
        )
        return top_n_per_group(
            tile_neighbours.withColumn("distance", F.sqrt("squared")),
            ["id"],
            ["distance", "neighbour"],
            k,
        )
