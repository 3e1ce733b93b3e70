"""A daily traffic index that controls for changes in the publisher mix.

A publisher's daily views are modelled as a publisher size factor times the day's index, chosen so that fitted
views sum to actual views for every publisher and every day. Given the indexes, each size has a closed form,
which leaves one unknown per day. Newton's method solves for these in a few iterations, even when only a few
publishers connect two periods. In each iteration, tasks compute partial sums over their publishers, and only a
days-by-days matrix is collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import total
from inkledger.kernels.batches import rebatch
from inkledger.operators.timelines import aggregate_entity_days
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import DOUBLE, TEXT, build_schema
from inkledger.sources.workspace import materialize

# Steps are taken in log-index space. Convergence is quadratic, so the remaining error is roughly the square
# of the last step.
_CONVERGENCE_TOLERANCE = 1e-6
_MAX_STEP_SIZE = 2.0
_MAX_PASSES = 200

# Maximum number of publisher-by-day matrix entries that a task holds in memory at a time.
_MAX_BLOCK_ENTRIES = 2_000_000


@dataclass(frozen=True)
class _FitState:
    """The model fit evaluated at ``log_index``.

    ``loss`` is the convex objective being minimised. ``coupling[d, e]`` is the sum over publishers of their
    views times their fitted shares of days d and e; each row sums to that day's fitted views.
    """

    log_index: np.ndarray
    loss: float
    coupling: np.ndarray


def traffic_index(tiered_activity: DataFrame) -> DataFrame:
    """Return, per day, the count of publishers with views, their views and the index (mean 1 over connected days)."""
    daily_views = aggregate_entity_days(
        tiered_activity, "user_id", {"pv": total("pv")}
    ).where(F.col("pv") > 0)
    publisher_days = materialize(daily_views, "cells")
    daily_totals = publisher_days.groupBy("dt", "day").agg(
        F.count("*").alias("publisher_num"), F.sum("pv").alias("pv")
    )
    daily_rows = sorted(daily_totals.collect())
    index = _solve_traffic_index(publisher_days, daily_rows) if daily_rows else []
    index_df = create_small_df(
        publisher_days.sparkSession,
        zip((row.dt for row in daily_rows), index),
        build_schema(dt=TEXT, traffic_index=DOUBLE),
    )
    return daily_totals.drop("day").join(index_df, "dt")


def _solve_traffic_index(publisher_days: DataFrame, daily_rows: list) -> np.ndarray:
    # The fit needs only each publisher's total views and list of days, which has at most one entry per calendar day.
    publishers = materialize(
        publisher_days.groupBy("user_id").agg(
            F.collect_list("day").alias("days"), F.sum("pv").alias("pv")
        ),
        "publishers",
    )
    day_numbers = np.array([row.day for row in daily_rows])
    actual_views = np.array([row.pv for row in daily_rows], dtype=float)

    fit = _evaluate_fit(
        publishers,
        day_numbers,
        actual_views,
        np.log(actual_views / [row.publisher_num for row in daily_rows]),
    )
    connected_days = _find_connected_days(fit.coupling > 0)
    step = _compute_newton_step(fit, actual_views, connected_days)
    for _ in range(_MAX_PASSES):
        if np.abs(step).max() < _CONVERGENCE_TOLERANCE:
            index = np.exp(fit.log_index + step)
            return index * connected_days.sum(axis=1) / (connected_days @ index)
        trial_fit = _evaluate_fit(
            publishers, day_numbers, actual_views, fit.log_index + step
        )
        if trial_fit.loss <= fit.loss + 1e-12 * actual_views.sum():
            fit = trial_fit
            step = _compute_newton_step(trial_fit, actual_views, connected_days)
        else:
            step = step / 2
    raise ArithmeticError(
        f"the traffic index did not settle within {_MAX_PASSES} passes"
    )


def _evaluate_fit(
    publishers: DataFrame,
    day_numbers: np.ndarray,
    actual_views: np.ndarray,
    log_index: np.ndarray,
) -> _FitState:
    day_count = len(day_numbers)
    index = np.exp(log_index)
    batch_size = max(1, _MAX_BLOCK_ENTRIES // day_count)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        coupling = np.zeros((day_count, day_count))
        partial_loss = 0.0
        for batch in rebatch(batches, batch_size):
            views = batch["pv"].to_numpy().astype(float)
            publisher_idx = np.repeat(
                np.arange(len(batch)), batch["days"].value_lengths().to_numpy()
            )
            day_idx = np.searchsorted(day_numbers, batch["days"].flatten().to_numpy())
            index_totals = np.bincount(publisher_idx, index[day_idx])
            shares = np.zeros((len(batch), day_count))
            shares[publisher_idx, day_idx] = (
                index[day_idx] / index_totals[publisher_idx]
            )
            coupling += shares.T @ (shares * views[:, None])
            partial_loss += views @ np.log(index_totals)
        sums = np.append(coupling, partial_loss)
        nonzero_idx = np.flatnonzero(sums)
        yield pa.record_batch({"entry": nonzero_idx, "value": sums[nonzero_idx]})

    grouped_entries = publishers.mapInArrow(
        compute_partial_sums, "entry long, value double"
    ).groupBy("entry")
    entry_totals = grouped_entries.agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(day_count**2 + 1)
    sums[entry_totals["entry"].to_numpy()] = entry_totals["value"].to_numpy()
    return _FitState(
        log_index,
        sums[-1] - actual_views @ log_index,
        sums[:-1].reshape(day_count, day_count),
    )


def _find_connected_days(adjacency: np.ndarray) -> np.ndarray:
    """Return the transitive closure of the adjacency matrix of days that share a publisher."""
    while not np.array_equal(
        adjacency,
        expanded := adjacency.astype(np.float32) @ adjacency.astype(np.float32) > 0,
    ):
        adjacency = expanded
    return adjacency


def _compute_newton_step(
    fit: _FitState, actual_views: np.ndarray, connected_days: np.ndarray
) -> np.ndarray:
    """Return the Newton step in log-index space, scaled down to at most ``_MAX_STEP_SIZE``.

    Indexes of connected days are determined only up to a common factor, so the day with the most views is held fixed.
    """
    off_diagonal = fit.coupling - np.diag(np.diag(fit.coupling))
    hessian = np.diag(off_diagonal.sum(axis=1)) - off_diagonal
    free_idx = np.flatnonzero(
        (connected_days * actual_views).argmax(axis=1) != np.arange(len(actual_views))
    )
    step = np.zeros(len(actual_views))
    step[free_idx] = np.linalg.solve(
        hessian[np.ix_(free_idx, free_idx)],
        (actual_views - fit.coupling.sum(axis=1))[free_idx],
    )
    return step / max(1.0, np.abs(step).max() / _MAX_STEP_SIZE)


def run_like_for_like_traffic_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily traffic index that controls for changes in the publisher mix."""
    return traffic_index(read_input(spark, data_dir, "tiered_activity"))
