"""Backfill report table partitions in resumable batches."""

from collections.abc import Callable, Iterable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.dates import merge_day_ranges
from inkledger.operators.combine import union_by_name
from inkledger.sources.journal import CommitLog, validate_file_name
from inkledger.sources.tables import ReportTable

DAYS_PER_BATCH = 92

# Each report date already has a lookback of about a week, so a shorter gap between dates is not worth a second scan.
_MAX_GAP_DAYS = 7


def collect_distinct_days(*dfs: DataFrame) -> list[str]:
    """Collect the distinct ``dt`` values across all inputs. The result is bounded at one value per calendar day."""
    return [
        row.dt
        for row in union_by_name(df.select("dt") for df in dfs).distinct().collect()
    ]


def backfill(
    table: ReportTable,
    days: Iterable[str],
    build_range: Callable[[str, str], DataFrame],
    run_id: str | None = None,
    days_per_step: int = DAYS_PER_BATCH,
) -> None:
    """Overwrite the partitions for the given report dates.

    ``build_range(first, last)`` returns the report rows for a date range. Completed dates are checkpointed under
    ``run_id``, so a rerun with the same ID skips them. Without an ID every date is rebuilt, which is
    also safe because partition overwrites are idempotent.
    """
    if days_per_step < 1:
        raise ValueError(f"days_per_step must be at least 1, got {days_per_step}")
    commit_log = CommitLog(
        table.spark,
        f"{table.location}/_backfills/{validate_file_name(run_id or uuid4().hex)}",
    )
    completed_days = {
        dt for step in commit_log.steps() for dt in commit_log.facts(step)["days"]
    }
    pending_days = sorted(set(days) - completed_days)
    for offset in range(0, len(pending_days), days_per_step):
        batch_days = pending_days[offset : offset + days_per_step]
        batch_df = union_by_name(
            build_range(first, last)
            for first, last in merge_day_ranges(batch_days, _MAX_GAP_DAYS)
        )
        table.replace(batch_df.where(F.col("dt").isin(batch_days)), covering=batch_days)
        commit_log.record(batch_days[0], days=batch_days)
