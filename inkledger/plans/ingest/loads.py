"""Incremental discovery of input files that have not yet been merged into a table.

Progress is tracked by file rather than by a ``loaded_at`` watermark, because many files share one timestamp and
may land in any order. Each batch's file list is written to a commit log before anything is merged, so the next
run resumes an interrupted batch with the same files and cutoffs, even if more files have landed since.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inkledger.dates import checked_day, parse_day
from inkledger.sources.frames import create_empty_df
from inkledger.sources.inputs import list_input_files, read_input_files
from inkledger.sources.journal import CommitLog
from inkledger.sources.versioned import VersionedTable


def iter_new_loads(
    table: VersionedTable, data_dir: str, input_name: str, cutoffs: Sequence[str] = ()
) -> Iterator[tuple[str, DataFrame]]:
    """Yield ``(load_id, df)`` for input not yet merged into ``table``. Merge each load before requesting the next.

    Rows from new files form one load per arrival period, split at the ``cutoffs`` dates. If a merged file has since
    been rewritten or removed, its rows cannot be retracted, so the table is truncated and rebuilt.
    """
    started_log, finished_log = (
        CommitLog(table.spark, f"{table.location}/_landings/{state}")
        for state in ("begun", "finished")
    )
    current_files = list_input_files(table.spark, data_dir, input_name)
    last_batch = started_log.latest_facts()
    is_incremental = (
        last_batch["known"].items() <= current_files.items()
        if last_batch
        else not table.loads()
    )

    def iter_batch_loads(batch_id: str) -> Iterator[tuple[str, DataFrame]]:
        metadata = started_log.facts(batch_id)
        if metadata["rebuild"]:
            table.replace(
                f"{batch_id}-reset",
                create_empty_df(table.spark, table.schema),
                covering=table.partitions(),
            )
        batch_df = read_input_files(table.spark, data_dir, input_name, metadata["new"])
        for period, load_df in _periods(batch_df, metadata["cutoffs"]):
            yield f"{batch_id}-{period}", load_df
        finished_log.record(batch_id)

    if last_batch and is_incremental and not finished_log.has(started_log.steps()[-1]):
        yield from iter_batch_loads(started_log.steps()[-1])
    new_files = sorted(
        current_files.keys() - last_batch.get("known", {}).keys()
        if is_incremental
        else current_files
    )
    if new_files or not is_incremental:
        batch_id = f"{len(started_log.steps()):010d}"
        cutoffs = sorted(map(checked_day, cutoffs))
        started_log.record(
            batch_id,
            known=current_files,
            new=new_files,
            cutoffs=cutoffs,
            rebuild=not is_incremental,
        )
        yield from iter_batch_loads(batch_id)


def _periods(df: DataFrame, cutoffs: Sequence[str]) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(index, df)`` per non-empty arrival period. Rows with a null ``loaded_at`` go to the last period."""
    loaded_at = F.col("loaded_at")
    before_cutoff = [
        loaded_at < F.lit(parse_day(dt).isoformat()).cast("timestamp_ntz")
        for dt in cutoffs
    ]
    period_filters = [
        ~before_start & before_end
        for before_start, before_end in zip(
            [F.lit(False), *before_cutoff], [*before_cutoff, F.lit(True)]
        )
    ]
    period_filters[-1] |= loaded_at.isNull()
    for index, row_count in enumerate(df.agg(*map(F.count_if, period_filters)).first()):
        if row_count:
            yield index, df.where(period_filters[index])
