"""Erase withdrawn publishers' personal data from historical tables, preserving all earnings and traffic metrics."""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import audit_event_conditions, has_user_id
from inkledger.functions.aggregates import any_row_matches, alias_columns, total
from inkledger.functions.codes import is_longer_than
from inkledger.functions.days import day_number
from inkledger.operators.aggregation import count_distinct_by_cohort
from inkledger.operators.combine import merge_summaries, union_by_name
from inkledger.operators.skew import can_broadcast, salted_join
from inkledger.plans.reports.backfill import collect_distinct_days
from inkledger.sources.frames import create_small_df
from inkledger.sources.inputs import read_input
from inkledger.sources.journal import CommitLog
from inkledger.sources.rewrites import PartitionRewriter, repartition_by_allocation
from inkledger.sources.schemas import DAILY_SCHEMAS, LONG, TEXT, build_schema
from inkledger.sources.tables import Layout, PartitionedTable
from inkledger.sources.workspace import (
    CountedFrame,
    materialize_with_count,
    resolve_output_dir,
    release_materialized,
)

# Approximate maximum rows per write task. Each task writes one file, small enough for a rewrite to sort in memory.
FILE_ROWS = 500_000

# When checking the broadcast row limit, an identifier counts as one row per this many bytes.
_NARROW_ROW_BYTES = 32

_STORED_STEP = "stored"


@dataclass(frozen=True)
class PersonalFields:
    """A table's personal data columns.

    ``identifier`` is the column that identifies the person. Values no longer than ``placeholder_length`` are
    treated as placeholders.
    """

    columns: tuple[str, ...]
    identifier: str
    placeholder_length: int

    def any_filled(self) -> Column:
        return F.coalesce(*self.columns).isNotNull()

    def identifies(self) -> Column:
        return F.col(self.identifier).isNotNull() & is_longer_than(
            self.identifier, self.placeholder_length
        )

    def unowned(self) -> Column:
        """Return a condition matching rows that have a valid identifier but no user ID."""
        return ~has_user_id() & self.identifies()


PERSONAL_FIELDS = {
    "earnings": PersonalFields(
        ("user_name", "passport", "home_page"), "passport", placeholder_length=0
    ),
    "activity": PersonalFields(("mobile",), "mobile", placeholder_length=5),
}


def get_withdrawn_publishers(user_stat: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each publisher who withdrew and did not reapply on a later day."""
    events = audit_event_conditions("withdrew", "applied")
    latest_event_days = {
        name: F.max(F.when(condition, day_number()))
        for name, condition in events.items()
    }
    return (
        user_stat.where(has_user_id() & (events["withdrew"] | events["applied"]))
        .groupBy("user_id")
        .agg(*alias_columns(latest_event_days))
        .where(F.col("withdrew") == F.greatest("withdrew", "applied"))
        .select("user_id")
    )


def _flag_matching_rows(
    rows: DataFrame, fields: PersonalFields, keys: CountedFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, set to true for rows matching one of the distinct ``keys`` and null otherwise."""
    salt_cols = [name for name in rows.columns if name not in fields.columns]
    flagged_keys = keys.rows.withColumn(flag_col, F.lit(True))
    return salted_join(
        rows, flagged_keys, keys.rows.columns, salt_cols, "left", keys.at_most
    )


def _find_erasure_changes(
    history: DataFrame, fields: PersonalFields, withdrawn: CountedFrame
) -> DataFrame:
    """Return the distinct dates, identifiers and ``unowned`` flags of the rows affected by erasure.

    A row without a user ID is affected if its identifier appears in a withdrawn publisher's row on any day.
    """
    return (
        _flag_matching_rows(
            history.where(fields.any_filled()), fields, withdrawn, "withdrawn"
        )
        .where(F.col("withdrawn") | fields.unowned())
        .select("dt", fields.identifier, fields.unowned().alias("unowned"))
        .distinct()
        .withColumn(
            "held",
            any_row_matches(~F.col("unowned")).over(
                Window.partitionBy(fields.identifier)
            ),
        )
        .where("held")
        .drop("held")
    )


def _find_shared_identifiers(
    changes: DataFrame, fields: PersonalFields
) -> CountedFrame:
    """Return withdrawn publishers' identifiers that also appear in rows without a user ID."""
    shared_ids = changes.where("unowned").select(fields.identifier).distinct()
    row_equivalents = F.ceil(F.octet_length(fields.identifier) / _NARROW_ROW_BYTES)
    return CountedFrame(shared_ids, shared_ids.agg(total(row_equivalents)).first()[0])


def _flag_rows_to_erase(
    rows: DataFrame,
    fields: PersonalFields,
    withdrawn: CountedFrame,
    shared_ids: CountedFrame,
) -> DataFrame:
    """Add an ``erase`` column, set to true for withdrawn publishers' rows and null otherwise."""
    if can_broadcast(shared_ids.at_most):
        flagged = _flag_matching_rows(
            _flag_matching_rows(rows, fields, withdrawn, "withdrawn"),
            fields,
            shared_ids,
            "held",
        )
    else:
        # Read rows without a user ID separately to avoid shuffling all other rows by identifier.
        owned = rows.where(~fields.unowned())
        unowned = rows.where(fields.unowned())
        flagged = union_by_name(
            [
                _flag_matching_rows(owned, fields, withdrawn, "withdrawn"),
                _flag_matching_rows(unowned, fields, shared_ids, "held"),
            ]
        )
    return flagged.withColumn(
        "erase", F.when(has_user_id(), F.col("withdrawn")).otherwise(F.col("held"))
    )


def erase(
    table: PartitionedTable, fields: PersonalFields, withdrawn: CountedFrame
) -> None:
    """Set the personal fields of ``withdrawn`` publishers to null, rewriting only the affected partitions.

    No intermediate output contains erased values. All partitions are staged before any is replaced, so a resumed
    run does not need the identifiers, which may already have been erased.
    """
    rewriter = PartitionRewriter(table)
    rewriter.resume()
    # Cache instead of materializing to working storage, where the identifiers would remain after a crash.
    changes = _find_erasure_changes(table.read(), fields, withdrawn).cache()
    try:
        if affected_days := collect_distinct_days(changes):
            flagged = _flag_rows_to_erase(
                table.read_for_rewrite(affected_days),
                fields,
                withdrawn,
                _find_shared_identifiers(changes, fields),
            )
            redacted_columns = {
                name: F.when(F.col("erase").isNull(), F.col(name))
                for name in fields.columns
            }
            rewriter.rewrite(flagged.withColumns(redacted_columns))
    finally:
        changes.unpersist(blocking=True)


def _initialize_table(
    table: PartitionedTable, rows: DataFrame, fields: PersonalFields
) -> dict[str, int]:
    """Populate the table once and return the daily counts of rows with personal data as of that initial load."""
    commit_log = CommitLog(table.spark, f"{table.location}/_steps")
    if not commit_log.has(_STORED_STEP):
        partition_key = F.coalesce("dt", F.lit(""))
        daily_counts = (
            rows.groupBy(partition_key)
            .agg(F.count("*"), F.count_if(fields.any_filled()))
            .collect()
        )
        if tasks_per_date := {
            dt: ceil(count / FILE_ROWS) for dt, count, _ in daily_counts
        }:
            table.replace(
                repartition_by_allocation(rows, partition_key, tasks_per_date),
                layout=Layout.AS_READ,
            )
        commit_log.record(
            _STORED_STEP,
            personal_rows={
                dt or None: personal_count for dt, _, personal_count in daily_counts
            },
        )
    return commit_log.facts(_STORED_STEP)["personal_rows"]


def summarize_erasure(
    history: DataFrame, fields: PersonalFields, personal_before: dict[str, int]
) -> DataFrame:
    """Count total rows, erased rows, rows that still have personal data and remaining distinct identifiers per day."""
    count_exprs = {
        "row_count": F.count("*"),
        "personal_rows": F.count_if(fields.any_filled()),
    }
    current_counts = count_distinct_by_cohort(
        history, ["dt"], fields.identifier, {"identifier_num": F.lit(True)}, count_exprs
    )
    initial_counts = create_small_df(
        history.sparkSession,
        personal_before.items(),
        build_schema(dt=TEXT, personal_before=LONG),
    )
    # Erasure nulls every personal field in a row, so the drop in rows with personal data equals the rows changed.
    changed_count = (F.col("personal_before") - F.col("personal_rows")).alias(
        "changed_rows"
    )
    return merge_summaries([current_counts, initial_counts], ["dt"]).select(
        "dt", "row_count", changed_count, "personal_rows", "identifier_num"
    )


def run_erase_withdrawn_publishers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Erase withdrawn publishers' names, logins, home pages and phone numbers, and return a daily summary.

    The first run populates the tables under ``<out_dir>/history`` from the inputs, which are never modified. Later
    runs operate on those tables, so erased values are not reintroduced.
    """
    history_dir = f"{resolve_output_dir(spark, out_dir)}/history"
    withdrawn = materialize_with_count(
        get_withdrawn_publishers(read_input(spark, data_dir, "user_stat")), "withdrawn"
    )
    summaries = []
    for name, fields in PERSONAL_FIELDS.items():
        table = PartitionedTable(spark, f"{history_dir}/{name}", DAILY_SCHEMAS[name])
        personal_before = _initialize_table(
            table, read_input(spark, data_dir, name), fields
        )
        erase(table, fields, withdrawn)
        summary = summarize_erasure(table.read(), fields, personal_before)
        summaries.append(summary.select(F.lit(name).alias("table_name"), "*"))
    release_materialized(withdrawn.rows)
    return union_by_name(summaries)
