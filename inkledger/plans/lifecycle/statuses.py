"""Audit status history, status transitions, and Markov chain projection of the status distribution."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from inkledger.domain import NOT_QUALIFIED, STATUS_CODES
from inkledger.functions.days import day_key
from inkledger.functions.numbers import safe_divide
from inkledger.operators.timelines import (
    by_day,
    aggregate_daily_flags,
    assign_run_ids,
    get_adjacent_value,
)
from inkledger.sources.inputs import read_input
from inkledger.sources.tables import PartitionedTable
from inkledger.sources.workspace import resolve_output_dir

# Status codes are consecutive digits starting at 0, so each code is also its index in this tuple.
_STATES = (NOT_QUALIFIED, *STATUS_CODES)


def get_daily_statuses(activity: DataFrame) -> DataFrame:
    """Return each publisher's numeric ``status`` per day, ignoring malformed codes and keeping the highest."""
    code = F.col("audit_status")
    status_flags = {
        f"is_{state}": code.isNull() if state == NOT_QUALIFIED else code == state
        for state in _STATES
    }
    max_status = F.greatest(
        *(F.when(F.col(f"is_{state}"), int(state)) for state in _STATES)
    )
    return aggregate_daily_flags(activity, "user_id", status_flags).select(
        "user_id", "day", max_status.alias("status")
    )


def build_status_history(activity: DataFrame) -> DataFrame:
    """Build each publisher's SCD Type 2 status history, with ``valid_from`` inclusive and ``valid_to`` exclusive.

    Days without a snapshot do not end a period. The current period has a null ``valid_to``.
    """
    day_window = by_day("user_id")
    is_unchanged = F.col("status") == F.lag("status").over(day_window)
    periods = (
        assign_run_ids(get_daily_statuses(activity), day_window, continues=is_unchanged)
        .groupBy("user_id", "run", "status")
        .agg(F.min("day").alias("day"), F.count("*").alias("days_seen"))
    )
    return periods.withColumn("next_day", F.lead("day").over(day_window)).select(
        "user_id",
        F.col("status").cast("string").alias("audit_status"),
        day_key("day").alias("valid_from"),
        day_key("next_day").alias("valid_to"),
        "days_seen",
    )


def compute_status_transitions(activity: DataFrame) -> DataFrame:
    """Count publishers per day and status transition, with their share of that day's exits from ``from_status``."""
    transitions = (
        get_daily_statuses(activity)
        .withColumn("previous", F.lag("status").over(by_day("user_id")))
        .where(F.col("previous") != F.col("status"))
        .groupBy(
            day_key("day").alias("dt"),
            F.col("previous").cast("string").alias("from_status"),
            F.col("status").cast("string").alias("to_status"),
        )
        .agg(F.count("*").alias("user_num"))
    )
    total_exits = F.sum("user_num").over(Window.partitionBy("dt", "from_status"))
    return transitions.withColumn("share", safe_divide("user_num", total_exits))


def project_status_mix(activity: DataFrame, days: int = 90) -> DataFrame:
    """Project the expected publisher count per status for each future day using a Markov chain.

    A single pass reduces the history to a day-to-day transition matrix over the eight statuses and the latest
    day's distribution. A status with no observed transitions, even to itself, is treated as an absorbing state.
    """
    if days < 1:
        raise ValueError(f"days must be at least 1, got {days}")
    states = range(len(_STATES))
    daily_transitions = (
        get_daily_statuses(activity)
        .withColumn("following", get_adjacent_value("status", by_day("user_id"), 1))
        .groupBy("day", "status")
        .agg(
            F.count("*").alias("users"),
            *(
                F.count_if(F.col("following") == target).alias(f"to_{target}")
                for target in states
            ),
        )
    )
    total_transitions = sum(F.sum(f"to_{target}") for target in states)
    transition_probs = (
        F.coalesce(
            safe_divide(F.sum(f"to_{target}"), total_transitions),
            (F.col("status") == target).cast("double"),
        )
        for target in states
    )
    transition_matrix = daily_transitions.groupBy("status").agg(
        F.array(*transition_probs).alias("rates"),
        F.max("day").alias("day"),
        F.max_by("users", "day").alias("users"),
    )
    markov_chain = transition_matrix.agg(
        F.collect_list(F.struct("*")).alias("origins"), F.max("day").alias("latest")
    )

    def build_distribution(contribution_fn) -> Column:
        def sum_contributions(target: Column) -> Column:
            origins = F.sort_array("origins")
            return F.aggregate(
                origins,
                F.lit(0.0),
                lambda acc, origin: acc + contribution_fn(origin, target),
            )

        return F.transform(F.lit(list(states)), sum_contributions)

    initial_distribution = build_distribution(
        lambda origin, target: F.when(
            (origin.status == target) & (origin.day == F.col("latest")), origin.users
        ).otherwise(0)
    )

    def append_next_day(distributions: Column, day: Column) -> Column:
        return F.concat(
            distributions,
            F.array(
                build_distribution(
                    lambda origin, target: distributions[day][origin.status]
                    * origin.rates[target]
                )
            ),
        )

    distributions = F.aggregate(
        F.sequence(F.lit(0), F.lit(days - 1)),
        F.array(initial_distribution).cast("array<array<double>>"),
        append_next_day,
    )
    return (
        markov_chain.select(F.posexplode(distributions).alias("days_ahead", "mix"))
        .where(F.col("days_ahead") > 0)
        .select(
            "days_ahead", F.posexplode("mix").alias("audit_status", "expected_users")
        )
        .withColumn("audit_status", F.col("audit_status").cast("string"))
    )


def run_audit_status_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the audit status history table, partitioned by status."""
    history = build_status_history(read_input(spark, data_dir, "activity"))
    location = f"{resolve_output_dir(spark, out_dir)}/audit_status_history"
    table = PartitionedTable(spark, location, history.schema, "audit_status")
    table.replace_all(history)
    return table.read()


def run_audit_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily publisher transitions between audit statuses."""
    return compute_status_transitions(read_input(spark, data_dir, "activity"))


def run_status_mix_projection(
    spark: SparkSession, data_dir: str, days: int = 90
) -> DataFrame:
    """Project future daily publisher counts per audit status from observed transition rates."""
    return project_status_mix(read_input(spark, data_dir, "activity"), days)
