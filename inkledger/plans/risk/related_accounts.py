"""Find accounts related by shared logins, shared phone numbers or similar traffic profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import REMOVED, has_user_id, is_independent
from inkledger.functions.numbers import default_if_null, to_money
from inkledger.operators.aggregation import grouped_sums
from inkledger.operators.combine import union_by_name
from inkledger.operators.graph import connected_components, distance_to_sources
from inkledger.operators.neighbours import nearest_neighbours
from inkledger.operators.skew import shuffle_join, with_group_totals
from inkledger.plans.models.traffic_profiles import (
    PROFILE_SHARE_COLUMNS,
    build_traffic_profiles,
)
from inkledger.sources.inputs import read_inputs
from inkledger.sources.workspace import materialize


def _extract_identifiers(earnings: DataFrame, activity: DataFrame) -> DataFrame:
    """Materialize each publisher's logins and phone numbers as tokens, with the amount earned under each login.

    Prefixes prevent collisions between the two token types. Empty or placeholder values produce a null token.
    """
    login_token = F.when(F.col("passport") != "", F.concat(F.lit("login:"), "passport"))
    phone_token = F.when(is_independent(), F.concat(F.lit("phone:"), "mobile"))
    logins = grouped_sums(earnings, ["user_id", "passport"], ["amount"]).withColumn(
        "token", login_token
    )
    phones = (
        activity.select("user_id", "mobile").distinct().withColumn("token", phone_token)
    )
    identifiers = union_by_name([logins, phones]).where(has_user_id())
    return materialize(
        identifiers.select(F.col("user_id").alias("node"), "token", "amount"),
        "holdings",
    )


def _get_removed_publishers(activity: DataFrame) -> DataFrame:
    return (
        activity.where(has_user_id() & (F.col("audit_status") == REMOVED))
        .select("user_id")
        .distinct()
    )


def linked_accounts(earnings: DataFrame, activity: DataFrame) -> DataFrame:
    """Link publishers by shared identifiers and return each with their component's minimum ID, size and earnings."""
    identifiers = _extract_identifiers(earnings, activity)
    components = connected_components(identifiers.dropna(subset="token"))
    members = (
        union_by_name([identifiers, components])
        .groupBy("node")
        .agg(
            F.coalesce(F.max("component"), "node").alias("component"),
            F.sum("amount").alias("amount"),
        )
    )
    aggregations = {
        "group_id": (F.min, "node"),
        "group_size": (F.sum, F.lit(1)),
        "group_amount": (F.sum, "amount"),
    }
    return with_group_totals(members, ["component"], ["node"], aggregations).select(
        F.col("node").alias("user_id"),
        "group_id",
        "group_size",
        to_money(default_if_null("group_amount")).alias("group_amount"),
    )


def removed_account_distance(earnings: DataFrame, activity: DataFrame) -> DataFrame:
    """For each publisher linked to a removed account, return the nearest one and its distance in identifier hops."""
    identifiers = _extract_identifiers(earnings, activity).dropna(subset="token")
    distances = distance_to_sources(
        identifiers, _get_removed_publishers(activity).toDF("node")
    )
    return distances.withColumnsRenamed(
        {"node": "user_id", "source": "removed_user_id"}
    )


def removed_account_lookalikes(
    earnings: DataFrame, activity: DataFrame, count: int = 10
) -> DataFrame:
    """Find each removed publisher's exact ``count`` nearest never-removed neighbours by traffic profile."""
    removed = _get_removed_publishers(activity).withColumn("removed", F.lit(True))
    profiles = materialize(
        shuffle_join(build_traffic_profiles(earnings), removed, ["user_id"], "left"),
        "profiles",
    )
    queries = profiles.where("removed")
    candidates = profiles.where(F.col("removed").isNull())
    neighbours = nearest_neighbours(
        queries, candidates, "user_id", PROFILE_SHARE_COLUMNS, count
    )
    return neighbours.withColumnRenamed("neighbour", "similar_user_id")


def run_linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that share logins or phone numbers, directly or transitively, and sum their earnings."""
    return linked_accounts(*read_inputs(spark, data_dir, "earnings", "activity"))


def run_removed_account_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect possible ban evasion by counting shared-identifier hops from each publisher to a removed one."""
    return removed_account_distance(
        *read_inputs(spark, data_dir, "earnings", "activity")
    )


def run_removed_account_lookalikes(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """For each publisher removed for a violation, find those with the most similar traffic (ten by default)."""
    return removed_account_lookalikes(
        *read_inputs(spark, data_dir, "earnings", "activity"), count
    )
