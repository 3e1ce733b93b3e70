"""Maintain one current profile per publisher, upserted from the daily activity snapshots.

Each profile stores the date and load timestamp of its source row, so every field can be merged with a min or max.
Late, duplicate and out-of-order loads therefore produce the same table as a full rebuild.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import has_user_id, is_active
from inkledger.functions.numbers import integer_divide
from inkledger.plans.ingest.loads import iter_new_loads
from inkledger.sources.schemas import INT, LONG, TEXT, TIMESTAMP, build_schema
from inkledger.sources.versioned import VersionedTable
from inkledger.sources.workspace import resolve_output_dir

# Bucketing lets a small upsert rewrite only the affected buckets. Changing the count changes the storage layout.
_NUM_BUCKETS = 16

# Exceeds the full timestamp range in microseconds, so a date and a timestamp can be packed into one number.
_TIMESTAMP_RADIX = 10**18

_SCHEMA = build_schema(
    user_id=LONG,
    audit_status=TEXT,
    level=INT,
    mobile=TEXT,
    first_dt=TEXT,
    last_dt=TEXT,
    last_active_dt=TEXT,
    loaded_at=TIMESTAMP,
    bucket=INT,
)


def get_profiles_table(spark: SparkSession, out_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{out_dir}/publisher_profiles", _SCHEMA, "bucket")


def upsert_profiles(table: VersionedTable, load_id: str, activity: DataFrame) -> None:
    """Upsert publisher profiles from one load of activity rows."""
    table.merge(
        load_id,
        _merge_latest_profiles(_build_profile_versions(activity)),
        _merge_latest_profiles,
    )


def _build_profile_versions(activity: DataFrame) -> DataFrame:
    """Build one row per publisher and attribute combination, using only numeric aggregates to avoid a sort."""
    dt_int = F.col("dt").cast("int")
    min_timestamp = F.lit("0001-01-01").cast(TIMESTAMP)
    encoded_loaded_at = F.coalesce(
        F.timestamp_diff("MICROSECOND", min_timestamp, "loaded_at") + 1, F.lit(0)
    )
    versions = (
        activity.where(has_user_id())
        .groupBy("user_id", "audit_status", "level", "mobile")
        .agg(
            F.min(dt_int).alias("first_dt"),
            F.max(F.when(is_active(), dt_int)).alias("last_active_dt"),
            F.max(
                dt_int.cast("decimal(8,0)") * _TIMESTAMP_RADIX + encoded_loaded_at
            ).alias("latest"),
        )
    )
    loaded_at_micros = (
        F.nullif((F.col("latest") % _TIMESTAMP_RADIX).cast("long"), F.lit(0)) - 1
    )
    numeric_dates = {
        "first_dt": "first_dt",
        "last_active_dt": "last_active_dt",
        "last_dt": integer_divide("latest", _TIMESTAMP_RADIX),
    }
    date_keys = {name: F.lpad(value, 8, "0") for name, value in numeric_dates.items()}
    return versions.withColumns(
        date_keys
        | {"loaded_at": F.timestamp_add("MICROSECOND", loaded_at_micros, min_timestamp)}
    )


def _merge_latest_profiles(profiles: DataFrame) -> DataFrame:
    latest_version = F.max(
        F.struct("last_dt", "loaded_at", "audit_status", "level", "mobile")
    ).alias("winner")
    merged = profiles.groupBy("user_id").agg(
        latest_version,
        F.min("first_dt").alias("first_dt"),
        F.max("last_active_dt").alias("last_active_dt"),
    )
    bucket = F.pmod(F.xxhash64("user_id"), _NUM_BUCKETS).alias("bucket")
    return merged.select("user_id", "winner.*", "first_dt", "last_active_dt", bucket)


def read_current_profiles(table: VersionedTable) -> DataFrame:
    return table.read().drop("loaded_at", "bucket")


def run_publisher_profile_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: Sequence[str] = ("20181016",),
) -> DataFrame:
    """Incrementally upsert new activity snapshots into one profile per publisher.

    The first run creates the table. New files are split into one load per date range, delimited by ``cutoffs``.
    """
    table = get_profiles_table(spark, resolve_output_dir(spark, out_dir))
    for load_id, activity in iter_new_loads(table, data_dir, "activity", cutoffs):
        upsert_profiles(table, load_id, activity)
    return read_current_profiles(table)
