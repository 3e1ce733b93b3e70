"""Small lookup tables persisted in the catalog for SQL users and dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import REPORT_DATE
from inkledger.functions.numbers import MONEY
from inkledger.operators.filters import scan_day
from inkledger.plans.reports.publishing import get_comparison_days
from inkledger.sources.inputs import read_input
from inkledger.sources.schemas import LONG, TEXT, build_schema
from inkledger.sources.tables import create_report_table
from inkledger.sources.workspace import resolve_output_dir

_PUBLISHER_DAY_SCHEMA = build_schema(
    user_id=(LONG, "Publisher; null for rows that name none"),
    row_count=(LONG, "Rows summed, repeats included"),
    amount=(MONEY, "Sum of their amounts"),
    dt=(TEXT, "Business day"),
)


def _aggregate_publisher_days(df: DataFrame) -> DataFrame:
    return df.groupBy("user_id", "dt").agg(
        F.count("*").alias("row_count"), F.sum("amount").alias("amount")
    )


def run_publish_daily_fines(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily fines per publisher to a date-partitioned table with column comments and read it back."""
    table = create_report_table(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/daily_fines",
        _PUBLISHER_DAY_SCHEMA,
    )
    table.replace_all(
        _aggregate_publisher_days(read_input(spark, data_dir, "penalties"))
    )
    return table.read()


def run_refresh_compared_earnings(
    spark: SparkSession,
    data_dir: str,
    dt: str = REPORT_DATE,
    out_dir: str | None = None,
) -> DataFrame:
    """Overwrite the per-publisher earnings partitions for the report date and a week earlier, one at a time."""
    comparison_days = get_comparison_days(dt)
    earnings = read_input(spark, data_dir, "earnings")
    table = create_report_table(
        spark,
        f"{resolve_output_dir(spark, out_dir)}/daily_earnings",
        _PUBLISHER_DAY_SCHEMA,
    )
    for day in comparison_days:
        table.overwrite_partition(
            _aggregate_publisher_days(scan_day(earnings, day)), day
        )
    return table.read()
