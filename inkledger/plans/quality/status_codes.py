"""Profile raw audit status codes.

Some reports compare the status as a string and others as a number, so a code such as ``03`` counts as approved in
some but not others. The profile shows how many rows and publishers are affected.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.domain import STATUS_CODES
from inkledger.functions.codes import parse_single_digit
from inkledger.operators.combine import union_by_name
from inkledger.sources.inputs import read_input


def profile_status_codes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and publishers per table and raw code, with the parsed status and a non-canonical format flag."""
    combined_df = union_by_name(
        table.select(F.lit(name).alias("table_name"), "audit_status", "user_id")
        for name, table in tables.items()
    )
    counts_df = combined_df.groupBy("table_name", "audit_status").agg(
        F.count("*").alias("row_count"), F.count_distinct("user_id").alias("user_count")
    )
    parsed_code = parse_single_digit("audit_status")
    parsed_df = counts_df.withColumn(
        "reads_as",
        F.when(parsed_code.isin([int(code) for code in STATUS_CODES]), parsed_code),
    )
    return parsed_df.withColumn(
        "is_variant", F.col("reads_as").isNotNull() & (F.length("audit_status") > 1)
    )


def run_status_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw audit codes in use, flagging those for which string and numeric comparisons differ."""
    table_names = ("activity", "tiered_activity", "qualified_activity")
    return profile_status_codes(
        {name: read_input(spark, data_dir, name) for name in table_names}
    )
