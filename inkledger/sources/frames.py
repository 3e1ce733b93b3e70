"""Helpers for creating, reading and casting DataFrames with a declared schema."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to their declared types."""
    return df.select(*(F.col(field.name).cast(field.dataType) for field in schema))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of fitted coefficients, via Arrow so that reading it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(0).select(*null_columns).limit(0)


def read_folders(
    spark: SparkSession, root: str, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read the given partition directories of the Parquet table at ``root``, without listing the others."""
    if not folders:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", root)
    return reader.parquet(*(f"{root}/{folder}" for folder in folders)).select(
        *schema.names
    )
