"""Readers for input tables at ``<data_dir>/<name>.parquet``: a file or a directory, optionally partitioned by ``dt``."""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from inkledger.sources import files
from inkledger.sources.frames import create_empty_df
from inkledger.sources.schemas import INPUT_SCHEMAS, TEXT


class InputSchemaError(ValueError):
    """An input table is missing, lacks a column or stores one with the wrong type."""


def _location(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def input_exists(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, _location(data_dir, name))


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, so that a ``dt`` partition column stays a string."""
    schema = INPUT_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(_location(data_dir, name))
    return df if df.columns == schema.names else df.select(schema.names)


def read_inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_input(spark, data_dir, name) for name in names]


def list_input_files(spark: SparkSession, data_dir: str, name: str) -> dict[str, str]:
    """Map each data file's table-relative path to a size and mtime fingerprint that changes if it is rewritten."""
    root = files.qualified(spark, _location(data_dir, name))
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    fingerprints_df = files_df.selectExpr(
        "path", "concat_ws('@', length, unix_millis(modificationTime))"
    )
    return {
        path.removeprefix(root): fingerprint
        for path, fingerprint in fingerprints_df.collect()
    }


def read_input_files(
    spark: SparkSession, data_dir: str, name: str, paths: Sequence[str]
) -> DataFrame:
    """Like :func:`read_input`, but read only the given ``paths`` from :func:`list_input_files`."""
    root = _location(data_dir, name)
    schema = INPUT_SCHEMAS[name]
    if not paths:
        return create_empty_df(spark, schema)
    if files.is_file(spark, root):
        return read_input(spark, data_dir, name)
    escaped_paths = [root + re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]
    return (
        spark.read.schema(schema)
        .option("basePath", root)
        .parquet(*escaped_paths)
        .select(schema.names)
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream, oldest file first, including files that arrive later."""
    # By default Spark would skip a file that is moved in with a modification time more than a week old.
    reader = spark.readStream.schema(INPUT_SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if files.is_file(spark, _location(data_dir, name)):
        # A file stream source requires a directory or a glob, so match a single file with a glob.
        return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
    return reader.parquet(_location(data_dir, name))


def validate_input_schemas(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> None:
    """Raise :class:`InputSchemaError` listing all mismatches between the stored and declared schemas, if any.

    Reading with a declared schema fills missing columns with nulls, so jobs that publish results validate first.
    """
    mismatches = [
        mismatch
        for name in names
        for mismatch in _find_schema_mismatches(spark, data_dir, name)
    ]
    if mismatches:
        raise InputSchemaError("; ".join(mismatches))


def _find_schema_mismatches(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    location = _location(data_dir, name)
    if not files.exists(spark, location):
        return [f"{name} is missing"]
    actual_types = {
        field.name: field.dataType for field in spark.read.parquet(location).schema
    }
    if files.partition_values(spark, location, "dt"):
        actual_types["dt"] = TEXT
    return [
        (
            f"{name}.{field.name} is {actual_types[field.name].simpleString()}, not {field.dataType.simpleString()}"
            if field.name in actual_types
            else f"{name}.{field.name} is missing"
        )
        for field in INPUT_SCHEMAS[name]
        if actual_types.get(field.name) != field.dataType
    ]
