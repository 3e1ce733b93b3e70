"""Test helpers for building small input tables and comparing results."""

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from threading import current_thread
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from inkledger.dates import parse_day
from inkledger.jobs import Job, get_reference_sql
from inkledger.sources.frames import create_small_df
from inkledger.sources.schemas import INPUT_SCHEMAS

DAY = "20181015"


def load_time_after(dt: str, days: int = 1, hour: int = 2) -> datetime:
    return datetime.combine(parse_day(dt) + timedelta(days=days), time(hour))


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow input table from partial rows. ``loaded_at`` defaults to an on-time load."""

    def fill_defaults(row: Mapping) -> dict:
        amount = None if row.get("amount") is None else Decimal(str(row["amount"]))
        return {
            "dt": DAY,
            "loaded_at": load_time_after(row.get("dt", DAY)),
            **row,
            "amount": amount,
        }

    return pa.Table.from_pylist(
        [fill_defaults(row) for row in rows], to_arrow_schema(INPUT_SCHEMAS[table_name])
    )


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), INPUT_SCHEMAS[table_name]
    )


def records(columns: str, *rows: Sequence) -> list[dict]:
    """Convert row tuples to dicts keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(ddl))


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Add a Parquet file to an input table's directory atomically, as a running stream requires."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_path = table_dir / f"part-{len(list(table_dir.iterdir())):05d}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), table_dir / "_landing")
    (table_dir / "_landing").rename(file_path)


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables, empty unless rows are provided, and return the data directory."""
    for table_name in INPUT_SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, ()))
    return str(data_dir)


def _row_sort_key(row: Sequence) -> tuple:
    exact_values = [
        (value is not None, value)
        for value in row
        if not isinstance(value, float | None)
    ]
    rounded_floats = [round(value, 4) for value in row if isinstance(value, float)]
    return [value is None for value in row], exact_values, rounded_floats


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, preserving their order."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    actual = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else map(tuple, actual),
        key=_row_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:5]} vs {expected[:5]}"
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} is not {expected_row}"


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-11)
    return a == b


def query_duckdb(data_dir: Path | str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(source)).create_view(table_path.stem)
        return connection.sql(statement).to_arrow_table()


def query_duckdb_rows(data_dir: Path | str, statement: str) -> list[tuple]:
    return list(
        zip(
            *(
                column.to_pylist()
                for column in query_duckdb(data_dir, statement).columns
            )
        )
    )


def assert_matches_sql(result: pa.Table, job: Job, data_dir: Path | str) -> None:
    """Assert that the result's columns, types and rows match the job's reference SQL on the same inputs."""
    expected = query_duckdb(data_dir, get_reference_sql(job))
    assert result.schema.names == expected.schema.names
    assert result.schema.types == expected.schema.types
    assert_rows_equal(
        zip(*result.to_pydict().values()), zip(*expected.to_pydict().values())
    )


def get_formatted_plan(df: DataFrame) -> str:
    """Return the formatted query plan. ``explain`` only prints to stdout, which cannot be captured per thread."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names, from the scans upwards."""
    return re.findall(r"^\(\d+\) (\w+)", get_formatted_plan(df), re.MULTILINE)


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            return count_shuffle_records(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_shuffle_records(node.plan())
        node_records = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return node_records + sum(
            count_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def written_plans():
    """Capture the thread name and physical plan operators of every Parquet write."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append((current_thread().name, get_plan_operators(writer._df)))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


@contextmanager
def spills(spark: SparkSession, rows_in_memory: int):
    """Force sorts to spill at ``rows_in_memory`` rows, and yield a function counting stages spilled in the block."""
    context = spark.sparkContext._jsc.sc()
    listener = spark._jvm.org.apache.spark.SpillListener()
    config_key = "spark.shuffle.spill.numElementsForceSpillThreshold"

    def count_spilled_stages() -> int:
        context.listenerBus().waitUntilEmpty()
        return listener.numSpilledStages()

    context.addSparkListener(listener)
    context.conf().set(config_key, str(rows_in_memory))
    try:
        yield count_spilled_stages
    finally:
        context.conf().remove(config_key)
        context.removeSparkListener(listener)


def list_data_files(directory: Path | str) -> set[Path]:
    """Return the Parquet and text part files under a directory. Every write generates new file names."""
    return set(Path(directory).rglob("part-*"))


class Stop(Exception):
    """Simulates a crash at a chosen point in a job."""


def fail_on_nth_call(monkeypatch, target: object, name: str, call_number: int) -> None:
    """Patch a function so that call ``call_number`` (1-based) raises :class:`Stop` instead of running."""
    original = getattr(target, name)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call_number:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]):
    """Temporarily override Spark session configuration."""
    original_values = {key: spark.conf.get(key) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)
