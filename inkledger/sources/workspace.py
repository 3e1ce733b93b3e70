"""Working storage in the cluster's shared folder, ``spark.checkpoint.dir``.

Intermediate results are written there as Parquet. They outlive any executor, end the lineage of
iterative jobs, and give the optimizer true sizes.
"""

import tempfile
from dataclasses import dataclass
from threading import Lock
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import alias_columns
from inkledger.sources import files

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Maps each shared directory to the temp directory that this process owns inside it.
_owned_temp_dirs: dict[str, str] = {}
_owned_temp_dirs_lock = Lock()

# Maps each DataFrame returned by `materialize` to its storage path.
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in temporary storage."""
    shared_dir = _shared_folder(spark)
    with _owned_temp_dirs_lock:
        temp_dir = _owned_temp_dirs.setdefault(
            shared_dir, f"{shared_dir.rstrip('/')}/inkledger-{uuid4().hex}"
        )
    return f"{temp_dir}/{label}-{uuid4().hex[:12]}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir``, or a new temp path for an ad hoc run that does not specify one."""
    return new_temp_path(spark, "output") if out_dir is None else out_dir


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Eagerly write ``df`` to temporary Parquet files and return a DataFrame that reads them."""
    path = new_temp_path(df.sparkSession, label)
    df.write.parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Run :func:`materialize` and also return global aggregates observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, *alias_columns(metrics)), label),
        observation.get,
    )


@dataclass(frozen=True)
class CountedFrame:
    """A narrow DataFrame and an upper bound on its row count, used to decide whether to broadcast it."""

    rows: DataFrame
    at_most: int


def materialize_with_count(df: DataFrame, label: str) -> CountedFrame:
    materialized, metrics = materialize_with_metrics(df, label, rows=F.count("*"))
    return CountedFrame(materialized, metrics["rows"])


def _delete_temp_dir(spark: SparkSession, own_folder: str) -> None:
    file_system, path = files.resolve_path(spark, own_folder)
    file_system.delete(path, True)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames. Call only after all downstream results are written.

    Only the exact DataFrame objects materialized by this process are released. Inputs and derived
    DataFrames are ignored.
    """
    for df in dfs:
        if path := _materialized_paths.pop(df, None):
            _delete_temp_dir(df.sparkSession, path)


def cleanup_temp_dirs(spark: SparkSession) -> None:
    """Delete the temp directories owned by this process. DataFrames that read from them become invalid."""
    with _owned_temp_dirs_lock:
        while _owned_temp_dirs:
            _delete_temp_dir(spark, _owned_temp_dirs.popitem()[1])
