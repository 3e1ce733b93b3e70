"""Shared helpers for the text operators: reading text, building join keys, and applying Arrow kernels."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkledger.llm.kernels.texts import Texts, iter_text_slices
from inkledger.operators.skew import can_broadcast, shuffle_join

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bytes of text per kernel call, small enough for the kernel's arrays to stay in the CPU cache.
SLICE_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def text_as_utf8() -> Column:
    """Return the UTF-8 binary ``text`` column that kernels expect. Malformed bytes become replacement characters."""
    return F.make_valid_utf8(text_or_empty()).cast("binary").alias("text")


def row_key() -> Column:
    """Return a non-null join key that matches only rows with the same ``doc_id`` and text."""
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("fingerprint")).alias(
        "key"
    )


def document_struct() -> Column:
    """Pack all columns into a ``document`` struct to avoid name collisions with an operator's internal columns."""
    return F.struct("*").alias("document")


def join_results(
    wide_df: DataFrame,
    results_df: DataFrame,
    results_size: int,
    how: str = "inner",
    on: str = "key",
) -> DataFrame:
    """Join wide rows, such as documents, to a few results per key, broadcasting small results to avoid a shuffle.

    ``results_size`` is the row count of ``results_df`` plus the number of elements in any of its arrays.
    """
    if can_broadcast(results_size):
        return wide_df.join(F.broadcast(results_df), on, how)
    return shuffle_join(wide_df, results_df, [on], how)


class _PickleByValue:
    """Wrapper that serializes an object with cloudpickle and unpickles as that object.

    A plain broadcast pickles the class by reference, and executors may not be able to import it.
    """

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self):
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, kernel_object: object) -> Broadcast:
    """Broadcast a bounded-size object so that each Python worker receives it only once."""
    return spark.sparkContext.broadcast(_PickleByValue(kernel_object))


def map_texts(
    docs: DataFrame,
    passthrough_col: Column,
    kernel: Callable[[Texts], Sequence],
    result_ddl: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``kernel`` to the texts, returning ``passthrough_col`` followed by the columns in ``result_ddl``.

    ``kernel`` must return one array per result column.
    """
    input_df = docs.select(passthrough_col, text_as_utf8())
    schema = StructType([input_df.schema[0], *StructType.fromDDL(result_ddl)])
    column_names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            yield pa.record_batch([batch[0], *kernel(texts)], column_names)

    return input_df.mapInArrow(map_batches, schema)


def filter_by_kernel(
    docs: DataFrame, predicate: Callable[[Texts], Sequence[bool]], slice_bytes: int
) -> DataFrame:
    """Keep the rows for which the ``predicate`` kernel returns true, with all their columns."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_slices(batches, slice_bytes):
            yield batch.filter(predicate(texts))

    input_df = docs.withColumn("text", F.make_valid_utf8(F.col("text").cast("string")))
    return input_df.mapInArrow(filter_batches, input_df.schema)
