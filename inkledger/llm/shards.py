"""A sharded corpus that is written once, for operators that make several passes over the text.

The shards form a bucketed table, so per-shard results are joined back without shuffling the text. Only hashes
and positions cross the network, and losing an executor only recomputes the shards it was processing.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from inkledger.llm.corpus import text_as_utf8
from inkledger.llm.kernels.exchange import (
    Shard,
    resolve_bucket_requests,
    build_bucket_requests,
)
from inkledger.llm.kernels.texts import Texts
from inkledger.operators.skew import get_shuffle_partitions
from inkledger.sources.workspace import (
    CountedFrame,
    new_temp_path,
    materialize_with_count,
)

# A task processes one shard at a time and needs about 15x its size in memory. Increase this on larger executors.
SHARD_BYTES = 8 << 20

# Per-row overhead added to the text size, so that a shard of empty texts is also bounded.
_ROW_BYTES = 32

_HASH_SCHEMA = "place array<int>, name array<long>"
_RANKED_HASH_SCHEMA = (
    f"{_HASH_SCHEMA}, check array<int>, doc_id array<long>, fingerprint array<long>"
)


@dataclass(frozen=True)
class Shards:
    """The stored corpus rows and their total size, measured in full shards."""

    rows: DataFrame
    count: int

    @classmethod
    def store(cls, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "Shards":
        """Split each input partition into shards of whole documents and write them without a shuffle."""

        def assign_shard_ids(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            base_id = TaskContext.get().partitionId() * (2**32 + 1)
            bytes_seen = 0
            for batch in batches:
                offsets = (
                    bytes_seen
                    + Texts.of(batch["text"]).bounds
                    + _ROW_BYTES * np.arange(len(batch) + 1)
                )
                yield batch.append_column(
                    "shard", pa.array(base_id + offsets[:-1] // shard_bytes)
                )
                bytes_seen = offsets[-1]

        spark = docs.sparkSession
        table_name = f"inkledger_shards_{uuid4().hex}"
        metrics = Observation()
        texts = docs.select(F.col("doc_id").cast("long"), text_as_utf8()).withColumn(
            "fingerprint", F.xxhash64("text")
        )
        sharded = texts.mapInArrow(
            assign_shard_ids, "doc_id long, text binary, fingerprint long, shard long"
        )
        writer = sharded.observe(
            metrics, F.sum(F.length("text")).alias("bytes")
        ).write.format("parquet")
        writer.bucketBy(get_shuffle_partitions(docs), "shard").saveAsTable(
            table_name, path=new_temp_path(spark, "shards"), compression="zstd"
        )
        rows = spark.table(table_name)
        # Safe to drop: the DataFrame has resolved the files and bucketing, and an external table's files are kept.
        spark.sql("DROP TABLE IDENTIFIER(:table)", {"table": table_name})
        return cls(rows, (metrics.get["bytes"] or 0) // shard_bytes + 1)

    def apply(
        self,
        kernel: Callable[[Shard, pa.Table | None], pa.Table],
        schema: str,
        marks: DataFrame | None = None,
    ) -> DataFrame:
        """Run ``kernel`` on every shard, cogrouped with ``marks`` on the ``shard`` column if given."""
        grouped = self.rows.groupBy("shard")
        if marks is None:
            return grouped.applyInArrow(
                lambda rows: kernel(Shard.of(rows), None), schema
            )
        cogrouped = grouped.cogroup(marks.groupBy("shard"))
        return cogrouped.applyInArrow(
            lambda rows, shard_marks: kernel(Shard.of(rows), shard_marks), schema
        )

    def repeats(
        self,
        hash_windows: Callable[[Shard, pa.Table | None], Mapping[str, np.ndarray]],
        density: float,
        marks: DataFrame | None = None,
        spare_first: bool = False,
    ) -> CountedFrame:
        """Return the ``shard`` and positions (``places``) of windows whose hash occurs more than once in the corpus.

        ``hash_windows`` returns a shard's position (``place``) and hash (``name``) arrays, ordered by position, with
        about ``density`` entries per word. With ``spare_first`` it also returns ``check`` (extra hash bits),
        ``doc_id`` and ``fingerprint``, and the first occurrence of each hash is excluded from the result.
        """
        num_buckets = max(
            math.ceil(self.count * density),
            self.rows.sparkSession.sparkContext.defaultParallelism,
        )
        requests = self.apply(
            lambda shard, shard_marks: build_bucket_requests(
                shard, hash_windows(shard, shard_marks), num_buckets, spare_first
            ),
            f"bucket long, shard long, settled array<int>, {_RANKED_HASH_SCHEMA if spare_first else _HASH_SCHEMA}",
            marks,
        )
        responses = requests.groupBy("bucket").applyInArrow(
            lambda rows: resolve_bucket_requests(rows, spare_first),
            "shard long, places array<int>",
        )
        return materialize_with_count(responses, "repeats")
