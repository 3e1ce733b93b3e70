"""Train a small recurrent network on labelled documents and use it to score toxicity.

The network scores every sliding window of a text, so an abusive sentence has the same weight at the end of a book
as in a short comment. Training runs in a single task on a bounded sample, and scoring is one pass without a shuffle.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from inkledger.llm.corpus import filter_by_kernel, map_texts, share, text_as_utf8
from inkledger.llm.kernels.texts import Texts
from inkledger.llm.kernels.window_classifier import WindowClassifier, train
from inkledger.operators.combine import union_by_name

THRESHOLD = 0.5

# Each distinct word is embedded once per slice, so larger slices lower the cost per word.
_SLICE_BYTES = 3 << 20

_SAMPLE_SCHEMA = pa.schema(
    {"toxic": pa.int32(), "rows": pa.int64(), "text": pa.binary()}
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Each class is sampled up to ``rows_per_class`` whole texts and ``bytes_per_class`` bytes.

    Texts larger than 1/16 of ``bytes_per_class`` are excluded from the sample but are still scored in full.
    """

    rows_per_class: int = 4000
    bytes_per_class: int = 8 << 20
    steps: int = 200
    seed: int = 0


def held_out() -> Column:
    """Return a predicate for the evaluation holdout, a deterministic 20% of ids. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)
    )


def sample_training_data(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample distinct texts by hash, with their ``toxic`` label and a per-class row number in ``rows``."""
    valid_labels = (
        labels.where(F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    id_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled_labels = union_by_name(
        valid_labels.where(F.col("toxic") == label)
        .orderBy(id_hash)
        .limit(config.rows_per_class)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", text_as_utf8()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    # Exclude large texts so that none of them dominates its class's byte budget.
    eligible = (
        texts.where(F.length("text") <= config.bytes_per_class // 16)
        .select("toxic", "text")
        .distinct()
    )
    window = (
        Window.partitionBy("toxic")
        .orderBy(F.xxhash64("text"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative = eligible.withColumns(
        {
            "rows": F.count("*").over(window),
            "bytes": F.sum(F.length("text")).over(window),
        }
    )
    within_budget = (F.col("rows") <= config.rows_per_class) & (
        F.col("bytes") <= config.bytes_per_class
    )
    return cumulative.where(within_budget).select(_SAMPLE_SCHEMA.names)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> WindowClassifier:
    """Train on the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``), with text as the only feature.

    Null ids and other label values are ignored, and an id with both labels is treated as toxic. If either class has
    no examples, the model classifies nothing as toxic. Training is deterministic for the same rows and seed.
    """
    steps, seed = config.steps, config.seed

    def fit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [("toxic", "ascending"), ("rows", "ascending")]
        sample = pa.Table.from_batches(
            [batch.cast(_SAMPLE_SCHEMA) for batch in batches], _SAMPLE_SCHEMA
        ).sort_by(sort_keys)
        model = train(Texts.of(sample["text"]), sample["toxic"].to_numpy(), steps, seed)
        yield pa.record_batch({"model": [model.to_bytes()]})

    model_table = (
        sample_training_data(docs, labels, config)
        .repartition(1)
        .mapInArrow(fit, "model binary")
        .toArrow()
    )
    # Spark does not call the function on an empty partition, so fit on the driver if the sample is empty.
    return WindowClassifier.from_bytes(
        (model_table or next(fit([])))["model"][0].as_py()
    )


def score_toxicity(docs: DataFrame, model: WindowClassifier) -> DataFrame:
    """Return ``doc_id`` and a 0-1 ``score`` per row, based on the mean log odds of the three most toxic windows.

    Null texts and texts without words score 0. Duplicate rows are scored separately, and empty input returns
    no rows.
    """
    bc_model = share(docs.sparkSession, model)
    return map_texts(
        docs,
        F.col("doc_id"),
        lambda texts: [bc_model.value.score(texts)],
        "score double",
        _SLICE_BYTES,
    )


def drop_toxic(
    docs: DataFrame, model: WindowClassifier, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns."""
    bc_model = share(docs.sparkSession, model)
    return filter_by_kernel(
        docs, lambda texts: bc_model.value.score(texts) < threshold, _SLICE_BYTES
    )
