"""Five-stage pipeline that turns a raw ``documents`` table into an ordered training stream.

Each stage consumes the output of the previous one. Outputs are materialized as Parquet and read back, which
truncates lineage, so losing an executor recomputes at most part of one stage. A stage's output is released once the
next is written. Nulls, duplicate rows and empty tables are handled as documented by each operator, and extra columns
pass through unchanged.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.llm.corpus import read_table
from inkledger.llm.decontamination import decontaminate
from inkledger.llm.mixing import mix_sources
from inkledger.llm.near_duplicates import drop_near_duplicates
from inkledger.llm.personal_data import redact_personal_data
from inkledger.llm.toxicity import drop_toxic, held_out, train_toxicity
from inkledger.sources.workspace import materialize, release_materialized


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled ``documents``, excluding the 20% holdout."""
    train_labels = read_table(spark, sf_dir, "labels").where(~held_out())
    return drop_toxic(
        docs, train_toxicity(read_table(spark, sf_dir, "documents"), train_labels)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark_quotes(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the ``benchmark`` table."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def without_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact personal data and recompute ``n_chars`` if present. No documents are dropped."""
    redacted = redact_personal_data(docs)
    return (
        redacted.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def in_training_order(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, and sort the documents into curriculum order."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_quotes),
    ("personal_data", without_personal_data),
    ("source_mix", in_training_order),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the tables in ``sf_dir`` and return the documents with their ``epoch`` and ``position``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release_materialized(previous_docs)
    return docs
