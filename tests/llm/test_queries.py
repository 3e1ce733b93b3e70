"""End-to-end tests for the report queries and the corpus pipeline on realistic and empty tables."""

import hashlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from inkledger.llm import queries
from tests.llm import (
    test_decontamination,
    test_near_duplicates,
    test_personal_data,
    test_secret_scans,
)
from tests.llm.support import EDGE_CASE_ROWS, assert_same_rows, documents, sample_rows
from tests.support import assert_matches_sql, collect_rows

SPAN_COLUMNS_DDL = "base_sha256:string,spans:string"
EXPECTED_SCHEMAS = {
    queries.run_toxicity_scores: "held_out:boolean,score:double,predicted:int",
    queries.run_near_duplicates: "class_id:bigint,class_size:bigint,kept:boolean",
    queries.run_token_counts: "n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.run_quality_rules: "n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,base_failed:boolean,kept:boolean,quality:double",
    queries.run_benchmark_contamination: "n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,"
    "contaminated:boolean,longest_match:bigint",
    queries.run_suffix_dedup: "n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.run_personal_data: f"n_email:bigint,n_ip:bigint,n_card:bigint,n_phone:bigint,{SPAN_COLUMNS_DDL}",
    queries.run_secret_scans: f"n_assign:bigint,n_access:bigint,n_hex:bigint,{SPAN_COLUMNS_DDL}",
    queries.run_substring_dedup: "n_words:bigint,n_removed:bigint,kept_sha256:string",
    queries.run_source_mix: "size:bigint,source_size:bigint,target:double,taken:bigint,first_position:double",
    corpus_pipeline.run: "text:string,lang:string,source:string,n_chars:bigint,epoch:int,position:double",
}


@pytest.mark.parametrize("rows", [0, 2])
def test_empty_and_all_null_tables_produce_expected_schemas(
    spark, sample_data, tmp_path, rows
):
    for table in ("documents.parquet", "labels.parquet", "benchmark.parquet"):
        schema = pq.read_schema(sample_data / "sf0.001" / table)
        pq.write_table(pa.Table.from_pylist([{}] * rows, schema), tmp_path / table)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda job: job(spark, str(tmp_path)), EXPECTED_SCHEMAS)
    for result_df, (job, columns) in zip(results, EXPECTED_SCHEMAS.items()):
        assert result_df.schema.simpleString() == f"struct<doc_id:bigint,{columns}>"
        assert len(result_df.collect()) == (0 if job is corpus_pipeline.run else rows)


@pytest.mark.parametrize(
    ("job", "spans_of", "kinds"),
    [
        (
            queries.run_personal_data,
            test_personal_data.seeds_of,
            test_personal_data.PII_FORMATS,
        ),
        (
            queries.run_secret_scans,
            test_secret_scans.secrets_of,
            test_secret_scans.SECRET_FORMATS,
        ),
    ],
)
def test_span_reports_include_counts_hash_and_serialized_spans(
    spark, sample_data, job, spans_of, kinds
):
    expected = []
    for doc_id, text in sample_rows(sample_data, "sf0.001"):
        spans = spans_of(text)
        counts = Counter(span[2] for span in spans)
        serialized = ",".join("{2}:{0}:{1}".format(*span) for span in spans)
        expected.append(
            (
                doc_id,
                *map(counts.__getitem__, kinds),
                hashlib.sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert_same_rows(job(spark, str(sample_data / "sf0.001")), expected)


def test_substring_dedup_matches_reference_sql(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    assert_matches_sql(
        queries.run_substring_dedup(spark, data_dir).toArrow(),
        queries.run_substring_dedup,
        data_dir,
    )


def test_each_stage_processes_previous_stage_output(spark, sample_data, tmp_path):
    rows = sample_rows(sample_data, "sf0.01", columns="doc_id text lang source n_chars")
    rows += [(*row, None, None, None) for row in EDGE_CASE_ROWS]
    docs_df = documents(
        spark,
        rows,
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, str(sample_data / "sf0.01"))
        assert result_df.columns == docs_df.columns
        result_df.write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(collect_rows(docs_df, "doc_id", "text"))
    non_toxic, deduplicated, decontaminated, redacted, mixed = stage_outputs

    kept_ids = {doc_id for doc_id, _ in non_toxic}
    outcomes = Counter(
        (toxic, n in kept_ids)
        for n, toxic in sample_rows(sample_data, "sf0.01", "labels", "doc_id toxic")
    )
    assert (
        outcomes[1, False] > 3 * outcomes[1, True]
        and outcomes[0, True] > 50 * outcomes[0, False]
    )
    canonical_ids = [
        doc_id
        for doc_id, _, _, is_kept in test_near_duplicates.brute_force_clusters(
            non_toxic
        )
        if is_kept
    ]
    assert Counter(doc_id for doc_id, _ in deduplicated) == Counter(canonical_ids)
    hits = test_decontamination.brute_force_contamination(
        deduplicated, sample_rows(sample_data, "sf0.01", "benchmark", "item_id text")
    )
    assert Counter(decontaminated) == Counter(
        row for row, (_, _, n_hit, _) in zip(deduplicated, hits) if not n_hit
    )
    assert len(redacted) == len(decontaminated) and not any(
        test_personal_data.seeds_of(text) for _, text in redacted
    )
    assert set(redacted) & set(decontaminated) == {
        row for row in decontaminated if not test_personal_data.seeds_of(row[1])
    }
    assert (
        set(mixed) < set(redacted)
        and docs_df.where("n_chars <> length(text)").isEmpty()
    )
