"""Tests for tables, exports and temporary storage, covering idempotency, crash recovery and round trips."""

from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from inkledger.operators.aggregation import grouped_sums
from inkledger.sources import tables, workspace
from inkledger.sources.delimited import export_delimited, read_delimited
from inkledger.sources.inputs import (
    InputSchemaError,
    validate_input_schemas,
    read_input,
)
from inkledger.sources.journal import CommitLog
from inkledger.sources.schemas import FLOAT, LONG, TEXT, build_schema
from inkledger.sources.tables import BatchLog, Layout, create_report_table
from inkledger.sources.versioned import VersionedTable
from tests.support import (
    DAY,
    Stop,
    assert_rows_equal,
    list_data_files,
    make_df,
    collect_rows,
    fail_on_nth_call,
    table,
)

SCORES_SCHEMA = build_schema(
    id=(LONG, "Who, and it's quoted"), score=(FLOAT, "得分"), dt=(TEXT, "Day")
)
PREVIOUS_DAY = "20181014"


def scores(spark, *rows):
    return make_df(spark, "id long, score double, dt string", rows)


def test_report_table_is_external_with_comments_and_string_partition_column(
    spark, tmp_path
):
    report_table = create_report_table(
        spark, f"{tmp_path}/with space/scores", SCORES_SCHEMA
    )
    assert spark.catalog.getTable(report_table.name).tableType == "EXTERNAL"
    assert [
        (c.name, c.dataType, c.description, c.isPartition)
        for c in spark.catalog.listColumns(report_table.name)
    ] == [
        ("id", "bigint", "Who, and it's quoted", False),
        ("score", "float", "得分", False),
        ("dt", "string", "Day", True),
    ]
    assert report_table.read().isEmpty()
    report_table.replace(scores(spark, (1, 0.5, DAY)))
    assert collect_rows(
        create_report_table(
            spark, f"{tmp_path}/with space/scores", SCORES_SCHEMA
        ).read()
    ) == [(1, 0.5, DAY)]


def test_overwrite_partition_resolves_columns_by_name_and_preserves_other_partitions(
    spark, tmp_path
):
    report_table = create_report_table(spark, f"{tmp_path}/scores", SCORES_SCHEMA)
    report_table.replace(scores(spark, (1, 0.5, PREVIOUS_DAY), (2, 0.5, DAY)))
    previous_day_files = list_data_files(tmp_path / "scores" / f"dt={PREVIOUS_DAY}")
    for _ in range(2):
        report_table.overwrite_partition(
            make_df(spark, "score double, id int", [(0.25, 3)]), DAY
        )
        assert_rows_equal(
            spark.table(report_table.name), [(1, 0.5, PREVIOUS_DAY), (3, 0.25, DAY)]
        )
    report_table.overwrite_partition(scores(spark), DAY)
    assert collect_rows(report_table.read()) == [(1, 0.5, PREVIOUS_DAY)]
    assert (
        list_data_files(tmp_path / "scores" / f"dt={PREVIOUS_DAY}")
        == previous_day_files
    )


def test_create_report_table_recovers_partitions_and_rejects_name_conflict(
    spark, tmp_path
):
    create_report_table(spark, f"{tmp_path}/scores", SCORES_SCHEMA).replace(
        scores(spark, (1, 0.5, PREVIOUS_DAY))
    )
    assert (
        create_report_table(spark, f"{tmp_path}/scores", SCORES_SCHEMA, "named_scores")
        .read()
        .count()
        == 1
    )
    with pytest.raises(ValueError, match="is declared at"):
        create_report_table(
            spark, f"{tmp_path}/elsewhere", SCORES_SCHEMA, "named_scores"
        )


def test_micro_batch_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCORES_SCHEMA)
    log.append(scores(spark, (1, 1.0, DAY)), 0)
    for _ in range(2):
        assert log.append(scores(spark, (2, 2.0, DAY), (3, 3.0, PREVIOUS_DAY)), 1) == [
            PREVIOUS_DAY,
            DAY,
        ]
    assert_rows_equal(log.read([DAY]).select("id"), [(1,), (2,)])
    assert collect_rows(log.read(before_batch=1), "id") == [(1,)]


def test_versioned_table_merge_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    versioned_table = VersionedTable(spark, str(tmp_path), SCORES_SCHEMA)
    versioned_table.replace(
        "first", scores(spark, (1, 1.0, PREVIOUS_DAY), (1, 1.0, DAY))
    )
    snapshot_df = versioned_table.read()

    def merge() -> None:
        versioned_table.merge(
            "second",
            scores(spark, (1, 2.0, DAY)),
            lambda df: grouped_sums(df, ["id", "dt"], ["score"]),
        )

    fail_on_nth_call(monkeypatch, CommitLog, "record", 1)
    with pytest.raises(Stop):
        merge()
    assert_rows_equal(versioned_table.read(), collect_rows(snapshot_df))
    merge()
    merge()
    assert versioned_table.loads() == ["first", "second"]
    assert_rows_equal(versioned_table.read(), [(1, 1.0, PREVIOUS_DAY), (1, 3.0, DAY)])
    assert_rows_equal(snapshot_df, [(1, 1.0, PREVIOUS_DAY), (1, 1.0, DAY)])
    assert [Path(path).name for path in versioned_table.superseded_folders()] == [
        f"dt={DAY}"
    ] * 2


@pytest.mark.parametrize("delimiter", ["\t", ",", "|"])
def test_export_round_trip_preserves_values(spark, tmp_path, delimiter):
    # Synthetic values: null, a very long string, and every string of up to three edge-case characters.
    special_chars = ' \t\r\n",|\\#N😀中\u0301\u2028\x00\x85\ufeff'
    texts = [
        None,
        "x" * 100_000,
        *(
            "".join(chars)
            for length in range(4)
            for chars in product(special_chars, repeat=length)
        ),
    ]
    rows = [(i, text, text) for i, text in enumerate(texts)] + [(None, None, None)]
    source_df = make_df(spark, "id long, a string, b string", rows)
    assert export_delimited(source_df, str(tmp_path), delimiter) == len(rows)
    assert_rows_equal(
        read_delimited(spark, str(tmp_path), source_df.schema, delimiter), rows
    )


def test_export_preserves_row_order_and_overwrites_only_previous_exports(
    spark, tmp_path
):
    export_delimited(spark.range(100), str(tmp_path))
    df = make_df(spark, "label string, n long", [("本周", 2), (None, 3), ("上周", 1)])
    export_delimited(df.orderBy("n"), str(tmp_path))
    assert (
        "".join(file.read_text("utf-8") for file in sorted(list_data_files(tmp_path)))
        == "上周\t1\n本周\t2\nNULL\t3\n"
    )
    (tmp_path / "notes.txt").write_text("not an export")
    with pytest.raises(FileExistsError):
        export_delimited(df, str(tmp_path))
    with pytest.raises(FileExistsError):
        export_delimited(df, str(tmp_path / "notes.txt"))
    assert (tmp_path / "notes.txt").is_file()


def test_schema_validation_accepts_partitioned_input_and_reports_all_errors(
    spark, tmp_path
):
    penalties_df = table(spark, "penalties", [{"user_id": 1, "amount": 5}])
    penalties_df.write.partitionBy("dt").parquet(f"{tmp_path}/penalties.parquet")
    validate_input_schemas(spark, str(tmp_path), ["penalties"])
    assert collect_rows(read_input(spark, str(tmp_path), "penalties")) == collect_rows(
        penalties_df
    )

    make_df(spark, "dt int", [(20181015,)]).write.parquet(
        f"{tmp_path}/work_calendar.parquet"
    )
    with pytest.raises(InputSchemaError) as exc_info:
        validate_input_schemas(spark, str(tmp_path), ["work_calendar", "earnings"])
    assert str(exc_info.value).split("; ") == [
        "work_calendar.dt is int, not string",
        "work_calendar.is_workday is missing",
        "earnings is missing",
    ]


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3), "numbers")
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_release_deletes_only_given_materialized_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    released_df = workspace.materialize(input_df, "spent")
    retained_df = workspace.materialize(input_df, "needed")
    released_dir = Path(released_df.inputFiles()[0].removeprefix("file://")).parent
    assert released_dir.exists()
    workspace.release_materialized(
        input_df, retained_df.where("id > 0"), released_df, released_df
    )
    assert not released_dir.exists() and input_df.count() == retained_df.count() == 3


@pytest.mark.parametrize(
    ("day", "layout"), [("id div 100", Layout.AS_READ), ("id % 60", Layout.BALANCED)]
)
def test_copy_shuffles_only_when_dates_are_spread_across_tasks(
    spark, tmp_path, day, layout
):
    df = spark.range(6000, numPartitions=10).selectExpr("id", f"{day} AS dt")
    assert Layout.for_copy(df) is layout
    tables.write_partitions(df, str(tmp_path), ["dt"], layout)
    assert len(list_data_files(tmp_path)) == 60


def test_temp_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_temp_path(cluster_session, "numbers")


def test_batch_log_compaction_preserves_rows_after_crash(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "COMPACTION_INTERVAL", 5)
    log = BatchLog(spark, str(tmp_path / "log"), SCORES_SCHEMA)
    fail_on_nth_call(monkeypatch, CommitLog, "record", 1)
    for batch_id in range(12):
        batch_df = scores(spark, (batch_id, 1.0, DAY if batch_id else PREVIOUS_DAY))
        if batch_id == 5:
            with pytest.raises(Stop):
                log.append(batch_df, batch_id)
        log.append(batch_df, batch_id)
    assert_rows_equal(
        log.read(),
        [(batch_id, 1.0, DAY if batch_id else PREVIOUS_DAY) for batch_id in range(12)],
    )
    assert_rows_equal(log.read([DAY], before_batch=3).select("id"), [(1,), (2,)])
    assert len(log.read().inputFiles()) == 4 and len(log.superseded_folders()) == 9
