"""Streaming ingestion of earnings: parsing raw lines and deduplicating settlements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inkledger.functions.aggregates import money_total, total
from inkledger.functions.numbers import MONEY, difference, to_money
from inkledger.operators.combine import union_by_name
from inkledger.operators.copies import aggregate_duplicates
from inkledger.operators.skew import can_broadcast, shuffle_join
from inkledger.sources.earning_lines import LOADED, is_loaded, parse_lines
from inkledger.sources.inputs import stream_input
from inkledger.sources.schemas import (
    INPUT_SCHEMAS,
    LONG,
    SETTLEMENT_COLUMNS,
    TEXT,
    build_schema,
)
from inkledger.sources.tables import BatchLog, Layout
from inkledger.sources.workspace import CountedFrame, materialize_with_count
from inkledger.streaming.job import StreamJob


class LineLoader(StreamJob):
    """Parses incoming earnings lines, quarantines invalid ones, and counts every line in per-file audit totals."""

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir, "line_loader")
        settlement_schema = build_schema(
            line_id=LONG, file_name=TEXT, **SETTLEMENT_COLUMNS
        )
        quarantine_schema = build_schema(
            line_id=LONG, file_name=TEXT, line=TEXT, verdict=TEXT
        )
        audit_schema = build_schema(
            file_name=TEXT, verdict=TEXT, line_count=LONG, amount=MONEY
        )
        self.settlements = BatchLog(
            spark, f"{self.folder}/settlements", settlement_schema
        )
        self.quarantine = BatchLog(
            spark, f"{self.folder}/quarantine", quarantine_schema, partition_by=None
        )
        self._receipts = BatchLog(
            spark, f"{self.folder}/receipts", audit_schema, partition_by=None
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = parse_lines(batch_df)
        written_days = self.settlements.append(lines.where(is_loaded()), batch_id)
        quarantine_partitions = self.quarantine.append(
            lines.where(~is_loaded()), batch_id
        )
        # Audit totals count the rows actually written, which is also cheaper than parsing the lines again.
        loaded = self.settlements.read(written_days, only_batch=batch_id).withColumn(
            "verdict", F.lit(LOADED)
        )
        written = union_by_name([loaded, self.quarantine.read(quarantine_partitions)])
        self._receipts.append(
            self._per_file(written.withColumn("line_count", F.lit(1))), batch_id
        )

    def result(self) -> DataFrame:
        """Return the line count per file and verdict, plus the total amount for loaded lines."""
        return self._per_file(self._receipts.read())

    @staticmethod
    def _per_file(lines: DataFrame) -> DataFrame:
        return lines.groupBy("file_name", "verdict").agg(
            F.sum("line_count").alias("line_count"),
            F.when(is_loaded(), money_total()).alias("amount"),
        )


class EarningsDeduplicator(StreamJob):
    """Deduplicates settlement rows that differ only in arrival time, keeping the first.

    Duplicates share the same ``dt``, so the only state needed is the stored rows for the days in the batch,
    and a duplicate is detected no matter how late it arrives.
    """

    def __init__(self, spark: SparkSession, out_dir: str | None = None):
        super().__init__(spark, out_dir, "earnings_deduplicator")
        self.kept = BatchLog(spark, f"{self.folder}/kept", INPUT_SCHEMAS["earnings"])
        input_totals_schema = build_schema(
            dt=TEXT, received_rows=LONG, received_amount=MONEY
        )
        self._receipts = BatchLog(
            spark, f"{self.folder}/receipts", input_totals_schema, partition_by=None
        )
        output_totals_schema = build_schema(dt=TEXT, kept_rows=LONG, amount=MONEY)
        self._tallies = BatchLog(
            spark, f"{self.folder}/tallies", output_totals_schema, partition_by=None
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = F.count("*").alias("received_rows"), money_total().alias(
            "received_amount"
        )
        self._receipts.append(batch_df.groupBy("dt").agg(*agg_exprs), batch_id)
        deduplicated = aggregate_duplicates(
            union_by_name(
                [
                    self._possible_originals(batch_df, batch_id).withColumn(
                        "known", F.lit(True)
                    ),
                    batch_df,
                ]
            ),
            list(SETTLEMENT_COLUMNS),
            {"loaded_at": F.min("loaded_at"), "known": F.max("known")},
            cluster_by="dt",
        )
        written_days = self.kept.append(
            deduplicated.where(F.col("known").isNull()), batch_id, Layout.AS_READ
        )
        written = self.kept.read(written_days, only_batch=batch_id).groupBy("dt")
        self._tallies.append(
            written.agg(F.count("*").alias("kept_rows"), money_total().alias("amount")),
            batch_id,
        )

    def _possible_originals(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return stored rows for the batch's days, prefiltered by its row hashes if they can be broadcast."""
        row_counts = {
            row.dt: row.received_rows
            for row in self._receipts.read([str(batch_id)]).collect()
        }
        common_days = [dt for dt in self.kept.partitions() if dt in row_counts]
        row_hash = F.xxhash64(*SETTLEMENT_COLUMNS).alias("digest")
        existing = self.kept.read(common_days, before_batch=batch_id).select(
            "*", row_hash
        )
        hashes = CountedFrame(
            batch_df.where(F.col("dt").isin(common_days)).select(row_hash),
            sum(map(row_counts.get, common_days)),
        )
        if not can_broadcast(hashes.at_most):
            # Usually only a few rows in a large batch are duplicates, and joining only the hashes is cheap.
            hashes = materialize_with_count(
                shuffle_join(
                    existing.select("digest"), hashes.rows, ["digest"], "semi"
                ),
                "copies",
            )
        if can_broadcast(hashes.at_most):
            existing = existing.join(F.broadcast(hashes.rows), "digest", "semi")
        return existing.drop("digest")

    def result(self) -> DataFrame:
        """Return daily counts and amounts of kept rows and dropped duplicates, reading only the audit totals."""
        return (
            union_by_name([self._tallies.read(), self._receipts.read()])
            .groupBy("dt")
            .agg(
                total("kept_rows").alias("kept_rows"),
                difference(total("received_rows"), total("kept_rows")).alias(
                    "dropped_rows"
                ),
                money_total().alias("kept_amount"),
                to_money(
                    difference(money_total("received_amount"), money_total())
                ).alias("dropped_amount"),
            )
        )


def run_stream_load_earning_lines(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Load earnings files as they arrive, quarantining invalid lines and recording audit totals per file."""
    return LineLoader(spark, out_dir).catch_up(
        stream_input(spark, data_dir, "earning_lines", files_per_batch)
    )


def run_stream_dedup_earnings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Deduplicate redelivered settlement rows and report the amounts dropped."""
    return EarningsDeduplicator(spark, out_dir).catch_up(
        stream_input(spark, data_dir, "earnings", files_per_batch)
    )
