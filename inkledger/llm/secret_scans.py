"""Incrementally scan every version of every file for credentials, without rescanning identical content.

Each version is content-addressed by the SHA-256 of its text, its *blob*. A ledger records the rule versions
applied to each blob and their findings. A run scans only the (blob, rule) pairs missing from the ledger, so a new
commit scans only its new blobs and a rule change reruns only that rule. The ledger stores offsets, never secrets.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from inkledger.llm.corpus import join_results, text_or_empty
from inkledger.llm.spans import find_matches, sort_spans, span
from inkledger.operators.skew import shuffle_join, salted_join
from inkledger.sources import files
from inkledger.sources.frames import create_empty_df
from inkledger.sources.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_dir,
)


@dataclass(frozen=True)
class SecretRule:
    """A Java regular expression that detects one kind of secret.

    A match is accepted only if it also matches the ``must_hold`` regex. ``needs`` is a literal substring that
    every match contains.
    """

    kind: str
    pattern: str
    must_hold: str = ""
    needs: str = ""

    @property
    def version(self) -> str:
        """Version ID hashed from the rule definition, so that it changes automatically whenever the rule does."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]}"

    def findings(self, text: Column) -> Column:
        matches = find_matches(
            text, self.pattern, lambda value: value.rlike(self.must_hold), self.needs
        )
        rule_version = F.lit(self.version).alias("rule")
        return F.transform(
            matches,
            lambda match: F.struct(
                rule_version, span(match, F.lit(self.kind)).alias("span")
            ),
        )


# Credential assignments with a value of at least six characters, access key IDs, and long hex keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?[A-Za-z0-9+/_.=-]+""",
        must_hold=r"""^[^:=]++[:=]\x20*+["']?[A-Za-z0-9+/_.=-]{6}""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}+", needs="AKIA"),
    SecretRule("hex", r"[0-9a-f]{24,}+"),
)

# Adds standard formats: PEM private keys, JSON Web Tokens, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+",
        needs="PRIVATE KEY",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+", needs=".eyJ"
    ),
    SecretRule("url_password", r"(?<=://)[^\s:/@]++:[^\s/@]{3,}+(?=@)", needs="://"),
)


class BlobLedger:
    """An append-only table with one row per blob and run, recording the ``rules`` applied and their ``findings``.

    A run's rows become visible only after its commit marker is written, so a failed run leaves the ledger unchanged.
    """

    _COLUMNS = (
        "blob binary, rules array<string>,"
        " findings array<struct<rule: string, span: struct<start: int, end: int, kind: string>>>"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._spark, self._location = spark, location

    def read(self) -> DataFrame:
        schema = StructType.fromDDL(self._COLUMNS)
        run_ids = files.list_names(self._spark, f"{self._location}/finished")
        run_dirs = [
            f"{self._location}/scans/{run_id}"
            for run_id in run_ids
            if not run_id.startswith(".")
        ]
        return (
            self._spark.read.schema(schema).parquet(*run_dirs)
            if run_dirs
            else create_empty_df(self._spark, schema)
        )

    def append(self, scans_df: DataFrame) -> None:
        run_id = uuid4().hex
        scans_df.write.parquet(f"{self._location}/scans/{run_id}")
        files.publish_text(self._spark, f"{self._location}/finished", run_id, "")


def _find_unscanned_blobs(
    blob_index_df: DataFrame, ledger: BlobLedger, rules: Sequence[SecretRule]
) -> DataFrame:
    """For each blob with pending rules, return the ``key`` of one row containing it and a ``due`` flag per rule."""
    representative_key = F.struct(
        F.min("key.place").alias("place"), F.min("key.fingerprint").alias("fingerprint")
    )
    blobs_df = blob_index_df.groupBy("blob").agg(representative_key.alias("key"))
    scanned_df = (
        ledger.read()
        .groupBy("blob")
        .agg(F.flatten(F.collect_set("rules")).alias("seen"))
    )
    pending_flags = F.array(
        *(
            ~F.coalesce(F.array_contains("seen", rule.version), F.lit(False))
            for rule in rules
        )
    )
    scan_status_df = shuffle_join(blobs_df, scanned_df, ["blob"], "left").select(
        "key", pending_flags.alias("due")
    )
    return scan_status_df.where(F.array_contains("due", True))


def _content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256)).alias("blob")


def _scan_blobs(pending_df: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    text, is_pending = F.col("text"), F.col("due")
    applied_rules = F.filter(
        F.lit([rule.version for rule in rules]), lambda _, i: is_pending[i]
    )
    findings = (
        F.when(is_pending[i], rule.findings(text)).otherwise(F.array())
        for i, rule in enumerate(rules)
    )
    return pending_df.select(
        _content_hash(text),
        applied_rules.alias("rules"),
        F.concat(*findings).alias("findings"),
    ).distinct()


def _get_current_spans(ledger: BlobLedger, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's spans for the given rule versions. A blob has at most one ledger row per rule set change."""
    rule_versions = [rule.version for rule in rules]
    current_findings = F.filter(
        F.flatten(F.collect_set("findings")),
        lambda finding: finding["rule"].isin(rule_versions),
    )
    spans = sort_spans(current_findings["span"], [rule.kind for rule in rules])
    spans_df = (
        ledger.read()
        .where(F.size("findings") > 0)
        .groupBy("blob")
        .agg(spans.alias("spans"))
    )
    # Deduplicate spans, since concurrent runs may have scanned the same (blob, rule) pair.
    return spans_df.withColumn(
        "spans", F.filter("spans", lambda x, i: ~x.eqNullSafe(F.get("spans", i - 1)))
    )


def scan_secrets(
    versions_df: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and return each row's ``path`` columns, ``blob`` hash (hex) and ``spans``.

    ``path`` lists the columns that identify a file version, such as repository, file and commit. Without a
    ``ledger_dir``, a new ledger is created and everything is scanned. A null text is treated as the empty blob and
    has no spans. Rows with identical text share one blob, and each gets its findings. Empty input returns no rows.
    """
    spark = versions_df.sparkSession
    ledger = BlobLedger(spark, resolve_output_dir(spark, ledger_dir))
    text = text_or_empty()
    key = F.struct(
        F.xxhash64(*path).alias("place"), F.xxhash64(text).alias("fingerprint")
    ).alias("key")
    blob_index_df = materialize(
        versions_df.select(F.struct(*path).alias("path"), key, _content_hash(text)),
        "blob-addresses",
    )
    unscanned_df, metrics = materialize_with_metrics(
        _find_unscanned_blobs(blob_index_df, ledger, rules),
        "unseen-blobs",
        blobs=F.count("*"),
    )
    if metrics["blobs"]:
        texts_df = versions_df.select(key, text.alias("text"))
        ledger.append(
            _scan_blobs(join_results(texts_df, unscanned_df, metrics["blobs"]), rules)
        )
    results_df = salted_join(
        blob_index_df.drop("key"),
        _get_current_spans(ledger, rules),
        ["blob"],
        ["path"],
        "left",
    )
    return results_df.select(
        "path.*",
        F.lower(F.hex("blob")).alias("blob"),
        F.coalesce("spans", F.array()).alias("spans"),
    )
