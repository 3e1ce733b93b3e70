"""Test secret detection against reference regexes, and incremental scanning with the blob ledger.

All credentials in this module are synthetic test data.
"""

import random
import re

import pytest
from pyspark.sql import functions as F

from inkledger.llm.secret_scans import BASE_RULES, BlobLedger, SecretRule, scan_secrets
from inkledger.operators import skew
from inkledger.sources import files
from tests.llm.support import EDGE_CASE_ROWS, assert_same_rows, documents, sample_rows
from tests.support import Stop, fail_on_nth_call

SECRET_FORMATS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def secrets_of(text: str | None) -> list[tuple]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in SECRET_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_findings_match_reference_regexes(spark, sample_data):
    rng = random.Random(0)
    fragments = [*"=:\"' 😀\n", "Token", "to\u212aen", "API_KEY", "passwd="]
    fragments += ["AKIA", "ABCDEFGH", "0123456789ab", "abcde", "f"]
    fuzz_rows = [(2000 + n, "".join(rng.choices(fragments, k=40))) for n in range(400)]
    rows = [
        *sample_rows(sample_data, "sf0.01"),
        *fuzz_rows,
        (3000, "é secret=abcdef" * 5000),
        (3001, "a" * 99_999),
    ]
    findings_df = scan_secrets(documents(spark, rows + EDGE_CASE_ROWS)).select(
        "doc_id", "spans"
    )
    assert_same_rows(
        findings_df,
        [(doc_id, secrets_of(text)) for doc_id, text in rows + EDGE_CASE_ROWS],
    )


def test_additional_rules_report_spans_for_every_path(spark):
    text = "db://admin:made-up@host -----BEGIN RSA PRIVATE KEY-----\nMADEUP, eyJtYWRlIjoi.eyJ1cCI6MX0x.bWFkZS11cA"
    docs_df = documents(
        spark,
        [(1, text, "a.env"), (2, text, "b.env")],
        "doc_id long, text string, file string",
    )
    spans = [(5, 18, "url_password"), (24, 62, "private_key"), (64, 100, "web_token")]
    assert_same_rows(
        scan_secrets(docs_df, path=["file"]).drop("blob"),
        [("a.env", spans), ("b.env", spans)],
    )


def test_scans_only_new_blob_rule_pairs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    ledger_path = str(tmp_path)

    def run_scan(rows: list[tuple], rules: tuple) -> tuple[dict, int]:
        findings = (
            scan_secrets(documents(spark, rows), ledger_path, rules)
            .select("doc_id", "spans.kind")
            .collect()
        )
        return (
            dict(findings),
            BlobLedger(spark, ledger_path).read().select(F.explode("rules")).count(),
        )

    history = [(1, "token=abcdef"), (2, "token=abcdef"), (3, "cafe" * 4)]
    fail_on_nth_call(monkeypatch, files, "publish_text", 1)
    with pytest.raises(Stop):
        run_scan(history, BASE_RULES)
    assert run_scan(history, BASE_RULES) == (
        {1: ["assign"], 2: ["assign"], 3: []},
        2 * 3,
    )
    history += [(4, "token=abcdef"), (5, "cafe" * 6)]
    assert run_scan(history[2:], BASE_RULES) == (
        {3: [], 4: ["assign"], 5: ["hex"]},
        3 * 3,
    )
    stricter_rules = (*BASE_RULES[:2], SecretRule("hex", "[0-9a-f]{16,}"))
    assert run_scan(history[2:], stricter_rules) == (
        {3: ["hex"], 4: ["assign"], 5: ["hex"]},
        3 * 3 + 3,
    )
    assert run_scan(history[2:], BASE_RULES) == (
        {3: [], 4: ["assign"], 5: ["hex"]},
        3 * 3 + 3,
    )
