"""Test PII seed detection against reference regexes, and pattern bootstrapping on synthetic contexts.

All addresses, numbers and handles in this module are synthetic test data.
"""

import random
import re

from inkledger.llm.personal_data import find_personal_data, redact_personal_data
from inkledger.operators import skew
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    assert_same_rows,
    documents,
    generate_text,
    sample_rows,
)


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def seeds_of(text: str | None) -> list[tuple]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, is_valid) in PII_FORMATS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


def test_seeds_match_reference_regexes(spark, sample_data):
    rng = random.Random(0)
    fragments = [*"@..-+ (_😀\n", "a", "1", "0", "255", "256", "0000000000007"]
    fragments += ["4111111111111111", "a@b.c", "1.2.3", "+12345"]
    fuzz_rows = [(2000 + n, "".join(rng.choices(fragments, k=40))) for n in range(400)]
    long_rows = [
        (3000, "a@b" + ".c" * 20_000),
        (3001, "1-" * 20_000),
        (3002, "é x@example.com" * 5000),
    ]
    rows = [
        *sample_rows(sample_data, "sf0.01"),
        *fuzz_rows,
        *long_rows,
        *EDGE_CASE_ROWS,
    ]
    pii_df = find_personal_data(documents(spark, rows))
    seeds_df = pii_df.selectExpr(
        "doc_id", "filter(spans, span -> span.kind <> 'identifier')"
    )
    assert_same_rows(seeds_df, [(doc_id, seeds_of(text)) for doc_id, text in rows])
    assert pii_df.where(
        "doc_id < 1000 and array_contains(spans.kind, 'identifier')"
    ).isEmpty()


def test_iteratively_bootstraps_patterns_and_identifiers_from_seeds(spark, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", -1)
    cases = [
        (f"Reach me at user{n}@example.com today", "Reach me at [EMAIL] today")
        for n in range(60)
    ]
    cases += [
        (f"Reach me at pen_pal{n} today", "Reach me at [IDENTIFIER] today")
        for n in range(9)
    ]
    cases += [(f"Nickname: pen_pal{n}.", "Nickname: [IDENTIFIER].") for n in range(9)]
    cases += [
        ("Nickname: night_owl", "Nickname: [IDENTIFIER]"),
        ("😀 Ask night_owl!", "😀 Ask [IDENTIFIER]!"),
    ]
    # A common word must not become a pattern, however many seeds follow it, and duplicate texts count only once.
    common_prefix = "the end of the day, the rest of the"
    cases += [
        (f"{common_prefix} 10.0.0.{n}", f"{common_prefix} [IP]") for n in range(9)
    ]
    cases += [("Signed boss@example.com", "Signed [EMAIL]")] * 9
    cases += [
        (text, text)
        for text in (
            "the ISO-9001 rule",
            "Signed 2018-10-15",
            "Reach me at home",
            None,
            "",
        )
    ]
    cases += [
        ("\ufeff+1 10.20.30.40 or 1.2.3.4@a.b", "\ufeff[PHONE] or [EMAIL]"),
        (generate_text(9000, 1),) * 2,
    ]
    rows = [(n % 50 or None, text) for n, (text, _) in enumerate(cases)]
    expected = [
        (n % 50 or None, text, *CONFLICTING_COLUMN_NAMES)
        for n, (_, text) in enumerate(cases)
    ]
    assert_same_rows(redact_personal_data(documents(spark, rows * 2)), expected * 2)
