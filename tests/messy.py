"""Generate small input tables with deliberate data quality issues. All names, logins and phone numbers are fake."""

import random
from datetime import timedelta

from inkledger.dates import add_days
from inkledger.sources.schemas import SETTLEMENT_COLUMNS
from tests.support import load_time_after

# Two months of dates, with a one-week gap and two single-day gaps.
DAYS = [add_days("20180825", n) for n in range(58) if n not in (*range(9, 16), 30, 47)]

_SPECIAL_CHAR_NAMES = [
    'say "hi"',
    "tab\there",
    "two\nlines",
    "cr\r\nlf",
    "c:\\",
    "作者😀",
    "e\u0301",
]
_NAMES = ["Ann", " Ann ", "", None, "NULL", *_SPECIAL_CHAR_NAMES]
_STATUSES = [
    None,
    None,
    *"1233333445677",
    "0",
    "03",
    "3.0",
    " 3",
    "07",
    "7.0",
    "x",
    "",
    "头部",
    "3\n",
    "8",
]
_TIERS = [*"aabbccdd", None, "", "A", "a "]
_STATES = ["yes", "yes", "yes", "no", "no", None, "", "YES", "yes "]
_LEVELS = [1, 2, 3, 4, 5, 0, 9, None]
_AMOUNTS = [None, 0, 0.01, 50, 50, 100, 150, 250, 299.99, 300, 1200.5, 4000, -50, -300]
_VIEWS = [None, 0, 0, 1, 3, 8, 40, 100, 400, 20_000, 5_000_000_000, -7]
_ARTICLE_COUNTS = [None, -1, 0, 0, 1, 1, 2, 5]
_FLAGS = [0, 0, 0, 0, 0, 1, 1, None, 2, -1]
_INVALID_FIELDS = [
    "",
    " 1",
    "+1",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "１",
    "1\n",
    "9" * 17,
    "9" * 19,
    "2147483648",
    "null",
]
_VALID_EDGE_CASE_FIELDS = ["-0", "007", "0" * 45 + "1", "NULL"]
_INVALID_DATES = [
    "20181032",
    "20180229",
    "2018-10-20",
    "2018102",
    "NULL",
    "",
    "20181020 ",
    "20181020\n",
    "15000229",
]


def generate_messy_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate rows for every input table, including nulls, ties, duplicates, late arrivals and malformed codes."""
    rng = random.Random(seed)
    choice = rng.choice

    def generate_rows(count: int, make_fields) -> list[dict]:
        rows = []
        for _ in range(count):
            dt = choice(DAYS[-9:] if rng.random() < 0.3 else DAYS)
            user_id = choice(
                [None, 7, 7, 7, *(2**53 + n for n in range(4)), rng.randrange(-2, 40)]
            )
            loaded_at = load_time_after(
                dt, choice([1, 1, 1, 1, 1, 0, 2, 3, 4, 12]), choice([0, 2, 23])
            )
            rows.append(
                {
                    "user_id": user_id,
                    "dt": dt,
                    "loaded_at": loaded_at,
                    **make_fields(user_id or 0),
                }
            )
        duplicates = rng.sample(rows, count // 8)
        return rows + [
            row | {"loaded_at": row["loaded_at"] + timedelta(days=choice([0, 9]))}
            for row in duplicates
        ]

    def make_settlement(user_id: int) -> dict:
        return {
            "user_name": choice(_NAMES),
            "passport": choice(
                [f"login{user_id // 2}"] * 5 + [f"Login{user_id}", "", None]
            ),
            "level": choice(_LEVELS),
            "mp_channel_id_desc": choice(["news", "news", "News ", "", None]),
            "home_page": choice([f"page/{user_id}", None]),
            "fc_level": choice(_TIERS),
            "amount": choice(_AMOUNTS),
            **{
                column: choice(_VIEWS) for column in ("pv", "pc_pv", "wap_pv", "app_pv")
            },
        }

    def make_snapshot(user_id: int) -> dict:
        status = choice(_STATUSES)
        return {
            "audit_status": "5" if status == "7" and user_id % 6 else status,
            "user_active_state": choice(_STATES),
            "level": choice(_LEVELS),
            "mobile": choice(
                [f"00000-{(user_id + 1) // 2}"] * 3 + ["", None, "00000", "未填写"]
            ),
            "fc_level": choice(_TIERS),
            "pv": choice(_VIEWS),
            "published_paper_num": choice(_ARTICLE_COUNTS),
        }

    def make_flags(_: int) -> dict:
        return {
            f"if_{event}": choice(_FLAGS)
            for event in ("apply", "noaudit", "access", "quit", "punish")
        }

    def make_tsv_line(row: dict) -> str | None:
        row = row | {"dt": choice(["20181020", "20181021", "20181022"])}
        fields = {
            name: "NULL" if row[name] is None else str(row[name])
            for name in SETTLEMENT_COLUMNS
        }
        if rng.random() < 0.4:
            fields[choice(["user_id", "level", "amount", "pv", "app_pv"])] = choice(
                _INVALID_FIELDS + _VALID_EDGE_CASE_FIELDS
            )
        if rng.random() < 0.15:
            fields["dt"] = choice(_INVALID_DATES)
        line = "\t".join(fields.values())
        return choice([line] * 20 + [None, "", line + "\t", "\t".join(fields)])

    return {
        "earnings": generate_rows(1500, make_settlement),
        "user_stat": generate_rows(300, make_flags),
        "penalties": generate_rows(70, lambda _: {"amount": choice(_AMOUNTS)}),
        "activity": generate_rows(900, make_snapshot),
        "tiered_activity": generate_rows(900, make_snapshot),
        "qualified_activity": generate_rows(150, make_snapshot),
        "earning_lines": [
            {
                "line_id": line_id,
                "file_name": f"delivery_{line_id % 3}.tsv",
                "line": make_tsv_line(row),
            }
            for line_id, row in enumerate(generate_rows(600, make_settlement))
        ],
        "work_calendar": [
            {"dt": "20181008", "is_workday": 0},
            {"dt": "20181013", "is_workday": 1},
        ],
    }
