"""Domain constants and predicates: tiers, devices, audit statuses, cohorts and business thresholds."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from inkledger.functions.codes import code_equals, is_longer_than
from inkledger.functions.days import day_number

# Default report date, used when the caller does not pass one.
REPORT_DATE = "20181015"

# A report week is the report date and the seven days before it, so consecutive weeks overlap by one day.
WEEK_LOOKBACK_DAYS = 7

# A day's rows are due, and its reports are built, by the end of the following day.
DUE_AFTER_DAYS = 1

# Minimum daily earnings of a high earner, and the change in daily earnings that triggers an alert.
HIGH_EARNER_AMOUNT = 300
ALERT_DELTA = 250

TOP_EARNERS = 10

# Revenue tiers (``fc_level``), highest paid first, and the device types that page views are broken down by.
TIERS = ("a", "b", "c", "d")
DEVICES = ("pc", "wap", "app")
DEVICE_VIEWS = ("pc_pv", "wap_pv", "app_pv")
VIEWS = ("pv", *DEVICE_VIEWS)

# Column names for the article count and the content channel.
PAPER_COUNT_COLUMN = "published_paper_num"
CHANNEL_COLUMN = "mp_channel_id_desc"

# Audit status codes. Publishers who do not qualify for the programme have a null status. It appears as
# NOT_QUALIFIED in status histories and, for head publishers, as UNQUALIFIED_HEAD in the coverage table.
STATUS_CODES = ("1", "2", "3", "4", "5", "6", "7")
NOT_APPLIED = "1"
APPROVED = "3"
REJECTED = "4"
REMOVED = "7"
NOT_QUALIFIED = "0"
UNQUALIFIED_HEAD = "头部"

# Maps each daily audit event to the ``user_stat`` flag column that records it.
AUDIT_FLAGS = {
    "applied": "if_apply",
    "waiting": "if_noaudit",
    "admitted": "if_access",
    "withdrew": "if_quit",
    "removed": "if_punish",
}

# Display labels: this month's users who have not applied, are pending audit, were approved, were rejected,
# withdrew, were removed for a violation, or are head publishers that do not qualify.
STATUS_LABELS = {
    "1": "本月未申请用户",
    "2": "本月待审核用户",
    "3": "本月通过用户",
    "4": "本月驳回用户",
    "5": "本月退出用户",
    "7": "本月违规退出用户",
    "头部": "本月无资格用户（1/2级)",
}

# Display labels for this week and last week, mapped to their offset in days from the report date.
WEEK_LABELS = {"本周": 0, "上周": -7}


def has_user_id() -> Column:
    return F.col("user_id").isNotNull()


def is_active() -> Column:
    return F.col("user_active_state") == "yes"


def is_approved() -> Column:
    return F.col("audit_status") == APPROVED


def is_rejected() -> Column:
    return F.col("audit_status") == REJECTED


def is_head_publisher() -> Column:
    """Check whether the publisher is in one of the top two levels."""
    return F.col("level").between(1, 2)


def is_independent() -> Column:
    """Check whether the publisher signed up with a real phone number rather than a short placeholder."""
    return is_longer_than("mobile", 5)


def has_known_tier() -> Column:
    return F.col("fc_level").isin(*TIERS)


def first_report_day_number() -> Column:
    """Return the day number of the first report built after a row arrived: the row's own day unless it arrived late."""
    return F.greatest(
        day_number(), F.unix_date(F.col("loaded_at").cast("date")) - DUE_AFTER_DAYS
    )


def audit_event_conditions(*events: str) -> dict[str, Column]:
    """Return a predicate on ``user_stat`` rows for each audit event. Only a flag value of exactly 1 matches."""
    return {event: F.col(AUDIT_FLAGS[event]) == 1 for event in events}


def platform_cohorts() -> dict[str, Column]:
    """Return predicates for the overlapping cohorts of ``activity`` rows; ``dapan`` is the whole platform."""
    return {
        "dapan": F.lit(True),
        "self_dapan": is_independent(),
        "self_head": is_independent() & is_head_publisher(),
        "non_qualified": F.col("audit_status").isNull(),
    }


def qualified_cohorts() -> dict[str, Column]:
    """Return cohort predicates for ``qualified_activity`` rows. Statuses compare numerically, so ``03`` is approved."""
    return {
        "qualified": F.lit(True),
        "pass": code_equals("audit_status", int(APPROVED)),
        "ilegal_drop": code_equals("audit_status", int(REMOVED)),
    }
