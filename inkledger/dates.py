"""Helpers for day keys (``yyyyMMdd`` strings) passed as job parameters.

Date bounds are computed on the driver before the plan is built, so every scan filters on literals and gets
partition pruning. The equivalent column expressions are in :mod:`inkledger.functions.days`.
"""

import re
from collections.abc import Iterable
from datetime import date, timedelta


def parse_day(dt: str) -> date:
    """Parse a day key into a date. Raises ``ValueError`` unless it is eight digits that form a valid date."""
    if not isinstance(dt, str) or not re.fullmatch("[0-9]{8}", dt):
        raise ValueError(f"{dt!r} is not a day key of the form yyyyMMdd")
    try:
        return date(int(dt[:4]), int(dt[4:6]), int(dt[6:]))
    except ValueError as error:
        raise ValueError(f"{dt!r} is not a day key: {error}") from None


def checked_day(dt: str) -> str:
    """Validate the day key ``dt`` and return it unchanged."""
    parse_day(dt)
    return dt


def add_days(dt: str, days: int) -> str:
    """Return the day key ``days`` calendar days after ``dt``."""
    return (parse_day(dt) + timedelta(days=days)).isoformat().replace("-", "")


def first_of_month(dt: str) -> str:
    """Return the first day key of the month containing ``dt``."""
    return add_days(dt, 1 - parse_day(dt).day)


def expand_days(days: Iterable[str], before: int = 0, after: int = 0) -> list[str]:
    """Expand each day by ``before`` preceding and ``after`` following days; return the sorted, distinct day keys."""
    return sorted(
        {add_days(dt, offset) for dt in days for offset in range(-before, after + 1)}
    )


def merge_day_ranges(
    days: Iterable[str], max_gap_days: int = 0
) -> list[tuple[str, str]]:
    """Merge days into inclusive ``(start, end)`` ranges, allowing gaps of up to ``max_gap_days`` within a range."""
    ranges: list[tuple[str, str]] = []
    for dt in sorted(days):
        extends_range = ranges and dt <= add_days(ranges[-1][1], max_gap_days + 1)
        ranges.append((ranges.pop()[0] if extends_range else dt, dt))
    return ranges
