"""Calendar features and timestamp arithmetic that are independent of the session time zone."""

import math
from collections.abc import Callable

from busbar.functions.literals import array_literal

HOUR_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}"

# Days are numbered from Sunday. Peak hours are inclusive morning and evening ranges in UTC.
WEEKDAY_NAMES = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
WEEKEND_DAYS = (1, 7)
PEAK_HOURS = ((7, 10), (17, 21))


def parse_hour(text: str) -> str:
    """Parse a timestamp formatted exactly like `2024-03-05T06`, or return null if invalid."""
    return rf"IF({text} RLIKE r'\A{HOUR_PATTERN}\z', try_cast({text} || ':00' AS TIMESTAMP_NTZ), NULL)"


def parse_minute(text: str, suffix: str = "") -> str:
    """Parse a timestamp formatted like `2024-03-05T06:15` followed by `suffix`, or return null if invalid."""
    pattern = rf"\A{HOUR_PATTERN}:[0-9]{{2}}{suffix}\z"
    return f"IF({text} RLIKE r'{pattern}', try_cast(left({text}, 16) AS TIMESTAMP_NTZ), NULL)"


def start_of_hour(timestamp: str) -> str:
    """Truncate a timestamp to the hour."""
    return f"(CAST(CAST({timestamp} AS DATE) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({timestamp})))"


def hours_between(start: str, end: str) -> str:
    """Return the fractional number of hours from `start` to `end`."""
    return f"(CAST(CAST({end} - {start} AS DECIMAL(20, 6)) AS DOUBLE) / 3600)"


def calendar_parts(timestamp: str) -> dict[str, str]:
    """Return expressions for hour (0-23), day of week (1 is Sunday) and month (1-12), keyed by column name."""
    return {
        "hour_of_day": f"hour({timestamp})",
        "day_of_week": f"dayofweek({timestamp})",
        "month_of_year": f"month({timestamp})",
    }


def is_weekend(day_of_week: str) -> str:
    """Return 1 for Saturday and Sunday, else 0."""
    return f"IF({day_of_week} IN {WEEKEND_DAYS}, 1, 0)"


def is_peak_hour(hour: str) -> str:
    """Return 1 for morning and evening peak hours, else 0."""
    in_peak = " OR ".join(
        f"{hour} BETWEEN {start} AND {end}" for start, end in PEAK_HOURS
    )
    return f"IF({in_peak}, 1, 0)"


def cyclical_encoding(name: str, value: str, period: int) -> dict[str, str]:
    """Encode an integer as `<name>_sin` and `<name>_cos`, so the end of a cycle is adjacent to its start."""

    def build_lookup_expr(trig_func: Callable[[float], float]) -> str:
        lookup_table = (
            round(trig_func(step * math.tau / period), 4) + 0.0
            for step in range(period)
        )
        return f"get({array_literal(lookup_table, 'double')}, pmod({value}, {period}))"

    return {
        f"{name}_sin": build_lookup_expr(math.sin),
        f"{name}_cos": build_lookup_expr(math.cos),
    }
