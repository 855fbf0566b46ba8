"""Date and time expressions that use UTC regardless of the session time zone."""

MINUTE_SECONDS = 60
HOUR_SECONDS = 3600
DAY_SECONDS = 24 * 3600


def utc_date(timestamp: str = "ts") -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_midnight(date: str) -> str:
    """Return the timestamp of midnight UTC on a date."""
    return f"timestamp_seconds(unix_date({date}) * 86400L)"


def interval_start(timestamp: str, seconds: int) -> str:
    """Floor a timestamp to the start of its fixed-length, epoch-aligned interval."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), {seconds}))"


def period_start(date: str, period: str) -> str:
    """Truncate a date to the start of its ``day``, ``month``, ``quarter`` or ``year``."""
    return date if period == "day" else f"trunc({date}, '{period}')"


def month_name(date: str) -> str:
    """Return the English name of a date's month."""
    return f"date_format({date}, 'MMMM')"


def calendar_parts(timestamp: str = "ts") -> dict[str, str]:
    """Return the UTC date, year, month and weekday (Monday is 0) of a timestamp."""
    date = utc_date(timestamp)
    return {
        "date": date,
        **{part: f"{part}({date})" for part in ("year", "month", "weekday")},
    }
