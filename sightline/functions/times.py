"""SQL expressions for UTC dates and hours, independent of the session time zone."""

_HOUR_MICROS = 3600 * 1_000_000


def _periods_since_epoch(timestamp: str, period_micros: int) -> str:
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {period_micros})) DIV {period_micros})"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to the start of its UTC hour."""
    return f"timestamp_micros({_periods_since_epoch(timestamp, _HOUR_MICROS)} * {_HOUR_MICROS})"


def utc_day(timestamp: str) -> str:
    """Return the UTC date of a timestamp."""
    return f"date_from_unix_date(int({_periods_since_epoch(timestamp, 24 * _HOUR_MICROS)}))"
