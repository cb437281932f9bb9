"""UTC date and time helpers. They use epoch seconds, so results do not depend on the session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH_HOUR = "floor(unix_seconds(ts) / 3600)"
_DATE = "date_from_unix_date(int(floor(unix_seconds(ts) / 86400)))"
_DATE_PARTS = {
    "hour": f"int(pmod({_EPOCH_HOUR}, 24))",
    "day_of_week": f"weekday({_DATE})",
    "is_weekend": f"int(weekday({_DATE}) >= 5)",
    "day_of_month": f"dayofmonth({_DATE})",
    "month": f"month({_DATE})",
    "quarter": f"quarter({_DATE})",
}
# Maps the column prefix of each cyclical encoding to its date part and period.
_CYCLICAL_ENCODINGS = {
    "hour": ("hour", 24),
    "dow": ("day_of_week", 7),
    "day_of_week": ("day_of_week", 7),
    "month": ("month", 12),
}
# SQL expressions for the date parts of ``ts`` (Monday is day 0) and their cyclical encodings, such as ``hour_sin``.
CALENDAR_FIELDS = _DATE_PARTS | {
    f"{prefix}_{trig_func}": f"{trig_func}(2 * pi() * {_DATE_PARTS[part]} / {period})"
    for prefix, (part, period) in _CYCLICAL_ENCODINGS.items()
    for trig_func in ("sin", "cos")
}


def calendar_field(name: str) -> Column:
    """Return the named ``CALENDAR_FIELDS`` expression as a column."""
    return expr(CALENDAR_FIELDS[name])


def utc_date() -> Column:
    """Return the UTC date of ``ts``."""
    return expr(_DATE)


def hour_start() -> Column:
    """Truncate ``ts`` to the hour."""
    return expr(f"timestamp_seconds({_EPOCH_HOUR} * 3600)")


def day_start() -> Column:
    """Truncate ``ts`` to the UTC day."""
    return expr("timestamp_seconds(floor(unix_seconds(ts) / 86400) * 86400)")


def epoch_day_sql(offset: timedelta = timedelta()) -> str:
    """Return SQL for the epoch day of ``ts`` plus ``offset``. The offset is floored to whole seconds."""
    return f"floor((unix_seconds(ts) + {offset // timedelta(seconds=1)}) / 86400)"


def add_hours_sql(hours_col: str) -> str:
    """Return SQL for ``ts`` plus the number of hours in ``hours_col``."""
    return f"timestamp_micros(unix_micros(ts) + {hours_col} * {MICROS_PER_HOUR})"


def as_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return (
        timestamp.astimezone(timezone.utc)
        if timestamp.tzinfo
        else timestamp.replace(tzinfo=timezone.utc)
    )


def today(clock: datetime) -> date:
    """Return the UTC date of ``clock``."""
    return as_utc(clock).date()


def midnight(day: date) -> datetime:
    """Return the start of ``day`` in UTC."""
    return datetime.combine(day, time(), timezone.utc)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def epoch_micros(timestamp: datetime) -> int:
    """Convert ``timestamp`` to microseconds since the Unix epoch."""
    return to_micros(as_utc(timestamp) - EPOCH)


def epoch_millis(timestamp: datetime) -> int:
    """Convert ``timestamp`` to milliseconds since the Unix epoch."""
    return epoch_micros(timestamp) // 1000


def timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a literal that supports predicate pushdown to the Parquet scan."""
    return expr(f"timestamp_micros({epoch_micros(timestamp)})")


def date_literal(day: date) -> Column:
    """Return ``day`` as a date literal."""
    return expr(f"DATE '{day.isoformat()}'")
