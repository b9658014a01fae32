"""Shop time: parsing, formatting and calendar days at the shop's fixed offset from UTC.

Nothing here depends on the session's time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    datediff,
    expr,
    floor,
    lit,
    pmod,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
    window,
)

from tillflow.functions.columns import ColumnOrName, as_column

SHOP_UTC_OFFSET = timedelta(hours=8)
SHOP_ZONE = timezone(SHOP_UTC_OFFSET)
DAY = timedelta(days=1)

_OFFSET_S = int(SHOP_UTC_OFFSET.total_seconds())
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Epoch milliseconds of the first and last moments that a four-digit year can show.
_FIRST_MS = -62_135_596_800_000
_LAST_MS = 253_402_271_999_999

# Longer than the calendar, so a shifted instant is never mistaken for a real one.
TIME_SHIFT = timedelta(days=4_324_320)
_SHIFT_US = TIME_SHIFT // timedelta(microseconds=1)


def format_duration(span: timedelta) -> str:
    """``span`` as the text that windows, watermarks and triggers take."""
    return f"{span // timedelta(milliseconds=1)} milliseconds"


def interval(span: timedelta) -> Column:
    """``span`` as an interval literal."""
    return expr(f"INTERVAL {format_duration(span)}")


def parse_time(text: ColumnOrName) -> Column:
    """The instant that ``yyyy-MM-dd HH:mm:ss`` shop time names; null for any other text."""
    text = as_column(text)
    as_if_utc = unix_seconds(concat(text, lit("Z")).try_cast("timestamp"))
    return when(
        text.rlike(rf"\A{_TIMESTAMP_PATTERN}\z"),
        timestamp_seconds(as_if_utc - _OFFSET_S),
    )


def parse_date(text: ColumnOrName) -> Column:
    """The real date that ``yyyy-MM-dd`` text names; null for any other text."""
    text = as_column(text)
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def event_time(text: ColumnOrName, fallback: ColumnOrName) -> Column:
    """The instant in ``text``, or ``fallback`` (usually the arrival time) if it does not parse."""
    return coalesce(parse_time(text), fallback)


def is_epoch_ms(ms: ColumnOrName) -> Column:
    """Whether a client's clock reading lies within the calendar."""
    return as_column(ms).between(_FIRST_MS, _LAST_MS)


def from_epoch_ms(ms: ColumnOrName) -> Column:
    """Epoch milliseconds as an instant; null outside the calendar."""
    return when(is_epoch_ms(ms), timestamp_millis(ms))


def format_time(instant: ColumnOrName) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` shop time."""
    shop_epoch = expr(f"TIMESTAMP_NTZ '{datetime(1970, 1, 1) + SHOP_UTC_OFFSET}'")
    return timestamp_add("SECOND", unix_seconds(instant), shop_epoch).cast("string")


def shop_date(instant: ColumnOrName) -> Column:
    """The shop's calendar day at an instant."""
    shop_seconds = unix_seconds(instant) + _OFFSET_S
    return date_from_unix_date(floor(shop_seconds / DAY.total_seconds()).cast("int"))


def shop_midnight(instant: ColumnOrName) -> Column:
    """The start of the shop's calendar day at an instant."""
    micros = unix_micros(instant)
    day = DAY // timedelta(microseconds=1)
    return timestamp_micros(micros - pmod(micros + _OFFSET_S * 10**6, lit(day)))


def shop_day_window(instant: ColumnOrName) -> Column:
    """The shop's calendar day as a time window, which a watermark can close."""
    return window(
        instant, format_duration(DAY), startTime=format_duration(-SHOP_UTC_OFFSET % DAY)
    )


def shifted(instant: ColumnOrName) -> Column:
    """An instant moved on by ``TIME_SHIFT``. Watermarks start in 1970 and drop what lies before."""
    return timestamp_micros(unix_micros(instant) + _SHIFT_US)


def undo_time_shift(instant: ColumnOrName) -> Column:
    """Undo ``shifted``, also for the bounds of a window. A real instant stays as it is."""
    micros = unix_micros(instant)
    is_shifted = micros > (_LAST_MS * 1000 + _FIRST_MS * 1000 + _SHIFT_US) // 2
    return timestamp_micros(when(is_shifted, micros - _SHIFT_US).otherwise(micros))


def today() -> date:
    """The shop's current calendar day."""
    return datetime.now(SHOP_ZONE).date()


def resolve_day(day: int) -> date:
    """The date of a ``yyyyMMdd`` number; 0 means today."""
    return today() if day == 0 else date(day // 10_000, day // 100 % 100, day % 100)


def age_years(birthday: ColumnOrName, as_of: date | None = None) -> Column:
    """Whole 365-day years from a ``yyyy-MM-dd`` birthday to ``as_of``, by default today."""
    return (datediff(lit(as_of or today()), parse_date(birthday)) / 365).cast("int")
