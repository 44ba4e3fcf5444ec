"""Date and time expressions. Bars use UTC; news timestamps get no time zone conversion."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000

_EPOCH = date(1970, 1, 1)
_CLOCK_TIME = r"\A([01][0-9]|2[0-3]):[0-5][0-9]\z"
_COMPACT_TIMESTAMP = r"\A(?!0000)[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]\z"
# Start and length of the year, month, day, hour, minute and second in `20240620T134500`.
_COMPACT_PARTS = ((1, 4), (5, 2), (7, 2), (10, 2), (12, 2), (14, 2))


def utc_date(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    midnight_ms = F.try_subtract(epoch_ms, F.pmod(epoch_ms, F.lit(MILLIS_PER_DAY)))
    epoch_days = F.call_function("div", midnight_ms, F.lit(MILLIS_PER_DAY))
    return F.date_from_unix_date(epoch_days.try_cast("int"))


def utc_millis(wall_time: Column) -> Column:
    """Convert a `timestamp_ntz`, interpreted as UTC, to epoch milliseconds."""
    # Avoid `timestamp_diff`: it uses the session time zone and shifts times in a DST gap.
    seconds = (wall_time - timestamp_ntz_literal(_EPOCH)).cast("decimal(15,3)")
    return (seconds * 1000).cast("bigint")


def utc_wall_time(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a `timestamp_ntz` in UTC."""
    return F.timestamp_add("MILLISECOND", epoch_ms, timestamp_ntz_literal(_EPOCH))


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date or datetime to a `timestamp_ntz` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def parse_compact_timestamp(text: Column) -> Column:
    """Parse a timestamp formatted exactly like `20240620T134500`; return null if invalid."""
    parts = [
        text.substr(start, length).try_cast("int") for start, length in _COMPACT_PARTS
    ]
    return F.when(text.rlike(_COMPACT_TIMESTAMP), F.try_make_timestamp_ntz(*parts))


def is_clock_time(text: Column) -> Column:
    """Check whether `text` is a time of day from `00:00` to `23:59`."""
    return text.rlike(_CLOCK_TIME)


def date_key(date_col: Column) -> Column:
    """Compute the calendar dimension key, such as 20240620, so facts need no lookup join."""
    return (
        F.year(date_col).cast("bigint") * 10_000
        + F.month(date_col) * 100
        + F.dayofmonth(date_col)
    )


def calendar_attributes(date_col: Column) -> dict[str, Column]:
    """Return the calendar dimension columns for a date. Names are English in every locale."""
    return {
        "time_id": date_key(date_col),
        "calendar_date": date_col,
        "day_of_week": F.date_format(date_col, "EEEE"),
        "month_name": F.date_format(date_col, "MMMM"),
        "quarter_name": F.quarter(date_col).cast("string"),
        "year_no": F.year(date_col),
    }


def explode_periods(date_col: Column, *grains: str) -> Column:
    """Emit one row of `period_kind` and `period_start` per grain: day, week, month or quarter."""
    periods = [
        F.struct(
            F.lit(grain).alias("period_kind"),
            (date_col if grain == "day" else F.trunc(date_col, grain)).alias(
                "period_start"
            ),
        )
        for grain in grains
    ]
    return F.inline(F.array(*periods))
