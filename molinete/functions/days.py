"""Date parsing, timestamp validation and calendar expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels, Monday first. The numeric prefix makes them sort in calendar order.
WEEKDAY_LABELS = (
    "1-Lunes",
    "2-Martes",
    "3-Miércoles",
    "4-Jueves",
    "5-Viernes",
    "6-Sábado",
    "7-Domingo",
)
WEEKDAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
WEEKDAY_COLUMNS = (
    "lunes",
    "martes",
    "miercoles",
    "jueves",
    "viernes",
    "sabado",
    "domingo",
)
SATURDAY = 5

_DAY_PATTERN = r"^\d{1,2}/\d{1,2}/(?!0000)\d{4}\z"
_ALWAYS_VALID_DAY_PATTERN = r"^(?:0?[1-9]|1\d|2[0-8])/(?:0?[1-9]|1[0-2])/[1-9]\d{3}\z"
_TIME_PATTERN = r"T(?:[01]\d|2[0-3]):[0-5]\d"
_TIMESTAMP_PATTERN = rf"^(?!0000)\d{{4}}-\d\d-\d\d{_TIME_PATTERN}\z"
_ALWAYS_VALID_MONTH_DAY_PATTERN = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_FAST_PATH_TIMESTAMPS_PATTERN = (
    rf"^(?:[1-9]\d{{3}}-(?:{_ALWAYS_VALID_MONTH_DAY_PATTERN}){_TIME_PATTERN},)*+\z"
)


def parse_day(text: Column, other_formats: Sequence[str] = ()) -> Column:
    """Parse a d/M/yyyy string into a date, returning null if it is invalid.

    Other formats are not inferred, since a wrong guess silently swaps day and month. Pass any
    additional formats in `other_formats` as Spark datetime patterns.
    """
    day_first = F.when(text.rlike(_DAY_PATTERN), F.try_to_date(text, "d/M/yyyy"))
    fallbacks = [F.try_to_date(text, date_format) for date_format in other_formats]
    return F.coalesce(_parse_padded_date(text.cast("binary")), day_first, *fallbacks)


def _parse_padded_date(date_bytes: Column) -> Column:
    """Fast path for dd/MM/yyyy, which covers nearly all dates. Return null for anything else.

    Casting the reordered bytes takes half the time of parsing with a datetime pattern. The cast
    validates the digits, but accepts year 0 and whitespace or a 'T' after the day's first digit.
    """
    day, month, year = (
        F.substring(date_bytes, *span) for span in ((1, 2), (4, 2), (7, 4))
    )
    slash, dash = F.lit(b"/"), F.lit(b"-")
    is_padded = (
        (date_bytes == F.concat(day, slash, month, slash, year))
        & F.substring(date_bytes, 2, 1).between(b"0", b"9")
        & (year != b"0000")
    )
    return F.when(
        is_padded,
        F.concat(year, dash, month, dash, day).cast("string").try_cast("date"),
    )


def is_day(text: Column) -> Column:
    """Check whether `parse_day` returns a date. Days up to the 28th pass without parsing."""
    return text.isNotNull() & (
        text.rlike(_ALWAYS_VALID_DAY_PATTERN) | parse_day(text).isNotNull()
    )


def is_hour(text: Column) -> Column:
    """Whether the text is a real date and time written like 2025-03-09T14:00."""
    return text.rlike(_TIMESTAMP_PATTERN) & day_of_hour(text).isNotNull()


def are_hours(texts: Column) -> Column:
    """Check whether every non-null element of an array satisfies `is_hour`.

    An array with no nulls or leap days is accepted by a single regex match, which is much faster.
    """
    joined = F.concat(F.array_join(texts, ",", "null"), F.lit(","))
    has_expected_length = F.octet_length(joined) == F.size(texts) * len(
        "2025-03-09T14:00,"
    )
    all_valid = F.forall(texts, lambda text: text.isNull() | is_hour(text))
    return (
        has_expected_length & joined.rlike(_FAST_PATH_TIMESTAMPS_PATTERN)
    ) | all_valid


def day_of_hour(text: Column) -> Column:
    """Extract the date from a local timestamp string without time zone conversion."""
    return text.try_cast("date")


def month_start(day: Column) -> Column:
    return F.trunc(day.cast("date"), "month")


def week_start(day: Column) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(day, "week")


def weekday_name(day: Column) -> Column:
    """Return the English weekday name, such as 'Monday'."""
    return F.lit(list(WEEKDAY_NAMES))[F.weekday(day)]


def weekday_label(day: Column) -> Column:
    """Return the sortable Spanish weekday label, such as '1-Lunes'."""
    return F.lit(list(WEEKDAY_LABELS))[F.weekday(day)]


def weekday_caption(label: Column) -> Column:
    """Strip the numeric prefix from a weekday label for display on a chart axis."""
    return F.substring_index(label, "-", -1)


def is_weekend(day: Column) -> Column:
    return F.weekday(day) >= SATURDAY
