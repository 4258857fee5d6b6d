"""Date parsing and calendar columns.

Dates arrive as text. A value parses only when it is exactly ``yyyy-MM-dd``
with zero padding and names a real calendar day. Day and month names are the
full English names; the week is the ISO-8601 week, which sits beside the
calendar year (2022-01-01 is year 2022, week 52).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Full English weekday names, Monday first, as sorted in weekday reports.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
# Full English month names, January first.
MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_date_text(c: Column | str) -> Column:
    """True when the text is a real yyyy-MM-dd calendar day."""
    c = _col(c)
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parse_date(c: Column | str) -> Column:
    """yyyy-MM-dd text to a date; null for anything else."""
    c = _col(c)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def parse_date_strict(c: Column | str, label: str = "date") -> Column:
    """yyyy-MM-dd text to a date; a non-null value that fails raises an error."""
    c = _col(c)
    parsed = parse_date(c)
    return F.when(c.isNull(), F.lit(None).cast("date")).when(
        parsed.isNotNull(), parsed
    ).otherwise(F.raise_error(F.concat(F.lit(f"unparseable {label}: '"), c, F.lit("'"))).cast("date"))


def parse_datetime(date: Column | str, time: Column | str) -> Column:
    """A parsed date plus HH:mm:ss text to a zone-less timestamp; null if either is bad.

    No time zone takes part, so times that a zone's summer time skips stay as they are.
    """
    date, time = _col(date), _col(time)
    return F.when(
        date.isNotNull() & time.rlike(TIME_PATTERN),
        F.concat_ws(" ", date.cast("string"), time).cast("timestamp_ntz"),
    )


def day_name(d: Column | str) -> Column:
    """Full English weekday name (Saturday)."""
    return F.date_format(_col(d), "EEEE")


def month_name(m: Column | str) -> Column:
    """Full English month name from a month number 1-12."""
    return F.element_at(F.array(*[F.lit(x) for x in MONTHS]), _col(m))



def calendar_columns(d: Column | str) -> dict[str, Column]:
    """year, month, quarter, day_of_week and ISO week_of_year of a date."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "quarter": F.quarter(d),
        "day_of_week": day_name(d),
        "week_of_year": F.weekofyear(d),
    }
