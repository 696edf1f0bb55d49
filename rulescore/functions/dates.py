"""Date parsing and date arithmetic used by rules and features."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rulescore.functions.text import col

# Survey dates are day-month-year with a hyphen.
SURVEY_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
# Timestamp text of document intake: date, 'T', time, optional fraction, 'Z'.
ISO_Z_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z$"


def survey_date(c: str | Column) -> Column:
    """Trimmed ``dd-MM-yyyy`` text to a date; NULL when blank or not a real date."""
    t = F.trim(col(c))
    # Reading year-month-day text costs far less than parsing by a format.
    day = F.concat_ws("-", F.substring(t, 7, 4), F.substring(t, 4, 2), F.substring(t, 1, 2))
    return F.when(t.rlike(SURVEY_DATE_PATTERN), day.try_cast("date"))


def iso_z_date(c: str | Column) -> Column:
    """Date part of ``yyyy-MM-ddTHH:mm:ss[.fraction]Z`` text; NULL otherwise."""
    t = F.trim(col(c))
    day = F.regexp_extract(t, ISO_Z_PATTERN, 1)
    return F.when(t.rlike(ISO_Z_PATTERN), F.try_to_date(day, "yyyy-MM-dd"))


def as_of_column(as_of: str | _dt.date | Column | None) -> Column:
    """Reference date as a column: a literal date, each row's own date, or today when None."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    return F.lit(str(as_of)).cast("date")


def years_crossed(start: str | Column, end: str | Column) -> Column:
    """Calendar-year boundaries crossed: year(end) - year(start)."""
    return F.year(col(end)) - F.year(col(start))


def months_crossed(start: str | Column, end: str | Column) -> Column:
    """Calendar-month boundaries crossed from start to end."""
    s, e = col(start), col(end)
    return 12 * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)


def days_between(start: str | Column, end: str | Column) -> Column:
    """Days from start to end (negative when start is later)."""
    return F.datediff(col(end), col(start))


def _whole_years_forward(b: Column, d: Column) -> Column:
    before_birthday = (F.month(d) < F.month(b)) | (
        (F.month(d) == F.month(b)) & (F.dayofmonth(d) < F.dayofmonth(b))
    )
    return F.year(d) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def completed_years(birth: str | Column, on: str | Column) -> Column:
    """Whole years from ``birth`` to ``on``, a year counted once its birthday passes.

    A 29 February birthday is reached on 1 March in other years: comparing
    (month, day) pairs does exactly that, since (2, 29) is after (2, 28).
    When ``birth`` is after ``on`` the count runs backwards and is negative
    only once a whole year separates them.
    """
    b, d = col(birth), col(on)
    return F.when(b <= d, _whole_years_forward(b, d)).otherwise(
        -_whole_years_forward(d, b)
    )
