"""Scalar column expressions. All are built-in Spark expressions, so they stay inside codegen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
# Length of the year used for ages, in days.
YEAR_DAYS = 365.25


def as_of_literal(as_of: dt.datetime | str | Column) -> Column:
    """A timestamp without time zone for the run's clock.

    Built from ISO text, so neither the session's nor the Python process's time zone is
    involved. A Column passes through (a per-row clock).
    """
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of)
    return F.lit(as_of.isoformat(sep=" ", timespec="microseconds")).cast("timestamp_ntz")


def age_years(birth_date: Column | str, as_of: dt.datetime | str | Column) -> Column:
    """Age as ``trunc(ceil(elapsed days) / 365.25)``.

    Elapsed days run from the birth date at 00:00 to ``as_of`` and are rounded up, so this
    is not a calendar age: born 1990-06-15, at 2020-06-14 09:00 it gives 30. A birth date
    after ``as_of`` by less than a year gives 0; a null birth date gives null.
    """
    birth = F.col(birth_date) if isinstance(birth_date, str) else birth_date
    start = birth.cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", start, as_of_literal(as_of))
    day = F.lit(_MICROS_PER_DAY)
    # Integer ceiling of micros / day: ``div`` truncates toward zero, which is already the
    # ceiling for a negative interval.
    days_up = F.when(micros > 0, F.call_function("div", micros + day - F.lit(1), day)).otherwise(
        F.call_function("div", micros, day))
    return (days_up / F.lit(YEAR_DAYS)).cast("int")


def round_half_even(x: Column | str, places: int = 2) -> Column:
    """Scale by ``10**places``, round half to even to a whole number, scale back, as NumPy does.

    The scaling happens in double arithmetic, so 0.575 (stored as 0.57499...) gives 0.57 and
    0.125 gives 0.12. Null stays null.
    """
    value = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** places)
    return F.rint(value * F.lit(scale)) / F.lit(scale)


def contains_ci(text: Column | str, needle: str) -> Column:
    """Case-insensitive substring test; look-alike characters do not match."""
    value = F.col(text) if isinstance(text, str) else text
    return F.lower(value).contains(needle.lower())


def second_token(text: Column | str, sep: str = ",") -> Column:
    """The text between the first and second ``sep`` (or after the first when there is no
    second), exactly as written; null when ``sep`` does not occur or the text is null."""
    value = F.col(text) if isinstance(text, str) else text
    return F.get(F.split(value, F.lit(_regex_quote(sep)), -1), 1)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in sep)
