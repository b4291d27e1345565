"""Scalar column expressions of the flight model."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac import schemas


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters removed from both ends of airport codes before matching.
CODE_PADDING = " \t"


def normalize_code(c: str | Column) -> Column:
    """Airport code as matched: surrounding spaces and tabs removed, upper-cased."""
    return F.upper(F.trim(_col(c), F.lit(CODE_PADDING)))


def fill_sentinels(df: DataFrame, mapping: dict[str, object] | None = None) -> DataFrame:
    """Replace NULLs with the stand-in markers of the clean table.

    An empty CancellationCode is a value, not a NULL, and stays empty.
    """
    mapping = schemas.SENTINELS if mapping is None else mapping
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in mapping.items()})


def arrival_status(delay: str | Column = "ArrDelay") -> Column:
    """ArrDelayFlag of a filled arrival delay.

    The -1000 marker means no arrival was recorded (cancelled or diverted), so
    'Cancelled' here is about the arrival, not the Cancelled flag.
    """
    d = _col(delay)
    return (F.when(d == schemas.DELAY_MISSING, F.lit(schemas.STATUS_CANCELLED))
            .when(d == 0, F.lit(schemas.STATUS_ON_TIME))
            .when(d < 0, F.lit(schemas.STATUS_EARLY))
            .when(d > 0, F.lit(schemas.STATUS_DELAYED))
            .otherwise(F.lit("Unknown")))


def build_date(year: str | Column = "Year", month: str | Column = "Month",
               day: str | Column = "DayofMonth") -> Column:
    """'yyyy-MM-dd' text from three integer parts, with no calendar check.

    ``concat`` yields NULL when any part is NULL, which is the wanted result.
    """
    def two(c: str | Column) -> Column:
        return F.lpad(_col(c).cast("string"), 2, "0")

    return F.concat(_col(year).cast("string"), F.lit("-"), two(month), F.lit("-"), two(day))


def is_delayed(arr: str | Column = "ArrDelay", dep: str | Column = "DepDelay") -> Column:
    """Late arrival or late departure; the -1000 marker is never above 0.

    A NULL on one side does not hide a positive value on the other.
    """
    return F.coalesce(_col(arr) > 0, F.lit(False)) | F.coalesce(_col(dep) > 0, F.lit(False))


def delay_cause() -> Column:
    """The first cause column above 0, in the fixed lookup order, else 'No Delay'."""
    expr = F.lit(schemas.NO_DELAY)
    for column, label in reversed(schemas.CAUSE_COLUMNS):
        expr = F.when(F.col(column) > 0, F.lit(label)).otherwise(expr)
    return expr


def sentinel_free(cols: list[str], value: int = schemas.DELAY_MISSING) -> Column:
    """True when every listed column differs from the marker; NULL fails."""
    return reduce(lambda a, b: a & b,
                  [F.coalesce(F.col(c) != value, F.lit(False)) for c in cols])


def percentage(part: str | Column, whole: str | Column) -> Column:
    """part / whole * 100, dividing first, as a double; NULL when whole is 0."""
    return F.try_divide(_col(part).cast("double"), _col(whole).cast("double")) * F.lit(100.0)


def calendar_day(text: str | Column = "Date") -> Column:
    """The date that 'yyyy-MM-dd' text stands for, NULL if the calendar has no such day."""
    return F.try_to_date(_col(text), "yyyy-MM-dd")


def clock_minutes(clock: str | Column) -> Column:
    """Minutes since midnight of a time written hhmm."""
    return F.floor(_col(clock) / 100) * 60 + _col(clock) % 100


def timed() -> Column:
    """True for flights whose scheduled times are times of day and whose duration is known."""
    clocks = [F.col(c).between(0, 2400) & (F.col(c) % 100 < 60) for c in ("CRSDepTime", "CRSArrTime")]
    return (F.col("CRSElapsedTime") != schemas.VALUE_MISSING) & clocks[0] & clocks[1]
