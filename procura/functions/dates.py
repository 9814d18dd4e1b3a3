"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from procura.functions.text import strip_ws

# d/M/yyyy with an optional H:mm or H:mm:ss time.
_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
# yyyy-M-d with an optional H:mm:ss time.
_ISO = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}:[0-9]{2})?$"

_MICROS_PER_DAY = 86_400_000_000


def day_first_fields(s: Column) -> Column:
    """Fields [d, M, yyyy, H, mm, ss] of a trimmed day-first text, or NULL if it is not one."""
    return F.when(s.rlike(_DAY_FIRST), F.split(s, "[/ :]"))


def iso_fields(s: Column) -> Column:
    """Fields [yyyy, M, d, H, mm, ss] of a trimmed ISO text, or NULL if it is not one."""
    return F.when(s.rlike(_ISO), F.split(s, "[- :]"))


def _make(fields: Column, order: tuple[int, ...]) -> Column:
    def at(i: int) -> Column:
        return F.coalesce(F.try_element_at(fields, F.lit(i)).cast("int"), F.lit(0))

    sec = at(order[5])
    return F.when(sec < 60, F.try_make_timestamp_ntz(*[at(i) for i in order[:5]], sec))


def timestamp_of(day_first: Column, iso: Column) -> Column:
    """``timestamp_ntz`` from the fields of either layout; an impossible date or time is NULL."""
    return F.coalesce(_make(day_first, (3, 2, 1, 4, 5, 6)), _make(iso, (1, 2, 3, 4, 5, 6)))


def parse_order_date(c: Column) -> Column:
    """Parse a day-first or ISO date-time text to ``timestamp_ntz``, per value.

    Accepted: ``d/M/yyyy H:mm:ss``, ``d/M/yyyy H:mm``, ``d/M/yyyy``,
    ``yyyy-M-d H:mm:ss`` and ``yyyy-M-d``. Impossible dates give NULL. For
    many columns, :func:`procura.operators.cleaning.parse_values` computes the
    same in staged projections so each intermediate is evaluated once.
    """
    s = strip_ws(c)
    return timestamp_of(day_first_fields(s), iso_fields(s))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant (``timestamp``)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_wall_time(ts: Column) -> Column:
    """An instant as its UTC wall-clock time (``timestamp_ntz``)."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def start_of_day(d: Column) -> Column:
    """Midnight of a date as ``timestamp_ntz``."""
    return F.make_timestamp_ntz(F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0))


def format_timestamp(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with ``.ffffff`` only when the microseconds are not zero."""
    micros = F.timestamp_diff("MICROSECOND", F.date_trunc("second", ts), ts)
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit("")),
    )
