"""Time text rules shared by every dashboard.

The sources carry creation times as free text.  A value counts only when,
after trimming surrounding white space, it is ISO 8601 of the form
``yyyy-MM-dd``, optionally followed by ``T`` or a space and ``HH:mm:ss``, an
optional fraction and an optional offset (``Z``, ``+hh``, ``+hh:mm``), and it
names a real date and time.  Two day rules use such a value:

* the *written day* is its leading ``yyyy-MM-dd``; the offset is ignored;
* the *instant day* is the UTC date of the instant it names; a value without
  an offset is read as UTC and a bare date as its midnight.

Everything here is a plain Column expression, so it stays inside whole-stage
code generation and never depends on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of a trimmed time text: a date, optionally a time of day
# (hours 00-23, minutes and seconds 00-59), a fraction and an offset (Z,
# +hh or +hh:mm, at most 18 hours).  Whether the date exists (2024-02-30
# does not) is checked separately by a date cast.
ISO_TEXT_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?"
    r"(Z|[+-]((0[0-9]|1[0-7])(:[0-5][0-9])?|18(:00)?))?)?\z"
)
# A trimmed, well-formed date-time that ends in an offset.
OFFSET_SUFFIX_PATTERN = r"(Z|[+-][0-9]{2}(:[0-9]{2})?)\z"
# Offsets that denote UTC itself.
ZERO_OFFSET_PATTERN = r"(Z|[+-]00(:00)?)\z"

# White space removed around a value before any rule looks at it.
_WHITE_SPACE = " \t\n\r\f\u000b"

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """The text without surrounding white space (null stays null)."""
    return F.trim(_col(c), F.lit(_WHITE_SPACE))


def is_padded(c: Column | str) -> Column:
    """True when the text had white space around it."""
    c = _col(c)
    return c != trimmed(c)


def _has_time(t: Column) -> Column:
    return F.length(t) > 10


def _has_offset(t: Column) -> Column:
    """Whether a text of the accepted shape ends in an offset.

    After the seconds (position 20 on) such a text holds only a fraction and
    an offset, so a sign or a final Z there is the offset: plain substring
    tests, no second pattern match.
    """
    tail = F.substr(t, F.lit(20))
    return _has_time(t) & (tail.contains("+") | tail.contains("-") | tail.endswith("Z"))


def _date_part(t: Column) -> Column:
    """The leading date of a text of the accepted shape, if that date exists."""
    return F.when(t.rlike(ISO_TEXT_PATTERN), F.substring(t, 1, 10).try_cast("date"))


def written_day(c: Column | str) -> Column:
    """Leading yyyy-MM-dd of a well-formed text, offset ignored; else null."""
    return _date_part(trimmed(c))


def with_written_day(df, column: str, name: str = "snapshot_date"):
    """``df`` plus the written day of ``column`` as ``name``.

    The trimmed text is projected once before the day is derived from it;
    Spark keeps that projection apart (the trim is used twice downstream), so
    whole-table jobs trim each text once instead of twice.
    """
    trimmed_col = f"_{column}_trimmed"
    return (
        df.withColumn(trimmed_col, trimmed(column))
        .withColumn(name, _date_part(F.col(trimmed_col)))
        .drop(trimmed_col)
    )


def is_well_formed(c: Column | str) -> Column:
    """True for a well-formed time text, false for malformed text and null."""
    return F.coalesce(written_day(c).isNotNull(), F.lit(False))


def _utc_text(t: Column) -> Column:
    """The trimmed text made explicit about UTC, ready for a timestamp cast."""
    return (
        F.when(~_has_time(t), F.concat(t, F.lit("T00:00:00Z")))
        .when(_has_offset(t), t)
        .otherwise(F.concat(t, F.lit("Z")))
    )


def instant(c: Column | str) -> Column:
    """The instant a well-formed text names, or null.

    Texts of the accepted shape are made explicit about UTC (no offset means
    UTC, a bare date its midnight) and cast; the cast rejects dates that do
    not exist and truncates fractions to microseconds.  The written-day rule
    needs no timestamp and uses the cheaper date check alone.
    """
    t = trimmed(c)
    return F.when(t.rlike(ISO_TEXT_PATTERN), _utc_text(t).try_cast("timestamp"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    midnight = micros - F.pmod(micros, F.lit(MICROS_PER_DAY))
    return F.date_from_unix_date(F.call_function("div", midnight, F.lit(MICROS_PER_DAY)).cast("int"))


def instant_day(c: Column | str) -> Column:
    """UTC date of the instant a well-formed text names; else null."""
    return utc_day(instant(c))


def day_start(day: Column | str) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_micros(F.unix_date(_col(day)).cast("long") * F.lit(MICROS_PER_DAY))


def text_form(c: Column | str) -> Column:
    """Classify a time text: null, date_only, utc_offset, other_offset,
    no_offset or malformed."""
    c = _col(c)
    t = trimmed(c)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(_date_part(t).isNull(), F.lit("malformed"))
        .when(~_has_time(t), F.lit("date_only"))
        .when(~_has_offset(t), F.lit("no_offset"))
        .when(t.rlike(ZERO_OFFSET_PATTERN), F.lit("utc_offset"))
        .otherwise(F.lit("other_offset"))
    )


def contains_any_day(c: Column | str, days: list[dt.date]) -> Column:
    """Cheap necessary condition for a text to fall on one of ``days``.

    A well-formed text whose written day (or, for the days around it, whose
    instant day) is one of ``days`` contains that day's ``yyyy-MM-dd``.  The
    check is a plain substring test, run before the regular expression and
    the timestamp cast so most rows of other days are dropped cheaply.
    """
    c = _col(c)
    cond = F.lit(False)
    for d in days:
        cond = cond | c.contains(d.isoformat())
    return cond


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_micros(at: dt.datetime | str) -> int:
    """Microseconds since 1970; a time without an offset is UTC."""
    at = dt.datetime.fromisoformat(at) if isinstance(at, str) else at
    at = at if at.tzinfo else at.replace(tzinfo=dt.timezone.utc)
    return (at - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def at_micros(micros: int) -> Column:
    """The timestamp so many microseconds after 1970."""
    return F.timestamp_micros(F.lit(micros))


def today_utc() -> dt.date:
    return dt.datetime.now(dt.timezone.utc).date()


# Reference SQL (DuckDB) for the same rules, used by the tests to check the
# Spark expressions above.  ``{c}`` is the time column.
DUCKDB_TRIMMED = "trim({c}, ' \t\n\r\f\u000b')"
DUCKDB_WELL_FORMED = (
    "(regexp_full_match(" + DUCKDB_TRIMMED + ", '" + ISO_TEXT_PATTERN[1:-2] + "')"
    " AND try_cast(substr(" + DUCKDB_TRIMMED + ", 1, 10) AS DATE) IS NOT NULL)"
)
DUCKDB_INSTANT = (
    "(CASE WHEN " + DUCKDB_WELL_FORMED + " THEN try_cast(CASE WHEN length(" + DUCKDB_TRIMMED
    + ") = 10 THEN " + DUCKDB_TRIMMED + " || 'T00:00:00Z'"
    " WHEN regexp_matches(" + DUCKDB_TRIMMED + ", '" + OFFSET_SUFFIX_PATTERN + "')"
    " THEN " + DUCKDB_TRIMMED + " ELSE " + DUCKDB_TRIMMED + " || 'Z' END AS TIMESTAMPTZ) END)"
)
DUCKDB_WRITTEN_DAY = (
    "(CASE WHEN " + DUCKDB_WELL_FORMED
    + " THEN try_cast(substr(" + DUCKDB_TRIMMED + ", 1, 10) AS DATE) END)"
)
DUCKDB_INSTANT_DAY = "CAST(timezone('UTC', " + DUCKDB_INSTANT + ") AS DATE)"


def duckdb_instant(c: str) -> str:
    return DUCKDB_INSTANT.replace("{c}", c)


def duckdb_written_day(c: str) -> str:
    return DUCKDB_WRITTEN_DAY.replace("{c}", c)


def duckdb_instant_day(c: str) -> str:
    return DUCKDB_INSTANT_DAY.replace("{c}", c)
