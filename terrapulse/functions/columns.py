"""Column expressions: strict parsing, calendar quarters and text escaping.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, then ASCII digits only. \z is the very end; $ would also match before a final newline.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Date, 'T' or one space, time, then an optional fraction of 1 to 6 digits.
LENIENT_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
# The record layout's only accepted form: yyyy-MM-dd'T'HH:mm:ss.SSS.
STRICT_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_long(c: Column | str) -> Column:
    """The text as a signed 64-bit integer, or NULL.

    Accepts an optional sign followed by ASCII digits within range; padding,
    letters, the empty string and ``\\N`` all give NULL. ``try_cast`` alone would
    accept padded text, hence the pattern guard.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def strict_int(c: Column | str) -> Column:
    """ASCII digits within the 32-bit range as an int, else NULL (no sign)."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]+\z"), c.try_cast("int"))


def is_long_text(c: Column | str) -> Column:
    """True when the text is usable as a 64-bit id (see ``strict_long``)."""
    return strict_long(c).isNotNull()


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less instant of ``yyyy-MM-dd[T ]HH:mm:ss[.f{1,6}]`` text.

    Text of another shape or naming an impossible date (February 30) gives NULL.
    """
    c = _col(c)
    return F.when(c.rlike(LENIENT_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_strict_timestamp(c: Column | str) -> Column:
    """Like ``parse_timestamp`` but only for exactly ``yyyy-MM-ddTHH:mm:ss.SSS``."""
    c = _col(c)
    return F.when(c.rlike(STRICT_TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def quarter_index(year: Column | str, quarter: Column | str) -> Column:
    """Quarters since year 0: consecutive quarters differ by exactly one."""
    return _col(year) * 4 + _col(quarter) - 1


def with_quarter(df, column: str = "creation_date"):
    """Adds calendar ``year`` and ``quarter`` (1 to 4) of a zone-less timestamp."""
    return df.withColumn("year", F.year(column)).withColumn("quarter", F.quarter(column))


def microseconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole microseconds from one zone-less timestamp to another, whatever the session's time zone."""
    gap = _col(end) - _col(start)
    part = lambda name: F.extract(F.lit(name), gap)
    hours = part("DAY").cast("bigint") * 24 + part("HOUR")
    return ((hours * 60 + part("MINUTE")) * 60_000_000 + part("SECOND") * 1_000_000).cast("bigint")


def escape_text(c: Column | str) -> Column:
    """Backslash-escapes backslash, tab, newline and carriage return; NULL is ``\\N``."""
    c = _col(c).cast("string")
    escaped = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    escaped = F.replace(escaped, F.lit("\t"), F.lit("\\t"))
    escaped = F.replace(escaped, F.lit("\n"), F.lit("\\n"))
    escaped = F.replace(escaped, F.lit("\r"), F.lit("\\r"))
    return F.coalesce(escaped, F.lit("\\N"))


def unescape_text(c: Column | str) -> Column:
    """Inverse of ``escape_text``: ``\\N`` is NULL, escapes are undone left to right.

    Splitting on escaped backslashes first keeps ``\\\\t`` (an escaped backslash
    then a letter) apart from ``\\t`` (an escaped tab): the leftmost pair of
    backslashes always starts an escape, so each piece holds only single-letter
    escapes.
    """
    c = _col(c)
    pieces = F.split(c, r"\\\\", -1)
    decoded = F.transform(
        pieces,
        lambda p: F.replace(
            F.replace(F.replace(p, F.lit("\\t"), F.lit("\t")), F.lit("\\n"), F.lit("\n")),
            F.lit("\\r"),
            F.lit("\r"),
        ),
    )
    return F.when(c == F.lit("\\N"), F.lit(None).cast("string")).otherwise(F.array_join(decoded, "\\"))


def record_fields(c: Column | str, separator: str = "\x01") -> Column:
    """Splits a record on its separator, keeping empty trailing fields."""
    return F.split(_col(c), separator, -1)
