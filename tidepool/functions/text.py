"""Text and number grammar as Spark column expressions.

Everything here is a built-in expression, so parsers stay inside whole-stage
code generation. Patterns are anchored with ``^`` and ``\\z`` because Spark's
``rlike`` searches anywhere in the string and ``$`` also matches before a final
line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by "trim": every code point from U+0000 to U+0020
# (controls, tab, newline and space).
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Base-10 integer: optional sign, then digits only.
BASE10_INT = r"^[+-]?[0-9]+\z"
# Plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Decimal number: a plain decimal with an optional exponent.
DECIMAL_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The grammar of Java's Double.parseDouble on an already trimmed string:
# signed NaN/Infinity, decimal digits with optional point, exponent and
# float/double suffix, or a hexadecimal significand with a binary exponent.
JAVA_NUMBER = (
    r"^[+-]?("
    r"NaN|Infinity"
    r"|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX]([0-9a-fA-F]+(\.[0-9a-fA-F]*)?|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?"
    r")\z"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ctl(c: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020 (F.trim only removes spaces)."""
    return F.btrim(_col(c), F.lit(TRIM_CHARS))


def split_fields(c: Column | str, delimiter: str) -> Column:
    """Split on a literal delimiter, keeping every field (empty and trailing ones too)."""
    return F.split(_col(c), quote_regex(delimiter), -1)


def quote_regex(s: str) -> str:
    """Escape regex metacharacters so ``s`` matches literally."""
    return "".join("\\" + ch if ch in r"\^$.|?*+()[]{}" else ch for ch in s)


def field(parts: Column, i: int) -> Column:
    """The i-th (zero-based) element of an array, or null when absent."""
    return F.get(parts, i)


def matches(c: Column | str, pattern: str) -> Column:
    """True when the whole string matches ``pattern``; false (not null) for a null input."""
    return F.coalesce(_col(c).rlike(pattern), F.lit(False))


def is_java_number(c: Column | str) -> Column:
    """True when the trimmed text parses as a Java double (see ``JAVA_NUMBER``)."""
    return matches(trim_ctl(c), JAVA_NUMBER)


def epoch_seconds_to_timestamp(seconds: Column) -> Column:
    return F.timestamp_seconds(seconds)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone is."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is true, or null when none fails."""
    expr = None
    for name, failed in reversed(checks):
        expr = F.when(failed, F.lit(name)) if expr is None else F.when(failed, F.lit(name)).otherwise(expr)
    return expr
