"""Column expressions shared by the feed parsers."""

from tidepool.functions.text import (
    BASE10_INT,
    DECIMAL_NUMBER,
    PLAIN_DECIMAL,
    TRIM_CHARS,
    epoch_seconds_to_timestamp,
    field,
    first_failure,
    is_java_number,
    matches,
    split_fields,
    trim_ctl,
    utc_date,
)

__all__ = [
    "BASE10_INT",
    "DECIMAL_NUMBER",
    "PLAIN_DECIMAL",
    "TRIM_CHARS",
    "epoch_seconds_to_timestamp",
    "field",
    "first_failure",
    "is_java_number",
    "matches",
    "split_fields",
    "trim_ctl",
    "utc_date",
]
