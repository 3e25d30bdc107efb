"""Line-oriented sources: text files read once or as a stream, and lenient delimited parsing.

A text source yields one row per line. Lines carry no order of their own;
jobs that depend on delivery order take an explicit sequence column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions import BASE10_INT, DECIMAL_NUMBER, matches, split_fields

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _lines(read: DataFrame) -> DataFrame:
    return read.select(F.regexp_replace("value", r"\r\z", "").alias("line"))


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files once: one row per line, column ``line``.

    A line ends with a line feed or with a carriage return and a line feed; a
    carriage return elsewhere is part of the line.
    """
    return _lines(spark.read.option("lineSep", "\n").text(path))


def stream_text(spark: SparkSession, path: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a landing folder of text files as an unbounded stream of lines (column ``line``), split as in a scan."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _lines(reader.text(path))


def stream_json(
    spark: SparkSession, path: str, schema: T.StructType, *, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a landing folder of JSON-lines files as a stream with an explicit schema.

    Malformed records keep their text in ``_corrupt_record`` so they can be
    quarantined instead of failing the query.
    """
    full = T.StructType([*schema.fields, T.StructField("_corrupt_record", T.StringType())])
    reader = spark.readStream.schema(full).option("mode", "PERMISSIVE").option(
        "columnNameOfCorruptRecord", "_corrupt_record"
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def _typed(piece, data_type: T.DataType):
    if isinstance(data_type, _INTEGRAL):
        return F.when(matches(piece, BASE10_INT), piece.try_cast(data_type))
    if isinstance(data_type, _FRACTIONAL):
        return F.when(matches(piece, DECIMAL_NUMBER), piece.try_cast(data_type))
    if isinstance(data_type, T.StringType):
        return piece
    return piece.try_cast(data_type)


def parse_delimited(
    lines: DataFrame,
    schema: T.StructType,
    *,
    sep: str,
    line: str = "line",
    exact_fields: bool = True,
) -> DataFrame:
    """Type delimited lines by position; adds the schema's columns and ``valid``.

    Fields are not trimmed. Numbers must be plain base-10 text (no spaces);
    a field that does not convert, a missing field, or (with
    ``exact_fields``) an extra field makes the line invalid. Invalid lines stay
    in the result with ``valid = false``, so callers can skip them and keep
    them as rejects in one pass.
    """
    parts = split_fields(line, sep)
    typed = [_typed(F.get(parts, i), f.dataType) for i, f in enumerate(schema.fields)]
    valid = (F.size(parts) == len(schema.fields)) if exact_fields else (F.size(parts) >= len(schema.fields))
    for f, c in zip(schema.fields, typed):
        if not isinstance(f.dataType, T.StringType):
            valid = valid & c.isNotNull()
    return lines.select("*", *[c.alias(f.name) for f, c in zip(schema.fields, typed)], valid.alias("valid"))
