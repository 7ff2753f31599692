"""Rendering of typed values as the text the flat export carries.

Spark's own casts already give the wanted forms, so rendering is a cast with a
guard against the types that would render differently:

* integers and longs: plain base-10 digits with a leading minus (never through a
  double, which would turn 9999999999999999 into 1.0E16);
* decimals: the scale is kept (7.50, -0.05, 0.00);
* timestamps without time zone: ``yyyy-MM-dd HH:mm:ss`` plus a fraction without
  trailing zeros only when it is non-zero; being zone-less, no session or machine
  time zone can shift the wall-clock value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import types as T


def integer_text(c: Column) -> Column:
    return c.cast("string")


def long_text(c: Column) -> Column:
    return c.cast(T.LongType()).cast("string")


def decimal_text(c: Column, precision: int = 10, scale: int = 2) -> Column:
    return c.cast(T.DecimalType(precision, scale)).cast("string")


def timestamp_text(c: Column) -> Column:
    return c.cast(T.TimestampNTZType()).cast("string")


def as_text(c: Column, dtype: T.DataType) -> Column:
    """Render a column of type ``dtype`` as export text; text passes through unchanged."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return integer_text(c)
    if isinstance(dtype, T.LongType):
        return long_text(c)
    if isinstance(dtype, T.DecimalType):
        return decimal_text(c, dtype.precision, dtype.scale)
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return timestamp_text(c)
    if isinstance(dtype, T.DateType):
        return c.cast("string")
    raise TypeError(f"no text rendering for {dtype.simpleString()}")
