"""Column functions for numbers, money and JSON payload fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_TEXT = r"^-?[0-9]+$"
NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$"


def as_int(col: Column, dtype: T.DataType = T.LongType()) -> Column:
    """An integer sent as a JSON number or as a string of digits; null for
    anything else (fractions, words, booleans, out of range)."""
    return F.when(col.rlike(INT_TEXT), col.try_cast(dtype))


def as_number(col: Column, dtype: T.DataType = T.DecimalType(10, 2)) -> Column:
    """A number sent as JSON number or numeric string, as an exact decimal."""
    return F.when(col.rlike(NUMBER_TEXT), col.try_cast(T.DecimalType(38, 10)).try_cast(dtype))


def round_half_up(col: Column, places: int) -> Column:
    """Decimal rounding, half away from zero (Spark's ``round`` on decimals)."""
    return F.round(col, places)


def percent_change(now: Column, prev: Column, places: int = 2) -> Column:
    """(now - prev) / prev x 100, rounded half up; 0 when prev is 0 or null."""
    ratio = F.try_divide((now - prev) * F.lit(100).cast("decimal(3,0)"), prev)
    return F.coalesce(F.round(ratio, places), F.lit(0)).cast(T.DecimalType(20, places))


def json_type(payload: Column, field: str) -> Column:
    """The JSON type of a top-level payload field as Spark's variant schema
    names it (``STRING``, ``BIGINT``, ``ARRAY<STRING>``, ``VOID`` for null);
    null when the field is absent or the payload does not parse."""
    value = F.try_variant_get(F.try_parse_json(payload), f"$.{field}", "variant")
    return F.schema_of_variant(value)


def is_json_text(payload: Column, field: str) -> Column:
    """The field is present and holds a JSON string."""
    return F.coalesce(json_type(payload, field) == "STRING", F.lit(False))


EPOCH = "1970-01-01 00:00:00"


def wall_clock(value) -> Column:
    """A ``timestamp_ntz`` literal from a Python datetime, independent of the
    session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def since_epoch(ts: Column, unit: str = "MICROSECOND") -> Column:
    """Whole units between 1970-01-01 and a wall-clock timestamp, whatever the
    session time zone."""
    return F.timestamp_diff(unit, F.lit(EPOCH).cast("timestamp_ntz"), ts)
