"""Numeric and string column expressions, and quoting helpers for generated SQL."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, regexp_extract, rint, when


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Spark orders NaN above infinity, and null stays null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    value = col(value) if isinstance(value, str) else value
    return when(is_finite(value), value)


def deterministic_sum(column_name: str) -> Column:
    """Sum a double column so that the result does not depend on row order.

    The integer and fractional parts, the latter scaled to 32 bits, are summed separately as whole
    numbers, which doubles add exactly up to 2^53.
    """
    integer_part = rint(column_name)
    scaled_fraction = rint((col(column_name) - integer_part) * 2**32)
    return F.sum(integer_part) + F.sum(scaled_fraction) / 2**32


def parse_int(text: Column | str) -> Column:
    """Parse a logged parameter such as ``37`` or ``37.0`` as an int; other formats become null."""
    return regexp_extract(text, r"^([0-9]{1,9})(\.0)?\z", 1).try_cast("int")


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def coalesce_unknown(text: Column | str) -> Column:
    """Replace null with the string ``unknown``."""
    return coalesce(text, lit("unknown"))


def sql_name(name: str) -> str:
    """Quote a column, table or database name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literal(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
