"""Literals and numeric expressions. Invalid values become null instead of raising or corrupting averages."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, call_function, col, from_json, lit, pmod, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def collection_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Build an array or map literal, serialized as a single JSON string that Spark parses once during planning."""
    return from_json(lit(json.dumps(value)), data_type)


def is_finite(value: Column | str) -> Column:
    """Return whether ``value`` is finite: false for NaN and infinities, null for null input."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column | str) -> Column:
    return when(is_finite(value), as_column(value))


def floor_div(value: Column | str, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity, with full 64-bit precision."""
    value = as_column(value)
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def true_fraction(flag: Column | str) -> Column:
    """Aggregate ``flag`` to the fraction of its non-null values that are true."""
    return avg(as_column(flag).cast("double"))
