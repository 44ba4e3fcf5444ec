"""Strict parsing of numeric strings.

A plain cast is too lenient for feed values: it accepts `NaN`, `1d` and `0x1p3` as numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
_INTEGER_PATTERN = r"\A\s*[+-]?[0-9]+(\.0*)?\s*\z"
_SIC_CODE_PATTERN = r"\A[0-9]{1,9}\z"
_BIGINT_UPPER_BOUND = 2.0**63


def finite_number(text: Column) -> Column:
    """Parse `text` as a double; return null if it is invalid or infinite."""
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def whole_number(text: Column) -> Column:
    """Parse an integral value such as `12`, `12.0` or `1.2e1` as a bigint; otherwise return null."""
    number = finite_number(text)
    integer_part = F.substring_index(text, ".", 1)
    return F.when(text.rlike(_INTEGER_PATTERN), integer_part.try_cast("bigint")).when(
        number == F.rint(number), nearest_bigint(number)
    )


def nearest_bigint(number: Column) -> Column:
    """Round `number` half to even; return null on bigint overflow."""
    in_range = (number >= -_BIGINT_UPPER_BOUND) & (number < _BIGINT_UPPER_BOUND)
    return F.when(in_range, F.rint(number).try_cast("bigint"))


def sic_code(text: Column) -> Column:
    """Parse a SIC code of one to nine digits as a bigint, so that leading zeros are ignored."""
    return F.when(text.rlike(_SIC_CODE_PATTERN), text.try_cast("bigint"))
