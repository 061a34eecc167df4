"""Validity of identifier columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, FractionalType, IntegralType, StringType

_SIGNED_DIGITS = r"^[+-]?[0-9]+$"


def is_invalid_id(c: Column, data_type: DataType) -> Column:
    """True for a non-null value that is not a whole number in the signed
    64-bit range; null values are not invalid (they are counted apart).

    Text passes only as an optional sign followed by digits that fit in 64 bits.
    """
    if isinstance(data_type, IntegralType):
        return F.lit(False)
    if isinstance(data_type, StringType):
        fits = c.try_cast("bigint").isNotNull()
        return c.isNotNull() & ~(c.rlike(_SIGNED_DIGITS) & fits)
    if isinstance(data_type, (DecimalType, FractionalType)):
        whole = c == F.floor(c)
        # 2^63 - 1 has no floating-point form and would round up to 2^63
        below = c <= F.lit(2**63 - 1) if isinstance(data_type, DecimalType) else c < F.lit(2.0**63)
        in_range = (c >= F.lit(-(2**63))) & below
        return c.isNotNull() & ~(whole & in_range)
    return c.isNotNull()
