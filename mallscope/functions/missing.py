"""Missing-value normalisation and strict casts to declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mallscope.schemas import MISSING_TOKENS

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
_FRACTIONAL = (T.FloatType, T.DoubleType, T.DecimalType)


def _strict_integral(c: Column, name: str, dtype: str) -> Column:
    """Cast to an integral type, failing on a fractional value instead of truncating."""
    as_decimal = c.cast("decimal(38,10)")
    return F.when(
        as_decimal != F.floor(as_decimal),
        F.raise_error(F.concat(F.lit(f"non-integral value in {name}: "), c.cast("string"))),
    ).otherwise(as_decimal.cast(dtype))


def normalise_column(c: Column, actual: T.DataType, declared: str, name: str) -> Column:
    """Null missing tokens and NaN in ``c`` and cast it to the declared type.

    Text equal to a missing token becomes NULL before any cast; a NaN double
    becomes NULL so that sums and means skip it; integral targets reject
    fractions such as ``12.5``; other unparsable text raises under ANSI casts.
    """
    if isinstance(actual, T.StringType):
        c = F.when(~c.isin(*MISSING_TOKENS), c)
        if declared in ("bigint", "int"):
            return _strict_integral(c, name, declared)
        return c if declared == "string" else c.cast(declared)
    if isinstance(actual, (T.FloatType, T.DoubleType)):
        c = F.when(~F.isnan(c), c)
    if declared in ("bigint", "int") and isinstance(actual, _FRACTIONAL):
        return _strict_integral(c, name, declared)
    if declared in ("bigint", "int") and isinstance(actual, _INTEGRAL):
        return c.cast(declared)
    if declared == "double" and isinstance(actual, (*_INTEGRAL, *_FRACTIONAL)):
        return c.cast("double")
    if declared == "string":
        return c.cast("string")
    return c.cast(declared)
