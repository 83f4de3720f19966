"""Day-first date text (``d/m/yyyy``) to ``DATE``.

A text is a valid date when it is one or two digits of day, one or two digits
of month and four digits of year separated by ``/``, naming a real calendar
day.  ``1/2/2024`` and ``01/02/2024`` are both 1 February 2024, while
``30/02/2024``, ``2024-03-05`` and ``15/13/2023`` are invalid.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_DAY_FIRST = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_day_first(c: Column, dtype: T.DataType | None = None) -> Column:
    """Parse day-first text to a DATE; invalid or missing text gives NULL.

    ``try_to_date`` resolves strictly, so impossible days such as 30 February
    are NULL; the pattern guard rejects padding, other separators and short
    years.  A column that is already a DATE passes through.
    """
    if isinstance(dtype, T.DateType):
        return c
    return F.when(c.rlike(_DAY_FIRST), F.try_to_date(c, "d/M/yyyy"))


def is_invalid_date_text(c: Column, dtype: T.DataType | None = None) -> Column:
    """True for present date text that does not parse; false for NULL or valid."""
    if isinstance(dtype, T.DateType):
        return F.lit(False)
    return c.isNotNull() & parse_day_first(c).isNull()
