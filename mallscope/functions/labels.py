"""Display labels for malls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mall_label(mall_id: Column, mall_name: Column) -> Column:
    """The mall's name, or ``'Mall <id>'`` when it has none."""
    return F.coalesce(mall_name, F.concat(F.lit("Mall "), mall_id.cast("string")))
