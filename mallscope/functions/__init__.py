"""Column expressions shared by the operators."""

from mallscope.functions.dates import is_invalid_date_text, parse_day_first
from mallscope.functions.labels import mall_label
from mallscope.functions.missing import normalise_column

__all__ = ["is_invalid_date_text", "parse_day_first", "mall_label", "normalise_column"]
