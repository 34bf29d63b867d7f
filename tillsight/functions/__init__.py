"""Column-expression helpers; all but ``nfc_text`` are Spark built-ins, so they stay in generated code."""

from tillsight.functions.text import folded_text, nfc_text
from tillsight.functions.timecols import (exact_sum, hours_between, medal, month_start,
                                          quarter_hour_floor, seconds_between)

__all__ = ["exact_sum", "folded_text", "hours_between", "medal", "month_start", "nfc_text",
           "quarter_hour_floor", "seconds_between"]
