"""Native column expressions: text cleansing, calendars, amounts and JSON."""

from starforge.functions.amounts import AMOUNT_TYPE, is_well_formed, to_amount
from starforge.functions.dates import date_key, day_name, duration_days, month_name, quarter_label
from starforge.functions.text import strip_prefix, strip_tokens, title_case, trim_spaces

__all__ = [
    "AMOUNT_TYPE", "is_well_formed", "to_amount", "date_key", "day_name", "duration_days",
    "month_name", "quarter_label", "strip_prefix", "strip_tokens", "title_case", "trim_spaces",
]
