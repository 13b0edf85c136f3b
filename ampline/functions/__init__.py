"""Column expressions used across the layers."""

from ampline.functions.json_fields import (
    json_array,
    position,
    whole_number,
)
from ampline.functions.numeric import pass_rate, pass_rate_sql, ratio_half_up, ratio_half_up_sql
from ampline.functions.text import title_case, trim_spaces, normalize_city

__all__ = [
    "json_array",
    "position",
    "whole_number",
    "ratio_half_up",
    "ratio_half_up_sql",
    "pass_rate",
    "pass_rate_sql",
    "title_case",
    "trim_spaces",
    "normalize_city",
]
