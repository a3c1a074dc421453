"""Column expressions: calendar parts, line amounts, safe ratios and keys."""

from .expressions import (as_double, blank_difference, date_parts, discount_flag, geo_key,
                          growth, label_missing, line_cost, line_profit, margin_percent,
                          month_name, safe_divide, year_quarter)

__all__ = ["as_double", "blank_difference", "date_parts", "discount_flag", "geo_key", "growth",
           "label_missing", "line_cost", "line_profit", "margin_percent", "month_name",
           "safe_divide", "year_quarter"]
