"""Scalar Column expressions used by the views and loaders."""

from voltline.functions.scalar import (country_label, month_label,
                                       month_name_date, parse_count,
                                       pct_change, pct_share, period_date,
                                       round_half_away, title_case, map_fuel,
                                       zero_if_null)
