"""Column expressions shared by the operators."""

from orderlake.functions.dates import (
    compact,
    compact_to_iso,
    day_diff,
    file_day,
    is_malformed_order_date,
    month_offset,
    month_start,
    names_file_day,
    parse_order_date_strict,
    to_date,
    try_parse_order_date,
    try_parse_run_date,
)
from orderlake.functions.money import line_total, net_amount, percent, round_money, sum_net, sum_net_or_zero
from orderlake.functions.status import (
    KNOWN_STATUSES,
    is_cancelled_exact,
    is_completed_exact,
    is_returned_any_case,
    is_returned_exact,
    normalised,
)

__all__ = [
    "KNOWN_STATUSES", "compact", "compact_to_iso", "day_diff", "file_day", "is_cancelled_exact", "is_completed_exact",
    "is_malformed_order_date", "is_returned_any_case", "is_returned_exact", "line_total", "month_offset",
    "month_start", "names_file_day", "net_amount", "normalised", "parse_order_date_strict", "percent",
    "round_money", "sum_net", "sum_net_or_zero", "to_date", "try_parse_order_date", "try_parse_run_date",
]
