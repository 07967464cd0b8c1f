"""Column helpers shared by the operators. All are built-in Spark expressions."""

from shoplake.functions.columns import (
    avg_exact,
    div0,
    is_blank,
    mean_half_up,
    money,
    not_blank,
    round_half_up,
    utc_day,
    utc_day_start,
)

__all__ = [
    "avg_exact",
    "div0",
    "is_blank",
    "mean_half_up",
    "money",
    "not_blank",
    "round_half_up",
    "utc_day",
    "utc_day_start",
]
