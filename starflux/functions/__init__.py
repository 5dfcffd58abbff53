"""Column-level helpers shared by the operators."""

from starflux.functions.columns import (
    fmt_or,
    is_finite,
    nan_to_null,
    parse_long,
    round_half_up,
    trim_ws,
    utc_date,
)

__all__ = ["fmt_or", "is_finite", "nan_to_null", "parse_long", "round_half_up", "trim_ws", "utc_date"]
