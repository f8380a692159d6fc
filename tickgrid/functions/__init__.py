"""Column expressions shared by the operators: time arithmetic, text rendering, statistics."""

from tickgrid.functions.stats import pearson_columns
from tickgrid.functions.timecols import (
    day_start_millis,
    epoch_millis,
    floor_div,
    floor_millis,
    format_moment17,
    from_epoch_millis,
    hhmm_to_millis,
    ms_of_day,
    ntz_literal,
    parse_moment17,
    session_bounds_millis,
    trade_date,
    truncate_to_hour,
    truncate_to_millis,
)

__all__ = [
    "day_start_millis", "epoch_millis", "floor_div", "floor_millis",
    "format_moment17", "from_epoch_millis", "hhmm_to_millis", "ms_of_day",
    "ntz_literal", "parse_moment17", "pearson_columns", "session_bounds_millis",
    "trade_date", "truncate_to_hour", "truncate_to_millis",
]
