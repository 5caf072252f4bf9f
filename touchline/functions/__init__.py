"""Column expressions: pure functions from Columns to a Column, evaluated inside Spark's codegen."""

from touchline.functions.arguments import parse_date_argument, valid_date_argument
from touchline.functions.ratio import half_up_ratio, percentage_of
from touchline.functions.scoring import away_points, home_points, match_result
from touchline.functions.time import (
    local_wall_clock,
    utc_date,
    utc_date_of_timestamp_ntz,
    utc_timestamp,
    valid_epoch_seconds,
)

__all__ = [
    "away_points",
    "half_up_ratio",
    "home_points",
    "local_wall_clock",
    "match_result",
    "parse_date_argument",
    "percentage_of",
    "utc_date",
    "utc_date_of_timestamp_ntz",
    "utc_timestamp",
    "valid_date_argument",
    "valid_epoch_seconds",
]
