"""Column expressions: dates, seasons, keys, numbers and text helpers."""

from touchline.functions.dates import (
    month_label,
    parse_date_lenient,
    parse_date_strict,
    previous_season,
    season_code,
    season_start,
    week_label,
)
from touchline.functions.keys import surrogate_key
from touchline.functions.numbers import rounded_ratio, to_goals
from touchline.functions.text import normal_name, utc_text

__all__ = [
    "month_label",
    "normal_name",
    "parse_date_lenient",
    "parse_date_strict",
    "previous_season",
    "rounded_ratio",
    "season_code",
    "season_start",
    "surrogate_key",
    "to_goals",
    "utc_text",
    "week_label",
]
