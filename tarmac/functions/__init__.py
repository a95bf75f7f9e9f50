"""Column expressions: native Spark expressions only, so they stay inside whole-stage codegen."""

from tarmac.functions.classify import country_of_force, part_of_day, population_of_country, season_of
from tarmac.functions.dates import parse_date_any, parse_date_mdy, parse_date_strict, parse_time_of_day
from tarmac.functions.geo import quantize, round_half_up
from tarmac.functions.text import as_text, replace_values, title_case, trim_spaces

__all__ = [
    "as_text", "country_of_force", "parse_date_any", "parse_date_mdy", "parse_date_strict", "parse_time_of_day",
    "part_of_day", "population_of_country", "quantize", "replace_values", "round_half_up",
    "season_of", "title_case", "trim_spaces",
]
