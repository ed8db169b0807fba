"""Column expressions: parsing, text normalisation, JSON paths and time.

Every function returns a ``Column`` built from Spark's own expressions so it
stays inside whole-stage code generation.
"""

from prospecta.functions.ids import parse_id, parse_whole_number, numeric_text
from prospecta.functions.text import (
    clean_upper, is_blank, not_blank, like_any, trimmed,
)
from prospecta.functions.json import json_text
from prospecta.functions.time import (
    load_stamp, madrid_from_utc, parse_iso_timestamp, seconds_crossed,
    first_of_month, add_days_keep_time,
)

__all__ = [
    "parse_id", "parse_whole_number", "numeric_text", "clean_upper", "is_blank",
    "not_blank", "like_any", "trimmed", "json_text", "load_stamp",
    "madrid_from_utc", "parse_iso_timestamp", "seconds_crossed",
    "first_of_month", "add_days_keep_time",
]
