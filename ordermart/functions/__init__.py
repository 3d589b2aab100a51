"""Column expressions: text cleanup, strict parsing and the city normaliser."""

from ordermart.functions.parse import is_whole_number, parse_int, parse_timestamp, strict_timestamp_text
from ordermart.functions.text import normalize_text, normalize_column, trim_spaces

__all__ = [
    "is_whole_number", "parse_int", "parse_timestamp", "strict_timestamp_text",
    "normalize_text", "normalize_column", "trim_spaces",
    
]
