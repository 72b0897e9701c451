"""Column expressions shared by the operators.  All are built-in Spark functions."""

from tidewire.functions.ids import is_uuid_shaped, normalize_id, url_uuid
from tidewire.functions.tags import parse_tags
from tidewire.functions.text import (
    article_text, entity_matches, letter_runs, regex_count, vowel_runs,
)
from tidewire.functions.timestamps import (
    as_date, as_timestamp, cutoff, date_literal, day_after_latest, day_bounds,
    format_iso_micros, iso_micros_text, parse_iso_instant, parse_lenient_instant, previous_day, ts_literal, utc_date,
)

__all__ = [
    "article_text", "as_date", "as_timestamp", "cutoff", "date_literal", "day_after_latest",
    "day_bounds", "entity_matches", "format_iso_micros", "is_uuid_shaped", "iso_micros_text",
    "letter_runs", "normalize_id", "parse_iso_instant", "parse_lenient_instant", "parse_tags", "previous_day",
    "regex_count", "ts_literal", "url_uuid", "utc_date", "vowel_runs",
]
