"""Column functions: timestamp parsing, number and text cleaning, sentiment bands."""

from snapline.functions.bands import gauge_band, news_label, normalise_label
from snapline.functions.text import (
    accounting_number,
    decode_entities,
    finite_double,
    join_distinct,
    strip_spaces,
)
from snapline.functions.timestamps import (
    base_name,
    date_after,
    epoch_nanos_to_timestamp,
    epoch_seconds_to_timestamp,
    floor_millis,
    parse_any_event_time,
    parse_iso_instant,
    parse_news_time,
    utc_date,
)

__all__ = [
    "accounting_number",
    "base_name",
    "date_after",
    "decode_entities",
    "epoch_nanos_to_timestamp",
    "epoch_seconds_to_timestamp",
    "finite_double",
    "floor_millis",
    "gauge_band",
    "join_distinct",
    "news_label",
    "normalise_label",
    "parse_any_event_time",
    "parse_iso_instant",
    "parse_news_time",
    "strip_spaces",
    "utc_date",
]
