"""Column expressions shared by the models and analyses."""

from epistar.functions.dates import (
    iso_date,
    is_iso_date,
    month_text,
    strict_timestamp_ntz,
    strip_edges,
    weekday_name,
)
from epistar.functions.text import normalise_state, url_host

__all__ = [
    "iso_date",
    "is_iso_date",
    "month_text",
    "normalise_state",
    "strict_timestamp_ntz",
    "strip_edges",
    "url_host",
    "weekday_name",
]
