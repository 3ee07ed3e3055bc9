"""Column expressions shared by the batch and streaming jobs."""

from skyfare.functions.offers import (
    OFFER_FIELDS,
    ROUTE,
    capture_time,
    duration_hours,
    eligible,
    long_trip,
    overnight,
    parse_date,
    rail,
    strip,
    valid_price,
)
