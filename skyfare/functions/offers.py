"""Fare rules and field parsing for offers.

An offer carries nine text fields exactly as the search page showed them. These
expressions turn the text into typed values and encode the fare rules that
decide which offers count as a bookable fare: the rail operator is not a
flight, a next-day arrival is not wanted, and trips of four hours or more
(by the hour-difference rule below) are excluded.

Every expression is a native Spark column, so it stays inside whole-stage code
generation and can be pushed down where Catalyst allows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The nine text fields of an offer, in their stored order.
OFFER_FIELDS = [
    "flight_date",
    "extraction_date_time",
    "price",
    "flight_number",
    "airline",
    "departure_time",
    "arrival_time",
    "origin_airport",
    "destination_airport",
]

# A route is the directed pair of airport codes.
ROUTE = ["origin", "destination"]

# Fare rule constants: the excluded rail operator (exact, case-sensitive name),
# the marker of a next-day arrival, and the duration limit in whole hours.
RAIL_OPERATOR = "Renfe"
NEXT_DAY_MARKER = "+"
MAX_DURATION_HOURS = 4

# Text formats: dates, and the capture time as written in keys and offers.
DATE_FORMAT = "yyyy-MM-dd"
CAPTURE_TIME_FORMAT = "yyyy-MM-dd,HH:mm:ss"

# A price is a '.'-decimal number; comma decimals, 'NaN' and empty text are not.
PRICE_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# White space removed by ``strip``: space, tab, newline, vertical tab, form feed, return.
WHITESPACE = " \t\n\x0b\x0c\r"

# Shapes of an ISO date and of a capture time; a cast then rejects impossible values.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
CAPTURE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2},[0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space (plain ``trim`` keeps tabs and newlines)."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def valid_price(c: Column | str = "price") -> Column:
    """The trimmed price text as a double, or null when it is not a '.'-decimal."""
    t = strip(c)
    return F.when(t.rlike(PRICE_PATTERN), t.try_cast("double"))


def parse_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse a date, null when the text is not a real date in ``fmt``.

    The ISO format is checked by shape and cast, which is much cheaper per row
    than a formatter; other formats use ``try_to_date``.
    """
    c = _col(c)
    if fmt == DATE_FORMAT:
        return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))
    return F.try_to_date(c, fmt)


def parse_capture_time(c: Column | str) -> Column:
    """``yyyy-MM-dd,HH:mm:ss`` as a local wall-clock timestamp without zone; null otherwise."""
    c = _col(c)
    return F.when(c.rlike(CAPTURE_TIME_PATTERN),
                  F.regexp_replace(c, ",", " ").try_cast("timestamp_ntz"))


def capture_time(c: Column | str = "extraction_date_time") -> Column:
    """The trimmed capture text read as a local wall-clock timestamp (no zone)."""
    return parse_capture_time(strip(c))


def _hour(c: Column | str) -> Column:
    return F.substring(_col(c), 1, 2).try_cast("int")


def duration_hours(dep: Column | str = "departure_time", arr: Column | str = "arrival_time") -> Column:
    """Arrival hour minus departure hour, minutes ignored; negatives pass.

    08:59 to 12:00 gives 4 and 08:00 to 11:59 gives 3. Null when either hour is
    not an integer.
    """
    return _hour(arr) - _hour(dep)


def rail(airline: Column | str = "airline") -> Column:
    """True for the rail operator, by exact name; null airline is not rail."""
    return F.coalesce(_col(airline) == F.lit(RAIL_OPERATOR), F.lit(False))


def overnight(arrival: Column | str = "arrival_time") -> Column:
    """True when the arrival lands on a later day (its text holds '+')."""
    return F.coalesce(_col(arrival).contains(NEXT_DAY_MARKER), F.lit(False))


def long_trip(duration: Column | str = "duration") -> Column:
    """True when the duration is 4 hours or more, or unknown."""
    return F.coalesce(_col(duration) >= MAX_DURATION_HOURS, F.lit(True))


def eligible(
    airline: Column | str = "airline",
    arrival: Column | str = "arrival_time",
    duration: Column | str | None = None,
) -> Column:
    """An offer the fare rules count: not rail, not overnight, under four hours."""
    d = duration_hours() if duration is None else _col(duration)
    return ~rail(airline) & ~overnight(arrival) & ~long_trip(d)
