"""Parsing of message-bus records: topics, keys and payload text.

Topics are named ``<prefix><ORG>-<DST>-<kind>`` where kind is ``htm`` for raw
result pages and ``json`` for offers. Keys hold ``flight_date,capture_date,
capture_time``; an offer key wraps that text in a JSON record under ``key``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyfare.functions.offers import parse_capture_time

# Topic naming: prefix, then origin and destination codes, then the payload kind.
DEFAULT_TOPIC_PREFIX = "live-"
RAW_TOPIC_SUFFIX = "htm"
OFFER_TOPIC_SUFFIX = "json"
_TOPIC_ROUTE = r"([^-]+)-([^-]+)-[^-]+$"

# Europe/Madrid is the local clock of every capture time.
CAPTURE_ZONE = "Europe/Madrid"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def topic_origin(topic: Column | str = "topic") -> Column:
    """Origin code from a topic name; null when the name has no route."""
    return F.nullif(F.regexp_extract(_col(topic), _TOPIC_ROUTE, 1), F.lit(""))


def topic_destination(topic: Column | str = "topic") -> Column:
    """Destination code from a topic name; null when the name has no route."""
    return F.nullif(F.regexp_extract(_col(topic), _TOPIC_ROUTE, 2), F.lit(""))


def topic_name(origin: Column | str, destination: Column | str, suffix: str,
               prefix: str = DEFAULT_TOPIC_PREFIX) -> Column:
    """Topic name of a route, built with ``concat`` so a null code gives null."""
    return F.concat(F.lit(prefix), _col(origin), F.lit("-"), _col(destination), F.lit("-" + suffix))


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8, invalid sequences replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def key_tokens(key_text: Column | str) -> Column:
    """The key text split on ','."""
    return F.split(_col(key_text), ",")


def key_flight_date(tokens: Column) -> Column:
    return F.get(tokens, 0)


def key_capture_text(tokens: Column) -> Column:
    """Tokens 1 and 2 joined by ',', or null when the key has fewer than three tokens."""
    return F.when(F.size(tokens) >= 3, F.concat_ws(",", F.get(tokens, 1), F.get(tokens, 2)))


def key_capture_time(tokens: Column) -> Column:
    """Capture time of a key as a local timestamp without zone, null if it does not parse."""
    return parse_capture_time(key_capture_text(tokens))


def offer_key_text(key_bytes: Column | str = "key") -> Column:
    """The ``key`` text inside an offer message's JSON record key."""
    return F.get_json_object(utf8_text(key_bytes), "$.key")
