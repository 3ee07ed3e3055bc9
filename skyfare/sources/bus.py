"""Message-bus topics as DataFrames: raw result pages and offer messages.

A topic is read as ``topic, partition, offset, timestamp, key, value`` rows,
as the Kafka source yields them (with ``startingOffsets=earliest``) and as the
stored captures hold them. Decoding stays in native expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.messages import (
    CAPTURE_ZONE,
    key_capture_text,
    key_capture_time,
    key_flight_date,
    key_tokens,
    offer_key_text,
    topic_destination,
    topic_origin,
    utf8_text,
)
from skyfare.functions.offers import OFFER_FIELDS

MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]

# Kafka source options for reading a topic from its first retained offset.
KAFKA_EARLIEST = {"startingOffsets": "earliest", "failOnDataLoss": "false"}

BAD_KEY = "bad_key"


def read_topic_stream(spark, servers: str, topics: str, pattern: bool = False, **options: str) -> DataFrame:
    """A message topic as a stream from the broker, from its first retained offset.

    ``topics`` is a comma-separated list, or a regular expression with
    ``pattern=True`` (one topic per route, such as ``live-.*-htm``). Needs the
    Spark Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribePattern" if pattern else "subscribe", topics))
    return reader.options(**{**KAFKA_EARLIEST, **options}).load()


def write_topic(messages: DataFrame, servers: str, **options: str) -> None:
    """Send ``topic, key, value`` records to the broker (at-least-once)."""
    (messages.select("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).options(**options).save())


def read_raw_pages(messages: DataFrame) -> DataFrame:
    """One row per raw page message with route, flight date, capture text and page.

    A key with fewer than three tokens has no capture time: its
    ``extraction_date_time`` is null and ``error`` is 'bad_key'.
    """
    tokens = key_tokens(utf8_text("key"))
    capture = key_capture_text(tokens)
    return messages.select(
        "topic", "partition", "offset",
        topic_origin().alias("origin"), topic_destination().alias("destination"),
        key_flight_date(tokens).alias("flight_date"),
        capture.alias("extraction_date_time"),
        utf8_text("value").alias("html"),
        F.when(capture.isNull(), F.lit(BAD_KEY)).alias("error"),
    )


def captured_pages(messages: DataFrame) -> DataFrame:
    """Pages with a valid three-token key, stamped with their local capture time."""
    tokens = key_tokens(utf8_text("key"))
    return (messages.filter(F.size(tokens) >= 3)
            .select("topic", "partition", "offset",
                    topic_origin().alias("origin"), topic_destination().alias("destination"),
                    key_flight_date(tokens).alias("flight_date"),
                    key_capture_time(tokens).alias("captured_at"),
                    utf8_text("value").alias("html")))


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def utc_wall_clock(ts: Column | str) -> Column:
    """The UTC wall clock of an instant, as a timestamp without zone (session zone ignored)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), _epoch())


def local_wall_clock(ts: Column | str, zone: str = CAPTURE_ZONE) -> Column:
    """The wall clock of an instant in ``zone``, as a timestamp without zone."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(ts))


def epoch_micros_of_local(local: Column, zone: str = CAPTURE_ZONE) -> Column:
    """Microseconds since the epoch of a wall-clock time in ``zone``."""
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), local)
    return F.timestamp_diff("MICROSECOND", _epoch(), utc)


def late_offer_messages(messages: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Offer messages that reached the bus more than ``min_delay_seconds`` after capture."""
    tokens = key_tokens(offer_key_text("key"))
    capture = key_capture_time(tokens)
    micros = F.unix_micros("timestamp") - epoch_micros_of_local(capture)
    delay = F.floor(micros / F.lit(1_000_000))
    return (messages.select("topic", "partition", "offset", capture.alias("capture_time"),
                            delay.cast("bigint").alias("delay_seconds"), micros.alias("_micros"))
            .filter(F.col("capture_time").isNotNull() & (F.col("_micros") > F.lit(min_delay_seconds * 1_000_000)))
            .drop("_micros"))


# ---- offer message values -------------------------------------------------------------

NULL_VALUE = "null_value"
BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"


def parsed_offer_values(messages: DataFrame, extra_fields: tuple[str, ...] = (), types: bool = False) -> DataFrame:
    """Messages with their value parsed: the nine fields (and extras) as text, plus
    ``reason``, the first rule the message fails to land: 'null_value', 'bad_json'
    (not a JSON object) or 'missing_field' (a field absent or not a string).

    With ``types``, a column ``type_<field>`` names the stored type of each field, null if it is absent.
    The value is parsed once into a VARIANT column and every field is read from
    that column, so no row is parsed twice.
    """
    names = (*OFFER_FIELDS, *extra_fields)
    # The parser stops after the first value. As the first of two array elements,
    # a value with more text behind it no longer leaves the second in its place.
    framed = F.try_parse_json(F.concat(F.lit("["), "raw_value", F.lit(',"end"]')))
    # Text that closes this array itself would break an object around it, so such text must fit both.
    closes = F.col("raw_value").contains('"end"]')
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), "raw_value", F.lit("}"))).isNotNull()
    alone = ((F.variant_get("_framed", "$[1]", "string") == "end") & F.variant_get("_framed", "$[2]", "variant").isNull()
             & F.when(closes, in_object).otherwise(F.lit(True)))
    parsed = (messages.select("*", utf8_text("value").alias("raw_value")).withColumn("_framed", framed)
              .withColumn("_v", F.when(alone, F.variant_get("_framed", "$[0]", "variant"))))
    # The parsed record is produced by a one-row generator: a later filter on
    # its fields cannot be pushed below it, so the value is parsed only here.
    record = F.struct(
        F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False)).alias("is_object"),
        *[F.schema_of_variant(F.variant_get("_v", f"$.{n}", "variant")).alias(f"_t_{n}") for n in names],
        *[F.variant_get("_v", f"$.{n}", "string").alias(f"_s_{n}") for n in names])
    typed = parsed.select(*messages.columns, "raw_value", F.inline(F.array(record)))
    is_string = {n: F.coalesce(F.col(f"_t_{n}") == F.lit("STRING"), F.lit(False)) for n in names}
    all_strings = F.lit(True)
    for n in OFFER_FIELDS:
        all_strings = all_strings & is_string[n]
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(~F.col("is_object"), F.lit(BAD_JSON))
              .when(~all_strings, F.lit(MISSING_FIELD)))
    return typed.select(
        *messages.columns, "raw_value", "is_object",
        *[F.when(F.col("is_object") & is_string[n], F.col(f"_s_{n}")).alias(n) for n in names],
        *[F.col(f"_t_{n}").alias(f"type_{n}") for n in names if types],
        reason.alias("reason"))


def read_evolved_offers(messages: DataFrame) -> DataFrame:
    """Offer values read through the newest schema (nine fields and optional currency).

    Older values lack ``currency`` and a few lack ``airline``: those columns are
    null. Null values and invalid JSON give no row.
    """
    p = parsed_offer_values(messages, ("currency",))
    return (p.filter(F.col("is_object"))
            .select("topic", "partition", "offset", *OFFER_FIELDS, "currency"))


def quarantine_bad_offer_messages(messages: DataFrame) -> DataFrame:
    """Offer messages that cannot land, with the first reason and the raw text."""
    return (parsed_offer_values(messages).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "raw_value"))


def landable_offers(messages: DataFrame) -> DataFrame:
    """Offer messages that land: route from the topic and the nine fields unchanged."""
    return (parsed_offer_values(messages).filter(F.col("reason").isNull())
            .select(topic_origin().alias("origin"), topic_destination().alias("destination"), *OFFER_FIELDS))
