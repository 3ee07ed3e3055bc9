"""Running aggregates over the offer topic and the training file.

Each is a checkpointed streaming aggregation in update mode: only the keys a
micro-batch changed are written (see ``upsert_sink``), and the state store
carries the partial aggregates between batches, so nothing is recounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.messages import key_capture_time, key_tokens, offer_key_text, utf8_text
from skyfare.functions.offers import ROUTE, capture_time, duration_hours, eligible, parse_date, strip, valid_price
from skyfare.sources.bus import epoch_micros_of_local, landable_offers
from skyfare.streaming.sinks import run_until_caught_up, upsert_sink


def run_upserts(aggregate: DataFrame, path: str, checkpoint: str, keys: list[str]) -> None:
    """Run an update-mode aggregate until caught up, upserting the rows of changed ``keys`` under ``path``."""
    writer = aggregate.writeStream.outputMode("update").foreachBatch(upsert_sink(path, checkpoint, keys))
    run_until_caught_up(writer, checkpoint)


def hourly_capture_counts(messages: DataFrame) -> DataFrame:
    """Messages per topic and UTC hour of broker time; late messages count in their hour."""
    hour = F.window("timestamp", "1 hour").start
    return messages.groupBy("topic", hour.alias("hour_start")).agg(F.count(F.lit(1)).alias("messages"))


def hourly_counts_with_watermark(messages: DataFrame, lateness: str = "2 hours", event_time: str = "timestamp") -> DataFrame:
    """Hourly counts per topic by ``event_time``; messages later than the watermark are dropped.

    The watermark follows the latest time seen before a micro-batch. State of closed
    windows is evicted, so it stays bounded however long the stream runs. Run in update
    mode, the result also holds the hours that are still open.
    """
    return (messages.withWatermark(event_time, lateness)
            .groupBy("topic", F.window(event_time, "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"))
            .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "messages"))


def with_captured_at(messages: DataFrame) -> DataFrame:
    """Offer messages with ``captured_at``, the instant of the search that their key names; null without one."""
    micros = epoch_micros_of_local(key_capture_time(key_tokens(offer_key_text("key"))))
    return messages.withColumn("captured_at", F.timestamp_micros(micros))


def latest_search_fares(messages: DataFrame) -> DataFrame:
    """The latest search of every route and flight date among landing messages, and its cheapest eligible fare.

    The fare is that of this search alone, null if none of its offers qualifies. Messages
    whose capture text is not a real time are ignored.
    """
    price = F.when(eligible(duration=duration_hours()), valid_price("price"))
    return (landable_offers(messages).filter(capture_time("extraction_date_time").isNotNull())
            .select(*ROUTE, "flight_date", strip("extraction_date_time").alias("extraction_date_time"), price.alias("cheapest_fare"))
            .transform(_keep_latest))


def _keep_latest(searches: DataFrame) -> DataFrame:
    # among rows of the same, latest time the greatest negative fare is the lowest one, and null comes last
    latest = F.max(F.struct("extraction_date_time", (-F.col("cheapest_fare")).alias("negative")))
    return (searches.groupBy(*ROUTE, "flight_date").agg(latest.alias("_l"))
            .select(*ROUTE, "flight_date", F.col("_l.extraction_date_time").alias("extraction_date_time"),
                    (-F.col("_l.negative")).alias("cheapest_fare")))


def merge_current_fares(batch: DataFrame, before: DataFrame | None) -> DataFrame:
    """The fare table after ``batch``; the order and repetition of messages change nothing."""
    fares = latest_search_fares(batch)
    return fares if before is None else fares.unionByName(before).transform(_keep_latest)


def message_copies(messages: DataFrame) -> DataFrame:
    """Distinct (topic, key bytes, value bytes) with the earliest timestamp and the copy count."""
    return (messages.filter(F.col("value").isNotNull())
            .groupBy("topic", "key", "value")
            .agg(F.min("timestamp").alias("first_timestamp"), F.count(F.lit(1)).alias("copies")))


def decode_copies(copies: DataFrame) -> DataFrame:
    return copies.select("topic", utf8_text("key").alias("message_key"), utf8_text("value").alias("message_value"),
                         "first_timestamp", "copies")


def running_cheapest_fare(messages: DataFrame) -> DataFrame:
    """Cheapest eligible fare and latest capture per route and flight date of landing messages."""
    offers = landable_offers(messages)
    price = valid_price("price")
    ok = price.isNotNull() & eligible(duration=duration_hours())
    return (offers.filter(ok)
            .groupBy(*ROUTE, "flight_date")
            .agg(F.min(price).alias("cheapest_fare"),
                 F.max(strip("extraction_date_time")).alias("latest_capture")))


def distinct_snapshots_sketch(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct search keys per topic and capture day (HyperLogLog++ state)."""
    text = offer_key_text("key")
    tokens = key_tokens(text)
    return (messages.select("topic", text.alias("k"), tokens.alias("t"))
            .filter(F.size("t") == 3)
            .groupBy("topic", parse_date(F.get("t", 1)).alias("capture_date"))
            .agg(F.approx_count_distinct("k", rsd).alias("snapshots")))


def route_model_sums(rows: DataFrame) -> DataFrame:
    """Per-route running sums of the normal equations of the price model."""
    p = F.col("price").cast("double")
    lg = F.col("lag").cast("double")
    y = F.col("min_price").cast("double")
    return rows.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(p * p).alias("spp"), F.sum(p * lg).alias("spl"), F.sum(lg * lg).alias("sll"),
        F.sum(p * y).alias("spy"), F.sum(lg * y).alias("sly"))
