"""Streaming jobs over the stored topics and tables, run until caught up.

Each job reads its table as a stream, runs under a checkpoint in a fresh run
folder of the shared ``spark.checkpoint.dir``, and returns its output read
back. Rerunning a job's query with the same checkpoint adds nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.functions.offers import OFFER_FIELDS, ROUTE, parse_date
from skyfare.operators import advice, history, model, publish
from skyfare.session import few_listing_tasks, run_dir, spread_partitioned_write, stored
from skyfare.sources import schemas
from skyfare.sources.bus import landable_offers
from skyfare.sources.tables import read_table, stream_table
from skyfare.sources.training_csv import TRAINING_SCHEMA, csv_read_options, write_training_csv
from skyfare.streaming import aggregates, landing, pages
from skyfare.streaming import advice as advice_stream
from skyfare.streaming.replay import replay_by_arrival
from skyfare.streaming.sinks import merge_sink, read_batches, read_merged, read_upserts, run_until_caught_up

PAGES = "page_captures"
MESSAGES = "offer_messages"


def land_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Land the offer topic into a table partitioned by route and flight date; quarantine the rest."""
    out = run_dir(spark, "land_offers")
    landing.land_offers(stream_table(spark, folder, MESSAGES, landing.FILES_PER_BATCH), f"{out}/offers",
                        f"{out}/quarantine", f"{out}/checkpoint")
    return landing.read_landed(spark, f"{out}/offers")


def register_offer_table(spark: SparkSession, folder: str) -> DataFrame:
    """Land the offer topic into a catalog table declared before the first landing.

    New partitions are registered after every landed batch. The result is a
    query on the table by name: offers per partition.
    """
    out = run_dir(spark, "offer_table")
    name = f"landed_offers_{uuid.uuid4().hex[:12]}"
    landing.create_offer_table(spark, name, f"{out}/offers")
    landing.land_offers(stream_table(spark, folder, MESSAGES, landing.FILES_PER_BATCH), f"{out}/offers",
                        f"{out}/quarantine", f"{out}/checkpoint", after=landing.refresh_offer_table(spark, name))
    offers = (spark.table(name).groupBy(*ROUTE, "flight_date").agg(F.count(F.lit(1)).alias("offers"))
              .select(*ROUTE, parse_date("flight_date").alias("flight_date"), "offers"))
    with few_listing_tasks(spark):
        return stored(offers, "offer_counts")


def _published(spark: SparkSession, topic: str) -> DataFrame:
    return publish.decode_offer_messages(read_batches(spark, topic))


def replay_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Republish the offers of every raw page with the page's dates; the offer topic read back."""
    out = run_dir(spark, "replay")
    pages.replay_raw_pages(stream_table(spark, folder, PAGES, landing.FILES_PER_BATCH), f"{out}/offer_topic", f"{out}/rejects",
                           f"{out}/checkpoint")
    return _published(spark, f"{out}/offer_topic")


def ingest_captured_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Stamp, extract and publish captured pages as offer messages; the offer topic read back."""
    out = run_dir(spark, "ingest")
    pages.ingest_captured_pages(stream_table(spark, folder, PAGES, landing.FILES_PER_BATCH), f"{out}/offer_topic", f"{out}/rejects",
                                f"{out}/checkpoint")
    return _published(spark, f"{out}/offer_topic")


def archive_raw_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the raw topic as JSON by topic and local capture hour; the archive read back."""
    out = run_dir(spark, "archive")
    pages.archive_raw_pages(stream_table(spark, folder, PAGES, landing.FILES_PER_BATCH), f"{out}/archive", f"{out}/checkpoint")
    return pages.read_archive(spark, f"{out}/archive")


def hourly_capture_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Offer messages per topic and broker hour, counted as a stream."""
    out = run_dir(spark, "hourly_counts")
    aggregates.run_upserts(aggregates.hourly_capture_counts(stream_table(spark, folder, MESSAGES)),
                           f"{out}/counts", f"{out}/checkpoint", ["topic", "hour_start"])
    return read_upserts(spark, f"{out}/counts", ["topic", "hour_start"])


def hourly_counts_with_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Offer messages per topic and hour of capture, without those that arrived over two hours late.

    The topic is replayed in the order of arrival, a week at a time.
    """
    out = run_dir(spark, "hourly_watermark")

    def count(messages: DataFrame) -> None:
        counts = aggregates.hourly_counts_with_watermark(aggregates.with_captured_at(messages), event_time="captured_at")
        aggregates.run_upserts(counts, f"{out}/counts", f"{out}/checkpoint", ["topic", "window_start", "window_end"])

    replay_by_arrival(read_table(spark, folder, MESSAGES), count)
    return read_upserts(spark, f"{out}/counts", ["topic", "window_start", "window_end"])


def keep_current_fares(spark: SparkSession, folder: str) -> DataFrame:
    """The latest search of every route and flight date with its cheapest fare, kept while messages stream in."""
    out = run_dir(spark, "current_fares")
    messages = stream_table(spark, folder, MESSAGES, landing.FILES_PER_BATCH)
    sink = merge_sink(f"{out}/fares", f"{out}/checkpoint", aggregates.merge_current_fares)
    run_until_caught_up(messages.writeStream.foreachBatch(sink), f"{out}/checkpoint")
    return read_merged(spark, f"{out}/fares", f"{out}/checkpoint")


def check_offer_schemas(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each candidate schema can read all stored messages of each topic.

    For every schema, the messages of topics that accept it are landed; refused topics land nothing.
    """
    out = run_dir(spark, "schemas")
    messages = read_table(spark, folder, MESSAGES)
    checked = stored(schemas.check_offer_schemas(messages, schemas.CANDIDATES), "schemas")
    for name in schemas.CANDIDATES:
        landable_offers(schemas.accepted_messages(messages, checked, name)).write.parquet(f"{out}/{name}")
    return checked


def dedupe_offer_messages_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct offer messages with their first timestamp and copy count, kept as a stream."""
    out = run_dir(spark, "dedupe_messages")
    aggregates.run_upserts(aggregates.message_copies(stream_table(spark, folder, MESSAGES)),
                           f"{out}/copies", f"{out}/checkpoint", ["topic", "key", "value"])
    return aggregates.decode_copies(read_upserts(spark, f"{out}/copies", ["topic", "key", "value"]))


def streaming_cheapest_fare(spark: SparkSession, folder: str) -> DataFrame:
    """Running cheapest eligible fare per route and flight date of the offer stream."""
    out = run_dir(spark, "cheapest_stream")
    aggregates.run_upserts(aggregates.running_cheapest_fare(stream_table(spark, folder, MESSAGES)),
                           f"{out}/fares", f"{out}/checkpoint", [*ROUTE, "flight_date"])
    return read_upserts(spark, f"{out}/fares", [*ROUTE, "flight_date"])


def approx_distinct_snapshots_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated searches per topic and capture day, from sketches kept in stream state."""
    out = run_dir(spark, "snapshot_sketch")
    aggregates.run_upserts(aggregates.distinct_snapshots_sketch(stream_table(spark, folder, MESSAGES)),
                           f"{out}/sketch", f"{out}/checkpoint", ["topic", "capture_date"])
    return read_upserts(spark, f"{out}/sketch", ["topic", "capture_date"])


def stream_route_model_sums(spark: SparkSession, folder: str) -> DataFrame:
    """Route models kept current from running sums while the training file streams in."""
    out = run_dir(spark, "model_sums")
    write_training_csv(history.build_training_set_from_history(read_table(spark, folder, "fare_offers")),
                       f"{out}/training")
    rows = spark.readStream.schema(TRAINING_SCHEMA).options(**csv_read_options()).csv(f"{out}/training")
    aggregates.run_upserts(aggregates.route_model_sums(rows), f"{out}/sums", f"{out}/checkpoint", ROUTE)
    sums = read_upserts(spark, f"{out}/sums", ROUTE)
    return model.solve_normal_equations(sums).select(*ROUTE, "b_price", "b_lag", "n")


def advise_request_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Advice for the request table read as a stream; each request advised once."""
    out = run_dir(spark, "advice_stream")
    advice.snapshots_for_lookup(read_table(spark, folder, "fare_offers")).write.parquet(f"{out}/snapshots")
    read_table(spark, folder, "route_models").write.parquet(f"{out}/models")
    advice_stream.advise_request_stream(
        stream_table(spark, folder, "advice_requests"), spark.read.parquet(f"{out}/snapshots"),
        spark.read.parquet(f"{out}/models"), f"{out}/advice", f"{out}/checkpoint")
    return read_batches(spark, f"{out}/advice").select(*advice.ADVICE_COLUMNS)


def compact_offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the offer history partitioned by route and flight date in few, large files.

    The new version is written beside the old one, declared as a catalog table,
    and published by replacing a view in one catalog operation, so readers see
    the old or the new table, never a mix.
    """
    out = run_dir(spark, "compact")
    return compact_history(read_table(spark, folder, "fare_offers"), "offer_history", out)


def compact_history(offers: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``offers`` as a new compacted version under ``root`` and switch view ``name`` to it.

    ``rebalance`` lets adaptive execution pack each partition into files of the
    advisory size, splitting a skewed route-date into several files instead of
    one oversized task.
    """
    spark = offers.sparkSession
    parts = [*ROUTE, "flight_date"]
    version = uuid.uuid4().hex[:12]
    path = f"{root}/v_{version}"
    with spread_partitioned_write(spark):
        offers.hint("rebalance", *parts).write.mode("errorifexists").partitionBy(*parts).parquet(path)
    table = f"{name}_v_{version}"
    cols = [c for c in history.OFFER_COLUMNS if c not in parts] + parts
    schema = ", ".join(f"`{c}` STRING" for c in cols)
    spark.sql(f"CREATE TABLE {table} ({schema}) USING parquet PARTITIONED BY ({', '.join(parts)}) "
              f"LOCATION '{path}'")
    spark.catalog.recoverPartitions(table)
    # an empty partition value is stored as null
    select = ", ".join(f"coalesce(`{c}`, '') AS `{c}`" if c in parts else f"`{c}`" for c in [*ROUTE, *OFFER_FIELDS])
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT {select} FROM {table}")
    return spark.table(name)
