"""Jobs over the landed offer history (``fare_offers``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skyfare.operators import fares, history
from skyfare.session import run_dir
from skyfare.sources.tables import read_table
from skyfare.sources.training_csv import read_training_csv, write_training_csv

OFFERS = "fare_offers"


def _offers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, OFFERS)


def derive_offer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every offer with parsed dates, days ahead and duration."""
    return history.derive_offer_fields(_offers(spark, folder))


def eligible_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Offers that pass the three fare rules."""
    return history.eligible_offers(_offers(spark, folder))


def exclusion_share(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, offers excluded by each fare rule."""
    return history.exclusion_share(_offers(spark, folder))


def min_price_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest eligible fare per route and departed flight date."""
    return history.departed_min_prices(_offers(spark, folder))


def build_training_set_from_history(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled training rows from the offer history.

    Writes the training CSV and the rejected rows (bad price or date) under a
    fresh run folder, and returns the training rows.
    """
    offers = _offers(spark, folder)
    out = run_dir(spark, "training_set")
    write_training_csv(history.build_training_set_from_history(offers), f"{out}/training")
    history.offer_rejects(offers).write.mode("overwrite").parquet(f"{out}/rejects")
    return read_training_csv(spark, f"{out}/training")


def dedupe_offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct offer rows with their number of copies."""
    return fares.dedupe_offer_history(_offers(spark, folder))


def cheapest_fare_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest eligible fare of every search."""
    return fares.cheapest_fare_by_snapshot(_offers(spark, folder))


def snapshot_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Offers, airlines, qualifying offers and cheapest fares of every search."""
    return fares.snapshot_profile(_offers(spark, folder))


def daily_cheapest_fares(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest eligible fare per route, flight date and capture day."""
    return fares.daily_cheapest_fares(_offers(spark, folder))


def fare_drop_events(spark: SparkSession, folder: str) -> DataFrame:
    """Searches whose cheapest fare fell below the previous search's."""
    return fares.fare_drop_events(_offers(spark, folder))


def route_price_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Searches that found a fare below the price of a buyer's alert (``fare_alerts``)."""
    return fares.route_price_alerts(read_table(spark, folder, "fare_alerts"), _offers(spark, folder))


def fare_volatility(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of cheapest fares per route and flight date."""
    return fares.fare_volatility(_offers(spark, folder))


def price_curve_by_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Cheapest fare by days before departure, per route."""
    return fares.price_curve_by_lag(_offers(spark, folder))


def route_fare_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Offer, search and price summary per route."""
    return fares.route_fare_summary(_offers(spark, folder))


def carrier_price_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Airlines of each route ranked by average price."""
    return fares.carrier_price_ranking(_offers(spark, folder))


def approx_fare_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate price percentiles per route."""
    return fares.approx_fare_percentiles(_offers(spark, folder))


def approx_distinct_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct flight-number lists per route."""
    return fares.approx_distinct_flights(_offers(spark, folder))


def approx_top_carriers(spark: SparkSession, folder: str) -> DataFrame:
    """Airlines carrying at least a tenth of each route's offers."""
    return fares.approx_top_carriers(_offers(spark, folder))


def sample_offers(spark: SparkSession, folder: str) -> DataFrame:
    """A repeatable one-percent sample of the offer history."""
    return fares.sample_offers(_offers(spark, folder))
