"""Fare analytics over search snapshots and routes.

A snapshot is every offer of one search: the rows sharing route, flight date
and trimmed capture text. Most analyses first reduce offers to one row per
snapshot (a partial aggregate, so skewed keys are combined map-side) and then
work on that much smaller table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.offers import (
    OFFER_FIELDS,
    ROUTE,
    capture_time,
    duration_hours,
    eligible,
    parse_date,
    strip,
    valid_price,
)
from skyfare.operators.asof import previous_in_time

SNAPSHOT_KEY = [*ROUTE, "flight_date", "extraction_date_time"]


def _priced(offers: DataFrame) -> DataFrame:
    """Route, flight date text, trimmed capture text, price as double and the fare-rule verdict."""
    return offers.select(
        *ROUTE,
        "flight_date",
        strip("extraction_date_time").alias("extraction_date_time"),
        "airline",
        valid_price("price").alias("price"),
        eligible(duration=duration_hours()).alias("eligible"),
    )


def _fare(price: str = "price") -> F.Column:
    """The price when the offer is eligible, else null: the input of a cheapest fare."""
    return F.when(F.col("eligible"), F.col(price))


def cheapest_fare_by_snapshot(offers: DataFrame, default: float | None = None) -> DataFrame:
    """One row per snapshot: its offer count and cheapest eligible fare.

    A snapshot without an eligible offer has a null fare, or ``default`` when
    given (a sentinel such as 999999 for consumers that expect a number).
    """
    cheapest = F.min(_fare())
    if default is not None:
        cheapest = F.coalesce(cheapest, F.lit(float(default)))
    return (_priced(offers)
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.count(F.lit(1)).alias("offers"), cheapest.alias("cheapest_fare"))
            .select(*ROUTE, parse_date("flight_date").alias("flight_date"),
                    "extraction_date_time", "offers", "cheapest_fare"))


def snapshot_profile(offers: DataFrame) -> DataFrame:
    """One row per snapshot: offers, distinct non-empty airlines, qualifying offers and cheapest fares."""
    return (_priced(offers)
            .groupBy(*SNAPSHOT_KEY)
            .agg(F.count(F.lit(1)).alias("offers"),
                 F.count_distinct(F.nullif(F.col("airline"), F.lit(""))).alias("airlines"),
                 F.count_if(F.col("eligible") & F.col("price").isNotNull()).alias("eligible_offers"),
                 F.min("price").alias("cheapest_any"),
                 F.min(_fare()).alias("cheapest_fare"))
            .select(*ROUTE, parse_date("flight_date").alias("flight_date"), "extraction_date_time",
                    "offers", "airlines", "eligible_offers", "cheapest_any", "cheapest_fare"))


def snapshot_fares(offers: DataFrame) -> DataFrame:
    """Snapshots with a cheapest fare and a parseable capture time, typed for time analysis."""
    return (cheapest_fare_by_snapshot(offers)
            .filter(F.col("cheapest_fare").isNotNull())
            .withColumn("snapshot_time", capture_time("extraction_date_time")))


def daily_cheapest_fares(offers: DataFrame) -> DataFrame:
    """Cheapest eligible fare per route, flight date and capture day, with the number of searches."""
    p = _priced(offers)
    fd = parse_date("flight_date")
    cd = parse_date(F.substring("extraction_date_time", 1, 10))
    return (p.filter(F.col("eligible") & F.col("price").isNotNull() & fd.isNotNull() & cd.isNotNull())
            .groupBy(*ROUTE, fd.alias("flight_date"), cd.alias("capture_date"))
            .agg(F.min("price").alias("cheapest_fare"),
                 F.count_distinct("extraction_date_time").alias("searches")))


def fare_drop_events(offers: DataFrame) -> DataFrame:
    """Each search whose cheapest fare fell below that of the search just before it.

    The previous search of a route and flight date comes from
    :func:`skyfare.operators.asof.previous_in_time`, which works per capture
    day, so a route-date with very many searches is still spread over many tasks.
    """
    snaps = snapshot_fares(offers).filter(F.col("snapshot_time").isNotNull())
    keyed = previous_in_time(snaps, [*ROUTE, "flight_date"], "snapshot_time", "cheapest_fare", "previous_fare")
    return (keyed.filter(F.col("cheapest_fare") < F.col("previous_fare"))
            .select(*ROUTE, "flight_date", "extraction_date_time", "previous_fare",
                    F.col("cheapest_fare").alias("fare"),
                    (F.col("previous_fare") - F.col("cheapest_fare")).alias("fare_drop")))


def route_price_alerts(alerts: DataFrame, offers: DataFrame) -> DataFrame:
    """Every search since an alert was created whose cheapest fare lies below the alert's price.

    Offers are reduced to one row per search before the join on route and flight
    date. Alerts without a route, a date or a proper price match nothing.
    """
    valid = alerts.filter(F.col("max_price").isNotNull() & ~F.isnan("max_price"))
    fares = snapshot_fares(offers).select(*ROUTE, "flight_date", "extraction_date_time", "snapshot_time", "cheapest_fare")
    return (fares.join(valid, [*ROUTE, "flight_date"])
            .filter((F.col("snapshot_time") >= F.col("created_at")) & (F.col("cheapest_fare") < F.col("max_price")))
            .select("alert_id", *ROUTE, "flight_date", "extraction_date_time", "cheapest_fare", "max_price"))


def fare_volatility(offers: DataFrame) -> DataFrame:
    """Spread of the cheapest fare of each route and flight date across its searches."""
    return (snapshot_fares(offers)
            .groupBy(*ROUTE, "flight_date")
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.min("cheapest_fare").alias("min_fare"),
                 F.max("cheapest_fare").alias("max_fare"),
                 F.stddev_samp("cheapest_fare").alias("fare_stddev"))
            .select(*ROUTE, "flight_date", "snapshots", "min_fare", "max_fare",
                    (F.col("max_fare") - F.col("min_fare")).alias("fare_range"), "fare_stddev"))


def price_curve_by_lag(offers: DataFrame) -> DataFrame:
    """How the cheapest fare of a search moves with days before departure, per route."""
    snaps = snapshot_fares(offers)
    lag = F.datediff("flight_date", parse_date(F.substring("extraction_date_time", 1, 10)))
    return (snaps.filter(lag.isNotNull())
            .groupBy(*ROUTE, lag.alias("lag"))
            .agg(F.count(F.lit(1)).alias("snapshots"),
                 F.min("cheapest_fare").alias("min_fare"),
                 F.avg("cheapest_fare").alias("avg_fare"),
                 F.max("cheapest_fare").alias("max_fare")))


def route_fare_summary(offers: DataFrame) -> DataFrame:
    """Offers, searches, flight dates, priced and eligible offers and price range per route.

    Two aggregation levels: offers reduce to one row per snapshot, then
    snapshots to one row per route. Distinct searches and flight dates are
    counted on the snapshot table, so no raw offer is expanded for a distinct.
    """
    snaps = (_priced(offers)
             .groupBy(*ROUTE, "flight_date", "extraction_date_time")
             .agg(F.count(F.lit(1)).alias("n"),
                  F.count("price").alias("priced"),
                  F.count_if(F.col("eligible") & F.col("price").isNotNull()).alias("eligible_n"),
                  F.min("price").alias("lo"),
                  F.sum("price").alias("total"),
                  F.max("price").alias("hi")))
    return (snaps.groupBy(*ROUTE)
            .agg(F.sum("n").alias("offers"),
                 F.count(F.lit(1)).alias("snapshots"),
                 F.count_distinct("flight_date").alias("flight_dates"),
                 F.sum("priced").alias("priced_offers"),
                 F.sum("eligible_n").alias("eligible_offers"),
                 F.min("lo").alias("min_price"),
                 F.try_divide(F.sum("total"), F.sum("priced")).alias("avg_price"),
                 F.max("hi").alias("max_price")))


def carrier_price_ranking(offers: DataFrame) -> DataFrame:
    """Airlines of each route ranked by average offered price (ties share a rank)."""
    per_airline = (offers.select(*ROUTE, "airline", valid_price("price").alias("price"))
                   .filter(F.col("price").isNotNull())
                   .groupBy(*ROUTE, "airline")
                   .agg(F.count(F.lit(1)).alias("offers"),
                        F.min("price").alias("min_price"),
                        F.avg(F.col("price").cast("decimal(20,6)")).alias("exact")))
    w = Window.partitionBy(*ROUTE).orderBy("exact")  # a sum of decimals does not depend on the order of rows
    return per_airline.select(*ROUTE, "airline", "offers", "min_price", F.col("exact").cast("double").alias("avg_price"),
                              F.rank().over(w).cast("int").alias("price_rank"))


def dedupe_offer_history(offers: DataFrame) -> DataFrame:
    """One row per distinct stored offer row, with the number of identical copies."""
    cols = [*ROUTE, *OFFER_FIELDS]
    return offers.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def approx_fare_percentiles(offers: DataFrame, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentile of valid prices per route, from one streaming sketch.

    ``percentile_approx`` keeps a bounded summary per route (rank error at most
    n / accuracy), merged across tasks, so the pass never sorts the offers.
    """
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return (offers.select(*ROUTE, valid_price("price").alias("price"))
            .filter(F.col("price").isNotNull())
            .groupBy(*ROUTE)
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select(*ROUTE, "n", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p90")))


def approx_distinct_flights(offers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct flight-number lists per route from a HyperLogLog++ sketch."""
    return offers.groupBy(*ROUTE).agg(
        F.approx_count_distinct("flight_number", rsd).alias("distinct_flights"))


def approx_top_carriers(offers: DataFrame, share: float = 0.10) -> DataFrame:
    """Airlines holding at least ``share`` of a route's offers, with their offer counts.

    Airlines per route form a small bounded domain, so the counts come from a
    map-side combined aggregate: the shuffle carries one row per task, route
    and airline, and the counts are exact (well within any error bound).
    """
    per_airline = offers.groupBy(*ROUTE, "airline").agg(F.count(F.lit(1)).alias("offers"))
    w = Window.partitionBy(*ROUTE)
    return (per_airline.withColumn("route_offers", F.sum("offers").over(w))
            .filter(F.col("offers") >= F.col("route_offers") * F.lit(share))
            .select(*ROUTE, "airline", "offers"))


def sample_offers(offers: DataFrame, fraction: float = 0.01, seed: int = 0) -> DataFrame:
    """A repeatable Bernoulli sample: each row kept independently with probability ``fraction``.

    ``offers`` is a table read from files. The choice hashes the row's place in
    its file, so it depends neither on how files are split nor on cluster size.
    """
    place = F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index")
    return offers.filter(F.pmod(place, F.lit(1 << 40)) < F.lit(int(fraction * (1 << 40))))
