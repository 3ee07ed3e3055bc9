"""Preparing the landed offer history: typed fields, fare rules and labels.

The training set pairs every eligible offer of a departed flight with the lowest
fare ever seen for its route and flight date. That label may come from a search
made before the row was seen, a price the buyer can no longer get; it never
exceeds the row's own price, so advice built on it leans towards waiting. This
is the defined behaviour of the model, kept on purpose.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfare.functions.offers import (
    MAX_DURATION_HOURS,
    OFFER_FIELDS,
    RAIL_OPERATOR,
    ROUTE,
    duration_hours,
    eligible,
    long_trip,
    overnight,
    parse_date,
    rail,
    strip,
    valid_price,
)
from skyfare.operators.asof import lowest_from_here
from skyfare.session import stored

# Flights departing before this day have a complete price history.
DEFAULT_CUTOFF = dt.date(2026, 5, 20)

# Column order of a labelled training row.
TRAINING_COLUMNS = [
    "origin", "destination", "extraction_date_time", "price", "flight_number", "airline",
    "departure_time", "arrival_time", "origin_airport", "destination_airport",
    "flight_date", "extraction_date", "lag", "duration", "min_price",
]

OFFER_COLUMNS = ROUTE + OFFER_FIELDS


def with_dates(offers: DataFrame) -> DataFrame:
    """Trim the capture text and add ``flight_date`` and ``extraction_date`` as dates.

    The flight date replaces its text; the capture date is the first ten
    characters of the trimmed capture text. Unparseable dates become null.
    """
    edt = strip("extraction_date_time")
    return (offers.withColumn("extraction_date_time", edt)
            .withColumn("flight_date", parse_date("flight_date"))
            .withColumn("extraction_date", parse_date(F.substring("extraction_date_time", 1, 10))))


def with_lag(df: DataFrame, since: str = "extraction_date", until: str = "flight_date") -> DataFrame:
    """Add ``lag``: signed days from ``since`` to ``until``; zero and negative values pass."""
    return df.withColumn("lag", F.datediff(F.col(until), F.col(since)))


def with_duration(offers: DataFrame) -> DataFrame:
    """Add ``duration``: arrival hour minus departure hour, minutes ignored."""
    return offers.withColumn("duration", duration_hours())


def exclude_carriers(offers: DataFrame, carriers: tuple[str, ...] = (RAIL_OPERATOR,)) -> DataFrame:
    """Drop offers of the given carriers, by exact name; empty and null airlines stay."""
    return offers.filter(~F.coalesce(F.col("airline").isin(*carriers), F.lit(False)))


def exclude_overnight(offers: DataFrame) -> DataFrame:
    """Drop offers arriving on a later day."""
    return offers.filter(~overnight())


def departed_before(offers: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Keep flights before ``cutoff``, whose price history is complete."""
    return offers.filter(F.col("flight_date") < F.lit(cutoff))


def shorter_than(offers: DataFrame, hours: int = MAX_DURATION_HOURS) -> DataFrame:
    """Keep offers whose ``duration`` is under ``hours``; an unknown duration fails."""
    return offers.filter(F.coalesce(F.col("duration") < F.lit(hours), F.lit(False)))


def derive_offer_fields(offers: DataFrame) -> DataFrame:
    """Add parsed dates, days ahead and duration to every offer; no filter.

    ``extraction_date_time`` is trimmed; ``extraction_date`` is its first ten
    characters; ``lag`` is flight date minus capture date in days (zero and
    negative pass); ``duration`` is the hour difference. Price stays text.
    """
    edt = strip("extraction_date_time")
    fd = parse_date("flight_date")
    ed = parse_date(F.substring(edt, 1, 10))
    return offers.select(
        *ROUTE,
        edt.alias("extraction_date_time"),
        "price", "flight_number", "airline", "departure_time", "arrival_time",
        "origin_airport", "destination_airport",
        fd.alias("flight_date"),
        ed.alias("extraction_date"),
        F.datediff(fd, ed).alias("lag"),
        duration_hours().alias("duration"),
    )


def eligible_offers(offers: DataFrame) -> DataFrame:
    """Offers the fare rules count, with their duration; columns otherwise unchanged."""
    return (offers.withColumn("duration", duration_hours())
            .filter(eligible(duration="duration")))


def exclusion_share(offers: DataFrame) -> DataFrame:
    """Per route, how many offers each fare rule excludes (a row may count in several)."""
    d = duration_hours()
    return offers.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("offers"),
        F.count_if(rail()).alias("rail"),
        F.count_if(overnight()).alias("overnight"),
        F.count_if(long_trip(d)).alias("long_trips"),
        F.count_if(eligible(duration=d)).alias("eligible"),
    )


def typed_offers(offers: DataFrame) -> DataFrame:
    """Offers with typed price and dates, plus the fare-rule verdict and a reject reason.

    ``reason`` is ``bad_price`` when the price is not a '.'-decimal number and
    ``bad_date`` when the flight or capture date does not parse; null otherwise.
    """
    derived = derive_offer_fields(offers)
    price = valid_price("price")
    return derived.select(
        *[c for c in derived.columns if c != "price"],
        price.alias("price"),
        F.col("price").alias("price_text"),
        eligible(duration="duration").alias("eligible"),
        F.when(price.isNull(), F.lit("bad_price"))
         .when(F.col("flight_date").isNull() | F.col("extraction_date").isNull(), F.lit("bad_date"))
         .alias("reason"),
    )


def eligible_priced_offers(offers: DataFrame) -> DataFrame:
    """Offers with valid price and dates that the fare rules count, whatever their flight date.

    One lazy plan of small steps; Catalyst fuses the filters into the scan stage.
    """
    return (typed_offers(offers)
            .filter(F.col("reason").isNull())
            .transform(exclude_carriers)
            .transform(exclude_overnight)
            .transform(shorter_than))


def training_candidates(offers: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Unlabelled training rows: eligible priced offers of flights departed before ``cutoff``."""
    return eligible_priced_offers(offers).transform(departed_before, cutoff)


def offer_rejects(offers: DataFrame) -> DataFrame:
    """Offers that cannot enter training, with their text fields and the reason.

    ``bad_price`` when the price is not a '.'-decimal number, ``bad_date`` when
    the flight or capture date does not parse.
    """
    edt = strip("extraction_date_time")
    reason = (F.when(valid_price("price").isNull(), F.lit("bad_price"))
              .when(parse_date("flight_date").isNull() | parse_date(F.substring(edt, 1, 10)).isNull(),
                    F.lit("bad_date")))
    return (offers.select(*ROUTE, "flight_date", edt.alias("extraction_date_time"), "price",
                          reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def min_price_by_date(rows: DataFrame) -> DataFrame:
    """Lowest price per route and flight date over the given training rows.

    A partial-then-final aggregate: each task reduces its rows to one minimum
    per key before the shuffle, so a hot route or date costs no more than a cold one.
    """
    return rows.groupBy(*ROUTE, "flight_date").agg(F.min("price").alias("min_price"))


def label_min_price(rows: DataFrame) -> DataFrame:
    """Attach each row's route-date minimum; keeps the row count.

    Aggregate-then-join: only the partial minimums are shuffled. They are stored,
    one row per route-date, so the join is planned with their real size and the
    rows themselves are not shuffled while the minimums are small.
    """
    mins = stored(min_price_by_date(rows), "minima")
    return rows.join(mins, [*ROUTE, "flight_date"], "inner")


def build_training_set_from_history(offers: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Labelled training rows from the landed offer history; repeated rows stay repeated."""
    return label_min_price(training_candidates(offers, cutoff)).select(*TRAINING_COLUMNS)


def unreachable_label_report(offers: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Per route, how far the training label rests on fares that a buyer could no longer get.

    A row's reachable fare is the lowest price of its route and flight date in its own search or a
    later one. It is the same for all rows of a search, so rows are first reduced to searches.
    """
    searches = (training_candidates(offers, cutoff)
                .groupBy(*ROUTE, "flight_date", "extraction_date_time")
                .agg(F.count(F.lit(1)).alias("n"), F.min("price").alias("price"))
                .withColumn("day", F.substring("extraction_date_time", 1, 10)))
    judged = lowest_from_here(searches, [*ROUTE, "flight_date"], "day", "extraction_date_time", "price", "reachable", "label")
    gap = F.col("reachable") - F.col("label")
    return judged.groupBy(*ROUTE).agg(
        F.sum("n").alias("training_rows"),
        F.sum(F.when(gap > 0, F.col("n")).otherwise(F.lit(0))).alias("unreachable"),
        (F.sum(F.col("n") * gap) / F.sum("n")).alias("avg_gap"))


def departed_min_prices(offers: DataFrame, cutoff: dt.date = DEFAULT_CUTOFF) -> DataFrame:
    """Lowest eligible fare ever seen per route and departed flight date."""
    return min_price_by_date(training_candidates(offers, cutoff))
