"""The '<#>' text export of offers, one file per route folder.

Lines hold the nine offer fields joined by ``<#>``, with no header and no
quoting. Empty trailing fields are dropped before counting, as a JVM string
split does, so a line with an empty last field is short.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyfare.functions.offers import OFFER_FIELDS, ROUTE, strip, valid_price
from skyfare.session import spread_partitioned_write, stored

FIELD_SEPARATOR = "<#>"
# The route folder of an export file: '<origin>_<destination>/part-file'.
_FOLDER = r"([^/]*)/[^/]*$"


def _folder(file_name: Column) -> Column:
    return F.regexp_extract(file_name, _FOLDER, 1)


def route_from_file(file_name: str = "file_name") -> list[Column]:
    """Origin (before the first '_') and destination (after it) of the file's folder."""
    folder = _folder(F.col(file_name))
    cut = F.instr(folder, "_")
    return [F.when(cut > 0, F.substring_index(folder, "_", 1)).alias("origin"),
            F.when(cut > 0, F.substr(folder, cut + 1)).alias("destination")]


def split_fields(line: str = "line") -> Column:
    """The line's fields, trailing empty fields dropped."""
    trimmed = F.regexp_replace(F.col(line), f"({FIELD_SEPARATOR})+$", "")
    return F.split(trimmed, FIELD_SEPARATOR, -1)


def count_offers(lines: DataFrame) -> DataFrame:
    """Input lines per route, before any filter."""
    return lines.select(*route_from_file()).groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("lines"))


def offer_text_rows(lines: DataFrame) -> DataFrame:
    """Lines as route plus the nine text fields, with ``reason`` 'short_line' for lines under nine fields."""
    f = split_fields()
    return (lines.select(*route_from_file(), f.alias("_f"))
            .select(*ROUTE, *[F.get("_f", i).alias(name) for i, name in enumerate(OFFER_FIELDS)],
                    F.when(F.size("_f") < len(OFFER_FIELDS), F.lit("short_line")).alias("reason")))


def parse_delimited(lines: DataFrame) -> DataFrame:
    """Typed offers with a reject ``reason`` ('short_line' or 'bad_price'), null when accepted."""
    rows = offer_text_rows(lines)
    price = valid_price("price")
    reason = F.coalesce(F.col("reason"), F.when(price.isNull(), F.lit("bad_price")))
    return rows.select(
        *ROUTE, "flight_date", strip("extraction_date_time").alias("extraction_date_time"),
        price.alias("price"), *OFFER_FIELDS[3:], F.col("price").alias("price_text"), reason.alias("reason"))


def read_delimited_offers(lines: DataFrame) -> DataFrame:
    """Accepted lines as typed offer rows; repeats stay."""
    return parse_delimited(lines).filter(F.col("reason").isNull()).drop("reason", "price_text")


def delimited_rejects(lines: DataFrame) -> DataFrame:
    """Rejected lines with the reason, for a rejects output."""
    return (parse_delimited(lines).filter(F.col("reason").isNotNull())
            .select(*ROUTE, "flight_date", "extraction_date_time", F.col("price_text").alias("price"), "reason"))


def import_statuses(parsed: DataFrame) -> DataFrame:
    """One row per route of parsed lines: 'failed' if any line was rejected, else 'ok', and the offers to keep.

    A route with a bad line keeps none of its offers, wherever that line stands; lines of files
    outside a route folder cannot be imported either.
    """
    whole = (F.col("bad") == 0) & F.col("origin").isNotNull() & F.col("destination").isNotNull()
    return (parsed.groupBy(*ROUTE).agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("bad"))
            .select(*ROUTE, F.when(whole, F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
                    F.when(whole, F.col("lines")).otherwise(F.lit(0)).alias("offers")))


def import_whole_routes(lines: DataFrame, table: str) -> DataFrame:
    """Import the text export route by route, all or nothing, into the offer table at ``table``.

    A complete route replaces what the table held of it. A route with a bad line writes
    nothing and leaves its earlier import as it was. Returns a row per route with its status.
    """
    parsed = stored(parse_delimited(lines), "parsed_lines")
    statuses = stored(import_statuses(parsed), "import_statuses")
    with spread_partitioned_write(lines.sparkSession):
        (parsed.join(statuses.filter(F.col("status") == "ok").select(*ROUTE), ROUTE, "left_semi").drop("reason", "price_text")
         .hint("rebalance", *ROUTE).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*ROUTE).parquet(table))
    return statuses
