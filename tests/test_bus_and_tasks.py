"""Topic decoding, publishing round trips and search planning."""

from __future__ import annotations

import datetime as dt
from skyfare.sources import bus

MSG = "topic string, partition int, offset bigint, timestamp timestamp, key binary, value binary"


def test_raw_pages_decode_keys_and_bad_bytes(spark):
    t = dt.datetime(2026, 3, 1, 8, tzinfo=dt.timezone.utc)
    # Invented raw messages, one page with a byte that is not valid UTF-8.
    rows = [("live-MAD-LCG-htm", 0, 0, t, b"2026-03-05,2026-03-01,09:00:00", b"caf\xe9 ok"),
            ("live-MAD-LCG-htm", 0, 1, t, b"2026-03-05,2026-03-01", b"x"),
            ("live-MAD-LCG-htm", 0, 2, t, b"2026-03-05,2026-03-01,09:00:00,extra", None)]
    got = {r["offset"]: r for r in bus.read_raw_pages(spark.createDataFrame(rows, MSG)).collect()}
    assert got[0]["html"] == "caf� ok" and got[0]["error"] is None
    assert got[0]["extraction_date_time"] == "2026-03-01,09:00:00" and got[0]["origin"] == "MAD"
    assert got[1]["error"] == "bad_key" and got[1]["extraction_date_time"] is None
    assert got[2]["html"] is None and got[2]["extraction_date_time"] == "2026-03-01,09:00:00"


def test_offer_values_reasons(spark):
    t = dt.datetime(2026, 3, 1, 8, tzinfo=dt.timezone.utc)
    good = ('{"flight_date":"2026-03-05","extraction_date_time":"2026-03-01,09:00:00","price":"10",'
            '"flight_number":"0,X1","airline":"A","departure_time":"08:00","arrival_time":"09:00",'
            '"origin_airport":"M (MAD)","destination_airport":"L (LCG)"}')
    rows = [(0, good), (1, None), (2, good[:40]), (3, good.replace('"airline":"A",', "")),
            (4, good.replace('"price":"10"', '"price":10')), (5, "[1,2]"),
            (6, good.replace("}", ',"currency":"EUR"}'))]
    key = b'{"key": "2026-03-05,2026-03-01,09:00:00"}'
    df = spark.createDataFrame([("live-MAD-LCG-json", 0, o, t, key, None if v is None else v.encode()) for o, v in rows], MSG)
    reasons = {r["offset"]: r["reason"] for r in bus.quarantine_bad_offer_messages(df).collect()}
    assert reasons == {1: "null_value", 2: "bad_json", 3: "missing_field", 4: "missing_field", 5: "bad_json"}
    evolved = {r["offset"]: r for r in bus.read_evolved_offers(df).collect()}
    assert set(evolved) == {0, 3, 4, 6}
    assert evolved[3]["airline"] is None and evolved[6]["currency"] == "EUR" and evolved[0]["currency"] is None


def test_late_messages(spark):
    key = b'{"key": "2026-03-05,2026-03-01,09:00:00"}'
    utc = dt.timezone.utc
    # Capture at 09:00 Madrid (08:00 UTC in winter).
    rows = [("live-MAD-LCG-json", 0, 0, dt.datetime(2026, 3, 1, 9, 0, 0, tzinfo=utc), key, b"{}"),
            ("live-MAD-LCG-json", 0, 1, dt.datetime(2026, 3, 1, 9, 0, 1, 500000, tzinfo=utc), key, b"{}"),
            ("live-MAD-LCG-json", 0, 2, dt.datetime(2026, 3, 1, 9, 0, 0, tzinfo=utc), b"{}", b"{}")]
    got = [(r["offset"], r["delay_seconds"]) for r in bus.late_offer_messages(spark.createDataFrame(rows, MSG)).collect()]
    assert got == [(1, 3601)]


def test_files_of_older_schemas_read_through_the_newest(spark, tmp_path):
    from pyspark.sql import types as T
    from skyfare.sources.tables import read_evolved_table
    # Made-up offer files: the older version has no currency column.
    old = spark.createDataFrame([("2026-03-05", "10.00")], "flight_date string, price string")
    new = spark.createDataFrame([("2026-04-15", "12.00", "EUR")], "flight_date string, price string, currency string")
    old.write.parquet(str(tmp_path / "v=1"))
    new.write.parquet(str(tmp_path / "v=2"))
    schema = T.StructType([T.StructField("flight_date", T.StringType()), T.StructField("price", T.StringType()),
                           T.StructField("currency", T.StringType())])
    rows = {r["flight_date"]: r["currency"] for r in read_evolved_table(spark, str(tmp_path), schema).collect()}
    assert rows == {"2026-03-05": None, "2026-04-15": "EUR"}
    filled = {r["flight_date"]: r["currency"]
              for r in read_evolved_table(spark, str(tmp_path), schema, {"currency": "EUR"}).collect()}
    assert filled == {"2026-03-05": "EUR", "2026-04-15": "EUR"}


def test_text_after_an_object_does_not_land(spark):
    """Made-up values: one good offer, and the same with text that closes a frame around it."""
    import json

    from skyfare.functions.offers import OFFER_FIELDS
    from skyfare.sources.bus import parsed_offer_values

    good = json.dumps({n: "x" for n in OFFER_FIELDS})
    inner = json.dumps({n: '"end"]' for n in OFFER_FIELDS})
    values = {good: None, inner: None, f" {good}\n": None, good + ',"end"] junk': "bad_json", good + ',"end":1} junk': "bad_json",
              good + " junk": "bad_json", good + ',"end"]': "bad_json", "[" + good + "]": "bad_json", good + good: "bad_json"}
    rows = spark.createDataFrame([("live-A-B-json", 0, k, None, None, v.encode()) for k, v in enumerate(values)],
                                 "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    got = {r.raw_value: r.reason for r in parsed_offer_values(rows).collect()}
    assert got == values
