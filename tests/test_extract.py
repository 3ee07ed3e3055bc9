"""Result-page extraction: the markup rules, rejections, and a render-and-extract round trip."""

from __future__ import annotations

import random

import pytest

from skyfare.operators import extract
from skyfare.operators.extract import PageRejected, parse_page

# An invented result page in the markup the collector reads; the three newlines matter.
TIP = ('<div class="od-resultpage-segment-info-tip"><div>{times}</div><div>1 h 25 min</div>'
       '<div><span>{o}</span><span>{d}</span></div></div>')
ROW = ('<div class="itinerary_row" data-flight-number="{fn}">'
       '<img class="od-resultpage-segment-itinerary-title-carrier-logo" alt="{al}">{tips}</div>')


def page(groups=None, wrapper_class="result_wrapper", price="59.90", before=""):
    if groups is None:
        groups = ['<div class="itinerary_group">' + ROW.format(
            fn="0,XX1001", al=" Iberia ",
            tips=TIP.format(times="22:40 - 00:05\n\n\n+1 d&iacute;a", o="Madrid (MAD)", d="La Coru&ntilde;a (LCG)"))
            + "</div>"]
    return (f'<html><body>{before}<div class="{wrapper_class}"><div data-price="{price}">' + "".join(groups)
            + "</div></div></body></html>")


EXPECTED = (1, 0, "59.90", "0,XX1001", "Iberia", "22:40", "00:05 +1 día", "Madrid (MAD)", "La Coruña (LCG)")


def test_sample_page():
    assert parse_page(page()) == [EXPECTED]


def test_extra_class_tokens_and_empty_wrapper_first():
    assert parse_page(page(wrapper_class="result_wrapper highlighted")) == [EXPECTED]
    shifted = parse_page(page(before='<div class="result_wrapper"><div class="promo">x</div></div>'))
    assert shifted == [(2, *EXPECTED[1:])]


def test_no_wrapper_or_grandchild_price_gives_nothing():
    assert parse_page("<html><body><p>Sin resultados</p></body></html>") == []
    nested = page().replace('<div data-price="59.90">', '<div><div data-price="59.90">') + "</div>"
    assert parse_page(nested) == []


def test_last_row_logo_and_tip_win_and_no_logo_is_empty():
    tip1 = TIP.format(times="10:00 - 11:00", o="A (AAA)", d="B (BBB)")
    tip2 = TIP.format(times="12:00 - 13:00", o="C (CCC)", d="D (DDD)")
    row1 = ROW.format(fn="0,F1", al="One", tips=tip1)
    row2 = ('<div class="itinerary_row" data-flight-number="0,F2">'
            '<img class="od-resultpage-segment-itinerary-title-carrier-logo" alt="Two">'
            '<img class="od-resultpage-segment-itinerary-title-carrier-logo" alt="Three">' + tip1 + tip2 + "</div>")
    got = parse_page(page(['<div class="itinerary_group">' + row1 + row2 + "</div>"]))
    assert got == [(1, 0, "59.90", "0,F2", "Three", "12:00", "13:00", "C (CCC)", "D (DDD)")]
    no_logo = '<div class="itinerary_row" data-flight-number="0,F3">' + tip1 + "</div>"
    assert parse_page(page(['<div class="itinerary_group">' + no_logo + "</div>"]))[0][4] == ""


def test_two_groups_are_two_legs_at_one_price():
    group = page().split('<div data-price="59.90">')[1].split("</div></div></body>")[0]
    got = parse_page(page([group, group]))
    assert [(g[0], g[1], g[2]) for g in got] == [(1, 0, "59.90"), (1, 1, "59.90")]


@pytest.mark.parametrize("broken", [
    '<div class="itinerary_group"></div>',
    '<div class="itinerary_group"><div class="itinerary_row">' + TIP.format(times="1 - 2", o="a", d="b") + "</div></div>",
    '<div class="itinerary_group">' + ROW.format(fn="0,X", al="A", tips=TIP.format(times="10:00 11:00", o="a", d="b")) + "</div>",
    '<div class="itinerary_group">' + ROW.format(
        fn="0,X", al="A", tips='<div class="od-resultpage-segment-info-tip"><div>10:00 - 11:00</div><div>x</div></div>') + "</div>",
    '<div class="itinerary_group">' + ROW.format(
        fn="0,X", al="A", tips='<div class="od-resultpage-segment-info-tip"><div>10:00 - 11:00</div><div>x</div>'
                              '<div><span>only one</span></div></div>') + "</div>",
])
def test_broken_markup_rejects_the_page(broken):
    with pytest.raises(PageRejected):
        parse_page(page([broken]))


def _render(offers):
    wrappers = []
    for price, legs in offers:
        groups = "".join('<div class="itinerary_group">' + ROW.format(
            fn=fn, al=f" {al} ", tips=TIP.format(times=f"{dep} - {arr}".replace(" +1", "\n\n\n+1"), o=o, d=d)) + "</div>"
            for fn, al, dep, arr, o, d in legs)
        wrappers.append(f'<div class="result_wrapper"><div class="card" data-price="{price}">{groups}</div></div>\n')
    return "<!DOCTYPE html><html><body><main>" + "".join(wrappers) + "<img src=x></main></body></html>"


def test_render_and_extract_round_trip(spark):
    rng = random.Random(11)
    pages, expected = [], []
    for p in range(40):
        offers = []
        for _ in range(rng.randrange(0, 5)):
            legs = [(f"0,XX{rng.randrange(1000, 9999)}", rng.choice(["Iberia", "Isleña Express", "Vuelo Azul"]),
                     f"{rng.randrange(0, 24):02d}:{rng.randrange(0, 60):02d}",
                     f"{rng.randrange(0, 24):02d}:{rng.randrange(0, 60):02d}" + rng.choice(["", " +1 día"]),
                     "Madrid (MAD)", "Coruña (LCG)") for _ in range(rng.choice([1, 1, 2]))]
            offers.append((f"{rng.uniform(20, 400):.2f}", legs))
        pages.append(("live-MAD-LCG-htm", 0, p, "MAD", "LCG", "2026-03-10", "2026-03-05,08:00:00", _render(offers)))
        for i, (price, legs) in enumerate(offers, start=1):
            for leg, l in enumerate(legs):
                expected.append((p, i, leg, price, *l))
    pages.append(("live-MAD-LCG-htm", 0, 999, "MAD", "LCG", "2026-03-10", "2026-03-05,08:00:00",
                  page(['<div class="itinerary_group"></div>'])))
    df = spark.createDataFrame(pages, "topic string, partition int, offset bigint, origin string, destination string, "
                                      "flight_date string, extraction_date_time string, html string")
    extracted = extract.extract_pages(df).cache()
    got = sorted((r["offset"], r["result_index"], r["leg"], r["price"], r["flight_number"], r["airline"],
                  r["departure_time"], r["arrival_time"], r["origin_airport"], r["destination_airport"])
                 for r in extract.offers_of(extracted).collect())
    assert got == sorted(expected)
    rejected = extract.rejected_pages(extracted).collect()
    assert [(r["offset"], r["reason"]) for r in rejected] == [(999, "empty_group")]
    statuses = {r["offset"]: r["status"] for r in extract.page_statuses(extracted).collect()}
    assert len(statuses) == 41
    extracted.unpersist()


def test_round_trip_legs_pair(spark):
    group = page().split('<div data-price="59.90">')[1].split("</div></div></body>")[0]
    df = spark.createDataFrame([("live-MAD-LCG-htm", 0, 1, "MAD", "LCG", "2026-03-10", "2026-03-05,08:00:00",
                                 page([group, group]) + page())],
                               "topic string, partition int, offset bigint, origin string, destination string, "
                               "flight_date string, extraction_date_time string, html string")
    pairs = extract.pair_round_trip_legs(extract.offers_of(extract.extract_pages(df))).collect()
    assert len(pairs) == 1 and pairs[0]["price"] == "59.90" and pairs[0]["ret_flight_number"] == "0,XX1001"


def test_missing_page_is_empty_not_rejected():
    assert parse_page(None) == []


def test_page_batches_are_set_only_for_the_block(spark):
    key = extract.ARROW_BATCH_SETTING
    before = spark.conf.get(key, None)
    with extract.page_sized_batches(spark):
        assert spark.conf.get(key) == str(extract.PAGES_PER_BATCH)
    assert spark.conf.get(key, None) == before


def test_unknown_marked_section_does_not_reject_a_page():
    """Pages with sections that no browser knows keep their offers."""
    from skyfare.operators.extract import parse_page

    assert parse_page("<p><![foo[x]]></p><![ <b>") == []
    with_section = parse_page(f"<![if !IE]>{ONE_RESULT}<![endif]>")
    assert with_section == parse_page(ONE_RESULT) and len(with_section) == 1


#: A made-up page with one result.
ONE_RESULT = ('<div class="result_wrapper"><div data-price="10.5"><div class="itinerary_group"><div class="itinerary_row" '
              'data-flight-number="0,AB1"><div class="od-resultpage-segment-info-tip"><div>08:00 - 09:00</div><div>1h</div>'
              '<div><span>A (AAA)</span><span>B (BBB)</span></div></div></div></div></div></div>')
