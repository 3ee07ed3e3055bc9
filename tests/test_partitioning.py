"""Results do not depend on how the input is partitioned."""

from __future__ import annotations

import pytest

from skyfare.operators import fares, history, model
from skyfare.sources.tables import read_table
from tests.compare import same_rows, spark_rows

OPERATORS = {
    "cheapest_fare_by_snapshot": fares.cheapest_fare_by_snapshot,
    "route_fare_summary": fares.route_fare_summary,
    "fare_drop_events": fares.fare_drop_events,
    "fare_volatility": fares.fare_volatility,
    "carrier_price_ranking": fares.carrier_price_ranking,
    "build_training_set_from_history": history.build_training_set_from_history,
    "exclusion_share": history.exclusion_share,
    "fit_route_models_unlabelled": lambda o: model.fit_route_models_unlabelled(history.training_candidates(o)),
    "split_train_test": lambda o: model.split_train_test(history.build_training_set_from_history(o)),
}


@pytest.mark.parametrize("name", sorted(OPERATORS))
def test_same_result_on_repartitioned_input(spark, medium, name):
    offers = read_table(spark, medium, "fare_offers")
    a = OPERATORS[name](offers)
    b = OPERATORS[name](offers.repartition(7))
    ok, why = same_rows(spark_rows(a, a.columns), spark_rows(b, b.columns))
    assert ok, why
