"""Route models: exact fits, the collinear case, statistics against NumPy, advice."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfare.functions.stats import student_t_two_sided
from skyfare.operators import model

ROWS_SCHEMA = "origin string, destination string, price double, lag int, min_price double"


def fit(spark, rows):
    df = spark.createDataFrame([("MAD", "LCG", *r) for r in rows], ROWS_SCHEMA)
    return model.fit_route_models(df).collect()[0]


def test_exact_fit(spark):
    m = fit(spark, [(100.0, 2, 70.0), (60.0, 3, 60.0), (80.0, 1, 50.0)])
    assert m["b_price"] == pytest.approx(0.5) and m["b_lag"] == pytest.approx(10.0) and m["n"] == 3


def test_collinear_rows_give_minimum_norm_solution(spark):
    m = fit(spark, [(100.0, 2, 80.0), (50.0, 1, 45.0)])
    assert m["b_price"] == pytest.approx(0.819672, abs=1e-6)
    assert m["b_lag"] == pytest.approx(0.016393, abs=1e-6)


def test_fit_matches_numpy_and_ignores_partitioning(spark, medium):
    from skyfare.operators.history import build_training_set_from_history
    from skyfare.sources.tables import read_table
    rows = build_training_set_from_history(read_table(spark, medium, "fare_offers")).cache()
    a = {(r["origin"], r["destination"]): r for r in model.fit_route_models(rows).collect()}
    b = {(r["origin"], r["destination"]): r for r in model.fit_route_models(rows.repartition(5, "price")).collect()}
    pdf = rows.toPandas()
    for key, grp in pdf.groupby(["origin", "destination"]):
        x = grp[["price", "lag"]].to_numpy(dtype=float)
        y = grp["min_price"].to_numpy(dtype=float)
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        assert a[key]["b_price"] == pytest.approx(coef[0], rel=1e-7, abs=1e-9)
        assert a[key]["b_lag"] == pytest.approx(coef[1], rel=1e-7, abs=1e-7)
        assert b[key]["b_price"] == pytest.approx(a[key]["b_price"], rel=1e-9)
    rows.unpersist()


def test_student_t_against_known_quantiles():
    assert student_t_two_sided(2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)
    assert student_t_two_sided(1.959963984540, 1e9) == pytest.approx(0.05, abs=1e-6)
    assert student_t_two_sided(12.7062047362, 1) == pytest.approx(0.05, abs=1e-9)
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)
    assert student_t_two_sided(-2.228138851986, 10) == pytest.approx(0.05, abs=1e-9)


def test_summary_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 300
    price = rng.uniform(40, 300, n)
    lag = rng.integers(-2, 40, n)
    y = 0.7 * price + 1.5 * lag + rng.normal(0, 12, n)
    df = spark.createDataFrame([("MAD", "LCG", float(p), int(l), float(v)) for p, l, v in zip(price, lag, y)],
                               ROWS_SCHEMA)
    s = model.model_summary(df).collect()[0]
    x = np.column_stack([price, lag.astype(float)])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ coef
    sse = float(e @ e)
    d = n - 2
    cov = sse / d * np.linalg.inv(x.T @ x)
    se = np.sqrt(np.diag(cov))
    r2 = 1 - sse / float(y @ y)
    loglik = -(n / 2) * (math.log(2 * math.pi) + math.log(sse / n) + 1)
    m = e - e.mean()
    skew = (m ** 3).mean() / (m ** 2).mean() ** 1.5
    kurt = (m ** 4).mean() / (m ** 2).mean() ** 2
    eig = np.linalg.eigvalsh(x.T @ x)
    assert s["b_price"] == pytest.approx(coef[0], rel=1e-9)
    assert s["se_price"] == pytest.approx(se[0], rel=1e-7)
    assert s["se_lag"] == pytest.approx(se[1], rel=1e-7)
    assert s["t_lag"] == pytest.approx(coef[1] / se[1], rel=1e-7)
    assert s["r2"] == pytest.approx(r2, rel=1e-9)
    assert s["adj_r2"] == pytest.approx(1 - (n / d) * (1 - r2), rel=1e-9)
    assert s["f_stat"] == pytest.approx((float(y @ y) - sse) / (2 * sse / d), rel=1e-7)
    assert s["loglik"] == pytest.approx(loglik, rel=1e-9)
    assert s["aic"] == pytest.approx(4 - 2 * loglik, rel=1e-9)
    assert s["bic"] == pytest.approx(2 * math.log(n) - 2 * loglik, rel=1e-9)
    assert s["skew"] == pytest.approx(skew, rel=1e-6, abs=1e-9)
    assert s["kurtosis"] == pytest.approx(kurt, rel=1e-6)
    assert s["cond"] == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-6)
    assert s["p_lag"] == pytest.approx(student_t_two_sided(coef[1] / se[1], d), rel=1e-6, abs=1e-300)
    assert 0.0 <= s["p_price"] <= 1.0


def test_student_t_does_not_jump_where_the_method_changes():
    from skyfare.functions import stats
    dof = stats.NORMAL_SCORE_DOF
    for t in (0.1, 1.0, 1.96, 3.0, 6.0, 12.0):
        exact = stats.regularized_beta(dof / 2, 0.5, dof / (dof + t * t), t * t / (dof + t * t))
        assert student_t_two_sided(t, dof) == pytest.approx(exact, rel=1e-9)


def test_student_t_quantiles_are_the_published_ones():
    from skyfare.functions.stats import student_t_quantile
    published = {1: 12.7062047362, 2: 4.30265272991, 10: 2.22813885196, 30: 2.04227245630, 1e15: 1.95996398454}
    for dof, value in published.items():
        assert student_t_quantile(0.975, dof) == pytest.approx(value, rel=1e-10)


def test_confidence_intervals_match_numpy_and_need_a_proper_fit(spark):
    rng = np.random.default_rng(3)
    price, lag = rng.uniform(40, 300, 32), rng.integers(0, 40, 32)
    label = 0.7 * price + 1.5 * lag + rng.normal(0, 12, 32)
    noisy = [("MAD", "LCG", float(p), int(g), float(v)) for p, g, v in zip(price, lag, label)]
    exact = [("MAD", "BCN", float(p), int(g), 0.5 * p + 2.0 * g) for p, g in ((100, 2), (60, 3), (80, 1), (90, 5))]
    collinear = [("MAD", "SVQ", 10.0 * g, g, v) for g, v in ((1, 9.0), (2, 17.0), (3, 28.0))]
    few = [("MAD", "VLC", 50.0, 1, 40.0), ("MAD", "VLC", 70.0, 5, 40.0)]
    df = spark.createDataFrame(noisy + exact + collinear + few, ROWS_SCHEMA)
    got = {r["destination"]: r for r in model.model_confidence_intervals(df).collect()}
    x = np.column_stack([price, lag.astype(float)])
    coef = np.linalg.lstsq(x, label, rcond=None)[0]
    sse, syy = float(((label - x @ coef) ** 2).sum()), float(label @ label)
    reach = 2.04227245630 * np.sqrt(np.diag(sse / 30 * np.linalg.inv(x.T @ x)))
    low, high = coef - reach, coef + reach
    r = got["LCG"]
    assert [r["price_low"], r["lag_low"], r["price_high"], r["lag_high"]] == pytest.approx([*low, *high], rel=1e-7)
    assert r["f_pvalue"] == pytest.approx((sse / syy) ** 15, rel=1e-6)
    assert {k: r["n"] for k, r in got.items()} == {"LCG": 32, "BCN": 4, "SVQ": 3, "VLC": 2}
    assert all(v is None for k in ("BCN", "SVQ", "VLC") for v in got[k][3:])


def test_small_routes_have_null_statistics(spark):
    df = spark.createDataFrame([("MAD", "LCG", 100.0, 2, 70.0), ("MAD", "LCG", 60.0, 3, 60.0)], ROWS_SCHEMA)
    s = model.model_summary(df).collect()[0]
    assert s["n"] == 2 and s["se_price"] is None and s["p_price"] is None and s["r2"] is None


def test_split_is_complete_repeatable_and_near_share(spark, medium):
    from skyfare.operators.history import build_training_set_from_history
    from skyfare.sources.tables import read_table
    rows = build_training_set_from_history(read_table(spark, medium, "fare_offers"))
    a = model.split_train_test(rows)
    b = model.split_train_test(rows.repartition(3))
    assert a.count() == rows.count()
    assert a.exceptAll(b).count() == 0
    shares = (a.groupBy("origin", "destination")
              .agg(F.count(F.lit(1)).alias("n"), F.avg((F.col("side") == "test").cast("double")).alias("s"))
              .filter("n >= 500").collect())
    assert shares and all(0.15 <= r["s"] <= 0.25 for r in shares)


def test_current_model_is_newest_and_repeats_count_once(spark):
    import datetime as dt
    rows = [("MAD", "LCG", 0.1, 1.0, 5, dt.datetime(2026, 1, 1)), ("MAD", "LCG", 0.2, 2.0, 6, dt.datetime(2026, 2, 1)),
            ("MAD", "LCG", 0.2, 2.0, 6, dt.datetime(2026, 2, 1)), ("LCG", "MAD", 0.3, 3.0, 7, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "origin string, destination string, b_price double, b_lag double, n long, "
                                     "trained_at timestamp_ntz")
    cur = {(r["origin"], r["destination"]): r["b_price"] for r in model.current_models(df).collect()}
    assert cur == {("MAD", "LCG"): 0.2, ("LCG", "MAD"): 0.3}


def test_normal_scores_of_the_published_example_and_of_normal_samples(spark):
    """62 cholesterol values of skewness 1.02 and kurtosis 4.58 have scores 3.14 and 2.21 (D'Agostino et al., 1990)."""
    from pyspark.sql import functions as F
    scores = lambda n, s, k: (model.normal_score_of_skewness(n, s), model.normal_score_of_kurtosis(n, k))
    row = spark.range(1).select(*scores(F.lit(62.0), F.lit(1.02), F.lit(4.58))).first()
    assert row[0] == pytest.approx(3.14, abs=0.01) and row[1] == pytest.approx(2.21, abs=0.01)

    e = np.random.default_rng(3).normal(size=(20000, 50))
    m = e - e.mean(axis=1, keepdims=True)
    s, k = ((m ** p).mean(axis=1) / (m ** 2).mean(axis=1) ** (p / 2) for p in (3, 4))
    samples = spark.createDataFrame(list(zip(s.tolist(), k.tolist())), "s double, k double")
    z = np.array(samples.select(*scores(F.lit(50.0), F.col("s"), F.col("k"))).collect())
    assert np.abs(z.mean(axis=0)).max() < 0.03 and np.abs(z.std(axis=0) - 1).max() < 0.03
    assert (np.abs(z) > 1.96).mean(axis=0) == pytest.approx([0.05, 0.05], abs=0.01)


def test_residual_diagnostics_match_numpy(spark):
    rng = np.random.default_rng(5)
    n = 2000
    price = rng.uniform(40, 300, n)
    lag = rng.integers(0, 40, n)
    y = 0.6 * price + 2.0 * lag + rng.standard_t(5, n) * 10
    df = spark.createDataFrame([("MAD", "LCG", float(p), int(l), float(v)) for p, l, v in zip(price, lag, y)],
                               ROWS_SCHEMA)
    d = model.residual_diagnostics(df).collect()[0]
    from pyspark.sql import functions as F
    order = [r["h"] for r in df.select(F.xxhash64(F.lit(0), *[F.col(c) for c in df.columns]).alias("h")).collect()]
    x = np.column_stack([price, lag.astype(float)])
    coef, *_ = np.linalg.lstsq(x, y, rcond=None)
    e = y - x @ coef
    ordered = e[np.argsort(np.array(order), kind="stable")]
    dw = float(np.sum(np.diff(ordered) ** 2) / np.sum(e ** 2))
    m = e - e.mean()
    s, k = ((m ** p).mean() / (m ** 2).mean() ** (p / 2) for p in (3, 4))
    z = spark.range(1).select(model.normal_score_of_skewness(F.lit(float(n)), F.lit(float(s))),
                              model.normal_score_of_kurtosis(F.lit(float(n)), F.lit(float(k)))).first()
    k2 = z[0] ** 2 + z[1] ** 2
    jb = n / 6 * (s * s + (k - 3) ** 2 / 4)
    assert d["durbin_watson"] == pytest.approx(dw, rel=1e-9)
    assert d["jarque_bera"] == pytest.approx(jb, rel=1e-6)
    assert d["omnibus"] == pytest.approx(k2, rel=1e-6)
    assert d["omnibus_p"] == pytest.approx(math.exp(-k2 / 2), rel=1e-6)


def test_join_free_fit_equals_labelled_fit(spark, medium):
    from skyfare.operators.history import build_training_set_from_history, training_candidates
    from skyfare.sources.tables import read_table
    offers = read_table(spark, medium, "fare_offers")
    a = {(r["origin"], r["destination"]): r for r in model.fit_route_models(build_training_set_from_history(offers)).collect()}
    b = {(r["origin"], r["destination"]): r for r in model.fit_route_models_unlabelled(training_candidates(offers)).collect()}
    assert a.keys() == b.keys()
    for k in a:
        assert b[k]["n"] == a[k]["n"]
        assert b[k]["b_price"] == pytest.approx(a[k]["b_price"], rel=1e-9)
        assert b[k]["b_lag"] == pytest.approx(a[k]["b_lag"], rel=1e-8, abs=1e-12)


def test_train_job_fits_exactly_its_own_train_rows(spark, medium):
    from skyfare.plans.models import train_route_models
    from skyfare.operators.history import build_training_set_from_history
    from skyfare.sources.tables import read_table
    stored = {(r["origin"], r["destination"]): r for r in train_route_models(spark, medium).collect()}
    split = model.split_train_test(build_training_set_from_history(read_table(spark, medium, "fare_offers")))
    want = {(r["origin"], r["destination"]): r
            for r in model.fit_route_models(split.filter(F.col("side") == "train")).collect()}
    tests = {(r["origin"], r["destination"]): r["c"]
             for r in split.filter(F.col("side") == "test").groupBy("origin", "destination").agg(
                 F.count(F.lit(1)).alias("c")).collect()}
    assert stored.keys() == want.keys()
    for k, r in want.items():
        assert stored[k]["n"] == r["n"] and stored[k]["n_test"] == tests.get(k, 0)
        assert stored[k]["b_price"] == pytest.approx(r["b_price"], rel=1e-9)


def test_exact_split_sizes_and_lowest_hashes(spark, medium):
    from skyfare.operators.history import build_training_set_from_history
    from skyfare.sources.tables import read_table
    rows = build_training_set_from_history(read_table(spark, medium, "fare_offers"))
    split = model.split_train_test(rows, exact=True).cache()
    assert split.count() == rows.count()
    sizes = split.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("side") == "test").alias("t")).collect()
    assert all(r["t"] == math.ceil(0.2 * r["n"]) for r in sizes)
    h = F.xxhash64(F.lit(0), *[F.col(c) for c in rows.columns])
    bounds = (split.withColumn("h", h).groupBy("origin", "destination")
              .agg(F.max(F.when(F.col("side") == "test", F.col("h"))).alias("top_test"),
                   F.min(F.when(F.col("side") == "train", F.col("h"))).alias("low_train")).collect())
    assert all(r["top_test"] is None or r["low_train"] is None or r["top_test"] <= r["low_train"] for r in bounds)
    again = model.split_train_test(rows.repartition(3), exact=True)
    assert split.exceptAll(again).count() == 0
    split.unpersist()


def test_student_t_approaches_the_normal_tail():
    for dof in (1e5, 1e7, 1e9, 1e12):
        for t in (0.3, 1.2, 1.96, 5.0):
            normal = math.erfc(t / math.sqrt(2))
            assert student_t_two_sided(t, dof) == pytest.approx(normal, rel=(1 + t ** 4) / dof + 1e-12)
