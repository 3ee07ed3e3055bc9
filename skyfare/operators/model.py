"""Per-route price models: least squares of the lowest fare on price and days ahead.

The model has no intercept: ``min_price = b_price * price + b_lag * lag``. All
routes are fitted in one aggregation: each task sums the cross products of its
rows per route (partial aggregation, so a route holding a third of the data
costs one more row per task, not a hot partition), and the closed form of the
2x2 normal equations runs on the one-row-per-route result.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.functions.offers import ROUTE
from skyfare.functions.stats import student_t_quantile, student_t_two_sided
from skyfare.session import ship_package, stored

MODEL_COLUMNS = [*ROUTE, "b_price", "b_lag", "n", "trained_at"]

# Rows are ordered by a seeded hash; the hash range is cut into 2**10 ordered
# buckets so ordered work (exact splits, consecutive residuals) never sorts a
# whole route in one task.
_ORDER_BUCKET_SHIFT = 54

# Below this relative size of the determinant the two features are treated as
# collinear and the minimum-norm solution is used.
COLLINEAR_TOLERANCE = 1e-12

# A residual sum of squares up to this share of the label's is rounding: the fit is exact.
EXACT_FIT = 1e-12


def _sum_columns(where: Column | None = None, price: str = "price", lag: str = "lag",
                 label: str = "min_price") -> list[Column]:
    """Row count and cross-product sums of the normal equations, over rows matching ``where``."""
    p = F.col(price).cast("double")
    lg = F.col(lag).cast("double")
    y = F.col(label).cast("double")

    def only(c: Column) -> Column:
        return c if where is None else F.when(where, c)

    return [F.count(only(F.lit(1))).alias("n"),
            F.sum(only(p * p)).alias("spp"), F.sum(only(p * lg)).alias("spl"), F.sum(only(lg * lg)).alias("sll"),
            F.sum(only(p * y)).alias("spy"), F.sum(only(lg * y)).alias("sly"), F.sum(only(y * y)).alias("syy")]


def _sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ROUTE).agg(*_sum_columns())


def solve_normal_equations(sums: DataFrame) -> DataFrame:
    """Coefficients from the per-route sums ``spp, spl, sll, spy, sly``.

    ``det = spp*sll - spl^2``; when it is not above ``1e-12 * spp * sll`` the
    features are collinear and the minimum-norm solution ``(spy, sly) / (spp + sll)``
    is used instead.
    """
    det = F.col("spp") * F.col("sll") - F.col("spl") * F.col("spl")
    collinear = det <= F.lit(COLLINEAR_TOLERANCE) * F.col("spp") * F.col("sll")
    norm = F.col("spp") + F.col("sll")
    b_price = F.when(collinear, F.try_divide(F.col("spy"), norm)).otherwise(
        F.try_divide(F.col("spy") * F.col("sll") - F.col("sly") * F.col("spl"), det))
    b_lag = F.when(collinear, F.try_divide(F.col("sly"), norm)).otherwise(
        F.try_divide(F.col("sly") * F.col("spp") - F.col("spy") * F.col("spl"), det))
    return sums.withColumn("det", det).withColumn("b_price", b_price).withColumn("b_lag", b_lag)


def fit_route_models(rows: DataFrame) -> DataFrame:
    """One model per route with at least one row: ``b_price``, ``b_lag`` and the row count ``n``."""
    return solve_normal_equations(_sums(rows)).select(*ROUTE, "b_price", "b_lag", "n")


def fit_with_test_counts(split: DataFrame) -> DataFrame:
    """Fit each route on its 'train' rows and count its 'test' rows, in one aggregation.

    One row per route with at least one train row: ``b_price``, ``b_lag``,
    ``n`` (train rows) and ``n_test``.
    """
    sums = split.groupBy(*ROUTE).agg(*_sum_columns(F.col("side") == "train"),
                                     F.count_if(F.col("side") == "test").alias("n_test"))
    return (solve_normal_equations(sums.filter(F.col("n") > 0))
            .select(*ROUTE, "b_price", "b_lag", "n", "n_test"))


def route_date_sums(candidates: DataFrame, price: str = "price", lag: str = "lag") -> DataFrame:
    """Sums of unlabelled training rows per route and flight date, with their lowest price ``y``.

    The label is the minimum price of the row's route and flight date, constant
    within that group, so ``sum(price * label)`` is ``label * sum(price)``.
    """
    p = F.col(price).cast("double")
    lg = F.col(lag).cast("double")
    return candidates.groupBy(*ROUTE, "flight_date").agg(
        F.count(F.lit(1)).alias("gn"), F.sum(p).alias("gp"), F.sum(lg).alias("gl"),
        F.sum(p * p).alias("gpp"), F.sum(p * lg).alias("gpl"), F.sum(lg * lg).alias("gll"),
        F.min(p).alias("y"))


def total_sums(route_dates: DataFrame, keys: list[str]) -> DataFrame:
    """The sums of the normal equations per ``keys``, from those of :func:`route_date_sums`."""
    return route_dates.groupBy(*keys).agg(
        F.sum("gn").alias("n"), F.sum("gpp").alias("spp"), F.sum("gpl").alias("spl"), F.sum("gll").alias("sll"),
        F.sum(F.col("y") * F.col("gp")).alias("spy"), F.sum(F.col("y") * F.col("gl")).alias("sly"),
        F.sum(F.col("gn") * F.col("y") * F.col("y")).alias("syy"))


def fit_route_models_unlabelled(candidates: DataFrame, price: str = "price", lag: str = "lag") -> DataFrame:
    """The same fit straight from unlabelled training rows, without joining labels back.

    One aggregate per route-date (with the minimum) and one per route give
    every sum: a single scan and no join.
    """
    sums = total_sums(route_date_sums(candidates, price, lag), ROUTE)
    return solve_normal_equations(sums).select(*ROUTE, "b_price", "b_lag", "n")


def prediction(b_price: Column | str = "b_price", b_lag: Column | str = "b_lag",
               price: Column | str = "price", lag: Column | str = "lag") -> Column:
    """The model's predicted lowest fare; not clamped."""
    c = [F.col(x) if isinstance(x, str) else x for x in (b_price, b_lag, price, lag)]
    return c[0] * c[2] + c[1] * c[3].cast("double")


def split_side(test_size: float = 0.2, seed: int = 0, columns: list[str] | None = None,
               rows: DataFrame | None = None) -> Column:
    """'test' or 'train' from a seeded 64-bit hash of the row's content.

    No shuffle and no sort: membership is a pure function of seed and content,
    so reruns and repartitioned inputs agree, and each route's test share is
    ``test_size`` in expectation.
    """
    cols = columns if columns is not None else (rows.columns if rows is not None else [])
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1_000_000))
    return F.when(bucket < F.lit(int(round(test_size * 1_000_000))), F.lit("test")).otherwise(F.lit("train"))


def split_train_test(rows: DataFrame, test_size: float = 0.2, seed: int = 0, exact: bool = False) -> DataFrame:
    """Every row once, with ``side`` 'train' or 'test'.

    By default each row's side follows from its hash alone. With ``exact`` each
    route's test side has exactly ``ceil(test_size * n)`` rows: the rows with
    the lowest hashes. To find them without sorting a whole route in one task,
    the hash range is cut into 1024 ordered buckets; a running sum over the
    per-bucket counts marks buckets wholly in or out, and only rows of the one
    bucket cut by the boundary are ranked, within that bucket.
    """
    if not exact:
        return rows.withColumn("side", split_side(test_size, seed, rows.columns))
    cols = rows.columns
    keyed = (rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]))
             .withColumn("_b", F.shiftright("_h", _ORDER_BUCKET_SHIFT)))
    per_bucket = keyed.groupBy(*ROUTE, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w_route = Window.partitionBy(*ROUTE)
    w_cum = Window.partitionBy(*ROUTE).orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    quota = (per_bucket
             .withColumn("_k", F.ceil(F.sum("_nb").over(w_route) * F.lit(test_size)))
             .withColumn("_before", F.sum("_nb").over(w_cum) - F.col("_nb"))
             .select(*ROUTE, "_b", (F.col("_k") - F.col("_before")).alias("_need")))
    rank = F.row_number().over(Window.partitionBy(*ROUTE, "_b").orderBy("_h"))
    return (keyed.join(quota, [*ROUTE, "_b"], "inner")
            .withColumn("side", F.when(rank <= F.col("_need"), F.lit("test")).otherwise(F.lit("train")))
            .select(*cols, "side"))


def current_models(models: DataFrame) -> DataFrame:
    """The current model of each route: its row with the latest ``trained_at``.

    Identical repeated rows count once. One aggregate per route, with the
    newest row picked by ``max_by`` (no window sort over the store).
    """
    latest = F.max_by(F.struct("b_price", "b_lag", "n", "trained_at"), F.col("trained_at"))
    return (models.groupBy(*ROUTE).agg(latest.alias("m"))
            .select(*ROUTE, "m.b_price", "m.b_lag", "m.n", "m.trained_at"))


def route_model_drift(models: DataFrame) -> DataFrame:
    """Each saved model against the route's previous save: how far the coefficients moved.

    Identical repeated saves count once; a route's first save has no previous
    one and gives no row. The window runs over a route's saves, one row per
    training run.
    """
    saves = models.select(*ROUTE, "trained_at", "b_price", "b_lag", "n").distinct()
    w = Window.partitionBy(*ROUTE).orderBy("trained_at")
    prev = F.lag(F.struct("trained_at", "b_price", "b_lag")).over(w)
    return (saves.withColumn("_prev", prev)
            .filter(F.col("_prev").isNotNull())
            .select(*ROUTE, "trained_at", F.col("_prev.trained_at").alias("previous_trained_at"),
                    "b_price", "b_lag",
                    (F.col("b_price") - F.col("_prev.b_price")).alias("price_change"),
                    (F.col("b_lag") - F.col("_prev.b_lag")).alias("lag_change")))


def predict_min_price(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Each row with the prediction of its route's current model (null without a model).

    The model table has one row per route; the join lets adaptive execution
    broadcast it once its measured size is known to be small.
    """
    cur = current_models(models).select(*ROUTE, "b_price", "b_lag")
    return (rows.join(cur, ROUTE, "left")
            .withColumn("predicted_min_price", prediction()))


def error_stats(errors: str = "e") -> list[Column]:
    e = F.col(errors)
    return [F.sqrt(F.avg(e * e)).alias("rmse"), F.avg(F.abs(e)).alias("mae")]


def evaluate_route_models(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Count, RMSE, MAE and bias of each route's current model over the rows."""
    cur = current_models(models).select(*ROUTE, "b_price", "b_lag")
    return (rows.join(cur, ROUTE, "inner")
            .withColumn("e", prediction() - F.col("min_price"))
            .groupBy(*ROUTE)
            .agg(F.count(F.lit(1)).alias("rows"), *error_stats(), F.avg("e").alias("bias")))


def holdout_error_by_route(rows: DataFrame, test_size: float = 0.2, seed: int = 0) -> DataFrame:
    """Fit each route on its train side and measure the error on its test side."""
    split = split_train_test(rows, test_size, seed)
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    models = stored(fit_route_models(train).withColumnRenamed("n", "n_train"), "coefficients")
    return (test.join(models, ROUTE, "inner")
            .withColumn("e", prediction() - F.col("min_price"))
            .groupBy(*ROUTE, "n_train")
            .agg(F.count(F.lit(1)).alias("n_test"), *error_stats())
            .select(*ROUTE, "n_train", "n_test", "rmse", "mae"))


def _p_values(frames):
    for pdf in frames:
        dof = pdf["d"].astype("float64")
        for name in ("price", "lag"):
            t = pdf[f"t_{name}"].astype("float64")
            pdf[f"p_{name}"] = [
                student_t_two_sided(tv, dv) if not (pd.isna(tv) or pd.isna(dv)) else None
                for tv, dv in zip(t, dof)
            ]
        yield pdf.drop(columns=["d"])


SUMMARY_COLUMNS = [
    *ROUTE, "n", "b_price", "b_lag", "se_price", "se_lag", "t_price", "t_lag", "p_price", "p_lag",
    "r2", "adj_r2", "f_stat", "loglik", "aic", "bic", "skew", "kurtosis", "cond",
]


def _fit_with_residuals(rows: DataFrame) -> DataFrame:
    """Per route: the sums and coefficients of the fit, and the moments of its residuals.

    Two passes over the rows, both partial aggregates. The coefficients are
    stored in between, so the second pass joins them without moving the rows.
    """
    fit = stored(solve_normal_equations(_sums(rows)), "coefficients")
    resid = (rows.join(fit.select(*ROUTE, "b_price", "b_lag"), ROUTE, "inner")
             .withColumn("e", F.col("min_price") - prediction())
             .groupBy(*ROUTE)
             .agg(F.sum(F.col("e") * F.col("e")).alias("sse"),
                  F.skewness("e").alias("skew"),
                  (F.kurtosis("e") + F.lit(3.0)).alias("kurtosis")))
    return fit.join(resid, ROUTE, "inner")


def model_confidence_intervals(rows: DataFrame) -> DataFrame:
    """95 per cent intervals of every route model's coefficients, and the p-value of its F statistic.

    All five are null for routes with at most two rows, with collinear
    features, or with a fit that is exact up to rounding. Only the quantiles of
    Student's t need Python; they run on the one-row-per-route result.
    """
    ship_package(rows.sparkSession)
    d = F.col("n").cast("double") - 2
    s2 = F.try_divide(F.col("sse"), d)
    defined = ((F.col("n") > 2) & (F.col("det") > F.lit(COLLINEAR_TOLERANCE) * F.col("spp") * F.col("sll"))
               & (F.col("sse") > F.lit(EXACT_FIT) * F.col("syy")))
    f_stat = F.try_divide(F.col("syy") - F.col("sse"), 2 * s2)
    stats = _fit_with_residuals(rows).select(
        *ROUTE, "n", "b_price", "b_lag",
        F.when(defined, F.sqrt(F.try_divide(s2 * F.col("sll"), F.col("det")))).alias("se_price"),
        F.when(defined, F.sqrt(F.try_divide(s2 * F.col("spp"), F.col("det")))).alias("se_lag"),
        F.when(defined, F.exp(-d / 2 * F.log1p(2 * f_stat / d))).alias("f_pvalue"),
        F.when(defined, d).alias("d"), F.lit(None).cast("double").alias("q"))

    def quantiles(frames):
        for pdf in frames:
            pdf["q"] = [None if pd.isna(dof) else student_t_quantile(0.975, dof) for dof in pdf["d"]]
            yield pdf

    q = F.col("q")
    return (stats.mapInPandas(quantiles, stats.schema)
            .select(*ROUTE, "n",
                    (F.col("b_price") - q * F.col("se_price")).alias("price_low"),
                    (F.col("b_price") + q * F.col("se_price")).alias("price_high"),
                    (F.col("b_lag") - q * F.col("se_lag")).alias("lag_low"),
                    (F.col("b_lag") + q * F.col("se_lag")).alias("lag_high"),
                    "f_pvalue"))


def model_summary(rows: DataFrame) -> DataFrame:
    """Fit statistics of every route model as a table, one row per route.

    Only the Student t p-values need Python; they run on the one-row-per-route result.
    """
    ship_package(rows.sparkSession)
    n = F.col("n").cast("double")
    d = n - F.lit(2.0)
    ok = F.col("n") > F.lit(2)
    s2 = F.try_divide(F.col("sse"), d)
    r2 = 1 - F.try_divide(F.col("sse"), F.col("syy"))
    loglik = -(n / 2) * (F.lit(math.log(2 * math.pi)) + F.ln(F.try_divide(F.col("sse"), n)) + F.lit(1.0))
    half_tr = (F.col("spp") + F.col("sll")) / 2
    gap = F.sqrt(F.greatest(half_tr * half_tr - F.col("det"), F.lit(0.0)))
    cond = F.sqrt(F.try_divide(half_tr + gap, half_tr - gap))
    stats = _fit_with_residuals(rows).select(
        *ROUTE, "n", "b_price", "b_lag", "det",
        F.when(ok, F.sqrt(F.try_divide(s2 * F.col("sll"), F.col("det")))).alias("se_price"),
        F.when(ok, F.sqrt(F.try_divide(s2 * F.col("spp"), F.col("det")))).alias("se_lag"),
        F.when(ok, r2).alias("r2"),
        F.when(ok, 1 - F.try_divide(n, d) * (1 - r2)).alias("adj_r2"),
        F.when(ok, F.try_divide(F.col("syy") - F.col("sse"), 2 * s2)).alias("f_stat"),
        F.when(ok, loglik).alias("loglik"),
        F.when(ok, d).alias("d"),
        F.when(ok, F.col("skew")).alias("skew"),
        F.when(ok, F.col("kurtosis")).alias("kurtosis"),
        F.when(ok, cond).alias("cond"),
    )
    stats = (stats
             .withColumn("t_price", F.try_divide(F.col("b_price"), F.col("se_price")))
             .withColumn("t_lag", F.try_divide(F.col("b_lag"), F.col("se_lag")))
             .withColumn("aic", F.lit(4.0) - 2 * F.col("loglik"))
             .withColumn("bic", 2 * F.ln(n) - 2 * F.col("loglik"))
             .withColumn("bic", F.when(ok, F.col("bic"))))
    schema = ", ".join([
        "origin string", "destination string", "n bigint", "b_price double", "b_lag double",
        "se_price double", "se_lag double", "t_price double", "t_lag double", "r2 double",
        "adj_r2 double", "f_stat double", "loglik double", "aic double", "bic double",
        "skew double", "kurtosis double", "cond double", "p_price double", "p_lag double"])
    pre = stats.select(*ROUTE, "n", "b_price", "b_lag", "se_price", "se_lag", "t_price", "t_lag",
                       "r2", "adj_r2", "f_stat", "loglik", "aic", "bic", "skew", "kurtosis", "cond", "d")
    return pre.mapInPandas(_p_values, schema).select(*SUMMARY_COLUMNS)



def normal_score_of_skewness(n: Column, skewness: Column) -> Column:
    """Standard normal score of the sample skewness of ``n`` normal values (D'Agostino, 1970).

    Its law is taken as a Johnson curve, the inverse hyperbolic sine of a normal value, with
    the variance and kurtosis that the skewness of normal samples has.
    """
    variance = 6 * (n - 2) / ((n + 1) * (n + 3))
    kurtosis = 3 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = F.sqrt(2 * kurtosis - 2) - 1
    return F.asinh(skewness / F.sqrt(variance) * F.sqrt((spread - 1) / 2)) / F.sqrt(F.ln(spread) / 2)


def normal_score_of_kurtosis(n: Column, kurtosis: Column) -> Column:
    """Standard normal score of the sample kurtosis of ``n`` normal values (Anscombe and Glynn, 1983).

    Its law is taken as that of a shifted and scaled 1/X, with X chi-squared. The degrees of freedom
    are those that give 1/X the skewness 4 sqrt(2 (df - 4)) / (df - 6) which the kurtosis of normal samples has.
    The cube root of X / df is close to normal with mean 1 - 2/(9 df) and variance 2/(9 df) (Wilson and Hilferty).
    """
    mean = 3 * (n - 1) / (n + 1)
    variance = 24 * n * (n - 2) * (n - 3) / ((n + 1) * (n + 1) * (n + 3) * (n + 5))
    skewness_squared = (216 * (n + 3) * (n + 5) * (n * n - 5 * n + 2) * (n * n - 5 * n + 2)
                        / (n * (n - 2) * (n - 3) * (n + 7) * (n + 7) * (n + 9) * (n + 9)))
    df = 6 + 8 * (2 + F.sqrt(4 + skewness_squared)) / skewness_squared
    # 1/X has mean 1/(df - 2) and standard deviation sqrt(2/(df - 4))/(df - 2)
    inverse = (1 + (kurtosis - mean) / F.sqrt(variance) * F.sqrt(2 / (df - 4))) / (df - 2)
    share = 2 / (9 * df)
    return (1 - share - F.cbrt(F.try_divide(F.lit(1.0), inverse * df))) / F.sqrt(share)


def residual_diagnostics(rows: DataFrame, seed: int = 0) -> DataFrame:
    """Normality and autocorrelation diagnostics of every route model's residuals.

    Jarque-Bera and the D'Agostino-Pearson omnibus test (each with its p-value
    from the chi-squared law with two degrees of freedom), and Durbin-Watson
    over the residuals ordered by a seeded hash of each row. Routes with fewer
    than 8 rows get null normality tests. Everything is a native aggregate or a
    window over one hash bucket, so no route is sorted in a single task.
    """
    coef = stored(fit_route_models(rows).select(*ROUTE, "b_price", "b_lag"), "coefficients")
    order = F.xxhash64(F.lit(seed), *[F.col(c) for c in rows.columns])
    resid = (rows.join(coef, ROUTE, "inner")
             .select(*ROUTE, (F.col("min_price") - prediction()).alias("e"), order.alias("h"))
             .withColumn("bucket", F.shiftright("h", _ORDER_BUCKET_SHIFT)))
    w_in = Window.partitionBy(*ROUTE, "bucket").orderBy("h")
    within = (resid.withColumn("d", F.col("e") - F.lag("e").over(w_in))
              .groupBy(*ROUTE, "bucket")
              .agg(F.sum(F.col("d") * F.col("d")).alias("inner"),
                   F.min_by("e", "h").alias("first_e"), F.max_by("e", "h").alias("last_e")))
    w_b = Window.partitionBy(*ROUTE).orderBy("bucket")
    steps = (within.withColumn("edge", F.col("first_e") - F.lag("last_e").over(w_b))
             .groupBy(*ROUTE)
             .agg((F.coalesce(F.sum("inner"), F.lit(0.0))
                   + F.coalesce(F.sum(F.col("edge") * F.col("edge")), F.lit(0.0))).alias("diff_sq")))
    moments = resid.groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("e") * F.col("e")).alias("sse"),
        F.skewness("e").alias("skew"), (F.kurtosis("e") + F.lit(3.0)).alias("kurtosis"))
    n = F.col("n").cast("double")
    jb = n / 6 * (F.col("skew") * F.col("skew") + (F.col("kurtosis") - 3) * (F.col("kurtosis") - 3) / 4)
    z_skew, z_kurt = normal_score_of_skewness(n, F.col("skew")), normal_score_of_kurtosis(n, F.col("kurtosis"))
    omnibus = z_skew * z_skew + z_kurt * z_kurt
    enough = F.col("n") >= F.lit(8)
    return (moments.join(steps, ROUTE, "inner")
            .select(*ROUTE, "n",
                    F.when(enough, jb).alias("jarque_bera"),
                    F.when(enough, F.exp(-jb / 2)).alias("jarque_bera_p"),
                    F.when(enough, omnibus).alias("omnibus"),
                    F.when(enough, F.exp(-omnibus / 2)).alias("omnibus_p"),
                    F.try_divide(F.col("diff_sq"), F.col("sse")).alias("durbin_watson")))
