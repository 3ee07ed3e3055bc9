"""Training jobs: training files, route models and the model store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfare.functions.offers import ROUTE
from skyfare.operators import backtest, history, model
from skyfare.session import run_dir, stored as store_rows
from skyfare.sources import exports
from skyfare.sources.model_store import (
    STORE_COLUMNS,
    STORE_WITH_TEST_SCHEMA,
    load_store,
    save_route_models as save_store,
)
from skyfare.sources.tables import read_table
from skyfare.sources.training_csv import TRAINING_SCHEMA, read_training_csv as read_csv, write_training_csv as write_csv

# The run time stamped on models saved by a training run (local wall clock).
RUN_TIME = dt.datetime(2026, 6, 1, 0, 0, 0)


def wall_clock(value: dt.datetime) -> Column:
    """A timestamp literal without zone; built from text, so no clock zone shifts it."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _training_rows(spark: SparkSession, folder: str) -> DataFrame:
    return history.build_training_set_from_history(read_table(spark, folder, "fare_offers"))


def _fitted(spark: SparkSession, folder: str) -> DataFrame:
    """Models over all training rows, fitted from the unlabelled rows in one scan."""
    return model.fit_route_models_unlabelled(history.training_candidates(read_table(spark, folder, "fare_offers")))


def fit_route_models(spark: SparkSession, folder: str) -> DataFrame:
    """One least-squares model per route over all training rows."""
    return _fitted(spark, folder)


def split_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows, each marked 'train' or 'test'."""
    return model.split_train_test(_training_rows(spark, folder))


def predict_min_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every training row with its route's current model prediction."""
    rows = _training_rows(spark, folder)
    return (model.predict_min_price(rows, read_table(spark, folder, "route_models"))
            .select(*ROUTE, "flight_date", "extraction_date_time", "price", "lag", "min_price",
                    "predicted_min_price"))


def evaluate_route_models(spark: SparkSession, folder: str) -> DataFrame:
    """Error of each route's current model on the training rows."""
    return model.evaluate_route_models(_training_rows(spark, folder), read_table(spark, folder, "route_models"))


def holdout_error_by_route(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of models fitted on each route's train side."""
    return model.holdout_error_by_route(_training_rows(spark, folder))


def model_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fit statistics of every route model."""
    return model.model_summary(_training_rows(spark, folder))


def model_confidence_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """95 per cent intervals of every route model's coefficients, and its F statistic's p-value."""
    return model.model_confidence_intervals(_training_rows(spark, folder))


def residual_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    """Jarque-Bera, omnibus and Durbin-Watson diagnostics of every route model's residuals."""
    return model.residual_diagnostics(_training_rows(spark, folder))


def route_model_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Coefficient changes between consecutive saves of each route's model."""
    return model.route_model_drift(read_table(spark, folder, "route_models"))


def load_route_models(spark: SparkSession, folder: str) -> DataFrame:
    """The current model of every route in the model store."""
    return model.current_models(read_table(spark, folder, "route_models"))


def create_model_store(models: DataFrame, path: str) -> None:
    """Start a store at ``path`` holding ``models`` (every row, repeats included)."""
    save_store(models.select(*STORE_COLUMNS), path)


def save_route_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit all routes and save them into a copy of the model store.

    The store starts as the stored ``route_models``; the save replaces only the
    fitted routes' partitions. Returns the whole store read back.
    """
    store = f"{run_dir(spark, 'model_store')}/models"
    create_model_store(read_table(spark, folder, "route_models"), store)
    fitted = _fitted(spark, folder).withColumn("trained_at", wall_clock(RUN_TIME))
    save_store(fitted.select(*STORE_COLUMNS), store)
    return load_store(spark, store).select(*STORE_COLUMNS)


def write_training_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the training rows as CSV and read the file back with the declared schema."""
    path = f"{run_dir(spark, 'training_csv')}/training"
    write_csv(_training_rows(spark, folder), path)
    return read_csv(spark, path)


def read_training_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Features and label per route from a training CSV written from the offer history."""
    path = f"{run_dir(spark, 'training_csv')}/training"
    write_csv(_training_rows(spark, folder), path)
    return read_csv(spark, path).select(*ROUTE, "price", "lag", "min_price")


def train_route_models(spark: SparkSession, folder: str) -> DataFrame:
    """The training job: training file, 80/20 split, per-route fit on the train side, store.

    The fit and the test-side counts come from one aggregation over the file;
    held-out predictions are written beside the store. Returns the stored
    models read back, with each route's test row count.
    """
    out = run_dir(spark, "train")
    write_csv(_training_rows(spark, folder), f"{out}/training")
    rows = model.split_train_test(read_csv(spark, f"{out}/training"))
    fitted = model.fit_with_test_counts(rows).withColumn("trained_at", wall_clock(RUN_TIME))
    save_store(fitted.select(*ROUTE, "b_price", "b_lag", "n", "n_test", "trained_at"), f"{out}/models")
    stored = load_store(spark, f"{out}/models", STORE_WITH_TEST_SCHEMA)
    (rows.filter(F.col("side") == "test").drop("side")
     .join(stored.select(*ROUTE, "b_price", "b_lag"), ROUTE, "inner")
     .withColumn("predicted_min_price", model.prediction())
     .drop("b_price", "b_lag")
     .write.mode("overwrite").parquet(f"{out}/holdout_predictions"))
    return stored.select(*ROUTE, "b_price", "b_lag", "n", "n_test", "trained_at")


def read_delimited_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Typed offers from the '<#>' text export; rejected lines go to a rejects output.

    Lines are parsed once and stored partitioned by outcome; accepted rows and
    rejects are then read back with partition pruning.
    """
    lines = read_table(spark, folder, "offer_lines")
    out = run_dir(spark, "delimited")
    parsed = exports.parse_delimited(lines).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")))
    parsed.write.mode("overwrite").partitionBy("outcome").parquet(f"{out}/parsed")
    stored = spark.read.parquet(f"{out}/parsed")
    (stored.filter(F.col("outcome") == "rejected")
     .select(*ROUTE, "flight_date", "extraction_date_time", F.col("price_text").alias("price"), "reason")
     .write.mode("overwrite").parquet(f"{out}/rejects"))
    return stored.filter(F.col("outcome") == "accepted").select(*ROUTE, *history.OFFER_COLUMNS[2:])


def count_offers(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per route of the text export, before any filter."""
    return exports.count_offers(read_table(spark, folder, "offer_lines"))


def build_training_set(spark: SparkSession, folder: str) -> DataFrame:
    """The batch preparation job: text export to labelled training CSV.

    Lines that are short, or whose price or dates do not parse, go to a rejects
    output with their reason. The result is the written CSV read back.
    """
    lines = read_table(spark, folder, "offer_lines")
    out = run_dir(spark, "build_training_set")
    text = exports.offer_text_rows(lines)
    offers = text.filter(F.col("reason").isNull()).drop("reason")
    short = text.filter(F.col("reason").isNotNull()).select(*ROUTE, "flight_date", "extraction_date_time",
                                                            "price", "reason")
    short.unionByName(history.offer_rejects(offers)).write.mode("overwrite").parquet(f"{out}/rejects")
    write_csv(history.build_training_set_from_history(offers), f"{out}/training")
    return read_csv(spark, f"{out}/training", TRAINING_SCHEMA)


def weekly_retraining_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Error of weekly retrained models on the flights of the week after each cutoff."""
    return backtest.weekly_retraining_backtest(read_table(spark, folder, "fare_offers"))


def simulate_buyer_savings(spark: SparkSession, folder: str) -> DataFrame:
    """What buyers who follow the advice pay per route and flight date; totals per route are written too."""
    savings = store_rows(backtest.simulate_buyer_savings(read_table(spark, folder, "fare_offers")), "savings")
    backtest.savings_by_route(savings).write.parquet(f"{run_dir(spark, 'savings')}/by_route")
    return savings


def unreachable_label_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per route, training rows whose label is a fare of an earlier search that never came back."""
    return history.unreachable_label_report(read_table(spark, folder, "fare_offers"))


def strict_export_import(spark: SparkSession, folder: str) -> DataFrame:
    """Import the text export all or nothing per route; a row per route says whether it was imported."""
    return exports.import_whole_routes(read_table(spark, folder, "offer_lines"), f"{run_dir(spark, 'strict_import')}/offers")
