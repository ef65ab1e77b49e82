"""Named queries over a folder of stored tables.

Each function takes ``(spark, base_dir)``, reads the parquet tables it needs
from ``base_dir`` and returns the result DataFrame.  Some store intermediate
tables while they build it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import (activity, attendance_models, classify, cleaning, countdown, drivers, encoding, exports, forecast, imputation,
                               outlook, planning, regression, segments, series, trees)
from turnout.session import fresh_folder, materialize, spread_groups, stage_table
from turnout.streaming import registrations as streams
from turnout.sources import tables as T


def cleaned(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned registrations of the stored tables."""
    return cleaning.clean_registrations(T.read_table(spark, base_dir, T.REGISTRATIONS),
                                        T.event_calendar(spark, base_dir))


def cleaned_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned registrations stored once, for queries that read them in several branches.

    Each branch would otherwise scan and deduplicate the raw registrations
    again: filters pushed below the deduplication differ per branch, so the
    shuffles cannot be shared.
    """
    return stage_table(cleaned(spark, base_dir), "clean_registrations")


def clean_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaned(spark, base_dir)


def category_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dictionary of the registrations' text columns; the coded registrations are stored beside it and decoded as a check."""
    return encoding.store_encoded(spark, T.read_table(spark, base_dir, T.REGISTRATIONS), fresh_folder(spark, "tables/category-codes"))


def registration_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.registration_quality_report(T.read_table(spark, base_dir, T.REGISTRATIONS),
                                                T.event_calendar(spark, base_dir))


def weekly_activity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.weekly_activity_report(cleaned(spark, base_dir))


def series_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.series_bounds(cleaned(spark, base_dir))


def missing_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.missing_label_counts(cleaned(spark, base_dir))


def label_histogram_by_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.label_histogram_by_lead(cleaned(spark, base_dir))


def daily_attendance_pct(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.daily_attendance_pct(cleaned(spark, base_dir))


def countdown_weekly_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return countdown.countdown_weekly_counts(cleaned(spark, base_dir))


def countdown_daily_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return countdown.countdown_daily_counts(cleaned(spark, base_dir))


def drop_spike_weeks(spark: SparkSession, base_dir: str) -> DataFrame:
    return countdown.drop_spike_weeks(countdown.countdown_weekly_counts(cleaned(spark, base_dir)))


def advert_push_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event's advertising pushes and the bookings they brought beyond its baseline."""
    return countdown.advert_pushes(countdown_weekly_counts(spark, base_dir))


def daily_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pooled daily countdown table, computed once: one row per pool, event and day."""
    return materialize(countdown.daily_training_table(countdown.countdown_daily_counts(cleaned(spark, base_dir)),
                                                      T.pool_members(spark, base_dir)))


def daily_training_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return countdown.daily_training_table(countdown.countdown_daily_counts(cleaned(spark, base_dir)),
                                          T.pool_members(spark, base_dir))


def booking_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pool, the share of final bookings usually taken by each day before an event."""
    return countdown.booking_curve(daily_training_table(spark, base_dir))


def pooled_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return countdown.pooled_registrations(cleaned(spark, base_dir), T.pool_members(spark, base_dir))


def audience_attendance_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    return countdown.audience_attendance_rate(cleaned(spark, base_dir), T.pool_members(spark, base_dir))


def daily_pool_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.daily_pool_registrations(cleaned(spark, base_dir), T.event_calendar(spark, base_dir),
                                           T.pool_members(spark, base_dir))


def daily_pool_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return daily_pool_series(spark, base_dir)


def event_daily_series(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.event_daily_series(cleaned(spark, base_dir))


def countdown_holdout_split(spark: SparkSession, base_dir: str) -> DataFrame:
    return series.countdown_holdout_split(daily_pool_series(spark, base_dir))


def validated_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.validate_prediction_requests(T.read_table(spark, base_dir, T.PREDICTION_REQUESTS),
                                                 T.pool_members(spark, base_dir))


def validate_prediction_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return validated_requests(spark, base_dir)


def forecast_horizon(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.forecast_horizon(validated_requests(spark, base_dir))


def request_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return planning.request_outcomes(T.read_table(spark, base_dir, T.PREDICTION_REQUESTS),
                                     validated_requests(spark, base_dir))


# Penalty used by the fixed-setting elastic-net query.
ENET_ALPHA = 1.0
ENET_RATIO = 0.5


def fit_ols_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.fit_ols(daily_training(spark, base_dir))


def cross_validate_ols(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.cross_validate_ols(daily_training(spark, base_dir))


def fit_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.fit_elastic_net(daily_training(spark, base_dir), ENET_ALPHA, ENET_RATIO)


def tune_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression.split_daily(daily_training(spark, base_dir), 1)
    return regression.tune_elastic_net(rows.filter("NOT is_test"))


def evaluate_elastic_net(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.evaluate_elastic_net(daily_training(spark, base_dir))


def holdout_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = regression.split_daily(daily_training(spark, base_dir), 0)
    return regression.holdout_predictions(rows, tree_predictions=trees.predict_holdout(rows))


def booking_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = validated_requests(spark, base_dir)
    models = regression.booking_models(daily_training(spark, base_dir))
    return planning.predict_totals(valid, models)


def predict_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return booking_totals(spark, base_dir)


def expected_attendees(spark: SparkSession, base_dir: str) -> DataFrame:
    rates = countdown.audience_attendance_rate(cleaned(spark, base_dir), T.pool_members(spark, base_dir))
    return planning.expected_attendees(booking_totals(spark, base_dir), rates)


def attendance_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return drivers.attendance_drivers(cleaned_once(spark, base_dir), T.event_calendar(spark, base_dir))


def attendance_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return segments.attendance_segments(cleaned_once(spark, base_dir), T.event_calendar(spark, base_dir))


def compare_attendance_models(spark: SparkSession, base_dir: str) -> DataFrame:
    return attendance_models.compare_attendance_models(cleaned_once(spark, base_dir), T.event_calendar(spark, base_dir))


def booking_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    return drivers.booking_drivers(daily_training(spark, base_dir), T.event_calendar(spark, base_dir))


#: The day from which open campaigns are looked at.
AS_OF = "2023-10-01"


def _known(spark: SparkSession, base_dir: str, as_of: str) -> DataFrame:
    """Cleaned registrations that had reached the store before a day, stored once."""
    raw = outlook.known_by(T.read_table(spark, base_dir, T.REGISTRATIONS), as_of)
    return stage_table(cleaning.clean_registrations(raw, T.event_calendar(spark, base_dir)), "known_registrations")


def forecast_open_campaigns(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return outlook.forecast_open_campaigns(_known(spark, base_dir, as_of), T.event_calendar(spark, base_dir),
                                           T.read_table(spark, base_dir, T.ADVERT_PLAN), as_of)


def campaign_outlook(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    known, calendar = _known(spark, base_dir, as_of), T.event_calendar(spark, base_dir)
    days = outlook.forecast_open_campaigns(known, calendar, T.read_table(spark, base_dir, T.ADVERT_PLAN), as_of)
    return outlook.campaign_outlook(materialize(days), known, calendar, as_of)


def advert_detection_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return outlook.advert_detection_check(materialize(countdown_weekly_counts(spark, base_dir)), T.event_calendar(spark, base_dir),
                                          T.read_table(spark, base_dir, T.ADVERT_PLAN))


def compare_imputations(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.compare_imputations(cleaned_once(spark, base_dir))


def export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return T.read_table(spark, base_dir, T.EXPORT_LINES)


def resolve_export_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.resolve_export_headers(export_lines(spark, base_dir))


def ingest_registration_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.ingest_registration_exports(export_lines(spark, base_dir))


def quarantine_export_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.quarantine_export_lines(export_lines(spark, base_dir))


def upsert_registrations(spark: SparkSession, base_dir: str) -> DataFrame:
    return exports.upsert_registrations(T.read_table(spark, base_dir, T.REGISTRATIONS),
                                        export_lines(spark, base_dir))


def registration_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of each attendee's registration; the export files' rows are kept in a table that later batches add to."""
    path = fresh_folder(spark, "tables/registration-history")
    exports.add_history_batch(export_lines(spark, base_dir), path)
    return exports.registration_history(T.read_table(spark, base_dir, T.REGISTRATIONS), spark.read.parquet(path))


def event_standing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each event stands once all export files are merged into the stored registrations."""
    return exports.event_standing(T.read_table(spark, base_dir, T.REGISTRATIONS), export_lines(spark, base_dir),
                                  T.event_calendar(spark, base_dir))


def impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.impute_mode(cleaned(spark, base_dir))


def impute_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.impute_knn(cleaned_once(spark, base_dir))


def attendance_after_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.attendance_after_imputation(imputation.impute_knn(cleaned_once(spark, base_dir)))


def attendance_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.attendance_trend(cleaned_once(spark, base_dir))


def impute_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = cleaned_once(spark, base_dir)
    return imputation.impute_linear(clean, imputation.attendance_trend(clean))


def impute_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return imputation.impute_logistic(cleaned_once(spark, base_dir))


def classify_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.classify_tree(cleaned(spark, base_dir))


def attendance_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.attendance_class_report(cleaned(spark, base_dir))


def classify_logistic(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.classify_logistic(cleaned(spark, base_dir))


def classify_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.classify_forest(cleaned(spark, base_dir))


def evaluate_logistic_smote(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.evaluate_logistic_smote(cleaned(spark, base_dir))


def evaluate_knn(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.evaluate_knn(cleaned(spark, base_dir))


def knn_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.knn_sweep(cleaned(spark, base_dir))


def smote_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.smote_balance(cleaned(spark, base_dir))


def evaluate_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    return classify.evaluate_mode(cleaned(spark, base_dir))


def _run_stream(spark: SparkSession, base_dir: str, name: str) -> dict[str, str]:
    """Stream the stored registrations through the merge into fresh folders."""
    folders = streams.stream_folders(spark, name)
    streams.run_registration_stream(spark, f"{base_dir.rstrip('/')}/{T.REGISTRATIONS}.parquet",
                                    folders["table"], folders["increments"], folders["checkpoint"])
    return folders


def stream_registrations_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.deduplicated(spark, _run_stream(spark, base_dir, "registrations")["table"])


def stream_daily_bookings(spark: SparkSession, base_dir: str) -> DataFrame:
    return streams.daily_bookings(spark, _run_stream(spark, base_dir, "daily-bookings")["increments"])


def _backtest(spark: SparkSession, base_dir: str, models) -> DataFrame:
    return forecast.backtest(countdown_holdout_split(spark, base_dir), models)


def forecast_holt_winters(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecasts(_backtest(spark, base_dir, ["holt_winters"]), "holt_winters")


def select_arima_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.orders(_backtest(spark, base_dir, ["arima"]), "arima")


def forecast_arima(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecasts(_backtest(spark, base_dir, ["arima"]), "arima")


def select_seasonal_order(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.orders(_backtest(spark, base_dir, ["sarimax"]), "sarimax")


def forecast_sarimax(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.forecasts(_backtest(spark, base_dir, ["sarimax"]), "sarimax")


def forecast_vs_actual(spark: SparkSession, base_dir: str) -> DataFrame:
    return _backtest(spark, base_dir, forecast.MODELS).drop("spec", "criterion")


def compare_forecasters(spark: SparkSession, base_dir: str) -> DataFrame:
    return forecast.compare(_backtest(spark, base_dir, forecast.MODELS))


def indexed_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return regression.with_day_index(daily_training(spark, base_dir))


def fit_regression_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return trees.fit_regression_tree(indexed_days(spark, base_dir))


def tune_regression_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return trees.tune_regression_tree(indexed_days(spark, base_dir))


def cross_validate_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = indexed_days(spark, base_dir)
    return trees.cross_validate_tree(rows, materialize(trees.tune_regression_tree(rows)))


def weighted_attendance(spark: SparkSession, base_dir: str) -> DataFrame:
    valid = validated_requests(spark, base_dir)
    models = regression.booking_models(daily_training(spark, base_dir))
    labelled = (countdown.pooled_registrations(cleaned(spark, base_dir), T.pool_members(spark, base_dir))
                .filter("lead_days IS NOT NULL")
                .withColumn("y", classify.N.label_code("attended")).filter("y IS NOT NULL"))
    attendance = (imputation.fit_logistic(labelled, "pool_id", "lead_days", "y")
                  .withColumn("pool_id", F.col("grp").cast("int")).drop("grp"))
    # Dealt out by request before each becomes many days, so the days stay where they are made.
    horizon = planning.forecast_horizon(spread_groups(valid, "request_id"))
    return planning.weighted_attendance(horizon, valid, models, attendance)
