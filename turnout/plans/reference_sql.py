"""Reference SQL (DuckDB dialect) for the queries whose result SQL can state.

Each entry runs over the stored tables registered as views under their names.
"""

from __future__ import annotations

from turnout.operators import activity, cleaning, countdown, encoding, imputation, outlook, planning, regression, series
from turnout.plans.queries import ENET_ALPHA, ENET_RATIO
from turnout.operators.cleaning import with_clean


def reference_sql() -> dict[str, str]:
    return {
        "impute_mode": with_clean(imputation.IMPUTE_MODE_SQL),
        "impute_knn": with_clean(imputation.IMPUTE_KNN_SQL),
        "attendance_after_imputation": with_clean(imputation.ATTENDANCE_AFTER_IMPUTATION_SQL),
        "attendance_trend": with_clean(imputation.ATTENDANCE_TREND_SQL),
        "impute_linear": with_clean(imputation.IMPUTE_LINEAR_SQL),
        "category_codes": encoding.CATEGORY_CODES_SQL,
        "clean_registrations": cleaning.CLEAN_REGISTRATIONS_SQL,
        "registration_quality_report": cleaning.REGISTRATION_QUALITY_REPORT_SQL,
        "weekly_activity_report": with_clean(activity.WEEKLY_ACTIVITY_REPORT_SQL),
        "series_bounds": with_clean(activity.SERIES_BOUNDS_SQL),
        "missing_label_counts": with_clean(activity.MISSING_LABEL_COUNTS_SQL),
        "label_histogram_by_lead": with_clean(activity.LABEL_HISTOGRAM_BY_LEAD_SQL),
        "daily_attendance_pct": with_clean(activity.DAILY_ATTENDANCE_PCT_SQL),
        "countdown_weekly_counts": with_clean(countdown.COUNTDOWN_WEEKLY_COUNTS_SQL),
        "countdown_daily_counts": with_clean(countdown.COUNTDOWN_DAILY_COUNTS_SQL),
        "advert_detection_check": with_clean(countdown.COUNTDOWN_DAILY_BASE_SQL + outlook.ADVERT_DETECTION_CHECK_SQL),
        "drop_spike_weeks": with_clean(countdown.DROP_SPIKE_WEEKS_SQL),
        "daily_training_table": with_clean(countdown.DAILY_TRAINING_TABLE_SQL),
        "booking_curve": with_clean(countdown.COUNTDOWN_DAILY_BASE_SQL + countdown.BOOKING_CURVE_SQL),
        "pooled_registrations": with_clean(countdown.POOLED_REGISTRATIONS_SQL),
        "audience_attendance_rate": with_clean(countdown.AUDIENCE_ATTENDANCE_RATE_SQL),
        "daily_pool_registrations": with_clean(series.DAILY_POOL_REGISTRATIONS_SQL),
        "countdown_holdout_split": with_clean(series.COUNTDOWN_HOLDOUT_SPLIT_SQL),
        "event_daily_series": with_clean(series.EVENT_DAILY_SERIES_SQL),
        "validate_prediction_requests": planning.VALIDATE_PREDICTION_REQUESTS_SQL,
        "forecast_horizon": planning.FORECAST_HORIZON_SQL,
        "request_outcomes": planning.REQUEST_OUTCOMES_SQL,
        "fit_ols_daily": with_clean(countdown.COUNTDOWN_DAILY_BASE_SQL + regression.FIT_OLS_DAILY_SQL),
        "cross_validate_ols": with_clean(countdown.COUNTDOWN_DAILY_BASE_SQL + regression.CROSS_VALIDATE_OLS_SQL),
        "fit_elastic_net": with_clean(countdown.COUNTDOWN_DAILY_BASE_SQL
                                      + regression.fit_elastic_net_sql(ENET_ALPHA, ENET_RATIO)),
    }
