"""Batch jobs: run a query over the stored tables and write its result.

Each job takes ``(spark, base_dir, out_dir)``, writes under ``out_dir`` and
returns a small summary DataFrame (one row per written output, counted back
from what was written).  Run one from the command line with::

    python -m turnout.plans.jobs clean_registrations /data/tables /data/out

Outputs are replaced on every run, so a repeated run leaves the same files;
the upsert job merges into its table in place and a repeat changes nothing.
"""

from __future__ import annotations

import argparse
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.operators import activity, cleaning, countdown, exports, imputation
from turnout.plans import queries as Q
from turnout.session import build_session, ensure_checkpoint_dir
from turnout.sources import sinks
from turnout.sources.export_files import read_export_files
from turnout.sources import tables as T
from turnout.streaming import registrations as streams


def _path(out_dir: str, name: str) -> str:
    return f"{out_dir.rstrip('/')}/{name}"


def _summary(spark: SparkSession, outputs: list[tuple[str, str, str]]) -> DataFrame:
    """One row per output: its name, folder and rows, read back from the written files."""
    rows = []
    for name, path, fmt in outputs:
        reader = spark.read.options(**sinks.TEXT_OPTIONS).option("multiLine", True) if fmt == "csv" else spark.read
        rows.append((name, path, reader.format(fmt).load(path).count()))
    return spark.createDataFrame(rows, "output string, path string, rows long")


def clean_registrations(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the cleaned registrations partitioned by event and report the copies dropped.

    Cleaning keeps one row per distinct registration, so the copies dropped
    are the raw rows minus the written rows; both counts come from parquet
    metadata, with no second pass over the raw table.
    """
    raw = T.read_table(spark, base_dir, T.REGISTRATIONS)
    clean_path = _path(out_dir, "clean_registrations")
    sinks.write_partitioned(cleaning.clean_registrations(raw, T.event_calendar(spark, base_dir)),
                            clean_path, "event_id", ["row_id"])
    raw_rows = raw.count()
    kept = spark.read.parquet(clean_path).count()
    report = spark.createDataFrame([(raw_rows, kept, raw_rows - kept)],
                                   "raw_rows long, distinct_rows long, dropped_copies long")
    report_path = _path(out_dir, "dropped_copies")
    report.coalesce(1).write.mode("overwrite").parquet(report_path)
    return _summary(spark, [("clean_registrations", clean_path, "parquet"),
                            ("dropped_copies", report_path, "parquet")])


def weekly_activity_report(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the weekly spike report, one folder per event."""
    path = _path(out_dir, "weekly_activity_report")
    sinks.write_partitioned(activity.weekly_activity_report(Q.cleaned(spark, base_dir)), path,
                            "event_id", ["week_no"])
    return _summary(spark, [("weekly_activity_report", path, "parquet")])


def daily_training_table(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the pooled daily countdown table the booking models train on, one folder per pool."""
    path = _path(out_dir, "daily_training_table")
    table = countdown.daily_training_table(countdown.countdown_daily_counts(Q.cleaned(spark, base_dir)),
                                           T.pool_members(spark, base_dir))
    sinks.write_partitioned(table, path, "pool_id", ["event_id", "days_to_event"])
    return _summary(spark, [("daily_training_table", path, "parquet")])


def _completed_csv(name: str, complete: Callable[[DataFrame], DataFrame]):
    def job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
        path = _path(out_dir, name)
        sinks.write_csv_partitioned(complete(Q.cleaned(spark, base_dir)), path, "event_id", ["row_id"])
        return _summary(spark, [(name, path, "csv")])
    job.__doc__ = f"Write every registration with its label completed ({name}) as headed CSV, one folder per event."
    return job


impute_mode = _completed_csv("impute_mode", imputation.impute_mode)
impute_knn = _completed_csv("impute_knn", imputation.impute_knn)


def impute_logistic(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every registration, observed labels kept and blanks filled by the logistic model, as headed CSV."""
    path = _path(out_dir, "impute_logistic")
    sinks.write_csv(imputation.complete_logistic(Q.cleaned(spark, base_dir)), path)
    return _summary(spark, [("impute_logistic", path, "csv")])


def validate_prediction_requests(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write valid requests with their parsed values and rejected ones with their reason, apart."""
    checked = Q.validated_requests(spark, base_dir)
    requests = T.read_table(spark, base_dir, T.PREDICTION_REQUESTS)
    valid_path, rejected_path = _path(out_dir, "valid_requests"), _path(out_dir, "rejected_requests")
    checked.filter(F.col("reason") == "ok").drop("reason").write.mode("overwrite").parquet(valid_path)
    (requests.join(checked.filter(F.col("reason") != "ok").select("request_id", "reason"), "request_id")
     .write.mode("overwrite").parquet(rejected_path))
    return _summary(spark, [("valid_requests", valid_path, "parquet"),
                            ("rejected_requests", rejected_path, "parquet")])


def ingest_registration_exports(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse the export lines into a registration table by event and quarantine the lines that fail."""
    table_path, quarantine_path = _path(out_dir, "ingested_registrations"), _path(out_dir, "quarantined_lines")
    exports.write_ingested(T.read_table(spark, base_dir, T.EXPORT_LINES), table_path, quarantine_path)
    return _summary(spark, [("ingested_registrations", table_path, "parquet"),
                            ("quarantined_lines", quarantine_path, "parquet")])


def ingest_export_files(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Parse a folder of raw export CSV files, as ``ingest_registration_exports`` does the stored lines.

    ``base_dir`` here is the folder of export files; files written beside them
    with ``_Imputed`` in the name are skipped.
    """
    table_path, quarantine_path = _path(out_dir, "ingested_registrations"), _path(out_dir, "quarantined_lines")
    exports.write_ingested(read_export_files(spark, base_dir, exclude="_Imputed"), table_path, quarantine_path)
    return _summary(spark, [("ingested_registrations", table_path, "parquet"),
                            ("quarantined_lines", quarantine_path, "parquet")])


def registration_history(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Add the export rows to those of earlier batches and write every version of each registration."""
    batches, path = _path(out_dir, "exported_rows"), _path(out_dir, "registration_history")
    exports.add_history_batch(T.read_table(spark, base_dir, T.EXPORT_LINES), batches)
    exports.registration_history(T.read_table(spark, base_dir, T.REGISTRATIONS),
                                 spark.read.parquet(batches)).write.mode("overwrite").parquet(path)
    return _summary(spark, [("registration_history", path, "parquet")])


def upsert_registrations(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Merge the export rows into the stored registration table in place; counts per fate.

    The first run stores the registration table under ``out_dir``; later runs
    merge into it, and a run over the same exports finds every record unchanged.
    """
    table_path = _path(out_dir, "registration_table")
    if not streams.path_exists(spark, table_path):
        exports.write_registration_table(T.read_table(spark, base_dir, T.REGISTRATIONS), table_path)
    return exports.merge_into_table(T.read_table(spark, base_dir, T.EXPORT_LINES), table_path)


def stream_registrations(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Run the registration stream over every stored file, resuming from its checkpoint.

    Keeps the deduplicated registration table and the per-day booking
    increments under ``out_dir``; a rerun reads only files it has not seen.
    """
    root = _path(out_dir, "registration_stream")
    table, increments = f"{root}/table", f"{root}/increments"
    streams.run_registration_stream(spark, f"{base_dir.rstrip('/')}/{T.REGISTRATIONS}.parquet",
                                    table, increments, f"{root}/checkpoint")
    # Stored copies that a lower row_id replaced don't count.
    replaced = spark.createDataFrame([("deduplicated_registrations", table, streams.deduplicated(spark, table).count())],
                                     "output string, path string, rows long")
    return replaced.unionByName(_summary(spark, [("daily_booking_increments", increments, "parquet")]))


def _report_csv(name: str, query: Callable[[SparkSession, str], DataFrame]):
    def job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
        path = _path(out_dir, name)
        sinks.write_csv(query(spark, base_dir), path)
        return _summary(spark, [(name, path, "csv")])
    job.__doc__ = f"Write the {name} result table as headed CSV, replacing the previous one."
    return job


# Metric, sweep, search and backtest tables written as reports.
REPORTS = {
    "registration_quality_report": Q.registration_quality_report,
    "evaluate_mode": Q.evaluate_mode,
    "evaluate_knn": Q.evaluate_knn,
    "knn_sweep": Q.knn_sweep,
    "evaluate_logistic_smote": Q.evaluate_logistic_smote,
    "attendance_trend": Q.attendance_trend,
    "classify_tree": Q.classify_tree,
    "classify_logistic": Q.classify_logistic,
    "classify_forest": Q.classify_forest,
    "attendance_class_report": Q.attendance_class_report,
    "cross_validate_ols": Q.cross_validate_ols,
    "evaluate_elastic_net": Q.evaluate_elastic_net,
    "tune_regression_tree": Q.tune_regression_tree,
    "cross_validate_tree": Q.cross_validate_tree,
    "holdout_predictions": Q.holdout_predictions,
    "forecast_vs_actual": Q.forecast_vs_actual,
    "compare_forecasters": Q.compare_forecasters,
    "predict_bookings": Q.predict_bookings,
    "expected_attendees": Q.expected_attendees,
}

JOBS: dict[str, Callable[[SparkSession, str, str], DataFrame]] = {
    "clean_registrations": clean_registrations,
    "weekly_activity_report": weekly_activity_report,
    "daily_training_table": daily_training_table,
    "impute_mode": impute_mode,
    "impute_knn": impute_knn,
    "impute_logistic": impute_logistic,
    "validate_prediction_requests": validate_prediction_requests,
    "ingest_registration_exports": ingest_registration_exports,
    "ingest_export_files": ingest_export_files,
    "registration_history": registration_history,
    "upsert_registrations": upsert_registrations,
    "stream_registrations": stream_registrations,
    **{name: _report_csv(name, query) for name, query in REPORTS.items()},
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one batch job over a folder of stored tables.")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding the stored parquet tables")
    parser.add_argument("out_dir", help="folder the job writes under (shared storage on a cluster)")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"turnout-{args.job}")
    ensure_checkpoint_dir(spark, os.path.join(args.out_dir, "_checkpoints"))
    JOBS[args.job](spark, args.base_dir, args.out_dir).show(truncate=False)


if __name__ == "__main__":
    main()
