"""Batch jobs write what their queries return, partitioned as documented, and repeat cleanly."""

import glob
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from turnout.operators import imputation
from turnout.operators.exports import read_registration_table
from turnout.plans import jobs
from turnout.plans import queries as Q
from tests.conftest import table_dir

FOLDERS = ["sf0.001", "odd"]


def fresh_out():
    return tempfile.mkdtemp(prefix="turnout-jobs-")


def summary_rows(summary):
    return {r["output"]: r["rows"] for r in summary.collect()}


def same_rows(left, right, cols):
    a = left.select(*cols).toPandas().sort_values(cols[0]).reset_index(drop=True)
    b = right.select(*cols).toPandas().sort_values(cols[0]).reset_index(drop=True)
    pd.testing.assert_frame_equal(a, b, check_dtype=False)


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_registrations_job(spark, folder):
    base, out = table_dir(folder), fresh_out()
    counts = summary_rows(jobs.clean_registrations(spark, base, out))
    written = spark.read.parquet(os.path.join(out, "clean_registrations"))
    same_rows(written, Q.clean_registrations(spark, base), ["row_id", "event_id", "attended", "lead_days"])
    events = {r[0] for r in Q.clean_registrations(spark, base).select("event_id").distinct().collect()}
    folders = {os.path.basename(p).split("=", 1)[1]
               for p in glob.glob(os.path.join(out, "clean_registrations", "event_id=*"))}
    assert folders == {"__HIVE_DEFAULT_PARTITION__" if e is None else e for e in events}
    raw = pd.read_parquet(os.path.join(base, "registrations.parquet"))
    distinct = len(raw.drop(columns=["row_id"]).drop_duplicates())
    report = spark.read.parquet(os.path.join(out, "dropped_copies")).first()
    assert (report["raw_rows"], report["distinct_rows"], report["dropped_copies"]) == \
        (len(raw), distinct, len(raw) - distinct)
    assert counts["clean_registrations"] == distinct


def test_weekly_report_and_training_table_jobs(spark):
    base, out = table_dir("sf0.001"), fresh_out()
    jobs.weekly_activity_report(spark, base, out)
    jobs.daily_training_table(spark, base, out)
    weekly = spark.read.parquet(os.path.join(out, "weekly_activity_report"))
    same_rows(weekly.withColumn("k", F.concat_ws("|", "event_id", "week_no")),
              Q.weekly_activity_report(spark, base).withColumn("k", F.concat_ws("|", "event_id", "week_no")),
              ["k", "bookings", "report_spike", "threshold"])
    daily = spark.read.parquet(os.path.join(out, "daily_training_table"))
    expected = Q.daily_training_table(spark, base)
    key = F.concat_ws("|", "pool_id", "event_id", "days_to_event")
    same_rows(daily.withColumn("k", key), expected.withColumn("k", key), ["k", "bookings", "ad"])
    assert glob.glob(os.path.join(out, "daily_training_table", "pool_id=*"))


@pytest.mark.parametrize("folder", FOLDERS)
def test_completed_label_csv_jobs(spark, folder):
    base, out = table_dir(folder), fresh_out()
    for name, query in (("impute_mode", Q.impute_mode), ("impute_knn", Q.impute_knn)):
        getattr(jobs, name)(spark, base, out)
        path = os.path.join(out, name)
        assert glob.glob(os.path.join(path, "event_id=*", "*.csv"))
        first_file = sorted(glob.glob(os.path.join(path, "event_id=*", "*.csv")))[0]
        with open(first_file) as fh:
            assert fh.readline().strip().split(",")[0] == "row_id"
        written = spark.read.option("header", True).csv(path).withColumn("row_id", F.col("row_id").cast("long"))
        same_rows(written, query(spark, base), ["row_id", "attended"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_logistic_completion_job(spark, folder):
    base, out = table_dir(folder), fresh_out()
    jobs.impute_logistic(spark, base, out)
    written = (spark.read.option("header", True).csv(os.path.join(out, "impute_logistic"))
               .withColumn("row_id", F.col("row_id").cast("long")).toPandas().set_index("row_id"))
    clean = Q.clean_registrations(spark, base).toPandas().set_index("row_id")
    assert set(written.index) == set(clean.index)
    observed = clean["attended"].notna()
    assert (written.loc[clean.index[observed], "attended"] == clean.loc[observed, "attended"]).all()
    filled = imputation.impute_logistic(Q.cleaned(spark, base)).toPandas().set_index("row_id")
    got = written.loc[filled.index, "attended"].where(lambda s: s.notna(), None)
    assert list(got) == list(filled["attended"].where(filled["attended"].notna(), None))


def test_request_validation_job(spark):
    base, out = table_dir("sf0.001"), fresh_out()
    jobs.validate_prediction_requests(spark, base, out)
    valid = spark.read.parquet(os.path.join(out, "valid_requests")).toPandas()
    rejected = spark.read.parquet(os.path.join(out, "rejected_requests")).toPandas()
    checked = Q.validate_prediction_requests(spark, base).toPandas()
    assert set(valid["request_id"]) == set(checked.loc[checked["reason"] == "ok", "request_id"])
    assert set(rejected["request_id"]) == set(checked.loc[checked["reason"] != "ok", "request_id"])
    assert (rejected["reason"] != "ok").all()
    assert "reason" not in valid.columns


def test_upsert_job_repeats_without_change(spark):
    base, out = table_dir("sf0.001"), fresh_out()
    jobs.upsert_registrations(spark, base, out)
    table = os.path.join(out, "registration_table")
    stored = read_registration_table(spark, table).select("event_id", "attendee_ref")
    assert stored.count() == stored.distinct().count()
    again = summary_rows(jobs.upsert_registrations(spark, base, out).withColumnRenamed("fate", "output")
                         .withColumnRenamed("records", "rows"))
    assert again["inserted"] == 0 and again["updated"] == 0
    assert again["unchanged"] == stored.count()


def test_ingest_job(spark):
    base, out = table_dir("odd"), fresh_out()
    counts = summary_rows(jobs.ingest_registration_exports(spark, base, out))
    again = summary_rows(jobs.ingest_registration_exports(spark, base, out))
    assert counts == again
    assert counts["ingested_registrations"] == Q.ingest_registration_exports(spark, base).count()
    assert counts["quarantined_lines"] == Q.quarantine_export_lines(spark, base).count()


def test_report_job_writes_query_result(spark):
    base, out = table_dir("sf0.001"), fresh_out()
    for name in ("cross_validate_ols", "registration_quality_report"):
        jobs.JOBS[name](spark, base, out)
        jobs.JOBS[name](spark, base, out)
        path = os.path.join(out, name)
        written = spark.read.option("header", True).option("inferSchema", True).csv(path)
        expected = getattr(Q, name)(spark, base)
        assert written.columns == expected.columns
        assert written.count() == expected.count()
