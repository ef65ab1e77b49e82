"""Registration stream: restarts, replays and late copies give the batch answer."""

import os

import pandas as pd

from turnout.functions.dates import parse_booking_date
from turnout.operators.cleaning import dedupe_registrations
from turnout.streaming import registrations as S
from tests.conftest import table_dir


def land(frames, folder, start):
    os.makedirs(folder, exist_ok=True)
    for i, f in enumerate(frames):
        f.to_parquet(os.path.join(folder, f"part-{start + i:04d}.parquet"), index=False)


def expected(spark, pdf):
    raw = spark.createDataFrame(pdf, S.REGISTRATION_SCHEMA)
    dedup = dedupe_registrations(raw).select(*S.DEDUP_COLUMNS)
    daily = (dedup.select("event_id", parse_booking_date("created_date").alias("created_date"))
             .filter("created_date IS NOT NULL").groupBy("event_id", "created_date").count()
             .withColumnRenamed("count", "bookings"))
    return sorted(map(tuple, dedup.collect())), sorted(map(tuple, daily.collect()))


def test_stream_restart_replay_and_late_copies(spark, scratch_dir):
    pdf = pd.read_parquet(os.path.join(table_dir("odd"), "registrations.parquet")).sort_values("ingested_at")
    # Copies of early rows under new row ids, arriving in the last file.
    late = pdf.head(40).copy()
    late["row_id"] = late["row_id"] + 10_000_000
    # A copy with a lower row_id than its stored twin, arriving late.
    lower = pdf.iloc[[5]].copy()
    lower["row_id"] = -1
    parts = [pdf.iloc[i * len(pdf) // 6:(i + 1) * len(pdf) // 6] for i in range(6)]
    landing = os.path.join(scratch_dir, "landing")
    folders = {k: os.path.join(scratch_dir, k) for k in ("table", "increments", "checkpoint")}

    land(parts[:3], landing, 0)
    S.run_registration_stream(spark, landing, folders["table"], folders["increments"], folders["checkpoint"], 1)
    land(parts[3:], landing, 3)
    land([late, lower], landing, 6)
    S.run_registration_stream(spark, landing, folders["table"], folders["increments"], folders["checkpoint"], 1)

    want_rows, want_daily = expected(spark, pd.concat([pdf, late, lower]))
    got_rows = sorted(map(tuple, S.deduplicated(spark, folders["table"]).collect()))
    got_daily = sorted(map(tuple, S.daily_bookings(spark, folders["increments"]).collect()))
    assert got_rows == want_rows
    assert got_daily == want_daily

    # Forget the last commit, as after a crash between writing and committing: the replay changes nothing.
    commits = os.path.join(folders["checkpoint"], "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    S.run_registration_stream(spark, landing, folders["table"], folders["increments"], folders["checkpoint"], 1)
    assert sorted(map(tuple, S.deduplicated(spark, folders["table"]).collect())) == want_rows
    assert sorted(map(tuple, S.daily_bookings(spark, folders["increments"]).collect())) == want_daily
