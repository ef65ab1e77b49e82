"""Export parsing, quarantine, header resolution and upsert against a plain-Python parser."""

import csv
import datetime
import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from turnout.operators import exports
from turnout.plans import queries as Q
from tests.conftest import table_dir

FOLDERS = ["sf0.001", "odd"]


def parse_date(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", text):
        d, m, y = (int(x) for x in text.split("/"))
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        y, m, d = (int(x) for x in text.split("-"))
    else:
        return None
    try:
        return datetime.date(y, m, d)
    except ValueError:
        return None


def split(line):
    return next(csv.reader([line]))


def first(names, pred):
    for i, n in enumerate(names):
        if pred(n):
            return i + 1
    return None


def brute_force(lines: pd.DataFrame):
    """Headers, ingested rows and quarantined lines computed file by file."""
    heads, rows, bad = [], [], []
    for fname, f in lines.groupby("file_name"):
        by_no = dict(zip(f["line_no"], f["line"]))
        title = by_no.get(1)
        header = by_no.get(2)
        names = split(header) if header is not None else []
        event = split(title)[0] if title is not None else None
        bpos = first(names, lambda n: "book" in n.lower() and "ref" in n.lower())
        dpos = first(names, lambda n: "date" in n.lower())
        rpos = first(names, lambda n: n.strip().lower() == "reference")
        spos = first(names, lambda n: n.strip().lower() == "attendee status")
        apos = first(names, lambda n: n.strip().lower() == "attended")
        data = 0
        for no in sorted(k for k in by_no if k > 2):
            fields = split(by_no[no])
            if all(x == "" for x in fields):
                continue
            data += 1

            def get(p):
                if p is None or p > len(fields):
                    return None
                return fields[p - 1] if fields[p - 1] != "" else None
            if header is None or len(fields) != len(names):
                reason = "field_count"
            elif get(rpos) is None:
                reason = "no_reference"
            elif get(dpos) is not None and parse_date(get(dpos)) is None:
                reason = "bad_date"
            else:
                reason = None
            if reason:
                bad.append((fname, no, by_no[no], reason))
            if reason in (None, "bad_date"):
                st, at = get(spos), get(apos)
                rows.append((fname, no, event, get(bpos), parse_date(get(dpos)), get(rpos),
                             st.strip() if st is not None else None, at.strip() if at is not None else None))
        heads.append((fname, event, header, names[bpos - 1] if bpos else None, bpos,
                      names[dpos - 1] if dpos else None, dpos, data))
    return heads, rows, bad


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return table_dir(request.param)


def expected(folder):
    lines = pd.read_parquet(os.path.join(folder, "export_lines.parquet"))
    return brute_force(lines)


def test_headers_match_brute_force(spark, folder):
    heads, _, _ = expected(folder)
    got = Q.resolve_export_headers(spark, folder)
    assert as_set(got) == sorted(heads, key=repr)


def test_ingest_matches_brute_force(spark, folder):
    _, rows, _ = expected(folder)
    got = Q.ingest_registration_exports(spark, folder)
    assert got.columns == exports.INGEST_COLUMNS
    assert as_set(got) == sorted(rows, key=repr)


def test_quarantine_matches_brute_force(spark, folder):
    _, _, bad = expected(folder)
    got = Q.quarantine_export_lines(spark, folder)
    assert as_set(got) == sorted(bad, key=repr)


def odd_lines(spark):
    # Made-up export file for the test: quoting, empty lines, truncation, bad values.
    rows = [
        ("export_EV1_20200101T0000_000.csv", 1, "EV1,,,,"),
        ("export_EV1_20200101T0000_000.csv", 2, "Booking Ref,Date Created,Reference,Attendee Status,Attended"),
        ("export_EV1_20200101T0000_000.csv", 3, '"G, ""Big"" Group",1/2/2020,A1, Attending ,Yes'),
        ("export_EV1_20200101T0000_000.csv", 4, "B2,31/02/2020,A2,Cancelled,"),
        ("export_EV1_20200101T0000_000.csv", 5, "B3,2020-02-03,,Attending,No"),
        ("export_EV1_20200101T0000_000.csv", 6, "B4,03/02/2020"),
        ("export_EV1_20200101T0000_000.csv", 7, ",,,,"),
        ("export_EV1_20200101T0000_000.csv", 8, '"unterminated, 3/2/2020,A5,Attending,'),
        ("export_EV1_20200101T0000_000.csv", 9, "B6,,A6,,"),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_odd_lines(spark):
    lines = odd_lines(spark)
    heads, rows, bad = brute_force(lines.toPandas())
    assert as_set(exports.ingest_registration_exports(lines)) == sorted(rows, key=repr)
    assert as_set(exports.quarantine_export_lines(lines)) == sorted(bad, key=repr)
    assert as_set(exports.resolve_export_headers(lines)) == sorted(heads, key=repr)
    got = {r["line_no"]: r for r in exports.ingest_registration_exports(lines).collect()}
    assert got[3]["booking_ref"] == 'G, "Big" Group' and got[3]["attendee_status"] == "Attending"
    assert got[4]["created_date"] is None
    assert {r["line_no"]: r["reason"] for r in exports.quarantine_export_lines(lines).collect()} == {
        4: "bad_date", 5: "no_reference", 6: "field_count", 8: "field_count"}


def brute_upsert(regs: pd.DataFrame, rows):
    values = ["event_id", "booking_ref", "created_date", "attendee_ref", "attendee_status", "attended", "ingested_at"]
    d = regs.groupby(values, dropna=False, as_index=False)["row_id"].min()
    d = d.sort_values(["ingested_at", "row_id"])
    out = {}
    for r in d.itertuples(index=False):
        out[(r.event_id, r.attendee_ref)] = (none(r.booking_ref), parse_date(none(r.created_date)),
                                             none(r.attendee_status), none(r.attended), "base")
    stamp = [(re.search(r"_([0-9]{8}T[0-9]{4})_", f).group(1), f, no, ev, b, c, a, s, t)
             for f, no, ev, b, c, a, s, t in rows if a is not None]
    for _, f, _, ev, b, c, a, s, t in sorted(stamp):
        out[(ev, a)] = (b, c, s, t, f)
    return sorted(((k[0], k[1], *v) for k, v in out.items()), key=repr)


def none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def test_upsert_matches_brute_force(spark, folder):
    _, rows, _ = expected(folder)
    regs = pd.read_parquet(os.path.join(folder, "registrations.parquet"))
    got = Q.upsert_registrations(spark, folder)
    assert got.columns == exports.UPSERT_COLUMNS
    assert as_set(got) == brute_upsert(regs, rows)


def test_merge_in_place_is_repeatable(spark, scratch_dir):
    folder = table_dir("sf0.001")
    regs = spark.read.parquet(os.path.join(folder, "registrations.parquet"))
    lines = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
    table = os.path.join(scratch_dir, "registrations_table")
    exports.write_registration_table(regs, table)
    first_run = {r["fate"]: r["records"] for r in exports.merge_into_table(lines, table).collect()}
    assert first_run["inserted"] > 0 and first_run["updated"] > 0
    after_first = as_set(exports.read_registration_table(spark, table))
    assert after_first == as_set(exports.upsert_registrations(regs, lines))
    second_run = {r["fate"]: r["records"] for r in exports.merge_into_table(lines, table).collect()}
    assert second_run["inserted"] == 0 and second_run["updated"] == 0
    assert second_run["unchanged"] == len(after_first)
    assert as_set(exports.read_registration_table(spark, table)) == after_first


def test_write_ingested_is_repeatable(spark, scratch_dir):
    folder = table_dir("odd")
    lines = spark.read.parquet(os.path.join(folder, "export_lines.parquet"))
    table, quarantine = os.path.join(scratch_dir, "ingested"), os.path.join(scratch_dir, "quarantine")
    exports.write_ingested(lines, table, quarantine)
    once = as_set(spark.read.parquet(table).select(*exports.INGEST_COLUMNS))
    exports.write_ingested(lines, table, quarantine)
    assert as_set(spark.read.parquet(table).select(*exports.INGEST_COLUMNS)) == once
    assert len(once) == exports.ingest_registration_exports(lines).count()


def test_second_batch_of_an_event_keeps_the_first(spark, scratch_dir):
    lines = spark.read.parquet(os.path.join(table_dir("sf0.001"), "export_lines.parquet"))
    table, quarantine = os.path.join(scratch_dir, "ingested"), os.path.join(scratch_dir, "quarantine")
    early = lines.filter("hash(file_name) % 2 = 0")
    exports.write_ingested(early, table, quarantine)
    exports.write_ingested(lines.exceptAll(early), table, quarantine)
    assert (as_set(spark.read.parquet(table).select(*exports.INGEST_COLUMNS))
            == as_set(exports.ingest_registration_exports(lines)))
    assert spark.read.parquet(quarantine).count() == exports.quarantine_export_lines(lines).count()


def test_unpublished_version_is_ignored(spark, scratch_dir):
    folder = table_dir("sf0.001")
    table = os.path.join(scratch_dir, "table")
    exports.write_registration_table(spark.read.parquet(os.path.join(folder, "registrations.parquet")), table)
    before = as_set(exports.read_registration_table(spark, table))
    # A run that stopped between storing its rows and naming them in the manifest.
    exports.read_registration_table(spark, table).limit(5).write.partitionBy("event_id").parquet(f"{table}/rows/version=1")
    assert as_set(exports.read_registration_table(spark, table)) == before
    exports.merge_into_table(spark.read.parquet(os.path.join(folder, "export_lines.parquet")), table)
    assert len(as_set(exports.read_registration_table(spark, table))) >= len(before)


def test_event_standing_counts_every_event_once(spark):
    day = datetime.date(2024, 5, 1)
    regs = spark.createDataFrame(
        [(1, "A", "b1", "01/02/2024", "x", " attending", "Yes", datetime.datetime(2024, 2, 1)),
         (2, "A", "b1", "01/02/2024", "y", "Cancelled", None, datetime.datetime(2024, 2, 1)),
         (3, "Z", None, None, "x", "odd", "no", datetime.datetime(2024, 2, 1))],
        "row_id long, event_id string, booking_ref string, created_date string, attendee_ref string, "
        "attendee_status string, attended string, ingested_at timestamp")
    calendar = spark.createDataFrame([("A", "Alpha", day, 4), ("B", "Beta", day, None)],
                                     "event_id string, event_name string, event_date date, capacity long")
    none = spark.createDataFrame([], "file_name string, line_no int, line string")
    got = {r["event_id"]: tuple(r)[3:] for r in exports.event_standing(regs, none, calendar).collect()}
    assert got == {"A": (4, 2, 1, 1, 0, 1, 0, 0.25), "B": (None, 0, 0, 0, 0, 0, 0, None), "Z": (None, 1, 0, 0, 0, 0, 1, None)}


def test_history_keeps_earlier_batches(spark, scratch_dir):
    import datetime as dt
    # Made-up registrations: a copy, a change back to old values, and files that arrive in two batches.
    t = lambda day: dt.datetime(2024, 1, day)
    stored = spark.createDataFrame(
        [(1, "E", "B1", "1/2/2024", "A1", "Attending", None, t(1)), (2, "E", "B1", "1/2/2024", "A1", "Attending", None, t(1)),
         (3, "E", "B1", "01/02/2024", "A1", " attending ", "", t(2)), (4, "E", "", "1/2/2024", "A2", "Cancelled", None, t(1))],
        "row_id long, event_id string, booking_ref string, created_date string, attendee_ref string, attendee_status string, attended string, ingested_at timestamp")

    def batch(stamp, *rows):
        lines = ["E,,,,", "Booking Reference,Created Date,Reference,Attendee Status,Attended", *rows]
        return [(f"E_{stamp}_x.csv", i + 1, line) for i, line in enumerate(lines)]

    path, schema = f"{scratch_dir}/rows", "file_name string, line_no int, line string"
    late = batch("20240301T0900", "B1,01/02/2024,A1,Attending,", "B9,02/02/2024,A3,Attending,Yes")
    early = batch("20240201T0900", "B1,01/02/2024,A1,Cancelled,")
    for files in (late, early, early):
        exports.add_history_batch(spark.createDataFrame(files, schema), path)
    assert not [name for name in os.listdir(path) if os.path.isdir(os.path.join(path, name))]
    got = exports.registration_history(stored, spark.read.parquet(path)).orderBy("event_id", "attendee_ref", "version").collect()
    assert [(r.attendee_ref, r.version, r.attendee_status, r.source[:10], r.recorded_at, r.is_current) for r in got] == [
        ("A1", 1, "Attending", "base", t(1), False),
        ("A1", 2, "Cancelled", "E_20240201", dt.datetime(2024, 2, 1, 9), False),
        ("A1", 3, "Attending", "E_20240301", dt.datetime(2024, 3, 1, 9), True),
        ("A2", 1, "Cancelled", "base", t(1), True),
        ("A3", 1, "Attending", "E_20240301", dt.datetime(2024, 3, 1, 9), True)]
    assert got[3].booking_ref is None
    # The same file again, corrected: its earlier rows no longer count.
    exports.add_history_batch(spark.createDataFrame(batch("20240201T0900", "B1,01/02/2024,A1,Attending,"), schema), path)
    got = exports.registration_history(stored, spark.read.parquet(path)).filter("attendee_ref = 'A1'").collect()
    assert [(r.version, r.attendee_status, r.source) for r in got] == [(1, "Attending", "base")]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_current_versions_equal_the_merged_records(spark, folder):
    from turnout.functions.labels import normalise_label, normalise_status
    values = ["event_id", "attendee_ref", "booking_ref", "created_date", "attendee_status", "attended"]
    merged = (Q.upsert_registrations(spark, table_dir(folder)).withColumn("booking_ref", F.nullif("booking_ref", F.lit("")))
              .withColumn("attendee_status", normalise_status("attendee_status")).withColumn("attended", normalise_label("attended")))
    current = Q.registration_history(spark, table_dir(folder)).filter("is_current")
    left, right = current.select(values), merged.select(values)
    assert left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def test_completed_registrations_come_back_from_csv(spark, scratch_dir):
    from turnout.sources import headed_csv, sinks
    # Made-up texts with everything CSV gives a meaning to.
    texts = ['plain', 'a,b', 'say "hi"', 'back\\slash', 'end\\', 'two\nlines', 'win\r\nlines', 'lone\rreturn', '  outer  ', '"', '\\"', '', None, '#x', '\t']
    rows = [(i, ("E 1", "2021", "a/b=c")[i % 3], texts[i % len(texts)], "05/01/2024", f"A{i}") for i in range(300)]
    df = spark.createDataFrame(rows, "row_id long, event_id string, booking_ref string, created_date string, attendee_ref string")
    df = df.selectExpr("*", "'Attending' attendee_status", "if(row_id % 2 = 0, 'Yes', null) attended").repartition(5)
    sinks.write_csv_partitioned(df, f"{scratch_dir}/r", "event_id", ["row_id"], headed_csv.COMPLETED_COLUMNS)
    sinks.write_csv(spark.createDataFrame([("E 1", "15/01/2024"), ("2021", "01/01/2024")], "event_id string, event_date string"), f"{scratch_dir}/c")
    got = {(r.event_id, r.file_row): r for r in headed_csv.completed_registrations(spark, f"{scratch_dir}/r", f"{scratch_dir}/c").collect()}
    assert len(got) == 300
    for i, event, text, _, ref in rows:
        r = got[event, i // 3]
        assert (r.attendee_ref, r.booking_ref, r.attended) == (ref, text or None, "Yes" if i % 2 == 0 else None)
        assert r.lead_days == {"E 1": 10, "2021": -4}.get(event)


def test_event_ids_stay_text_through_merges(spark, scratch_dir):
    """Ids that look like numbers or dates, and an empty one, come back as written."""
    ids = ["007", "7", "1e3", "2020-01-02", "", "EV 1"]
    raw = spark.createDataFrame([(i, e, "B1", "01/02/2020", f"A{i}", "Attending", None, None) for i, e in enumerate(ids)],
                                "row_id long, event_id string, booking_ref string, created_date string, attendee_ref string, "
                                "attendee_status string, attended string, ingested_at timestamp")
    table = os.path.join(scratch_dir, "table")
    exports.write_registration_table(raw, table)

    def file(event, stamp, ref):
        text = [f"{event},,,,", "Booking Ref,Created Date,Reference,Attendee Status,Attended", f"B9,2020-01-05,{ref},Cancelled,"]
        return [(f"export_x_{stamp}_{ids.index(event)}.csv", i + 1, line) for i, line in enumerate(text)]

    batches = [[r for e in ids[:4] for r in file(e, "20200201T0000", "A0")], file("2020-01-02", "20200301T0000", "new") + file("007", "20200301T0000", "A0")]
    batches = [spark.createDataFrame(b, "file_name string, line_no int, line string") for b in batches]
    fates = [{r["fate"]: r["records"] for r in exports.merge_into_table(b, table).collect()} for b in (batches[0], batches[1], batches[1])]
    assert fates == [{"inserted": 3, "updated": 1, "unchanged": 5}, {"inserted": 1, "updated": 1, "unchanged": 8}, {"inserted": 0, "updated": 0, "unchanged": 10}]
    got = exports.read_registration_table(spark, table)
    assert dict(got.dtypes)["event_id"] == "string"
    assert sorted((r["event_id"], r["attendee_ref"]) for r in got.collect()) == sorted(
        [(e, f"A{i}") for i, e in enumerate(ids)] + [(e, "A0") for e in ids[1:4]] + [("2020-01-02", "new")])
    assert exports.unused_versions(spark, table) == []
    exports.merge_into_table(spark.createDataFrame([r for e in ("7", "1e3") for r in file(e, "20200401T0000", "later")], batches[0].schema), table)
    assert exports.unused_versions(spark, table) == [f"{table}/{part}/version=1" for part in ("manifest", "rows")]
    exports.write_ingested(batches[0], f"{scratch_dir}/in", f"{scratch_dir}/bad")
    assert {r["event_id"] for r in spark.read.parquet(f"{scratch_dir}/in").collect()} == set(ids[:4])


def test_partitioned_folders_are_read_with_given_types(spark, scratch_dir):
    from turnout.sources import sinks
    rows = spark.createDataFrame([("007", 1), ("2020-01-02", 2)], "event_id string, row_id long")
    sinks.write_partitioned(rows, f"{scratch_dir}/p", "event_id", ["row_id"])
    assert {tuple(r) for r in sinks.read_partitioned(spark, f"{scratch_dir}/p", rows.schema).select("event_id", "row_id").collect()} == {("007", 1), ("2020-01-02", 2)}


def test_files_name_their_dataset_and_carry_its_date(spark, scratch_dir):
    from turnout.sources import headed_csv, sinks
    ids = ["007", "a.b", "x/y: 50%", "é +b", "", "a=b?*[c]{d}", "plain", "%41", ".hid", "_u", "no date"]
    rows = [(i, ids[i % len(ids)], f"r{i}", "01/02/2023", "a", "", None, "03/02/2023" if i < len(ids) - 1 else None) for i in range(44)]
    df = spark.createDataFrame(rows, "row_id long, event_id string, booking_ref string, created_date string, attendee_ref string, "
                               f"attendee_status string, attended string, `{headed_csv.EVENT_DATE}` string").repartition(5)
    sinks.write_csv_files(df, f"{scratch_dir}/files", "event_id", ["row_id"])
    assert sum(f.endswith(".csv") for f in os.listdir(f"{scratch_dir}/files")) == len(ids)
    got = {(r["dataset"], r["file_row"]): (r["booking_ref"], r["attendee_status"], r["lead_days"]) for r in headed_csv.dated_exports(spark, f"{scratch_dir}/files").collect()}
    assert got == {(ids[i % len(ids)], i // len(ids)): (f"r{i}", None, None if i % len(ids) == len(ids) - 1 else 2) for i in range(44)}
