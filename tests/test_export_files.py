"""Reading raw export files numbers every line as the stored line table does."""

import os
import tempfile

import pandas as pd
import pytest

from turnout.plans import jobs
from turnout.plans import queries as Q
from turnout.sources.export_files import read_export_files
from tests.conftest import table_dir


def write_files(lines: pd.DataFrame) -> str:
    """Write each file's lines, in line order, as a text file; return the folder."""
    folder = tempfile.mkdtemp(prefix="turnout-exports-")
    for name, f in lines.groupby("file_name"):
        with open(os.path.join(folder, name), "w", newline="") as fh:
            fh.write("\n".join(f.sort_values("line_no")["line"]) + "\n")
    return folder


def stored_lines(folder):
    return pd.read_parquet(os.path.join(table_dir(folder), "export_lines.parquet"))


def as_set(df):
    return set(map(tuple, df[["file_name", "line_no", "line"]].astype(object).itertuples(index=False)))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("split_bytes", ["128m", "64"])
def test_lines_match_stored_table(spark, folder, split_bytes):
    lines = stored_lines(folder).drop_duplicates(["file_name", "line_no"])
    path = write_files(lines)
    old_split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    old_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        got = read_export_files(spark, path).toPandas()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old_split)
        spark.conf.set("spark.sql.files.openCostInBytes", old_cost)
    assert len(got) == len(lines)
    assert as_set(got) == as_set(lines)


def test_excluded_files_are_skipped(spark):
    lines = stored_lines("sf0.001")
    path = write_files(lines)
    name = sorted(lines["file_name"].unique())[0]
    with open(os.path.join(path, name.replace(".csv", "_Imputed.csv")), "w") as fh:
        fh.write("not,an,export\n")
    got = read_export_files(spark, path, exclude="_Imputed").toPandas()
    assert as_set(got) == as_set(lines)


def test_folder_ingest_matches_stored_lines(spark):
    lines = stored_lines("odd").drop_duplicates(["file_name", "line_no"])
    out = tempfile.mkdtemp(prefix="turnout-jobs-")
    counts = {r["output"]: r["rows"] for r in jobs.ingest_export_files(spark, write_files(lines), out).collect()}
    assert counts["ingested_registrations"] == Q.ingest_registration_exports(spark, table_dir("odd")).count()
    assert counts["quarantined_lines"] == Q.quarantine_export_lines(spark, table_dir("odd")).count()
