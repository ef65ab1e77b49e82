"""Codes of text columns: order, round trip and odd values."""

import pytest

from turnout.operators import encoding


def test_codes_follow_code_points_and_decode(spark, scratch_dir):
    # Made-up values with case, spaces, two forms of one letter, and characters beyond 16 bits.
    values = ["b", "B", " b", "", None, "é", "é", "\U0001F600", "�", "10", "9", "null", "-1"]
    rows = [(values[i % len(values)], i, f"k{i % 40:02}", None) for i in range(400)]
    table = spark.createDataFrame(rows, "value string, code int, column_name string, none string").repartition(5)
    columns = encoding.text_columns(table)
    codes = encoding.store_encoded(spark, table, f"{scratch_dir}/codes")
    found = {(r["column_name"], r["value"]): (r["code"], r["rows"]) for r in codes.collect()}
    want = {("value", v): (i, sum(r[0] == v for r in rows)) for i, v in enumerate(sorted(v for v in values if v is not None))}
    want |= {("column_name", f"k{i:02}"): (i, 10) for i in range(40)} | {("value", None): (-1, sum(r[0] is None for r in rows)), ("none", None): (-1, 400)}
    assert found == want
    coded = spark.read.parquet(f"{scratch_dir}/codes/coded")
    assert dict(coded.dtypes)["value"] == "bigint" and coded.filter("none = -1").count() == 400
    back = encoding.decode(coded, codes, columns)
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0


def test_a_dictionary_that_loses_values_is_refused(spark, scratch_dir, monkeypatch):
    table = spark.createDataFrame([("a",), ("b",)], "t string")
    real = encoding.category_codes
    monkeypatch.setattr(encoding, "category_codes", lambda *a: real(*a).filter("value <> 'b'"))
    with pytest.raises(ValueError):
        encoding.store_encoded(spark, table, f"{scratch_dir}/codes")


def test_columns_with_many_values_are_joined_while_the_others_are_codes(spark):
    """Joins of large dictionaries shuffle the table, so it should hold as little text as it can by then."""
    table = spark.createDataFrame([(f"long{i}", "few") for i in range(9)], "many string, few string")
    codes = encoding.category_codes(table).cache()
    joins = lambda df: [part.split("#")[0] for part in df._jdf.queryExecution().optimizedPlan().toString().split("Join LeftOuter, (")[1:]]
    coded = encoding.encode(table, codes, ["many", "few"])
    # The outermost join comes first in a plan.
    assert joins(coded) == ["many", "few"]
    assert encoding.decode(coded, codes, ["many", "few"]).exceptAll(table).count() == 0
