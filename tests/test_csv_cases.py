"""Validation and quarantine of landed CSV lines; every line lands in exactly one place."""

import datetime as dt

from pyspark.sql import functions as F

from tillsight.sources import csv_lines
from tillsight.schema import CSV_HEADER

# Made-up till lines for the test, one per validation rule.
LINES = [
    CSV_HEADER,
    "2024-04-05 14:00:00,Central,7,10000000,Talvi Tillbury,Cookie,1.25",
    "2024-04-05 14:00,Central,,10000000,\"Tillbury, Talvi\",Cookie,",
    "2024-04-05 14:00, Central ,7,10000000,NA,Cookie,1.25\r",
    "",
    "2024-04-05T14:00:00,Central,7,10000000,T,Cookie,1.25",
    "2024-02-30 14:00:00,Central,7,10000000,T,Cookie,1.25",
    "2024-04-05 24:00,Central,7,10000000,T,Cookie,1.25",
    "2024-04-05 14:00,Central,3.0,10000000,T,Cookie,1.25",
    "2024-04-05 14:00,Central,7,NA,T,Cookie,1.25",
    "2024-04-05 14:00,Central,7,1,T,Cookie,$1.25",
    "2024-04-05 14:00,Central,7,1,T,Cookie, 1.25",
    "2024-04-05 14:00,Central,7,1,T,Cookie",
    "2024-04-05 14:00,Central,7,1,T,Cookie,1.25,extra",
    "04/05/2024 14:00,Central,7,1,T,Cookie,1.25",
    "\r",
]


def _rows(spark):
    return spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(LINES)],
                                 "file_name STRING, line_no BIGINT, line STRING")


def test_valid_lines_are_typed_as_written(spark):
    got = {r.line_no: r for r in csv_lines.ingest_pos_csv(_rows(spark)).collect()}
    assert sorted(got) == [2, 3, 4]
    assert got[2].ts == dt.datetime(2024, 4, 5, 14) and got[2].price == 1.25 and got[2].item_id == 7
    assert got[3].item_id is None and got[3].price is None and got[3].employee_name == "Tillbury, Talvi"
    assert got[4].location == " Central " and got[4].employee_name == "NA"


def test_first_failing_reason(spark):
    got = {r.line_no: r.reason for r in csv_lines.pos_csv_quarantine(_rows(spark)).collect()}
    assert got == {6: "bad_timestamp", 7: "bad_timestamp", 8: "bad_timestamp", 9: "bad_item_id",
                   10: "bad_employee_id", 11: "bad_price", 12: "bad_price", 13: "field_count",
                   14: "field_count", 15: "bad_timestamp"}


def test_every_line_lands_once(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/odd/pos_csv_rows.parquet")
    classified = csv_lines.classify_lines(rows)
    counts = {r.status: r["count"] for r in classified.groupBy("status").count().collect()}
    assert sum(counts.values()) == rows.count()
    assert csv_lines.ingest_pos_csv(rows).count() == counts["valid"]
    assert csv_lines.pos_csv_quarantine(rows).count() == counts["invalid"]
    skipped = classified.where(F.col("status") == "skipped")
    assert skipped.where(~F.regexp_replace("line", "\r\\z", "").isin("", CSV_HEADER)).count() == 0


def test_each_line_is_split_once_whatever_is_filtered(spark):
    rows = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(LINES)],
                                 "file_name string, line_no bigint, line string")
    for df in (csv_lines.ingest_pos_csv(rows), csv_lines.pos_csv_quarantine(rows)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("regexp_extract_all") == 1, plan


def test_long_quoted_fields_and_two_carriage_returns(spark):
    # Made-up till lines: very long quoted names, and a line with a carriage return too many.
    start = "2024-01-01 10:00:00,Central,1,7,"
    texts = [f'{start}"{"x" * 200_000}",Burger,1.25', f'{start}"{chr(34) * 100_000}",Burger,1.25', f"{start}Ann,Burger,1.25\r\r"]
    rows = spark.createDataFrame([("f.csv", i + 2, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    got = [(r.status, r.reason) for r in csv_lines.classify_lines(rows).orderBy("line_no").collect()]
    assert got == [("valid", None), ("valid", None), ("invalid", "bad_price")]
