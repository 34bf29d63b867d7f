"""Loading sale lines: append doubles, overwrite replaces, load-once runs never duplicate a file."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, lines
from tillsight.schema import TRANSACTION_COLUMNS
from tillsight.sources import csv_lines, sale_tables


def test_create_append_overwrite(spark, tmp_path):
    df = lines(spark, [{"ts": at("10:00"), "location": "Central", "item_id": 1}, {"item": "Fry"}])
    with pytest.raises(ValueError):
        sale_tables.load_transactions(df, "unused")
    df = df.select(*TRANSACTION_COLUMNS)
    table = f"sale_lines_{uuid.uuid4().hex[:8]}"
    sale_tables.create_transactions_table(spark, table, str(tmp_path / table))
    sale_tables.create_transactions_table(spark, table, str(tmp_path / table))
    sale_tables.load_transactions(df, table)
    assert sale_tables.scan_table(spark, table).count() == 2
    sale_tables.load_transactions(df, table)
    assert sale_tables.scan_table(spark, table).count() == 4
    sale_tables.load_transactions(df, table, mode="overwrite")
    assert sale_tables.scan_table(spark, table).count() == 2


def _files(spark):
    day1, day2 = dt.datetime(2024, 3, 1, 9), dt.datetime(2024, 3, 2, 9)
    return lines(spark, [
        {"ts": at("08:00"), "source_file": "a", "ingested_at": day1},
        {"ts": at("08:00"), "source_file": "a", "ingested_at": day1},
        {"ts": at("08:00"), "source_file": "a", "ingested_at": day2},
        {"ts": at("09:00"), "source_file": "b", "ingested_at": day2},
    ])


def test_first_loads_keep_repeats_and_drop_reloads(spark):
    got = sorted((r.source_file, r.ingested_at.day) for r in sale_tables.first_loads(_files(spark)).collect())
    assert got == [("a", 1), ("a", 1), ("b", 2)]


def test_load_once_is_idempotent_and_skips_loaded_files(spark, tmp_path):
    path = str(tmp_path / "once")
    df = _files(spark)
    first = sale_tables.load_files_once(spark, df, path, "r1").count()
    again = sale_tables.load_files_once(spark, df, path, "r1").count()
    later = sale_tables.load_files_once(spark, df, path, "r2").count()
    assert first == again == later == 3


def test_a_load_reads_its_lines_twice(spark, tmp_path):
    """Once to list the new files, once to copy their rows. Lines without a file or an arrival time are not loaded."""
    path, seen = str(tmp_path / "once"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    odd = lines(spark, [{"source_file": None}, {"source_file": "c", "ingested_at": None}, {"source_file": "a", "ingested_at": None}])
    df = _files(spark).unionByName(odd)
    loaded = sale_tables.load_files_once(spark, df.mapInArrow(counted, df.schema), path, "r1")
    assert seen.value == 2 * df.count()
    assert sorted((r.source_file, r.ingested_at.day) for r in loaded.collect()) == [("a", 1), ("a", 1), ("b", 2)]
    ledger = spark.read.parquet(f"{path}/_loaded_files").select("source_file", "load_date", "n_rows", "run_id")
    assert sorted(map(tuple, ledger.collect())) == [("a", dt.date(2024, 3, 1), 2, "r1"), ("b", dt.date(2024, 3, 2), 1, "r1")]


def test_read_transactions_uses_declared_schema(spark, tmp_path):
    f = tmp_path / "till.csv"
    # Made-up till file for the test.
    f.write_text("DateTime,Location,ItemID,Transaction EmployeeID,Employee Name,Item,Price\n"
                 "2024-04-01 08:15:00,Central,1,7,E7,Burger,5.5\n2024-04-01 08:30,North,3,7,E7,Drink,\n")
    rows = csv_lines.read_transactions(spark, str(f)).collect()
    assert rows[0].ts == dt.datetime(2024, 4, 1, 8, 15) and rows[0].item_id == 1 and rows[1].price is None
    landed = csv_lines.read_landed_lines(spark, str(f)).collect()
    assert [r.line_no for r in landed] == [1, 2, 3] and landed[0].line.startswith("DateTime")


def test_a_run_restarted_after_another_loaded_its_files_adds_nothing(spark, tmp_path):
    df, path = lines(spark, [{"ts": at("09:00")}, {"ts": at("10:00")}]), str(tmp_path / "once")
    (sale_tables.first_loads(df).withColumn("run_id", F.lit("r1")).write.partitionBy("run_id").parquet(f"{path}/lines"))
    assert sale_tables.load_files_once(spark, df, path, "r2").count() == 2
    assert sale_tables.load_files_once(spark, df, path, "r1").count() == 2
    assert sale_tables.load_files_once(spark, df.limit(0), str(tmp_path / "empty"), "r1").count() == 0


@pytest.mark.parametrize("first, second", [("007", "7"), ("20240101", "retry-1"), ("2024-01-01", "1e3")])
def test_run_names_are_text(spark, tmp_path, first, second):
    path = str(tmp_path / "once")
    for run_id in (first, second, first):
        assert sale_tables.load_files_once(spark, _files(spark), path, run_id).count() == 3


def test_landed_lines_are_kept_by_status(spark, tmp_path):
    # Made-up till lines for the test: a header, a valid line and one with too few fields.
    rows = [("f", 1, csv_lines.CSV_HEADER), ("f", 2, "2024-04-01 08:15,Central,1,7,E7,Burger,5.5"), ("f", 3, "a,b")]
    classified = csv_lines.classify_lines(spark.createDataFrame(rows, "file_name STRING, line_no BIGINT, line STRING"))
    csv_lines.write_landing(classified, str(tmp_path / "landed"))
    landed = spark.read.schema(classified.schema).parquet(str(tmp_path / "landed"))
    assert [(r.line_no, r.item) for r in csv_lines.valid_sale_lines(landed).collect()] == [(2, "Burger")]
    assert [tuple(r) for r in csv_lines.quarantined_lines(landed).collect()] == [("f", 3, "a,b", "field_count")]
