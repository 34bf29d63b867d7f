"""Streams restarted part way give the same final tables as one batch over all the input."""

import datetime as dt

from pyspark.sql import functions as F

from tests.helpers import at, lines
from tillsight.operators import leaderboard
from tillsight.sources import csv_lines
from tillsight.streaming import batches, csv_stream, sale_streams, score_stream


def _sale_lines(spark):
    rows = []
    for k in range(40):
        ts = at("08:00") + dt.timedelta(minutes=15 * (k % 20), days=k // 20)
        late = k % 7 == 0
        rows.append({"ts": ts, "location": "Central" if k % 3 else "North", "employee_id": 1 + k % 2,
                     "item_id": 1 + k % 4, "ingested_at": ts + (dt.timedelta(hours=3) if late else dt.timedelta(minutes=2))})
    rows.append({"ts": at("12:00"), "location": "Central", "employee_id": 1, "item_id": 1,
                 "ingested_at": at("12:00") + dt.timedelta(hours=2)})
    rows.append({"ts": None, "location": "Central", "employee_id": 1, "item_id": 2})
    return lines(spark, rows)


def _land(df, folder, parts):
    df.repartition(parts).write.mode("append").parquet(folder)


def test_sale_streams_restart_without_loss_or_duplicates(spark, tmp_path):
    df = _sale_lines(spark)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    first, second = df.where(F.col("employee_id") == 1), df.where(F.col("employee_id") != 1)
    _land(first, landing, 2)
    sale_streams.start_sale_line_streams(spark, landing, out, f"{out}/_cp", max_files_per_batch=1).awaitTermination()
    _land(second, landing, 3)
    sale_streams.start_sale_line_streams(spark, landing, out, f"{out}/_cp", max_files_per_batch=1).awaitTermination()

    late = sale_streams.read_late_rows(spark, out)
    assert late.count() == df.where(F.col("ingested_at") > F.col("ts") + F.expr("INTERVAL 2 HOURS")).count()
    assert late.where(F.col("ts") == F.lit(at("12:00"))).count() == 0

    expected = sale_streams.hourly_partials(df).collect()
    assert sorted(map(tuple, sale_streams.read_hourly_counts(spark, out).collect())) == sorted(map(tuple, expected))

    assert sorted(map(tuple, sale_streams.read_sessions(spark, out).collect())) == \
        sorted(map(tuple, sale_streams.session_intervals(df).collect()))


def test_replayed_batch_rewrites_its_folder(spark, tmp_path):
    df = spark.createDataFrame([(1,), (2,)], "x INT")
    path = str(tmp_path / "t")
    batches.write_batch(df, path, 0)
    batches.write_batch(df, path, 0)
    batches.write_batch(df.limit(1), path, 1)
    assert batches.read_batches(spark, path, df.schema).count() == 3
    assert batches.read_batches(spark, str(tmp_path / "missing"), df.schema).count() == 0


def test_sessions_join_at_exactly_fifteen_minutes(spark):
    ts = [at("08:00"), at("08:15"), at("08:30:01"), at("23:50"), at("00:05", day=1)]
    df = lines(spark, [{"employee_id": 1, "ts": t} for t in ts])
    got = sorted((r.session_start, r.session_end, r.n_lines) for r in sale_streams.session_intervals(df).collect())
    assert got == [(at("08:00"), at("08:15"), 2), (at("08:30:01"), at("08:30:01"), 1),
                   (at("23:50"), at("00:05", day=1), 2)]


def test_score_upserts_ignore_older_reports(spark, tmp_path):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "W", "units", 5, "a", 3.0, t + dt.timedelta(hours=2)), (2, "W", "units", 5, "a", 9.0, t),
            (3, "W", "units", 6, "b", 1.0, t)]
    df = spark.createDataFrame(rows, score_stream.SCORE_SCHEMA)
    landing, out = str(tmp_path / "scores"), str(tmp_path / "current")
    df.where("score_id = 1").write.parquet(f"{landing}/a")
    q = score_stream.start_score_upserts(spark, f"{landing}/*", out, f"{out}/_cp")
    q.awaitTermination()
    df.where("score_id <> 1").write.parquet(f"{landing}/b")
    score_stream.start_score_upserts(spark, f"{landing}/*", out, f"{out}/_cp").awaitTermination()
    got = sorted(map(tuple, score_stream.read_current_scores(spark, out).collect()))
    assert got == sorted(map(tuple, leaderboard.latest_agent_scores(df).collect()))


def test_score_table_keeps_one_row_per_key_and_survives_replays(spark, tmp_path):
    t, out = dt.datetime(2024, 1, 1), str(tmp_path / "current")
    rows = [(1, "A", "units", 5, "a", 3.0, t), (2, "A", "units", 5, "a", 9.0, t + dt.timedelta(hours=1)),
            (3, "B", "units", 5, "a", 1.0, t), (4, None, "units", 7, "c", 2.0, t), (5, "A", "units", 6, "b", 4.0, t)]
    df = spark.createDataFrame(rows, score_stream.SCORE_SCHEMA)
    handle = score_stream.score_handler(out)
    handle(df.where("score_id in (1, 3, 4)"), 0)
    handle(df.where("score_id = 2"), 1)
    handle(df.where("score_id in (2, 5)"), 1)  # a stopped batch comes again
    expected = sorted(map(tuple, leaderboard.latest_agent_scores(df).collect()), key=str)
    assert sorted(map(tuple, score_stream.read_current_scores(spark, out).collect()), key=str) == expected
    handle(df.where("score_id = 4"), 2)
    stored = spark.read.parquet(f"{out}/current_scores")
    assert {r.contest_code for r in stored.where("batch_id = 1").collect()} == {"A"}
    assert {r.contest_code for r in stored.where("batch_id = 2").collect()} == {None}
    assert score_stream.read_current_scores(spark, out).count() == 4


def test_csv_stream_matches_batch_ingest(spark, tmp_path):
    # Made-up till lines for the test.
    rows = spark.createDataFrame(
        [("a.csv", 1, "DateTime,Location,ItemID,Transaction EmployeeID,Employee Name,Item,Price"),
         ("a.csv", 2, "2024-04-05 14:00:00,Central,7,1,T,Cookie,1.25"),
         ("a.csv", 3, "2024-04-05 14:00:00,Central,7,1,T,Cookie,$1"),
         ("b.csv", 1, "2024-04-06 10:15,North,1,2,U,Burger,5.5")], csv_stream.LINE_SCHEMA)
    landing, out = str(tmp_path / "csv"), str(tmp_path / "ingested")
    for name in ("a.csv", "b.csv"):
        rows.where(F.col("file_name") == name).write.parquet(f"{landing}/{name}")
        csv_stream.start_csv_ingest(spark, f"{landing}/*", out, f"{out}/_cp").awaitTermination()
    assert sorted(map(tuple, csv_stream.read_ingested(spark, out).collect())) == \
        sorted(map(tuple, csv_lines.ingest_pos_csv(rows).collect()))
    assert [r.reason for r in csv_stream.read_quarantine(spark, out).collect()] == ["bad_price"]


def test_refund_alerts_add_up_across_restarts(spark, tmp_path):
    def line(hhmm, price, location="Central", late=False):
        ts = at(hhmm)
        return {"ts": ts, "location": location, "employee_id": 1, "item_id": 1, "price": price,
                "ingested_at": ts + (dt.timedelta(hours=5) if late else dt.timedelta(minutes=1))}
    first = lines(spark, [line("10:00", -5.5), line("10:15", 5.5), line("11:00", 0.0, "North")])
    second = lines(spark, [line("10:45", 0.0), line("10:30", -1.95, late=True), line("10:50", None),
                           line("12:00", -2.75, None)])
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    _land(first, landing, 2)
    sale_streams.start_sale_line_streams(spark, landing, out, f"{out}/_cp", max_files_per_batch=1,
                                         outputs=["refunds"]).awaitTermination()
    _land(second, landing, 2)
    sale_streams.start_sale_line_streams(spark, landing, out, f"{out}/_cp", max_files_per_batch=1,
                                         outputs=["refunds"]).awaitTermination()
    got = sorted(tuple(r) for r in sale_streams.read_refund_alerts(spark, out).collect())
    assert got == [(at("10:00"), "Central", 1, 1, -5.5, True), (at("11:00"), "North", 1, 0, 0.0, False)]
