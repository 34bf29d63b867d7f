"""Shift reconstruction on the boundary cases: exact eight and nine hours, single lines, midnight."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.helpers import at, lines
from tillsight.operators import shifts


def _every_15(start, end):
    t, out = at(start), []
    while t <= at(end):
        out.append(t)
        t += dt.timedelta(minutes=15)
    return out


@pytest.fixture(scope="module")
def shift_lines(spark):
    times = {1: _every_15("08:00", "16:00"), 2: _every_15("08:00", "16:45"),
             3: [at("08:00"), at("08:15"), at("08:45"), at("17:00")], 4: [at("08:00"), at("17:15")],
             5: [at("12:00")], 6: [at("23:45"), at("00:00", day=1)]}
    return lines(spark, [{"employee_id": e, "employee_name": f"E{e}", "ts": t} for e, ts in times.items() for t in ts])


def test_shift_stats_table(spark, shift_lines):
    got = {(r.employee_id, r.shift_date.day): (r.span_s, r.longest_gap_s, r.idle_s, r.n_long_breaks)
           for r in shifts.shift_stats(shift_lines).collect()}
    assert got[(1, 1)] == (28800, 900, 0, 0)
    assert got[(2, 1)] == (31500, 900, 0, 0)
    assert got[(3, 1)] == (32400, 29700, 31500, 2)
    assert got[(4, 1)] == (33300, 33300, 33300, 1)
    assert got[(5, 1)] == (0, None, 0, 0)
    assert got[(6, 1)] == (0, None, 0, 0) and got[(6, 2)] == (0, None, 0, 0)
    avg = {r.employee_id: r.avg_long_break_s for r in shifts.average_long_break(shifts.shift_stats(shift_lines))
           .where(F.col("shift_date") == F.lit(dt.date(2024, 4, 1))).collect()}
    assert avg[3] == 15750.0 and avg[1] == 0.0


def test_long_shift_figures(spark, shift_lines):
    stats = shifts.shift_stats(shift_lines)
    figures = shifts.shift_figures(stats).first()
    assert (figures.shifts_over_8h, figures.shifts_over_9h, figures.max_active_hours,
            figures.min_longest_gap_min) == (3, 1, 8.75, 15)
    only_one = shifts.shift_figures(shifts.shift_stats(shift_lines.where("employee_id = 1"))).first()
    assert (only_one.shifts_over_8h, only_one.shifts_over_9h, only_one.max_active_hours,
            only_one.min_longest_gap_min) == (0, 0, None, None)
    report = shifts.shift_report(shifts.shift_stats(shift_lines.where("employee_id = 1"))).first()
    assert not (report.any_evidence or report.over_9h_found or report.active_over_8h or report.no_hour_break)
    assert report.histogram is None


def test_long_break_threshold(spark):
    base = at("08:00")
    ts = [base, base + dt.timedelta(seconds=900), base + dt.timedelta(seconds=1859),
          base + dt.timedelta(seconds=2819)]
    df = lines(spark, [{"employee_id": 1, "ts": t} for t in ts])
    got = sorted((r.gap_s, r.long_break_s) for r in shifts.flag_long_breaks(shifts.transaction_gaps(df)).collect()
                 if r.gap_s is not None)
    assert got == [(900, 0), (959, 0), (960, 960)]


def test_gaps_are_per_id_not_per_name(spark):
    df = lines(spark, [{"employee_id": 1, "employee_name": "Sam", "ts": at("08:00")},
                       {"employee_id": 2, "employee_name": "Sam", "ts": at("08:15")},
                       {"employee_id": 1, "employee_name": "Sam", "ts": at("09:00")}])
    gaps = {(r.employee_id, r.ts): r.gap_s for r in shifts.transaction_gaps(df).collect()}
    assert gaps[(1, at("09:00"))] == 3600 and gaps[(2, at("08:15"))] is None


def test_single_long_shift_gap_in_minutes(spark):
    ts = [at("08:00"), at("08:20")] + [at("08:20") + dt.timedelta(minutes=15 * k) for k in range(1, 35)]
    stats = shifts.shift_stats(lines(spark, [{"employee_id": 1, "ts": t} for t in ts]))
    assert shifts.min_longest_gap(stats).first()[0] == 20
    assert shifts.hardest_shifts(stats).count() == 1


def test_many_lines_at_one_time_keep_every_row(spark):
    n = 2600
    df = lines(spark, [{"employee_id": 9, "ts": at("10:00")}] * n + [{"employee_id": 9, "ts": at("10:30")}])
    gaps = shifts.transaction_gaps(df)
    rows = gaps.groupBy("gap_s").count().collect()
    assert {(r.gap_s, r["count"]) for r in rows} == {(None, 1), (0, n - 1), (1800, 1)}
    assert shifts.shift_stats(df).first().longest_gap_s == 1800


def test_idle_time_stays_within_span(spark, data_root):
    stats = shifts.shift_stats(spark.read.parquet(f"{data_root}/odd/pos_lines.parquet"))
    assert stats.where((F.col("idle_s") < 0) | (F.col("idle_s") > F.col("span_s"))).count() == 0


def test_overnight_pairs_need_the_next_date_and_a_short_gap(spark):
    def sale(hhmm, day, employee_id=1):
        return {"ts": at(hhmm, day=day), "location": "Central", "employee_id": employee_id}
    rows = [sale("22:00", 0), sale("23:45", 0), sale("00:30", 1), sale("02:00", 1),  # split at midnight
            sale("23:00", 2), sale("01:00", 4),                                     # two days apart
            sale("20:00", 5), sale("23:00", 6),                                     # next day, but not a stretch
            sale("23:30", 0, employee_id=2), sale("00:15", 1, employee_id=2)]
    got = sorted(tuple(r) for r in shifts.overnight_shift_splits(shifts.shift_spans(lines(spark, rows))).collect())
    assert got == [(1, at("00:00").date(), 45 * 60, 4 * 3600), (2, at("00:00").date(), 45 * 60, 45 * 60)]
