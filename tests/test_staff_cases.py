"""Weekly workload and contest audits on lines built by hand."""

import datetime as dt

from tests.helpers import lines
from tillsight.operators import contest_audit, workload


def _at(day, hhmm):
    return dt.datetime.fromisoformat(f"2024-04-{day:02d} {hhmm}")


def test_work_past_midnight_is_one_stretch_of_its_first_week(spark):
    times = [_at(7, "20:00"), _at(7, "20:15"), _at(7, "20:31"), _at(8, "01:00"), _at(8, "01:00"),
             _at(8, "07:00"), _at(8, "12:59"), _at(8, "15:01")]
    df = lines(spark, [{"employee_id": 1, "ts": t} for t in times] + [{"employee_id": 1, "ts": None},
                                                                      {"employee_id": None, "ts": times[0]}])
    got = {str(r.week_start): tuple(r)[2:] for r in workload.weekly_workload(df).collect()}
    # Sunday evening runs to 01:00 on Monday; only the first quarter of an hour holds no long break.
    assert got == {"2024-04-01": (1, 0, 0.25, 5.0, None), "2024-04-08": (1, 1, 0.0, 8 + 1 / 60, 6.0)}
    assert workload.weekly_workload(df.limit(0)).count() == 0


def test_scores_are_held_against_the_contests_week(spark):
    sold = [(1, _at(1, "00:00"), 2.005), (1, _at(7, "23:45"), -1.0), (1, _at(8, "00:00"), 9.0), (2, _at(3, "10:00"), None)]
    df = lines(spark, [{"employee_id": e, "ts": t, "price": p} for e, t, p in sold])
    latest = spark.createDataFrame(
        [("2024-W14", "units", 1, 5.0), ("2024-W14", "units", 2, 7.0), ("2024-W14", "units", 3, None),
         ("2024-W14", "revenue", 1, 1.0), ("2024-W14", "reviews", 1, 4.0), ("2024-W53", "units", 1, 1.0),
         ("spring", "units", 1, 2.0)],
        "contest_code STRING, metric STRING, agent_id BIGINT, value DOUBLE").selectExpr("*", "'A' AS agent_name")
    got = {tuple(r)[:3]: tuple(r)[3:] for r in contest_audit.contest_score_audit(latest, df).collect()}
    assert got == {
        ("2024-W14", "units", 1): (5.0, 2.0, 3.0, "silver", "gold"),
        ("2024-W14", "units", 2): (7.0, 1.0, 6.0, "gold", "silver"),
        ("2024-W14", "units", 3): (None, 0.0, None, None, "bronze"),
        ("2024-W14", "revenue", 1): (1.0, 1.01, 1.0 - 1.01, "gold", "gold"),
        ("2024-W53", "units", 1): (1.0, None, None, "gold", None),
        ("spring", "units", 1): (2.0, None, None, "gold", None)}
