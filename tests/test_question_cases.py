"""Drafted SQL: read-only checks, analysis against the view, and chart suggestions."""

import datetime as dt

from tests.helpers import at, lines
from tillsight.operators import answers, questions

# Made-up drafted SQL for the test.
DRAFTS = [
    (1, 1, 1, "SELECT location FROM transactions", True),
    (2, 1, 2, "  select * from transactions ;  ", True),
    (3, 2, 1, "WITH a AS (SELECT 1 AS x) SELECT * FROM a", True),
    (4, 2, 2, "DROP VIEW transactions", False),
    (5, 3, 1, "SELECT 1; DELETE FROM transactions", False),
    (6, 3, 2, "SELECTED FROM x", False),
    (7, 4, 1, "\n\tSeLeCt\nlocation FROM transactions;", True),
    (8, 4, 2, "SELECT 1;;", False),
]


def _drafts(spark):
    t = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(d, q, a, s, t, "q") for d, q, a, s, _ in DRAFTS],
                                 "draft_id BIGINT, question_id BIGINT, attempt INT, sql_text STRING, "
                                 "drafted_at TIMESTAMP_NTZ, question STRING")


def test_read_only_check(spark):
    got = {r.draft_id: r.accepted for r in questions.read_only_check(_drafts(spark)).collect()}
    assert got == {d: expected for d, _, _, _, expected in DRAFTS}


def test_checked_drafts_never_run_commands(spark, tmp_path):
    questions.register_transactions_view(lines(spark, [{"ts": at("10:00"), "location": "Central"}]))
    drafts = _drafts(spark).unionByName(spark.createDataFrame(
        [(9, 5, 1, "SELECT prices FROM transactions", dt.datetime(2024, 1, 1), "q")],
        "draft_id BIGINT, question_id BIGINT, attempt INT, sql_text STRING, drafted_at TIMESTAMP_NTZ, question STRING"))
    checked = {r.draft_id: r for r in answers.run_drafts(drafts, str(tmp_path / "a")).collect()}
    assert checked[4].check_status == "refused" and checked[5].check_status == "refused"
    assert checked[9].check_status == "invalid" and "prices" in checked[9].error
    assert checked[1].check_status == "passed" and checked[1].n_rows == 1
    assert spark.table("transactions").count() == 1


def test_chart_suggestions(spark):
    result = spark.createDataFrame([(dt.date(2024, 1, 1), "A", 3), (dt.date(2024, 1, 2), "B", 4)],
                                   "day DATE, store STRING, n BIGINT")
    profile = questions.chart_readiness(result)
    assert {r.column_name: r.role for r in profile.collect()} == {"day": "dimension", "store": "dimension",
                                                                   "n": "measure"}
    got = sorted(tuple(r) for r in questions.suggest_charts(profile).collect())
    assert got == [("bar", "store", "n"), ("line", "day", "n")]
    single = questions.chart_readiness(result.limit(1))
    assert questions.suggest_charts(single).count() == 0
    no_measure = questions.chart_readiness(result.select("day", "store"))
    assert not no_measure.first().ready
