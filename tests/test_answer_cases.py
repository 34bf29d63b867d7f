"""Drafted SQL is run, repaired and answered, and one bad text harms no other."""

import datetime as dt
import json

import pytest

from tests.helpers import at, lines
from tillsight.operators import answers, questions

BAD_CAST = "SELECT CAST(location AS INT) AS n FROM transactions"
# Made-up drafted SQL for the test: draft, question, attempt, text.
DRAFTS = [
    (1, 1, 1, "SELECT price FROM transaction"),
    (2, 1, 2, "SELECT location, price FROM transactions -- all lines"),
    (3, 2, 1, "DROP VIEW transactions"),
    (4, 3, 1, BAD_CAST),
    (5, 4, 1, "SELECT item FROM transactions WHERE price > 100"),
    (6, 5, 1, BAD_CAST),
    (7, 5, 2, "SELECT 1 AS one UNION ALL SELECT 1"),
    (8, 6, 1, None),
]


@pytest.fixture
def drafts(spark):
    questions.register_transactions_view(lines(spark, [
        {"ts": at("10:00"), "location": "Central", "price": 2.5}, {"ts": at("10:00"), "location": "North", "price": None}]))
    return spark.createDataFrame(DRAFTS, "draft_id BIGINT, question_id BIGINT, attempt INT, sql_text STRING")


def _asked(drafts):
    return drafts.selectExpr("question_id", "concat('question ', question_id) AS question").distinct()


def _loaded(rows):
    return sorted(((*r[:-1], json.loads(r[-1]) if r[-1] else None) for r in rows), key=str)


def test_first_working_draft_answers_its_question(drafts, tmp_path):
    got = _loaded(answers.question_answers(drafts, str(tmp_path / "a")).collect())
    assert got == sorted([
        (1, 2, 2, {"location": "Central", "price": 2.5}), (1, 2, 2, {"location": "North", "price": None}),
        (2, None, None, None), (3, None, None, None), (4, 5, 1, None), (5, 7, 2, {"one": 1}), (5, 7, 2, {"one": 1}),
        (6, None, None, None)], key=str)
    assert drafts.sparkSession.table("transactions").count() == 2


def test_no_drafts_and_no_working_drafts(drafts, tmp_path):
    assert answers.question_answers(drafts.limit(0), str(tmp_path / "a")).collect() == []
    got = answers.question_answers(drafts.where("draft_id = 4"), str(tmp_path / "b")).collect()
    assert [tuple(r) for r in got] == [(3, None, None, None)]


def test_statuses_tell_why_a_draft_failed(drafts, tmp_path):
    got = {r.draft_id: r for r in answers.run_drafts(drafts, str(tmp_path / "a")).collect()}
    assert [got[d].check_status for d in range(1, 9)] == [
        "invalid", "passed", "refused", "failed", "passed", "failed", "passed", "refused"]
    assert got[2].n_rows == 2 and got[5].n_rows == 0 and "CAST_INVALID_INPUT" in got[4].error


def test_failures_are_repaired_up_to_three_attempts(drafts, tmp_path):
    def model():
        def client(batch):
            texts = [messages[-1]["content"] for messages in batch]
            return ["DROP VIEW transactions" if "DROP" in t else BAD_CAST if "transaction\n" in t or "\nSQL: \n" in t
                    else "SELECT COUNT(*) AS n FROM transactions" for t in texts]
        return client

    # Question 6 has no text: its first repair stops while running, its second works.
    recorded = drafts.fillna({"sql_text": ""})
    out = answers.answer_with_repairs(recorded, _asked(drafts), "view", model, str(tmp_path / "a")).collect()
    got = {r.question_id: (r.attempts, r.outcome, r.answer) for r in out}
    assert got[2] == (3, "failed", None)
    assert got[3] == (2, "answered", '{"n":2}')
    assert got[6] == (3, "answered", '{"n":2}')
    assert got[4] == (1, "answered", None)
    assert sum(r.question_id == 1 for r in out) == 2


def test_every_failed_draft_gets_its_own_repair(drafts):
    def model():
        return lambda batch: [m[-1]["content"].split("\nSQL: ")[1].split("\nError: ")[0] + " -- again" for m in batch]

    t = dt.datetime(2024, 1, 1)
    more = drafts.sparkSession.createDataFrame([(9, 1, 3, "SELECT prices FROM transactions", t)],
                                               "draft_id BIGINT, question_id BIGINT, attempt INT, sql_text STRING, t TIMESTAMP")
    checked = answers.check_drafts(drafts.where("question_id = 1").unionByName(more.drop("t")))
    got = questions.repair_queries(checked, _asked(drafts), "view", model).collect()
    assert sorted((r.draft_id, r.attempt, r.sql_text) for r in got) == [
        (1, 2, "SELECT price FROM transaction -- again"), (9, 4, "SELECT prices FROM transactions -- again")]


def test_charts_follow_the_profile_rules(spark, tmp_path):
    result = spark.createDataFrame([(dt.date(2024, 1, 1), "A", 3, 1.5), (dt.date(2024, 1, 2), "B", 4, 2.5)],
                                   "day DATE, store STRING, n BIGINT, v DOUBLE")
    result.createOrReplaceTempView("made_up_result")
    _, status, _, _, n_rows, charts = answers.answer(spark, str(tmp_path / "a"), "SELECT * FROM made_up_result")
    expected = sorted(tuple(r) for r in questions.suggest_charts(questions.chart_readiness(result)).collect())
    assert (status, n_rows) == ("passed", 2) and sorted(tuple(c) for c in charts) == expected
    assert answers.answer(spark, str(tmp_path / "a"), "SELECT * FROM made_up_result LIMIT 1")[5] == []
