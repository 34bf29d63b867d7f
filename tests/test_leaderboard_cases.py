"""Podium scenarios: ties share a medal and skip ranks; extra tied entrants share the last bar."""

import datetime as dt

import pytest

from tillsight.operators import leaderboard

SCENARIOS = [
    ([9, 7, 5, 1], [("gold", [1]), ("silver", [2]), ("bronze", [3])]),
    ([9, 7, 5, 5], [("gold", [1]), ("silver", [2]), ("bronze", [3, 4])]),
    ([9, 7, 7, 1], [("gold", [1]), ("silver", [2]), ("silver", [3])]),
    ([9, 0], [("gold", [1]), ("silver", [2])]),
    ([9, 9, 9, 9], [("gold", [1]), ("gold", [2]), ("gold", [3, 4])]),
    ([9, 9, 9, 1], [("gold", [1]), ("gold", [2]), ("gold", [3])]),
    ([9, 9, 5, 1], [("gold", [1]), ("gold", [2]), ("bronze", [3])]),
]


def _scores(spark, values, contest="2024-W01"):
    t = dt.datetime(2024, 1, 1)
    rows = [(i, contest, "units", agent, f"agent {agent}", float(v), t) for i, (agent, v) in
            enumerate(zip(range(1, len(values) + 1), values), start=1)]
    return spark.createDataFrame(rows, "score_id BIGINT, contest_code STRING, metric STRING, agent_id BIGINT, "
                                       "agent_name STRING, value DOUBLE, reported_at TIMESTAMP_NTZ")


@pytest.mark.parametrize("values,expected", SCENARIOS)
def test_podium_slots(spark, values, expected):
    medals = leaderboard.podium(leaderboard.latest_agent_scores(_scores(spark, values)))
    slots = sorted((r.slot, r.medal, r.agent_ids, r.display_order) for r in leaderboard.podium_slots(medals).collect())
    assert [(m, ids) for _, m, ids, _ in slots] == expected
    order = {s: d for s, _, _, d in slots}
    assert order.get(2, 1) == 1 and order[1] == 2 and order.get(3, 3) == 3


def test_latest_report_wins_and_counts_corrections(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [(1, "W", "units", 5, "a", 3.0, t), (2, "W", "units", 5, "a", 9.0, t + dt.timedelta(hours=1)),
            (3, "W", "units", 5, None, None, t + dt.timedelta(hours=1)), (4, "W", "units", 6, "b", 1.0, t)]
    df = spark.createDataFrame(rows, "score_id BIGINT, contest_code STRING, metric STRING, agent_id BIGINT, "
                                     "agent_name STRING, value DOUBLE, reported_at TIMESTAMP_NTZ")
    latest = {r.agent_id: r for r in leaderboard.latest_agent_scores(df).collect()}
    assert latest[5].score_id == 3 and latest[5].value is None and latest[5].n_reports == 3
    medals = leaderboard.podium(leaderboard.latest_agent_scores(df)).collect()
    assert [(r.agent_id, r.medal) for r in medals] == [(6, "gold")]
