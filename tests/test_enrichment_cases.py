"""Record cleaning: flags, strict reply parsing, validation statuses, merging and model calls."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tillsight.operators import enrichment

RECORD_DDL = ("record_id BIGINT, employee_id BIGINT, employee_name STRING, location STRING, role STRING, "
              "hired_on DATE, email STRING, phone STRING, notes STRING, changed_at TIMESTAMP_NTZ, "
              "fixes MAP<STRING, BOOLEAN>")


@pytest.fixture(scope="module")
def records(spark):
    t = dt.datetime(2024, 5, 1, 9, 30, 15, 123456)
    # Made-up directory records for the test.
    rows = [
        (1, 10, "ANNA  lee", "central ", "clerk", dt.date(2030, 1, 1), "anna at example.net", "5550100", "x" * 3000,
         t, {"employee_name": False, "location": None, "role": True}),
        (2, 11, None, None, None, None, None, None, None, t, None),
        (3, 12, "Bo", "North", "cook", dt.date(2020, 2, 2), None, None, "", t, {"hired_on": False, "salary": False}),
    ]
    return spark.createDataFrame(rows, RECORD_DDL)


def test_flag_lists(records):
    got = {r.record_id: (r.must_fix, r.may_change, r.locked) for r in enrichment.flagged_fields(records).collect()}
    assert got[1] == (["employee_name"], ["location"], ["email", "hired_on", "notes", "phone", "role"])
    assert got[2] == ([], [], sorted(enrichment.EDITABLE_FIELDS))
    assert got[3][0] == ["hired_on"]


def test_record_json_round_trip(records):
    for r in enrichment.serialize_records(records).collect():
        parsed = json.loads(r.record_json)
        assert set(parsed) == set(enrichment.RECORD_COLUMNS)
        if r.record_id == 1:
            assert parsed["changed_at"] == "2024-05-01T09:30:15.123456"
            assert parsed["hired_on"] == "2030-01-01" and parsed["employee_name"] == "ANNA  lee"
            assert parsed["fixes"] == {"employee_name": False, "location": None, "role": True}
        if r.record_id == 2:
            assert parsed["fixes"] is None and parsed["email"] is None


def test_prompts_only_for_flagged_records(records):
    prompts = {r.record_id: r.messages for r in enrichment.build_prompts(records, "Fix: ").collect()}
    assert sorted(prompts) == [1, 3]
    msg = prompts[1][0]
    assert msg.role == "user" and msg.content.startswith("Fix: {")
    assert json.loads(msg.content[len("Fix: "):])["record_id"] == 1
    assert enrichment.build_prompts(records, "Fix: ", only_flagged=False).count() == 3


# Made-up model replies for the test.
REPLIES = [
    (1, 1, 1, '{"employee_name": "Anna Lee"}', "ok"),
    (2, 1, 1, '  {"employee_name": "Anna Lee", "location": null}\n', "ok"),
    (3, 1, 1, 'Sure: {"employee_name": "Anna Lee"}', "malformed"),
    (4, 1, 1, '```json\n{"employee_name": "Anna Lee"}\n```', "malformed"),
    (5, 1, 1, '[{"employee_name": "Anna Lee"}]', "malformed"),
    (6, 1, 1, "", "malformed"),
    (7, 1, 1, None, "model_error"),
    (8, 1, 1, '{"employee_name": null}', "malformed"),
    (9, 1, 1, '{"employee_name": 5}', "malformed"),
    (10, 1, 1, '{"employee_name": "A", "salary": "1"}', "malformed"),
    (11, 1, 1, '{"employee_name": "A", "role": "boss"}', "locked_field"),
    (12, 1, 1, '{"employee_name": "A", "employee_id": "3"}', "locked_field"),
    (13, 2, 1, '{"employee_name": "A"}', "skipped"),
    (14, 99, 1, '{"employee_name": "A"}', "skipped"),
    (15, 3, 1, '{"hired_on": "2019-13-01"}', "malformed"),
    (16, 3, 2, '{"hired_on": "2019-03-01"}', "ok"),
    (17, 1, 1, '{"employee_name": "A"} {"role": "x"}', "malformed"),
    (18, 1, 1, "{'employee_name': 'A'}", "malformed"),
    (19, 1, 0, '{"employee_name": 7, "location": "x", "employee_name": "B", "location": null}', "ok"),
]


@pytest.fixture(scope="module")
def replies(spark):
    return spark.createDataFrame([r[:4] for r in REPLIES], "reply_id BIGINT, record_id BIGINT, attempt INT, reply STRING")


def test_parse_responses(replies):
    got = {r.reply_id: r for r in enrichment.parse_responses(replies).collect()}
    assert got[2].is_object and got[2].keys == ["employee_name", "location"]
    assert got[2].parsed == {"employee_name": "Anna Lee", "location": None}
    assert got[9].parsed == {"employee_name": "5"}
    assert got[19].keys == ["employee_name", "location"] and got[19].parsed == {"employee_name": "B", "location": None}
    assert got[7].is_object is None and got[7].parsed is None
    for rid in (3, 4, 5, 6, 17, 18):
        assert got[rid].is_object is False and got[rid].keys is None


def test_validation_statuses(replies, records):
    got = {r.reply_id: r for r in enrichment.validate_replies(replies, records).collect()}
    for rid, *_, expected in REPLIES:
        assert got[rid].status == expected, rid
    assert got[1].enrichment == {"employee_name": "Anna Lee"} and got[3].enrichment is None


def test_apply_corrections_merges_latest_ok_reply(replies, records):
    validated = enrichment.validate_replies(replies, records)
    got = {r.record_id: r for r in enrichment.apply_corrections(records, validated).collect()}
    assert got[1].corrected and got[1].reply_id == 2
    assert got[1].employee_name == "Anna Lee" and got[1].location is None and got[1].role == "clerk"
    assert got[3].hired_on == dt.date(2019, 3, 1) and got[3].reply_id == 16
    assert not got[2].corrected and got[2].reply_id is None
    assert len(got) == 3


def test_model_calls_keep_rows_and_turn_failures_into_errors(spark, records):
    def flaky_model():
        def client(batch):
            out = []
            for messages in batch:
                rid = json.loads(messages[0]["content"][messages[0]["content"].index("{"):])["record_id"]
                if rid == 3:
                    raise RuntimeError("service down")
                out.append('{"employee_name": "Anna Lee"}')
            return out
        return client

    prompts = enrichment.build_prompts(records)
    replies = {r.record_id: r for r in enrichment.complete_prompts(prompts, flaky_model).collect()}
    assert replies[1].reply == '{"employee_name": "Anna Lee"}' and replies[1].error is None
    assert replies[3].reply is None and "service down" in replies[3].error
    enriched = enrichment.enrich_records(records, flaky_model)
    statuses = {r.record_id: r.status for r in enriched.collect()}
    assert statuses == {1: "ok", 2: "skipped", 3: "model_error"}
    assert enriched.columns[:len(records.columns)] == records.columns


def test_actions_on_enriched_records_send_no_prompt_again(records, tmp_path):
    log = str(tmp_path / "calls")

    def counting_model():
        def client(batch):
            with open(log, "a") as calls:
                calls.write("call\n" * len(batch))
            return ["{}"] * len(batch)
        return client

    enriched = enrichment.enrich_records(records, counting_model)
    assert enriched.count() == enriched.count() == 3
    with open(log) as calls:
        assert len(calls.readlines()) == 2


def test_retries_resend_failed_records(spark, records, tmp_path):
    def fixing_model():
        def client(batch):
            return ['{"hired_on": "2018-01-01"}' if "rejected" in m[0]["content"] else "no idea" for m in batch]
        return client

    first = spark.createDataFrame([(1, 3, 1, "not json")], "reply_id BIGINT, record_id BIGINT, attempt INT, reply STRING")
    result = enrichment.retry_failed(spark, records, first, fixing_model, str(tmp_path / "retries"))
    rows = sorted((r.attempt, r.status) for r in result.where(F.col("record_id") == 3).collect())
    assert rows == [(1, "malformed"), (2, "ok")]


def test_each_reply_is_parsed_once(spark, data_root):
    replies = spark.read.parquet(f"{data_root}/odd/model_replies.parquet")
    records = spark.read.parquet(f"{data_root}/odd/employee_records.parquet")
    for df in (enrichment.parse_responses(replies), enrichment.validate_replies(replies, records)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert plan.count("from_json(ArrayType(") == 1 and plan.count("from_json(MapType(") == 1, plan


def test_only_one_whole_json_object_is_accepted(spark):
    # Made-up model replies: text after the object, a stray bracket and a repeated member.
    texts = ['{"employee_name":"A"}', '{"employee_name":"A"}] and more', '{"employee_name":"A"}]', '{"a":1},{"b":2}', '{"a":1} x']
    rows = spark.createDataFrame(list(enumerate(texts)), "reply_id long, reply string")
    got = {r.reply_id: r.is_object for r in enrichment.parse_responses(rows).collect()}
    assert got == {0: True, 1: False, 2: False, 3: False, 4: False}


def test_every_prompt_is_sent_once_when_calls_fail(spark, tmp_path):
    log = str(tmp_path / "calls")

    def failing_model():
        def client(batch):
            with open(log, "a") as f:
                f.write("x" * len(batch) + "\n")
            if "3" in batch[0][0]["content"]:
                raise RuntimeError("refused")
            return ["{}"] * len(batch)
        return client

    prompts = spark.range(10).selectExpr("id as record_id", "array(struct('user' as role, string(id) as content)) as messages")
    got = {r.record_id: r.error for r in enrichment.complete_prompts(prompts, failing_model).collect()}
    assert open(log).read().count("x") == 10
    assert [i for i, e in got.items() if e] == [3]
