"""Answers to drafted SQL, with failed drafts sent back to the model.

Every distinct text that passes the read-only check runs as a Spark job of its own, a few at a time, and
writes its rows to a folder of its own. A text that fails leaves the others unharmed. Texts come to the
driver in pages, and their outcomes are written page by page and joined to the drafts in Spark.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tillsight.operators.enrichment import ModelFactory
from tillsight.operators.questions import chart_role, draft_queries, is_read_only, repair_queries, wrapped
from tillsight.session import scratch_path
from tillsight.sources.tables import path_exists

PAGE_TEXTS, THREADS, MAX_ATTEMPTS = 1000, 8, 3
CHARTS = "array<struct<chart:string,x:string,y:string>>"
OUTCOMES = f"sql_text string, check_status string, error string, answer_id string, n_rows bigint, charts {CHARTS}"
ANSWERS = "answer string, answer_id string"


def _failure(sql_text: str, status: str, exc: Exception) -> tuple:
    first = next((line.strip() for line in str(exc).splitlines() if line.strip()), "")
    return sql_text, status, f"{type(exc).__name__}: {first}", None, None, None


def analyse(spark: SparkSession, sql_text: str) -> tuple:
    """The outcome of a text that Spark only analyses: ``passed`` or ``invalid``."""
    try:
        spark.sql(wrapped(sql_text)).schema
    except Exception as exc:
        return _failure(sql_text, "invalid", exc)
    return sql_text, "passed", None, None, None, None


def chart_summary(rows: DataFrame, fields: Sequence[StructField], min_bar_values: int = 2,
                  max_bar_values: int = 50) -> DataFrame:
    """One row: ``n_rows`` of an answer and the ``charts`` that suit it, by the rules of ``suggest_charts``.

    ``fields`` are the answer's columns; ``rows`` holds its text columns, each named ``c`` and its position.
    """
    texts = [i for i, f in enumerate(fields) if isinstance(f.dataType, StringType)]
    counted = rows.agg(F.count(F.lit(1)).alias("n_rows"), *[F.count_distinct(f"c{i}").alias(f"c{i}") for i in texts])
    measures = [f.name for f in fields if chart_role(f.dataType) == "measure"]
    charts = F.array().cast(CHARTS)
    for i, f in enumerate(fields):
        if chart_role(f.dataType) != "dimension" or not measures:
            continue
        kind = "bar" if i in texts else "line"
        own = F.array(*[F.struct(F.lit(kind).alias("chart"), F.lit(f.name).alias("x"), F.lit(m).alias("y"))
                        for m in measures])
        suits = F.col(f"c{i}").between(min_bar_values, max_bar_values) if i in texts else F.lit(True)
        charts = F.concat(charts, F.when(suits & (F.col("n_rows") >= 2), own).otherwise(F.array().cast(CHARTS)))
    return counted.select("n_rows", charts.alias("charts"))


def answer(spark: SparkSession, path: str, sql_text: str) -> tuple:
    """Run one text and write its rows as JSON objects under ``path``; returns its outcome.

    The outcome is ``passed``, ``invalid`` (Spark can't analyse the text) or ``failed`` (it stopped while running).
    """
    answer_id = uuid.uuid4().hex
    try:
        result = spark.sql(wrapped(sql_text))
        fields = result.schema.fields
        row = F.struct(*[F.col(f"c{i}").alias(f.name) for i, f in enumerate(fields)])
        stored = result.toDF(*[f"c{i}" for i in range(len(fields))]).select(
            F.to_json(row, {"ignoreNullFields": "false"}).alias("answer"),
            *[f"c{i}" for i, f in enumerate(fields) if isinstance(f.dataType, StringType)])
        folder = f"{path}/answer_id={answer_id}"
        stored.write.parquet(folder)
        found = chart_summary(spark.read.schema(stored.schema).parquet(folder), fields).first()
    except AnalysisException as exc:
        return _failure(sql_text, "invalid", exc)
    except Exception as exc:
        return _failure(sql_text, "failed", exc)
    return sql_text, "passed", None, answer_id, found.n_rows, found.charts


def _with_outcomes(drafts: DataFrame, judge: Callable[[str], tuple]) -> DataFrame:
    """Each draft with what ``judge`` found for its text; it sees only single read-only queries, each text once."""
    spark = drafts.sparkSession
    path = scratch_path(spark, "draft-outcomes")
    marked = drafts.select("draft_id", "question_id", "attempt", "sql_text",
                           is_read_only(F.col("sql_text")).alias("accepted"))
    texts = (r["sql_text"] for r in marked.where("accepted").select("sql_text").distinct().toLocalIterator())
    page = 0
    with ThreadPoolExecutor(THREADS) as pool:
        while found := list(pool.map(judge, islice(texts, PAGE_TEXTS))):
            spark.createDataFrame(found, OUTCOMES).coalesce(1).write.parquet(f"{path}/page={page}")
            page += 1
    outcomes = spark.read.schema(OUTCOMES).parquet(path).drop("page") if page else spark.createDataFrame([], OUTCOMES)
    return marked.join(outcomes, "sql_text", "left").select(
        "draft_id", "question_id", "attempt", "sql_text",
        F.when(~F.col("accepted"), "refused").otherwise(F.col("check_status")).alias("check_status"),
        F.when(~F.col("accepted"), "refused: not a single read-only query").otherwise(F.col("error")).alias("error"),
        "answer_id", "n_rows", "charts")


def check_drafts(drafts: DataFrame) -> DataFrame:
    """``draft_id, question_id, attempt, sql_text, check_status, error`` for every draft; nothing runs.

    ``check_status`` is ``refused`` (not one read-only query), ``invalid`` (Spark can't analyse it against the
    registered views) or ``passed``.
    """
    return _with_outcomes(drafts, partial(analyse, drafts.sparkSession)).drop("answer_id", "n_rows", "charts")


def run_drafts(drafts: DataFrame, path: str) -> DataFrame:
    """Run the drafts over the registered views and write their answers under ``path``.

    Adds ``check_status``, ``error``, ``answer_id``, ``n_rows`` and ``charts`` to every draft. Refused drafts never run.
    """
    return _with_outcomes(drafts, partial(answer, drafts.sparkSession, path))


def first_working(ran: DataFrame) -> DataFrame:
    """For each question its first draft that passed, or else its last one."""
    draft = F.struct("attempt", "draft_id", "sql_text", "check_status", "error", "answer_id", "n_rows", "charts")
    passed = F.min(F.when(F.col("check_status") == "passed", draft))
    return ran.groupBy("question_id").agg(F.coalesce(passed, F.max(draft)).alias("d")).select("question_id", "d.*")


def with_answers(chosen: DataFrame, path: str) -> DataFrame:
    """A row for each row of a draft's answer; ``answer`` is null for an empty answer or none."""
    spark = chosen.sparkSession
    answers = (spark.read.schema(ANSWERS).parquet(path) if path_exists(spark, path)
               else spark.createDataFrame([], ANSWERS))
    return chosen.join(answers, "answer_id", "left")


def question_answers(drafts: DataFrame, path: str) -> DataFrame:
    """The data that answers each question, from its first draft that is read-only and runs to its end.

    Returns ``question_id``, ``draft_id``, ``attempt`` and ``answer``, a JSON object for each result row.
    """
    worked = F.col("check_status") == "passed"
    return with_answers(first_working(run_drafts(drafts, path)), path).select(
        "question_id", F.when(worked, F.col("draft_id")).alias("draft_id"),
        F.when(worked, F.col("attempt")).alias("attempt"), "answer")


def answer_with_repairs(drafts: DataFrame, questions: DataFrame, view_info: str, model: ModelFactory, path: str,
                        max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Run drafts, and let the model repair a question's last one until it works or its attempts are used up.

    A draft that stops while running counts as failed, like one that is refused or can't be analysed. Returns a
    row for each row of each answer: ``question_id, question, attempts, outcome`` (``answered`` or ``failed``),
    ``sql_text, error, n_rows, charts`` and ``answer``. Replies are written under ``path`` before they are used.
    """
    spark, settled = drafts.sparkSession, []
    unsettled = (F.col("check_status") != "passed") & (F.col("attempt") < max_attempts)
    for turn in range(max_attempts):
        first_working(run_drafts(drafts, f"{path}/answers")).write.parquet(f"{path}/chosen-{turn}")
        chosen = spark.read.parquet(f"{path}/chosen-{turn}")
        settled.append(chosen.where(~unsettled))
        failed = chosen.where(unsettled)
        if failed.isEmpty():
            break
        repair_queries(failed, questions, view_info, model).write.parquet(f"{path}/repaired-{turn}")
        drafts = spark.read.parquet(f"{path}/repaired-{turn}")
    answered = with_answers(reduce(DataFrame.unionByName, settled), f"{path}/answers")
    return answered.join(questions.select("question_id", "question"), "question_id").select(
        "question_id", "question", F.col("attempt").alias("attempts"),
        F.when(F.col("check_status") == "passed", "answered").otherwise("failed").alias("outcome"),
        "sql_text", "error", "n_rows", "charts", "answer")


def question_to_chart(questions: DataFrame, view_info: str, model: ModelFactory, path: str,
                      max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Let the model draft SQL for every question, then answer it as :func:`answer_with_repairs` does."""
    draft_queries(questions, view_info, model).write.parquet(f"{path}/drafted")
    drafts = questions.sparkSession.read.parquet(f"{path}/drafted").withColumn("draft_id", F.col("question_id"))
    return answer_with_repairs(drafts, questions, view_info, model, path, max_attempts)
