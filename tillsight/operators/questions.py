"""Questions to SQL: drafts from a user-supplied model, checks, repairs and chart suggestions.

Drafted SQL is untrusted text. It reaches the engine only after
``read_only_check`` accepts it as one ``SELECT``/``WITH`` statement, and even
then only wrapped as a subquery, ``SELECT * FROM (<draft>)``, which Spark
cannot parse as a command. Analysis of a draft happens on the Spark driver, as
all SQL compilation does; it runs once per *distinct* draft text, and the
verdicts join back to the draft rows in Spark. Wrapping is not a sandbox: a
query may still read files or call reflective functions, so production use
needs a session with restricted permissions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, NumericType, StringType, TimestampNTZType, TimestampType

from tillsight.operators.enrichment import ModelFactory, complete_prompts
from tillsight.schema import TRANSACTION_COLUMNS

TRANSACTIONS_VIEW = "transactions"
DRAFT_INSTRUCTION = ("Write one Spark SQL SELECT statement over the view described below that answers the "
                     "question. Reply with the SQL only.\n")
REPAIR_INSTRUCTION = ("The Spark SQL below failed its check with the error shown. Reply with a corrected "
                      "single SELECT statement only.\n")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def normalized_sql(sql_text: Column) -> Column:
    """Trimmed text with one trailing semicolon removed, trimmed again."""
    return strip_ws(F.regexp_replace(strip_ws(sql_text), r";\z", ""))


def is_read_only(sql_text: Column) -> Column:
    """One statement starting with SELECT or WITH (any case) and no other semicolon."""
    s = normalized_sql(sql_text)
    return F.coalesce(s.rlike(r"(?i)^(select|with)\s") & ~s.contains(";"), F.lit(False))


def read_only_check(drafts: DataFrame) -> DataFrame:
    """``draft_id, question_id, attempt, accepted`` for every draft; nothing is executed."""
    return drafts.select("draft_id", "question_id", "attempt", is_read_only(F.col("sql_text")).alias("accepted"))


def draft_attempt_summary(drafts: DataFrame) -> DataFrame:
    """Per question: latest question text, draft count, last draft and the draft time range."""
    last = F.max(F.struct("attempt", "draft_id", "question"))
    return (drafts.groupBy("question_id")
                  .agg(last.alias("last"), F.count(F.lit(1)).alias("n_attempts"),
                       F.min("drafted_at").alias("first_drafted_at"), F.max("drafted_at").alias("last_drafted_at"))
                  .select("question_id", F.col("last.question").alias("question"), "n_attempts",
                          F.col("last.draft_id").alias("last_draft_id"), "first_drafted_at", "last_drafted_at"))


def question_answer_log(drafts: DataFrame) -> DataFrame:
    """Per question: attempts, last attempt, outcome and the accepted SQL of the last draft."""
    checked = drafts.select("question_id", "attempt", "draft_id", "sql_text",
                            is_read_only(F.col("sql_text")).alias("accepted"))
    last = F.max(F.struct("attempt", "draft_id", "accepted", "sql_text"))
    return (checked.groupBy("question_id")
                   .agg(F.count(F.lit(1)).alias("n_attempts"), F.max("attempt").alias("last_attempt"),
                        last.alias("last"))
                   .select("question_id", "n_attempts", "last_attempt",
                           F.when(F.col("last.accepted"), "accepted").otherwise("refused").alias("outcome"),
                           F.when(F.col("last.accepted"), F.col("last.sql_text")).alias("sql_text")))


def register_transactions_view(lines: DataFrame, name: str = TRANSACTIONS_VIEW) -> None:
    """Expose the seven till columns of ``lines`` as a temporary view for drafted SQL."""
    lines.select(*TRANSACTION_COLUMNS).createOrReplaceTempView(name)


def view_information(spark: SparkSession, name: str = TRANSACTIONS_VIEW) -> str:
    """A description of the view's columns for prompts."""
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spark.table(name).schema.fields)
    return f"View {name}({cols})"


def wrapped(sql_text: str) -> str:
    stripped = sql_text.strip()
    if stripped.endswith(";"):
        stripped = stripped[:-1].strip()
    return f"SELECT * FROM ({stripped}\n) AS draft"  # the break ends a closing comment


def draft_prompts(questions: DataFrame, view_info: str) -> DataFrame:
    """One message per question: the instruction, the view description and the question."""
    content = F.concat(F.lit(DRAFT_INSTRUCTION), F.lit(view_info), F.lit("\nQuestion: "), F.col("question"))
    return questions.select(F.col("question_id").alias("record_id"),
                            F.array(F.struct(F.lit("user").alias("role"), content.alias("content"))).alias("messages"))


def draft_queries(questions: DataFrame, view_info: str, model: ModelFactory) -> DataFrame:
    """First drafts: ``question_id, question, attempt = 1, sql_text`` from the model."""
    replies = complete_prompts(draft_prompts(questions, view_info), model)
    return (questions.join(replies.withColumnRenamed("record_id", "question_id"), "question_id")
                     .select("question_id", "question", F.lit(1).alias("attempt"),
                             F.coalesce(F.col("reply"), F.lit("")).alias("sql_text")))


def repair_queries(checked: DataFrame, questions: DataFrame, view_info: str, model: ModelFactory) -> DataFrame:
    """The next attempt for each draft that failed, written from the error and the failed SQL.

    ``draft_id`` names the draft that it replaces.
    """
    failed = checked.where(F.col("check_status") != "passed").join(questions, "question_id")
    content = F.concat(F.lit(REPAIR_INSTRUCTION), F.lit(view_info), F.lit("\nQuestion: "), F.col("question"),
                       F.lit("\nSQL: "), F.col("sql_text"), F.lit("\nError: "), F.coalesce(F.col("error"), F.lit("")))
    prompts = failed.select(F.col("draft_id").alias("record_id"),
                            F.array(F.struct(F.lit("user").alias("role"), content.alias("content"))).alias("messages"))
    replies = complete_prompts(prompts, model).withColumnRenamed("record_id", "draft_id")
    return (failed.select("draft_id", "question_id", "question", "attempt").join(replies, "draft_id")
                  .select("draft_id", "question_id", "question", (F.col("attempt") + 1).alias("attempt"),
                          F.coalesce(F.col("reply"), F.lit("")).alias("sql_text")))


def chart_role(data_type) -> str:
    """What a column of this type can be in a chart: ``measure``, ``dimension`` or ``none``."""
    if isinstance(data_type, NumericType):
        return "measure"
    if isinstance(data_type, (StringType, DateType, TimestampType, TimestampNTZType)):
        return "dimension"
    return "none"


def chart_readiness(result: DataFrame) -> DataFrame:
    """One row per result column: type, role, row, non-null and distinct counts, and ``ready``.

    Roles come from the schema; counts from one aggregate over the result.
    ``ready`` needs two rows or more, a measure and a dimension.
    """
    fields = result.schema.fields
    roles = [chart_role(f.dataType) for f in fields]
    has_pair = "measure" in roles and "dimension" in roles
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for i, f in enumerate(fields):
        aggs += [F.count(F.col(f"`{f.name}`")).alias(f"nn_{i}"), F.count_distinct(F.col(f"`{f.name}`")).alias(f"nd_{i}")]
    entries = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("type_name"),
                                 F.lit(roles[i]).alias("role"), F.col(f"nn_{i}").alias("n_non_null"),
                                 F.col(f"nd_{i}").alias("n_distinct")) for i, f in enumerate(fields)])
    return (result.agg(*aggs).select("n_rows", F.inline(entries))
                  .select("column_name", "type_name", "role", "n_rows", "n_non_null", "n_distinct",
                          ((F.col("n_rows") >= 2) & F.lit(has_pair)).alias("ready")))


TIME_TYPES = ["date", "timestamp", "timestamp_ntz"]


def suggest_charts(profile: DataFrame, min_bar_values: int = 2, max_bar_values: int = 50) -> DataFrame:
    """``(chart, x, y)`` per dimension and measure of a ready profile.

    ``line`` for a date or time dimension, ``bar`` for a text dimension with 2
    to 50 distinct values. A profile has one row per result column, so it is
    folded into one row and the pairs come from exploding its two lists.
    """
    role = F.col("role")
    folded = profile.agg(
        F.collect_list(F.when(role == "dimension", F.struct(F.col("column_name").alias("x"),
                                                             F.col("type_name").alias("x_type"),
                                                             F.col("n_distinct").alias("x_distinct")))).alias("dims"),
        F.collect_list(F.when(role == "measure", F.col("column_name"))).alias("measures"),
        F.max("ready").alias("ready"))
    pairs = (folded.where(F.col("ready"))
                   .select(F.explode("dims").alias("d"), "measures")
                   .select("d.*", F.explode("measures").alias("y")))
    chart = (F.when(F.col("x_type").isin(*TIME_TYPES), "line")
              .when((F.col("x_type") == "string") & F.col("x_distinct").between(min_bar_values, max_bar_values), "bar"))
    return pairs.select(chart.alias("chart"), "x", "y").where(F.col("chart").isNotNull())
