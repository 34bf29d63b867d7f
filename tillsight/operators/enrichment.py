"""Cleaning flagged directory records with a user-supplied language model.

The steps are Spark jobs over the records table:

1. ``serialize_records``  each record as one JSON object (nulls kept)
2. ``flagged_fields``     must-fix / may-change / locked fields from the ``fixes`` flags
3. ``build_prompts``      one user message: instruction, then the record JSON
4. ``complete_prompts``   the model call, the only Python stage (Arrow batches, one
                          client per partition, failures become ``model_error``)
5. ``parse_responses``    strict one-object JSON parsing of the raw replies
6. ``validate_replies``   a status per reply and its corrections when valid
7. ``apply_corrections``  corrected records, source fields of other records unchanged

Model calls are not repeatable for free, so callers should write replies to a
table (see ``persist_replies``) before reusing them; Spark may recompute a stage
after an executor loss.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillsight.session import scratch_path

# Columns of a directory record, in table order.
RECORD_COLUMNS = ["record_id", "employee_id", "employee_name", "location", "role", "hired_on",
                  "email", "phone", "notes", "changed_at", "fixes"]
# Fields a correction may touch, sorted.
EDITABLE_FIELDS = ["email", "employee_name", "hired_on", "location", "notes", "phone", "role"]

DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

STATUSES = ["skipped", "model_error", "malformed", "locked_field", "ok"]

DEFAULT_INSTRUCTION = (
    "Return only a JSON object with corrected values for the fields flagged false under fixes in the "
    "record below. You may also change fields flagged null when coherence requires it. Leave every "
    "other field out. Record: ")

JSON_OPTIONS = {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd",
                "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false",
               "allowUnquotedControlChars": "false", "allowComments": "false"}

# Signature of the model: a zero-argument factory, importable on the workers,
# returning a client that maps a batch of message lists to reply texts.
ModelFactory = Callable[[], Callable[[list[list[dict]]], Sequence[str | None]]]


def _str_array(values: Sequence[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def record_json(columns: Sequence[str] = RECORD_COLUMNS) -> Column:
    """The listed columns as one JSON object text; nulls written, dates and times ISO 8601."""
    return F.to_json(F.struct(*columns), JSON_OPTIONS)


def serialize_records(records: DataFrame) -> DataFrame:
    """``record_id, record_json`` for every record."""
    return records.select("record_id", record_json(records.columns).alias("record_json"))


def _flag_lists(fixes: Column) -> tuple[Column, Column, Column]:
    fields = _str_array(EDITABLE_FIELDS)

    def present(f: Column) -> Column:
        return F.coalesce(F.map_contains_key(fixes, f), F.lit(False))

    must = F.filter(fields, lambda f: present(f) & F.coalesce(~F.try_element_at(fixes, f), F.lit(False)))
    may = F.filter(fields, lambda f: present(f) & F.try_element_at(fixes, f).isNull())
    locked = F.filter(fields, lambda f: ~(F.array_contains(must, f) | F.array_contains(may, f)))
    return must, may, locked


def flagged_fields(records: DataFrame) -> DataFrame:
    """``record_id, must_fix, may_change, locked``; each list sorted and never null."""
    must, may, locked = _flag_lists(F.col("fixes"))
    return records.select("record_id", must.alias("must_fix"), may.alias("may_change"), locked.alias("locked"))


def build_prompts(records: DataFrame, instruction: str = DEFAULT_INSTRUCTION, only_flagged: bool = True) -> DataFrame:
    """One chat message per record: the instruction followed by the record JSON."""
    must, _, _ = _flag_lists(F.col("fixes"))
    rows = records.where(F.size(must) > 0) if only_flagged else records
    message = F.struct(F.lit("user").alias("role"),
                       F.concat(F.lit(instruction), record_json(records.columns)).alias("content"))
    return rows.select("record_id", F.array(message).alias("messages"))


REPLY_SCHEMA = StructType([StructField("record_id", LongType()), StructField("reply", StringType()),
                           StructField("error", StringType())])


def _call_model(model: ModelFactory, group: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = model()
        for batch in batches:
            prompts = [[{"role": m["role"], "content": m["content"]} for m in msgs] for msgs in batch["messages"]]
            replies, errors = [], []
            for i in range(0, len(prompts), group):
                own = prompts[i:i + group]
                try:
                    got, error = list(client(own)), None
                    if len(got) != len(own):
                        raise ValueError("the model returned a different number of replies")
                except Exception as exc:
                    got, error = [None] * len(own), f"{type(exc).__name__}: {exc}"
                replies += got
                errors += [error] * len(own)
            yield pd.DataFrame({"record_id": batch["record_id"], "reply": replies, "error": errors})
    return run


def complete_prompts(prompts: DataFrame, model: ModelFactory, group: int = 1) -> DataFrame:
    """``record_id, reply, error`` for every prompt row: the model's raw reply text.

    Runs in Arrow batches with one model client per partition; the number of
    partitions bounds the concurrent calls. Each call sends ``group`` prompts, and
    no prompt is sent twice: a failed call gives its own rows a null reply and the
    error text rather than failing the job.
    """
    return prompts.select("record_id", "messages").mapInPandas(_call_model(model, group), REPLY_SCHEMA)


def persist_replies(spark: SparkSession, replies: DataFrame, path: str) -> DataFrame:
    """Write model replies once and read them back, so later steps never call the model again."""
    replies.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _with_parsed(replies: DataFrame) -> DataFrame:
    """Adds ``is_object, keys, parsed, types`` from ``reply``, parsing each reply once.

    Each stage is its own projection: a stage result used more than once is
    kept as a column rather than inlined, so the JSON parsers run once per reply.
    """
    reply = F.col("reply")
    trimmed = F.regexp_replace(reply, r"^\s+|\s+$", "")
    staged = replies.withColumn("_trimmed", trimmed)
    # The parser ignores what follows a complete value, so an element of our own must come right after the object.
    wrapped = F.from_json(F.concat(F.lit("["), F.col("_trimmed"), F.lit(',"end of reply"]')), "array<string>", STRICT_JSON)
    staged = staged.withColumn("_wrapped", wrapped)
    one_object = F.col("_trimmed").startswith("{") & F.coalesce(
        (F.size("_wrapped") == 2) & (F.get("_wrapped", F.lit(1)) == "end of reply"), F.lit(False))
    staged = staged.withColumn("is_object", F.when(reply.isNotNull(), one_object))
    staged = staged.withColumn("_entries", F.when(F.col("is_object"), F.map_entries(
        F.from_json("_trimmed", "map<string,variant>", STRICT_JSON))))
    entries = F.col("_entries")
    last_of_each = F.filter(entries, lambda e, i: ~F.exists(  # a member named twice has its last value
        F.slice(entries, i + 2, F.size(entries)), lambda later: later["key"] == e["key"]))
    staged = staged.withColumn("_members", F.map_from_entries(last_of_each))
    m = F.col("_members")
    types = F.transform_values(m, lambda k, v: F.schema_of_variant(v))
    values = F.transform_values(m, lambda k, v: F.when(F.schema_of_variant(v) == "STRING",
                                                        F.variant_get(v, "$", "string"))
                                                  .when(F.schema_of_variant(v) == "VOID", F.lit(None))
                                                  .otherwise(F.to_json(v)))
    return (staged.withColumn("keys", F.array_sort(F.map_keys(m))).withColumn("parsed", values)
                  .withColumn("types", types).drop("_trimmed", "_wrapped", "_entries", "_members"))


def parse_responses(replies: DataFrame) -> DataFrame:
    """``reply_id, is_object, keys, parsed`` for every reply.

    A member named twice counts with its last value. ``is_object`` holds when the trimmed reply is exactly one JSON object under
    strict JSON rules; prose around it, code fences, arrays and empty text are
    not. ``parsed`` maps members to text: strings as their text, JSON null as
    null, anything else as compact JSON.
    """
    return _with_parsed(replies.select("reply_id", "reply")).select("reply_id", "is_object", "keys", "parsed")


def validate_replies(replies: DataFrame, records: DataFrame) -> DataFrame:
    """``reply_id, record_id, attempt, status, enrichment`` for every reply.

    The first status that applies: ``skipped`` (record absent or nothing to
    fix), ``model_error`` (no reply), ``malformed`` (not one JSON object, a
    non-text value, an unknown member, a must-fix field set to null, a bad
    ``hired_on`` date), ``locked_field`` (a locked or non-editable column),
    else ``ok``. ``enrichment`` holds the members only when ``ok``.
    """
    parsed = _with_parsed(replies.select("reply_id", "record_id", "attempt", "reply")).select(
        "reply_id", "record_id", "attempt", F.col("reply").isNull().alias("no_reply"), "is_object", "keys", "parsed",
        "types")
    flags = flagged_fields(records).select("record_id", "must_fix", "locked", F.lit(True).alias("known"))
    j = parsed.join(flags, "record_id", "left")
    keys, values = F.col("keys"), F.col("parsed")
    all_columns, editable = _str_array(RECORD_COLUMNS), _str_array(EDITABLE_FIELDS)
    bad_type = F.exists(F.map_values("types"), lambda t: ~t.isin("STRING", "VOID"))
    unknown = F.exists(keys, lambda k: ~F.array_contains(all_columns, k))
    null_fix = F.exists(keys, lambda k: F.array_contains("must_fix", k) & F.try_element_at(values, k).isNull())
    hired = F.try_element_at(values, F.lit("hired_on"))
    bad_date = hired.isNotNull() & ~(hired.rlike(DATE_SHAPE) & F.try_to_date(hired, "yyyy-MM-dd").isNotNull())
    locked = F.exists(keys, lambda k: F.array_contains("locked", k) | ~F.array_contains(editable, k))
    status = (F.when(F.col("known").isNull() | (F.size("must_fix") == 0), "skipped")
               .when(F.col("no_reply"), "model_error")
               .when(~F.col("is_object") | F.col("parsed").isNull() | bad_type | unknown | null_fix | F.coalesce(bad_date, F.lit(False)),
                     "malformed")
               .when(locked, "locked_field")
               .otherwise("ok"))
    return (j.withColumn("status", status)
             .select("reply_id", "record_id", "attempt", "status",
                     F.when(F.col("status") == "ok", values).alias("enrichment")))


def chosen_corrections(validated: DataFrame) -> DataFrame:
    """Per record, the ``ok`` reply of the largest attempt (ties to the larger reply id)."""
    return (validated.where(F.col("status") == "ok")
                     .groupBy("record_id")
                     .agg(F.max_by(F.struct("reply_id", "enrichment"), F.struct("attempt", "reply_id")).alias("c"))
                     .select("record_id", F.col("c.reply_id").alias("reply_id"),
                             F.col("c.enrichment").alias("enrichment")))


def _with_corrections(records: DataFrame, validated: DataFrame) -> DataFrame:
    """Every record with the chosen reply's values merged in, that reply's id and its ``enrichment``."""
    j = records.join(chosen_corrections(validated), "record_id", "left")
    enr = F.col("enrichment")

    def merged(field: str) -> Column:
        new = F.try_element_at(enr, F.lit(field))
        if field == "hired_on":
            new = F.to_date(new, "yyyy-MM-dd")
        return F.when(F.coalesce(F.map_contains_key(enr, field), F.lit(False)), new).otherwise(F.col(field))

    return j.select(*[merged(c).alias(c) if c in EDITABLE_FIELDS else F.col(c) for c in RECORD_COLUMNS],
                    "reply_id", "enrichment")


def apply_corrections(records: DataFrame, validated: DataFrame) -> DataFrame:
    """Every record with its chosen corrections merged in; other fields keep their values."""
    return _with_corrections(records, validated).select(
        *[c for c in RECORD_COLUMNS if c != "fixes"], F.col("reply_id").isNotNull().alias("corrected"), "reply_id")


DIRECTORY_FIELDS = ["employee_name", "location", "role", "hired_on", "email", "phone"]


def current_directory(records: DataFrame, validated: DataFrame) -> DataFrame:
    """One entry per employee, each field from the latest record that has a value to trust.

    A value counts unless it is null or still flagged as wrong: a chosen reply supplied it, or its flag in ``fixes``
    isn't false. So neither a newer null nor a value awaiting correction replaces an older good one. Of records changed
    at the same time the larger ``record_id`` wins. A field without any such value is null. One grouping with a
    maximum per field serves all of them, so an employee with very many records is reduced before the shuffle.
    """
    def latest(field: str) -> Column:
        name = F.lit(field)
        supplied = F.coalesce(F.map_contains_key("enrichment", name), F.lit(False))
        wrong = F.coalesce(~F.try_element_at("fixes", name), F.lit(False))
        return F.max_by(field, F.when(F.col(field).isNotNull() & (supplied | ~wrong), F.struct("changed_at", "record_id")))

    return (_with_corrections(records, validated).groupBy("employee_id")
            .agg(*[latest(f).alias(f) for f in DIRECTORY_FIELDS], F.count(F.lit(1)).alias("n_records"),
                 F.max("changed_at").alias("last_changed_at")))


def status_summary(validated: DataFrame) -> DataFrame:
    """Replies and distinct records per (attempt, status)."""
    return (validated.groupBy("attempt", "status")
                     .agg(F.count(F.lit(1)).alias("n_replies"), F.count_distinct("record_id").alias("n_records")))


def enrich_records(records: DataFrame, model: ModelFactory, instruction: str = DEFAULT_INSTRUCTION,
                   only_flagged: bool = True) -> DataFrame:
    """Records with ``enrichment`` and ``status`` added; source columns unchanged.

    With ``only_flagged`` records with nothing to fix are not sent and get
    ``skipped``. The prompts are sent once, when this is called: replies are
    written before they are used, so actions on the result don't send them again.
    """
    spark = records.sparkSession
    prompts = build_prompts(records, instruction, only_flagged=only_flagged)
    replies = (persist_replies(spark, complete_prompts(prompts, model), scratch_path(spark, "model-replies"))
               .select(F.col("record_id").alias("reply_id"), "record_id", F.lit(1).alias("attempt"), "reply"))
    validated = validate_replies(replies, records).select("record_id", "status", "enrichment")
    return (records.join(validated, "record_id", "left")
                   .withColumn("status", F.coalesce(F.col("status"), F.lit("skipped"))))


FAILED_STATUSES = ["model_error", "malformed", "locked_field"]


def retry_failed(spark: SparkSession, records: DataFrame, replies: DataFrame, model: ModelFactory,
                 workdir: str, max_attempts: int = 3, instruction: str = DEFAULT_INSTRUCTION) -> DataFrame:
    """Resend records whose latest reply failed validation until ok or out of attempts.

    ``replies`` are the replies so far (``reply_id, record_id, attempt, reply``).
    Each round validates every reply, picks the records whose latest reply
    failed and that have attempts left, sends them again and writes the new
    replies under ``workdir`` before the next round, so a recomputation never
    calls the model twice. New reply ids continue after the largest existing
    one. Returns the validation of all replies, old and new.
    """
    current = replies.select("reply_id", "record_id", "attempt", "reply")
    for round_no in range(1, max_attempts + 1):
        validated = validate_replies(current, records)
        latest = (validated.groupBy("record_id")
                           .agg(F.max_by("status", F.struct("attempt", "reply_id")).alias("status"),
                                F.max("attempt").alias("attempt")))
        todo = latest.where(F.col("status").isin(*FAILED_STATUSES) & (F.col("attempt") < max_attempts))
        if todo.isEmpty():
            break
        base = current.agg(F.coalesce(F.max("reply_id"), F.lit(0)).alias("base")).first()["base"]
        resend = records.join(todo.select("record_id", "status"), "record_id")
        note = F.concat(F.lit(instruction), F.lit("Your previous reply was rejected as "), F.col("status"),
                        F.lit(". "), record_json(records.columns))
        prompts = resend.select("record_id", F.array(F.struct(F.lit("user").alias("role"),
                                                              note.alias("content"))).alias("messages"))
        fresh = (complete_prompts(prompts, model)
                 .join(todo.select("record_id", (F.col("attempt") + 1).alias("attempt")), "record_id")
                 .select((F.lit(base) + F.col("record_id") * max_attempts + F.col("attempt")).alias("reply_id"),
                         "record_id", F.col("attempt").cast("int").alias("attempt"), "reply"))
        fresh = persist_replies(spark, fresh, f"{workdir.rstrip('/')}/round={round_no}")
        current = current.unionByName(fresh)
    return validate_replies(current, records)
