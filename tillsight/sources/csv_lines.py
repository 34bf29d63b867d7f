"""Till CSV files: split raw lines, validate them against the declared schema, quarantine the rest.

Lines arrive as ``(file_name, line_no, line)`` rows, either from a landed-lines
table or from :func:`read_landed_lines`. Splitting, unquoting, validation and
typing are column expressions evaluated in generated code; no schema is ever
inferred. Every input line ends up in exactly one place: skipped (header or
blank), a typed sale line, or the quarantine with the first reason it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schema import CSV_HEADER, TRANSACTION_SCHEMA

# One CSV field followed by its comma: a double-quoted field (quotes doubled inside) or a
# run of non-commas. A comma is appended to the line so that every field has one. The repeat never
# gives text back, so a quoted field of any length needs no stack.
FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,]*),'
# Accepted sale times: yyyy-MM-dd HH:mm:ss or yyyy-MM-dd HH:mm.
TIMESTAMP_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}(:[0-9]{2})?\z"
INTEGER_SHAPE = r"^-?[0-9]+\z"
DECIMAL_SHAPE = r"^-?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

QUARANTINE_REASONS = ["field_count", "bad_timestamp", "bad_item_id", "bad_employee_id", "bad_price"]


def _substring_inner(field: Column) -> Column:
    return F.substring(field, F.lit(2), F.length(field) - 2)


def _number(text: Column, shape: str, as_type: str) -> Column:
    """The typed value of a well-formed number field; null when empty or malformed."""
    return F.when(text.rlike(shape), text.try_cast(as_type))


def classify_lines(rows: DataFrame, header: str = CSV_HEADER) -> DataFrame:
    """Split and validate every line.

    Adds ``status`` (``skipped``, ``valid`` or ``invalid``), ``reason`` (the
    first failing check, null unless invalid) and the seven typed columns
    (null unless valid). Each field is split, unquoted and cast once; the
    checks then only test the typed values.
    """
    line = F.regexp_replace(F.col("line"), "\r\\z", "")
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(FIELD_PATTERN), 1)
    split = rows.select("file_name", "line_no", "line", line.alias("clean"), raw.alias("raw"))
    seven = F.size("raw") == 7
    fields = split.select("file_name", "line_no", "line", "clean",
                          (seven & (F.array_join(F.col("raw"), ",") == F.col("clean"))).alias("seven"),
                          *[F.when(seven, _unquote_field(F.col("raw")[i])).alias(f"f{i}") for i in range(7)])
    ts_text, loc, item_id, emp_id, name, item, price = [F.col(f"f{i}") for i in range(7)]
    typed = fields.select(
        "file_name", "line_no", "line", "clean", "seven", *[f"f{i}" for i in range(7)],
        F.when(ts_text.rlike(TIMESTAMP_SHAPE), ts_text.try_cast("timestamp_ntz")).alias("ts_v"),
        _number(item_id, INTEGER_SHAPE, "bigint").alias("item_v"),
        _number(emp_id, INTEGER_SHAPE, "bigint").alias("emp_v"),
        _number(price, DECIMAL_SHAPE, "double").alias("price_v"))

    def bad(text: Column, value: Column) -> Column:
        return (text != "") & value.isNull()

    reason = (F.when(~F.col("seven"), "field_count")
               .when(F.col("ts_v").isNull(), "bad_timestamp")
               .when(bad(item_id, F.col("item_v")), "bad_item_id")
               .when(bad(emp_id, F.col("emp_v")), "bad_employee_id")
               .when(bad(price, F.col("price_v")), "bad_price"))
    skipped = (F.col("clean") == "") | (F.col("clean") == F.lit(header))
    checked = typed.select("*", F.when(~skipped, reason).alias("reason"), skipped.alias("skipped"))
    status = F.when(F.col("skipped"), "skipped").when(F.col("reason").isNull(), "valid").otherwise("invalid")

    def empty_null(c: Column) -> Column:
        return F.when(c != "", c)

    valid = F.col("status") == "valid"
    out = (checked.withColumn("status", status)
                  .select("file_name", "line_no", "line", "status", "reason",
                          F.when(valid, F.col("ts_v")).alias("ts"),
                          F.when(valid, empty_null(loc)).alias("location"),
                          F.when(valid, F.col("item_v")).alias("item_id"),
                          F.when(valid, F.col("emp_v")).alias("employee_id"),
                          F.when(valid, empty_null(name)).alias("employee_name"),
                          F.when(valid, empty_null(item)).alias("item"),
                          F.when(valid, F.col("price_v")).alias("price")))
    # A filter on ``status`` would otherwise be pushed below these projections
    # with every field expression inlined into it, splitting each line once per
    # reference. A one-row generator is a boundary filters do not cross.
    return out.select(F.inline(F.array(F.struct(*out.columns))))


def _unquote_field(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    return F.when(quoted, F.regexp_replace(_substring_inner(field), '""', '"')).otherwise(field)


def valid_sale_lines(classified: DataFrame) -> DataFrame:
    """Typed sale lines of the valid CSV lines, keyed by file and line number."""
    return (classified.where(F.col("status") == "valid")
                      .select("file_name", "line_no", *TRANSACTION_SCHEMA.fieldNames()))


def quarantined_lines(classified: DataFrame) -> DataFrame:
    """Invalid lines as stored, with the first reason each fails."""
    return classified.where(F.col("status") == "invalid").select("file_name", "line_no", "line", "reason")


def ingest_pos_csv(rows: DataFrame) -> DataFrame:
    """Valid lines of landed till CSV text as typed sale lines."""
    return valid_sale_lines(classify_lines(rows))


def pos_csv_quarantine(rows: DataFrame) -> DataFrame:
    """Landed till CSV lines that fail validation, with the reason."""
    return quarantined_lines(classify_lines(rows))


def read_landed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV files as ``(file_name, line_no, line)`` rows.

    Each till file is read whole (a till file holds one day of one till, a
    bounded size) so that line numbers are exact; files spread over tasks.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("value"))
    lines = F.split(F.regexp_replace(F.col("value"), "\n\\z", ""), "\n")
    return files.select("file_name", F.posexplode(lines).alias("pos", "line")) \
        .select("file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def write_landing(classified: DataFrame, path: str) -> None:
    """Append valid and invalid lines to a landing table in one pass, partitioned by ``status``.

    :func:`valid_sale_lines` and :func:`quarantined_lines` of the table each read their own partition.
    """
    kept = classified.where(F.col("status") != "skipped")
    text = F.when(F.col("status") == "invalid", F.col("line"))  # a valid line is kept in its typed columns
    kept.withColumn("line", text).write.mode("append").partitionBy("status").parquet(path)


def read_transactions(spark: SparkSession, path: str, ts_format: str | None = None) -> DataFrame:
    """Read clean till CSV files with a header through the declared seven-column schema.

    Fields map to columns by position; malformed records fail the read rather
    than turning silently into nulls.
    """
    reader = (spark.read.schema(TRANSACTION_SCHEMA).option("header", "true").option("mode", "FAILFAST")
                   .option("timestampNTZFormat", ts_format or "yyyy-MM-dd HH:mm[:ss]"))
    return reader.csv(path)
