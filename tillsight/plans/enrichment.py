"""Record cleaning over ``employee_records`` and recorded ``model_replies``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.operators import enrichment
from tillsight.sources.tables import employee_records, model_replies, published, written


def serialize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every directory record as one JSON object text."""
    return enrichment.serialize_records(employee_records(spark, data_dir))


def flagged_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Must-fix, may-change and locked fields of every record."""
    return enrichment.flagged_fields(employee_records(spark, data_dir))


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaning prompt per record with something to fix."""
    return enrichment.build_prompts(employee_records(spark, data_dir))


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict JSON parsing of every recorded model reply."""
    return enrichment.parse_responses(model_replies(spark, data_dir))


def validate_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """A status and the valid corrections of every recorded reply."""
    return enrichment.validate_replies(model_replies(spark, data_dir), employee_records(spark, data_dir))


def apply_record_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the chosen valid corrections into the directory records, written as the corrected table."""
    records = employee_records(spark, data_dir)
    merged = enrichment.apply_corrections(records, enrichment.validate_replies(model_replies(spark, data_dir), records))
    return written(merged, "corrected-records")


def current_employee_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """The directory with one trusted entry per employee, published as ``employee_directory``."""
    records = employee_records(spark, data_dir)
    validated = enrichment.validate_replies(model_replies(spark, data_dir), records)
    return published(enrichment.current_directory(records, validated), "employee_directory")


def enrichment_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replies and records per attempt and status."""
    return enrichment.status_summary(validate_model_replies(spark, data_dir))


# Reference SQL (DuckDB).

_EDITABLE = "['email', 'employee_name', 'hired_on', 'location', 'notes', 'phone', 'role']"
_COLUMNS = ("['record_id', 'employee_id', 'employee_name', 'location', 'role', 'hired_on', 'email', 'phone', "
            "'notes', 'changed_at', 'fixes']")

_FLAGS = f"""
fl AS (SELECT record_id,
  list_filter({_EDITABLE}, lambda f: COALESCE(map_contains(fixes, f) AND fixes[f] = false, false)) AS must_fix,
  list_filter({_EDITABLE}, lambda f: COALESCE(map_contains(fixes, f) AND fixes[f] IS NULL, false)) AS may_change,
  list_filter({_EDITABLE}, lambda f: NOT COALESCE(map_contains(fixes, f)
                                                  AND (fixes[f] = false OR fixes[f] IS NULL), false)) AS locked
  FROM employee_records)
"""

FLAGGED_FIELDS_SQL = "WITH " + _FLAGS + " SELECT * FROM fl"

_PARSED = r"""
r AS (SELECT reply_id, record_id, attempt, reply, regexp_replace(reply, '^\s+|\s+$', '', 'g') AS t FROM model_replies),
p AS (SELECT *, CASE WHEN reply IS NULL THEN NULL WHEN json_valid(t) THEN json_type(t) = 'OBJECT' ELSE false END
                  AS is_object FROM r),
k AS (SELECT *, CASE WHEN is_object THEN list_sort(json_keys(t)) END AS keys FROM p),
m AS (SELECT *, CASE WHEN is_object THEN map_from_entries(list_transform(keys, lambda x: {'key': x, 'value':
          CASE json_type(t, '$."' || x || '"') WHEN 'VARCHAR' THEN json_extract_string(t, '$."' || x || '"')
               WHEN 'NULL' THEN NULL ELSE CAST(json_extract(t, '$."' || x || '"') AS VARCHAR) END})) END AS parsed
      FROM k)
"""

PARSE_RESPONSES_SQL = "WITH " + _PARSED + " SELECT reply_id, is_object, keys, parsed FROM m"

_VALIDATED = "WITH " + _PARSED + "," + _FLAGS + f""",
j AS (SELECT m.*, fl.must_fix, fl.locked, fl.record_id IS NOT NULL AS known FROM m LEFT JOIN fl USING (record_id)),
s AS (SELECT *, CASE
   WHEN NOT known OR len(must_fix) = 0 THEN 'skipped'
   WHEN reply IS NULL THEN 'model_error'
   WHEN NOT is_object
     OR len(list_filter(keys, lambda x: json_type(t, '$."' || x || '"') NOT IN ('VARCHAR', 'NULL'))) > 0
     OR len(list_filter(keys, lambda x: NOT list_contains({_COLUMNS}, x))) > 0
     OR len(list_filter(keys, lambda x: list_contains(must_fix, x) AND parsed[x] IS NULL)) > 0
     OR (parsed['hired_on'] IS NOT NULL AND NOT (regexp_full_match(parsed['hired_on'], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                                AND try_strptime(parsed['hired_on'], '%Y-%m-%d') IS NOT NULL))
     THEN 'malformed'
   WHEN len(list_filter(keys, lambda x: list_contains(locked, x) OR NOT list_contains({_EDITABLE}, x))) > 0
     THEN 'locked_field'
   ELSE 'ok' END AS status FROM j),
v AS (SELECT reply_id, record_id, attempt, status, CASE WHEN status = 'ok' THEN parsed END AS enrichment FROM s)
"""

VALIDATE_MODEL_REPLIES_SQL = _VALIDATED + " SELECT * FROM v"

ENRICHMENT_STATUS_SUMMARY_SQL = _VALIDATED + """
SELECT attempt, status, COUNT(*) AS n_replies, COUNT(DISTINCT record_id) AS n_records FROM v GROUP BY 1, 2
"""

APPLY_RECORD_CORRECTIONS_SQL = _VALIDATED + """,
c AS (SELECT record_id, arg_max(reply_id, (attempt, reply_id)) AS reply_id FROM v WHERE status = 'ok' GROUP BY 1),
ce AS (SELECT c.record_id, c.reply_id, v.enrichment AS e FROM c JOIN v ON c.reply_id = v.reply_id)
SELECT r.record_id, r.employee_id,
  CASE WHEN map_contains(e, 'employee_name') THEN e['employee_name'] ELSE r.employee_name END AS employee_name,
  CASE WHEN map_contains(e, 'location') THEN e['location'] ELSE r.location END AS location,
  CASE WHEN map_contains(e, 'role') THEN e['role'] ELSE r.role END AS role,
  CASE WHEN map_contains(e, 'hired_on') THEN CAST(e['hired_on'] AS DATE) ELSE r.hired_on END AS hired_on,
  CASE WHEN map_contains(e, 'email') THEN e['email'] ELSE r.email END AS email,
  CASE WHEN map_contains(e, 'phone') THEN e['phone'] ELSE r.phone END AS phone,
  CASE WHEN map_contains(e, 'notes') THEN e['notes'] ELSE r.notes END AS notes,
  r.changed_at, ce.reply_id IS NOT NULL AS corrected, ce.reply_id
FROM employee_records r LEFT JOIN ce USING (record_id)
"""

CURRENT_EMPLOYEE_DIRECTORY_SQL = _VALIDATED + """,
c AS (SELECT record_id, arg_max(enrichment, (attempt, reply_id)) AS e FROM v WHERE status = 'ok' GROUP BY 1),
f AS (SELECT unnest(['employee_name', 'location', 'role', 'hired_on', 'email', 'phone']) AS field),
u AS (SELECT r.employee_id, f.field, r.changed_at, r.record_id,
  CASE WHEN COALESCE(map_contains(e, field), false) THEN e[field]
       WHEN COALESCE(fixes[field], true) THEN CASE field WHEN 'employee_name' THEN employee_name WHEN 'location' THEN location
         WHEN 'role' THEN role WHEN 'hired_on' THEN CAST(hired_on AS VARCHAR) WHEN 'email' THEN email ELSE phone END
  END AS value
  FROM employee_records r LEFT JOIN c USING (record_id) CROSS JOIN f),
w AS (SELECT * FROM u WHERE value IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY employee_id, field ORDER BY changed_at DESC, record_id DESC) = 1),
n AS (SELECT employee_id, COUNT(*) AS n_records, MAX(changed_at) AS last_changed_at FROM employee_records GROUP BY 1)
SELECT n.employee_id, MAX(value) FILTER (field = 'employee_name') AS employee_name,
  MAX(value) FILTER (field = 'location') AS location, MAX(value) FILTER (field = 'role') AS role,
  CAST(MAX(value) FILTER (field = 'hired_on') AS DATE) AS hired_on, MAX(value) FILTER (field = 'email') AS email,
  MAX(value) FILTER (field = 'phone') AS phone, n_records, last_changed_at
FROM n LEFT JOIN w USING (employee_id) GROUP BY n.employee_id, n_records, last_changed_at
"""
