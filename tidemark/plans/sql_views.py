"""DuckDB view text used by the reference SQL of the questionnaire queries.

Each query module states what its query returns as plain SQL over the raw
tables (``answer_log``, ``questions`` ...). The SQL is independent of the
Spark code and serves as its test. These common table expressions define
the shared terms: decoded messages, valid changes, events and current rows.
"""

from __future__ import annotations

from tidemark.functions.envelope import ANSWER_FIELDS, QUESTION_FIELDS

# Same white-space class and decimal pattern as tidemark.functions.text.
WS = (r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
      r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def ws_trim_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{WS}+|{WS}+$', '', 'g')"


def score_sql(type_expr: str, value_expr: str) -> str:
    t = ws_trim_sql(value_expr)
    return (f"CASE WHEN lower({ws_trim_sql(type_expr)}) = 'score' "
            f"AND regexp_matches({t}, '{DECIMAL}') THEN CAST({t} AS DOUBLE) END")


def _image(side: str, fields) -> str:
    return ", ".join(f"j->>'$.{side}.{f}' AS {f}" for f in fields)


def decoded_cte(prefix: str, table: str, fields) -> str:
    """CTEs ``{prefix}_msgs`` (distinct, decoded, with reason) and ``{prefix}_events``."""
    return f"""
{prefix}_raw AS (
  SELECT DISTINCT partition, "offset", log_time, key, value FROM {table}
), {prefix}_j AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j
  FROM {prefix}_raw
), {prefix}_p AS (
  SELECT *, j->>'$.op' AS op,
         CASE json_type(j, '$.before') WHEN 'OBJECT' THEN 'OBJECT' ELSE 'NULL' END AS tb,
         CASE json_type(j, '$.after') WHEN 'OBJECT' THEN 'OBJECT' ELSE 'NULL' END AS ta,
         make_timestamp(TRY_CAST(j->>'$.source.ts_ms' AS BIGINT) * 1000) AS commit_time
  FROM {prefix}_j
), {prefix}_msgs AS (
  SELECT *, CASE
      WHEN value IS NULL THEN NULL
      WHEN j IS NULL THEN 'malformed_json'
      WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'unknown_op'
      WHEN (op IN ('r', 'c') AND ta = 'NULL') OR (op = 'u' AND (tb = 'NULL' OR ta = 'NULL'))
           OR (op = 'd' AND tb = 'NULL') THEN 'missing_image'
      WHEN (tb = 'OBJECT' AND j->>'$.before.id' IS NULL)
           OR (ta = 'OBJECT' AND j->>'$.after.id' IS NULL) THEN 'null_key'
    END AS reason
  FROM {prefix}_p
), {prefix}_valid AS (
  SELECT * FROM {prefix}_msgs WHERE value IS NOT NULL AND reason IS NULL
), {prefix}_events AS (
  SELECT partition AS _partition, "offset" AS _offset, 0 AS _sub,
         CASE op WHEN 'u' THEN '-U' ELSE '-D' END AS _kind, FALSE AS _add,
         log_time AS _log_time, commit_time AS _commit_time, {_image('before', fields)}
  FROM {prefix}_valid WHERE op IN ('u', 'd')
  UNION ALL
  SELECT partition, "offset", 1, CASE op WHEN 'u' THEN '+U' ELSE '+I' END, TRUE,
         log_time, commit_time, {_image('after', fields)}
  FROM {prefix}_valid WHERE op IN ('r', 'c', 'u')
)"""


def current_cte(prefix: str, fields, name: str, extra: str = "", adds_only: bool = True) -> str:
    """CTE ``name``: each id's event of greatest position (only adds unless ``adds_only`` is off)."""
    cols = ", ".join(fields)
    keep = " AND _add" if adds_only else ""
    return f"""
{name} AS (
  SELECT {cols}{extra} FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY _partition DESC, _offset DESC, _sub DESC) AS _rn
    FROM {prefix}_events) WHERE _rn = 1{keep}
)"""


ANSWER_FIELDS_SQL = ", ".join(ANSWER_FIELDS)
QUESTION_FIELDS_SQL = ", ".join(QUESTION_FIELDS)

# answer_msgs, answer_valid, answer_events and current_answers.
ANSWER_VIEWS = (decoded_cte("answer", "answer_log", ANSWER_FIELDS) + ","
                + current_cte("answer", ANSWER_FIELDS, "current_answers"))

# question_msgs, question_events and current_questions (questions with the log applied).
QUESTION_VIEWS = (decoded_cte("question", "question_log", QUESTION_FIELDS) + ","
                  + current_cte("question", QUESTION_FIELDS, "question_last", ", _add", adds_only=False)
                  + f""",
current_questions AS (
  SELECT {QUESTION_FIELDS_SQL} FROM question_last WHERE _add
  UNION ALL
  SELECT {QUESTION_FIELDS_SQL} FROM questions q
  WHERE NOT EXISTS (SELECT 1 FROM question_last l WHERE l.id = q.id)
)""")


def with_views(*views: str) -> str:
    return "WITH " + ",".join(v.strip("\n") for v in views) + "\n"
