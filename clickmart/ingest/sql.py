"""DuckDB reference SQL that defines the expected results of the ingest queries in tests."""

from clickmart.functions.sql import parse_time_sql
from clickmart.schemas import EVENT_FIELDS

FIELDS = ", ".join(EVENT_FIELDS)
_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_JSON_FIELD_EXPRS = ", ".join(
    f"members['{name}'].text AS {name}" for name in EVENT_FIELDS
)
_COALESCED_FIELDS = ", ".join(
    f"coalesce({name}, '') AS {name}" for name in EVENT_FIELDS
)


def _decode_json_cte(name: str, source_query: str) -> str:
    """Return CTEs that parse the ``text`` column of ``source_query``, adding its JSON ``kind`` and the event fields.

    If an object has duplicate keys, the last value is used.
    """
    return f"""
{name}_text AS (
    SELECT *, CASE WHEN json_valid(text)
                    AND NOT regexp_matches(regexp_replace(text, '"(?:[^"\\\\]|\\\\.)*"', '""', 'g'),
                                           '(?i)nan|inf|,\\s*[]}}]')
                   THEN json_type(text) END AS kind
    FROM ({source_query})),
{name}_member AS (
    SELECT text, m.key AS member_name,
           arg_max({{'kind': m.type, 'text': json_extract_string(m.value, '$')}}, m.id) AS member
    FROM (SELECT DISTINCT text FROM {name}_text WHERE kind = 'OBJECT'), json_each(text) AS m
    GROUP BY text, m.key),
{name} AS (
    SELECT t.*, {_JSON_FIELD_EXPRS}
    FROM {name}_text AS t
    LEFT JOIN (SELECT text, map_from_entries(list((member_name, member))) AS members FROM {name}_member GROUP BY text)
    USING (text))"""


EXPORTS_CTE = f"""
csv_line AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)*') THEN list_transform(
                  regexp_extract_all(line_text || ',', '({_CSV_FIELD_PATTERN}),', 1),
                  lambda f: CASE WHEN f LIKE '"%' THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END)
              END AS fields
    FROM export_lines WHERE line_no <> 1 AND line_text <> ''),
csv_event AS (
    SELECT {", ".join(f"fields[{position}] AS {name}" for position, name in enumerate(EVENT_FIELDS, 1))}
    FROM csv_line WHERE len(fields) = 9)"""
TOPIC_CTE = _decode_json_cte(
    "message", "SELECT *, TRY(decode(msg_value)) AS text FROM topic_records"
)
INBOX_CTE = _decode_json_cte(
    "inbox",
    "SELECT *, line_text AS text FROM inbox_lines WHERE trim(line_text, ' ' || chr(9)) <> ''",
)

PUBLISHED_MESSAGES = f"""
WITH {EXPORTS_CTE}
SELECT user_id AS msg_key, CAST(to_json(csv_event) AS VARCHAR) AS msg_value, {FIELDS} FROM csv_event"""

LOADED_EXPORT_FILES = f"""
WITH {EXPORTS_CTE}
SELECT file_name, CASE WHEN file_name < '2024' THEN 1 ELSE 2 END AS run_no,
       count(*) FILTER (len(fields) = 9) AS events, count(*) FILTER (len(fields) IS DISTINCT FROM 9) AS rejects
FROM csv_line GROUP BY file_name"""

MALFORMED_LINES = f"""
WITH {EXPORTS_CTE}
SELECT file_name, line_no,
       CASE WHEN len(fields) < 9 THEN 'too_few_fields' WHEN len(fields) > 9 THEN 'too_many_fields'
            ELSE 'bad_quoting' END AS reason,
       CAST(len(fields) AS INTEGER) AS field_count, line_text
FROM csv_line WHERE len(fields) IS DISTINCT FROM 9"""

DRAINED_EVENTS = f"WITH {TOPIC_CTE} SELECT {FIELDS} FROM message WHERE kind = 'OBJECT'"

LOADED_INBOX_EVENTS = f"WITH {INBOX_CTE} SELECT {FIELDS} FROM inbox"

DEAD_LETTERS = f"""
WITH {TOPIC_CTE}
SELECT partition_no, offset_no,
       CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'empty' WHEN text IS NULL THEN 'not_utf8'
            WHEN kind IS NULL THEN 'not_json' ELSE 'not_object' END AS reason,
       CAST(octet_length(msg_value) AS INTEGER) AS value_bytes
FROM message_text WHERE kind IS DISTINCT FROM 'OBJECT'"""

JSON_FIELD_TYPES = f"""
WITH {INBOX_CTE},
declared AS (SELECT DISTINCT text, unnest({list(EVENT_FIELDS)}) AS member_name FROM inbox_text WHERE kind = 'OBJECT')
SELECT member_name,
       CASE WHEN member IS NULL THEN 'missing' WHEN member.kind = 'VARCHAR' THEN 'string'
            WHEN member.kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number' ELSE lower(member.kind) END AS json_kind,
       member_name IN {EVENT_FIELDS} AS is_declared, count(*) AS line_count, count(DISTINCT file_name) AS file_count
FROM inbox_member FULL JOIN declared USING (text, member_name) JOIN inbox_text USING (text)
GROUP BY ALL"""

DELIVERY_GAPS = f"""
WITH {EXPORTS_CTE}, {TOPIC_CTE}, {INBOX_CTE},
sighting AS (
    SELECT {FIELDS}, 'export' AS stop FROM csv_event
    UNION ALL SELECT {_COALESCED_FIELDS}, 'topic' FROM message WHERE kind = 'OBJECT'
    UNION ALL SELECT {_COALESCED_FIELDS}, 'inbox' FROM inbox WHERE kind = 'OBJECT')
SELECT {FIELDS}, count(*) FILTER (stop = 'export') AS export_copies, count(*) FILTER (stop = 'topic') AS topic_copies,
       count(*) FILTER (stop = 'inbox') AS inbox_copies
FROM sighting GROUP BY ALL HAVING export_copies <> topic_copies OR topic_copies <> inbox_copies"""

OUT_OF_ORDER_RECORDS = f"""
WITH {TOPIC_CTE},
timed AS (
    SELECT TRY(decode(msg_key)) AS user_id, partition_no, offset_no, {parse_time_sql("event_time")} AS time FROM message),
judged AS (
    SELECT *, date_diff('second', time, max(time) OVER (PARTITION BY user_id, partition_no ORDER BY offset_no))
              AS setback
    FROM timed WHERE user_id <> '' AND time IS NOT NULL)
SELECT user_id, count(*) AS records, count(DISTINCT partition_no) AS partition_count,
       count(*) FILTER (setback > 0) AS out_of_order, max(setback) AS max_setback_seconds
FROM judged GROUP BY user_id"""

PARTITION_SKEW = """
WITH record AS (SELECT *, count(msg_key) OVER (PARTITION BY partition_no, msg_key) AS of_key FROM topic_records)
SELECT partition_no, count(*) AS records, min(offset_no) AS first_offset, max(offset_no) AS last_offset,
       last_offset - first_offset + 1 - records AS missing_offsets,
       CAST(coalesce(sum(octet_length(msg_value)), 0) AS BIGINT) AS value_bytes, max(of_key) / records AS top_key_share,
       count(*) / avg(count(*)) OVER () AS load_ratio
FROM record GROUP BY partition_no"""
