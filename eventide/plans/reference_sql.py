"""Reference SQL (DuckDB dialect) stating what the queries return, used to test them.

Each statement reads the input tables as views named after them (for example
``topic_messages``). Times come back as naive UTC timestamps. The statements
are deliberately plain -- whole-log window functions, direct JSON checks -- so
they state the rules independently of the distributed plans they test.
"""

from __future__ import annotations

# An ISO-8601 instant with an offset, as readings must carry it.
ISO_RE = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,3})?(Z|[+-]\d{2}:\d{2})"


def _reading_test(s: str) -> str:
    """SQL predicate: the text ``s`` is a reading (guarded so invalid JSON is never inspected)."""
    return f"""(CASE WHEN json_valid({s}) AND json_type({s}) = 'OBJECT'
         THEN coalesce(json_type({s}, '$.timestamp') = 'VARCHAR'
                       AND regexp_full_match(json_extract_string({s}, '$.timestamp'), '{ISO_RE}')
                       AND json_type({s}, '$.data') IN ('BIGINT', 'UBIGINT'), false)
         ELSE false END)"""


def _readings_cte(topics: tuple[str, ...]) -> str:
    names = ", ".join(f"'{t}'" for t in topics)
    return f"""
m AS (
  SELECT topic, "partition" AS part, "offset" AS off, key, "timestamp" AS sent, try(decode(value)) AS s
  FROM topic_messages WHERE topic IN ({names}) AND value IS NOT NULL
),
rd AS (
  SELECT topic, part, off, key, sent, json_extract_string(s, '$.timestamp') AS t,
         CAST(json_extract(s, '$.data') AS BIGINT) AS data,
         epoch_ms(CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) AS ms
  FROM (SELECT * FROM m WHERE {_reading_test('s')})
)"""


def _late_cte(log: str, size_ms: int, delay_ms: int, source: str = "rd", order: str = "off") -> str:
    return f"""
w AS (
  SELECT *, max(ms) OVER (PARTITION BY {log} ORDER BY {order}
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
         ms - (((ms % {size_ms}) + {size_ms}) % {size_ms}) AS ws
  FROM {source}
),
fl AS (SELECT *, coalesce(ws + {size_ms} - 1 <= prev - {delay_ms}, false) AS late FROM w),
kept AS (SELECT * FROM fl WHERE NOT late)"""


def _rollup(topics=("sensor-input",), log="part", size_ms=1000, delay_ms=1000, keys: str = "") -> str:
    kcols = f"{keys}, " if keys else ""
    return f"""WITH {_readings_cte(topics)}, {_late_cte(log, size_ms, delay_ms)}
SELECT {kcols}make_timestamp(ws * 1000) AS ts, CAST(sum(data) AS BIGINT) AS v
FROM kept GROUP BY {kcols}ws
HAVING ws + {size_ms} <= (SELECT max(ms) FROM kept) - {delay_ms}"""


READING_ROLLUP_SQL = _rollup()
READING_ROLLUP_NATIVE_SQL = f"""WITH {_readings_cte(('sensor-input',))},
w AS (SELECT ms - (((ms % 1000) + 1000) % 1000) AS ws, data FROM rd)
SELECT make_timestamp(ws * 1000) AS ts, CAST(sum(data) AS BIGINT) AS v FROM w GROUP BY ws
HAVING ws + 1000 <= (SELECT max(ms) FROM rd) - 1000"""
READING_ROLLUP_HOURLY_SQL = _rollup(size_ms=3_600_000)
READING_ROLLUP_WIDE_DELAY_SQL = _rollup(delay_ms=7_200_000)
COMBINED_TOPIC_ROLLUP_SQL = _rollup(("sensor-input", "mic-input"), log="topic, part")
DEVICE_SECOND_SUMS_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)}
SELECT try(decode(key)) AS device, make_timestamp(ws * 1000) AS ts, CAST(sum(data) AS BIGINT) AS v
FROM kept GROUP BY key, ws
HAVING ws + 1000 <= (SELECT max(ms) FROM kept) - 1000"""

ROLLUP_MESSAGES_SQL = f"""SELECT ts, '{{"ts":' || CAST(epoch_ms(ts) AS VARCHAR) || ',"v":' || CAST(v AS VARCHAR) || '}}' AS value
FROM ({READING_ROLLUP_SQL})"""

READINGS_TYPED_SQL = f"""WITH {_readings_cte(('sensor-input', 'mic-input', 'raw-records'))}
SELECT topic, part AS "partition", off AS "offset", make_timestamp(ms * 1000) AS ts, data FROM rd"""

READING_WATERMARKS_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)}
SELECT part AS "partition", off AS "offset", make_timestamp(ms * 1000) AS ts,
       make_timestamp((prev - 1000) * 1000) AS wm, late FROM fl"""

LATE_READINGS_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)}
SELECT part AS "partition", off AS "offset", make_timestamp(ms * 1000) AS ts, data, prev - ms AS behind_ms
FROM fl WHERE late"""

READING_SECOND_SUMS_SQL = f"""WITH {_readings_cte(('sensor-input',))}
SELECT make_timestamp((ms - (((ms % 1000) + 1000) % 1000)) * 1000) AS ts, count(*) AS doc_count,
       CAST(sum(data) AS BIGINT) AS v
FROM rd GROUP BY 1"""

LATE_COUNTS_BY_LOG_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)},
msgs AS (SELECT "partition" AS part, count(*) AS messages FROM topic_messages
         WHERE topic = 'sensor-input' GROUP BY 1),
lc AS (SELECT part, count(*) AS readings, count(*) FILTER (WHERE late) AS late FROM fl GROUP BY 1)
SELECT msgs.part AS "partition", messages, coalesce(readings, 0) AS readings, coalesce(late, 0) AS late,
       CASE WHEN coalesce(readings, 0) > 0 THEN late / readings END AS late_share
FROM msgs LEFT JOIN lc USING (part)"""

LATE_SHARE_BY_HOUR_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)}
SELECT part AS "partition", date_trunc('hour', make_timestamp(epoch_us(sent))) AS hour, count(*) AS readings,
       count(*) FILTER (WHERE late) AS late, count(*) FILTER (WHERE late) / count(*) AS late_share
FROM fl GROUP BY 1, 2"""

DEVICE_TOTALS_SQL = f"""WITH {_readings_cte(('sensor-input',))}
SELECT try(decode(key)) AS device, count(*) AS readings, CAST(sum(data) AS BIGINT) AS total,
       make_timestamp(min(ms) * 1000) AS first_ts, make_timestamp(max(ms) * 1000) AS last_ts
FROM rd GROUP BY key"""

READING_RECORD_LINES_SQL = f"""WITH {_readings_cte(('sensor-input',))}
SELECT part AS "partition", off AS "offset", 'Record{{timestamp=' || t || ', data=' || CAST(data AS VARCHAR) || '}}' AS line
FROM rd"""

_PLUS2 = "make_timestamp(ms * 1000) + INTERVAL 2 HOUR"
RESTAMPED_READINGS_SQL = f"""WITH {_readings_cte(('sensor-input',))}
SELECT part AS "partition", off AS "offset",
       '{{"timestamp":"' || strftime({_PLUS2}, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN ms % 1000 = 0 THEN '' ELSE '.' || rtrim(lpad(CAST(ms % 1000 AS VARCHAR), 3, '0'), '0') END
       || '+02:00","data":' || CAST(data AS VARCHAR) || '}}' AS value
FROM rd"""

TOPIC_REPLAY_SQL = """SELECT "partition", "offset", key, value FROM topic_messages WHERE topic = 'sensor-input'"""

RESENT_MESSAGES_BY_LOG_SQL = """SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS messages, count(*) AS payloads,
       CAST(sum(n) AS BIGINT) - count(*) AS resent
FROM (SELECT topic, "partition", key, value, count(*) AS n FROM topic_messages WHERE value IS NOT NULL GROUP BY ALL)
GROUP BY 1, 2"""

LOG_POSITIONS_SQL = """SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset, make_timestamp(epoch_us(min("timestamp"))) AS first_sent,
       make_timestamp(epoch_us(max("timestamp"))) AS last_sent, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM topic_messages GROUP BY 1, 2"""


def _reject_reason(s: str, raw_null: str, empty: str, empty_reason: str) -> str:
    return f"""CASE WHEN {raw_null} THEN 'null'
     WHEN {empty} THEN '{empty_reason}'
     WHEN {_reading_test(s)} THEN NULL
     WHEN {s} IS NULL OR NOT json_valid({s}) THEN 'not_json'
     WHEN json_type({s}) <> 'OBJECT' THEN 'not_object'
     WHEN coalesce(json_type({s}, '$.timestamp') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string({s}, '$.timestamp'), '{ISO_RE}'), false) = false
          THEN 'bad_timestamp'
     ELSE 'bad_data' END"""


READING_REJECTS_SQL = f"""SELECT topic, "partition", "offset", reason FROM (
  SELECT topic, "partition", "offset",
         {_reject_reason('try(decode(value))', 'value IS NULL', 'octet_length(value) = 0', 'empty')} AS reason
  FROM topic_messages WHERE topic IN ('sensor-input', 'mic-input', 'raw-records')
) WHERE reason IS NOT NULL"""

_STRIPPED = r"regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\s+$', '')"
_LINES = f"""SELECT file, line_no, {_STRIPPED.replace('\\x{FEFF}', chr(0xFEFF))} AS s FROM reading_lines"""

LINE_REJECTS_SQL = f"""SELECT file, line_no, reason FROM (
  SELECT file, line_no, {_reject_reason('s', 'false', 'length(s) = 0', 'blank')} AS reason FROM ({_LINES})
) WHERE reason IS NOT NULL"""

LINE_INGEST_SQL = "SELECT file, line_no, line AS value FROM reading_lines"

READING_ROLLUP_FROM_LINES_SQL = f"""WITH
rd AS (
  SELECT file, line_no, CAST(json_extract(s, '$.data') AS BIGINT) AS data,
         epoch_ms(CAST(json_extract_string(s, '$.timestamp') AS TIMESTAMPTZ)) AS ms
  FROM ({_LINES}) WHERE {_reading_test('s')}
), {_late_cte('file', 1000, 1000, order='line_no')}
SELECT make_timestamp(ws * 1000) AS ts, CAST(sum(data) AS BIGINT) AS v
FROM kept GROUP BY ws HAVING ws + 1000 <= (SELECT max(ms) FROM kept) - 1000"""

_ARCHIVE_TYPES = """
a AS (
  SELECT "partition" AS part, "offset" AS off, value, try(decode(value)) AS s FROM topic_messages
  WHERE topic = 'raw-records'
),
b AS (
  SELECT *, CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) END AS kind FROM a
),
c AS (
  SELECT *,
    CASE WHEN kind = 'OBJECT' THEN json_type(s, '$.timestamp') END AS tt,
    CASE WHEN kind = 'OBJECT' THEN json_type(s, '$.data') END AS dt,
    CASE WHEN kind = 'OBJECT' THEN json_keys(s) END AS keys
  FROM b
),
d AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN kind IS NULL THEN 'not_json'
         WHEN kind <> 'OBJECT' THEN 'not_object'
         WHEN len(list_filter(keys, lambda k: k NOT IN ('timestamp', 'data'))) > 0 THEN 'unknown_field'
         WHEN NOT (tt IS NULL OR tt IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'bad_timestamp'
         WHEN NOT (dt IS NULL OR dt IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
                   OR (dt = 'VARCHAR' AND regexp_full_match(json_extract_string(s, '$.data'), '-?[0-9]+')
                       AND TRY_CAST(json_extract_string(s, '$.data') AS BIGINT) IS NOT NULL))
              THEN 'bad_data'
    END AS reason
  FROM c
)"""

TOPIC_ARCHIVE_SQL = f"""WITH {_ARCHIVE_TYPES}
SELECT CASE WHEN tt IS NULL OR tt = 'NULL' THEN NULL ELSE json_extract_string(s, '$.timestamp') END AS "timestamp",
       CASE WHEN dt IS NULL OR dt = 'NULL' THEN 0
            WHEN dt = 'DOUBLE' THEN CAST(trunc(CAST(json_extract(s, '$.data') AS DOUBLE)) AS BIGINT)
            WHEN dt = 'VARCHAR' THEN CAST(json_extract_string(s, '$.data') AS BIGINT)
            ELSE CAST(json_extract(s, '$.data') AS BIGINT) END AS data
FROM d WHERE reason IS NULL"""

ARCHIVE_REJECTS_SQL = f"""WITH {_ARCHIVE_TYPES}
SELECT part AS "partition", off AS "offset", reason FROM d WHERE reason IS NOT NULL"""

ARCHIVE_LINES_SQL = f"""SELECT CASE WHEN "timestamp" IS NULL THEN ''
            WHEN regexp_matches("timestamp", '[,"\\n\\r]') THEN '"' || replace("timestamp", '"', '""') || '"'
            ELSE "timestamp" END || ',' || CAST(data AS VARCHAR) AS line
FROM ({TOPIC_ARCHIVE_SQL})"""


LATE_CORRECTIONS_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)}
SELECT make_timestamp(ws * 1000) AS ts, CAST(sum(data) FILTER (NOT late) AS BIGINT) AS published,
       count(*) FILTER (late) AS late, CAST(sum(data) AS BIGINT) AS v
FROM fl GROUP BY ws HAVING count(*) FILTER (late) > 0 AND ws + 1000 <= (SELECT max(ms) FROM rd) - 1000"""

LATE_CAUSES_SQL = f"""WITH {_readings_cte(('sensor-input',))}, {_late_cte('part', 1000, 1000)},
caused AS (SELECT l.data, (SELECT min(c.off) FROM rd c WHERE c.part = l.part AND c.off < l.off AND c.ms = l.prev) AS cause, l.part
           FROM fl l WHERE l.late)
SELECT c.part AS "partition", c.off AS "offset", decode(c.key) AS device, make_timestamp(c.ms * 1000) AS ts, make_timestamp(epoch_us(c.sent)) AS sent_at,
       count(*) AS dropped, CAST(sum(l.data) AS BIGINT) AS lost
FROM caused l JOIN rd c ON c.part = l.part AND c.off = l.cause GROUP BY ALL"""

DEVICE_SESSIONS_SQL = f"""WITH {_readings_cte(('sensor-input',))},
gaps AS (SELECT key, ms, ms - lag(ms) OVER (PARTITION BY key ORDER BY ms) AS silent FROM rd WHERE key IS NOT NULL),
runs AS (SELECT *, count(*) FILTER (silent >= 300000) OVER (PARTITION BY key ORDER BY ms ROWS UNBOUNDED PRECEDING) AS run FROM gaps)
SELECT decode(key) AS device, make_timestamp(min(ms) * 1000) AS first_ts, make_timestamp(max(ms) * 1000) AS last_ts,
       count(*) AS readings, max(silent) FILTER (silent >= 300000) AS silent_ms
FROM runs GROUP BY key, run"""

DEVICE_LAST_READINGS_SQL = f"""WITH {_readings_cte(('sensor-input',))}
SELECT try(decode(key)) AS device, make_timestamp(ms * 1000) AS ts, data FROM rd WHERE key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY key ORDER BY ms DESC, sent DESC, part DESC, off DESC) = 1"""

ROLLUP_STORE_REBUILD_SQL = """SELECT doc_time, ts, v, copies, CAST(doc_time AS DATE) AS day FROM (
  SELECT make_timestamp(epoch_us(min(doc_time))) AS doc_time, ts, v, count(*) AS copies
  FROM rollup_docs WHERE starts_with(index_name, 'rollups') GROUP BY ts, v, CASE WHEN ts IS NULL THEN doc_id END)"""

TOP_PAGES_DAILY_SQL = """WITH once AS (
  SELECT min(arrived_at) AS came, channel, title, byte_diff FROM wiki_edits GROUP BY channel, title, byte_diff, diff_url, "user", summary, is_minor, is_new,
         is_unpatrolled, is_bot_edit, is_special, is_talk),
pages AS (SELECT CAST(make_timestamp(epoch_us(came)) AS DATE) AS day, channel, title, count(*) AS edits,
                 CAST(coalesce(sum(abs(CAST(byte_diff AS BIGINT))), 0) AS BIGINT) AS changed FROM once GROUP BY 1, 2, 3)
SELECT day, channel, CAST(row_number() OVER (PARTITION BY day, channel ORDER BY edits DESC, changed DESC, encode(title)) AS INT) AS rank,
       title, edits, changed
FROM pages QUALIFY rank <= 10"""

EDIT_JOB_BACKLOG_SQL = """WITH minutes AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('minute', "timestamp"), processed_at, INTERVAL 1 MINUTE)) AS minute FROM edit_messages)
SELECT "partition", make_timestamp(epoch_us(minute)) AS minute, count(*) AS waiting, make_timestamp(epoch_us(min("timestamp"))) AS oldest
FROM minutes JOIN edit_messages ON "timestamp" <= minute AND minute < processed_at
WHERE topic = 'wiki-edits' GROUP BY "partition", minute"""


def _edit_volume(size_ms: int) -> str:
    return f"""SELECT make_timestamp(w * 1000) AS wstart, "user", CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS bytes,
       '(' || "user" || ',' || CAST(CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS VARCHAR) || ')' AS value
FROM (SELECT "user", byte_diff, (epoch_us(arrived_at) // 1000) - ((epoch_us(arrived_at) // 1000) % {size_ms}) AS w
      FROM wiki_edits WHERE "user" IS NOT NULL)
GROUP BY w, "user\""""


EDIT_VOLUME_SQL = _edit_volume(5000)
EDIT_VOLUME_DAILY_SQL = _edit_volume(86_400_000)

EDIT_WINDOW_FOLD_SQL = """SELECT wstart, "user", bytes, edits FROM (
  SELECT make_timestamp(w * 1000) AS wstart, "user", CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS bytes,
         count(*) AS edits
  FROM (SELECT "user", byte_diff, (epoch_us(arrived_at) // 1000) - ((epoch_us(arrived_at) // 1000) % 5000) AS w
        FROM wiki_edits WHERE "user" IS NOT NULL)
  GROUP BY w, "user")"""

EDIT_USER_TOTALS_SQL = """SELECT "user", count(*) AS edits, CAST(coalesce(sum(byte_diff), 0) AS BIGINT) AS bytes,
       make_timestamp(epoch_us(min(arrived_at))) AS first_at, make_timestamp(epoch_us(max(arrived_at))) AS last_at
FROM wiki_edits WHERE "user" IS NOT NULL GROUP BY "user\""""

WORD_TOTALS_SQL = "SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_freqs GROUP BY word"

WORD_TOTAL_LINES_SQL = """SELECT word, 'WC ' || coalesce(word, 'null') || ' ' || coalesce(CAST(frequency AS VARCHAR), 'null') AS line
FROM (SELECT word, CAST(sum(frequency) AS BIGINT) AS frequency FROM word_freqs GROUP BY word)"""

_DOCS = "(SELECT * FROM rollup_docs WHERE starts_with(index_name, 'rollups'))"
_DOC_T = "make_timestamp(epoch_us(doc_time))"

ROLLUP_INDEX_UNION_SQL = f"SELECT index_name, doc_id, {_DOC_T} AS doc_time, ts, v, tags FROM {_DOCS}"

RECENT_DOCS_SQL = f"""SELECT doc_id, index_name, {_DOC_T} AS doc_time, ts, v FROM {_DOCS}
WHERE {_DOC_T} >= TIMESTAMP '2024-03-31 11:00:00' AND {_DOC_T} < TIMESTAMP '2024-03-31 12:00:00'"""

DASHBOARD_TRAILING_TOTAL_SQL = f"""SELECT TIMESTAMP '2024-03-31 11:00:00' AS range_from, TIMESTAMP '2024-03-31 12:00:00' AS range_to,
       count(*) AS doc_count, CAST(coalesce(sum(v), 0) AS BIGINT) AS v FROM {_DOCS}
WHERE {_DOC_T} >= TIMESTAMP '2024-03-31 11:00:00' AND {_DOC_T} < TIMESTAMP '2024-03-31 12:00:00'"""


def _histogram(part: str) -> str:
    return f"""SELECT date_trunc('{part}', {_DOC_T}) AS bucket, count(*) AS doc_count,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS v FROM {_DOCS} GROUP BY 1"""


DASHBOARD_SECOND_HISTOGRAM_SQL = _histogram("second")
DASHBOARD_MINUTE_HISTOGRAM_SQL = _histogram("minute")
DASHBOARD_DAY_HISTOGRAM_SQL = f"""SELECT make_timestamp(epoch_us(timezone('Europe/Berlin',
           date_trunc('day', timezone('Europe/Berlin', doc_time))))) AS bucket,
       count(*) AS doc_count, CAST(coalesce(sum(v), 0) AS BIGINT) AS v FROM {_DOCS} GROUP BY 1"""

TRAILING_HOUR_SERIES_SQL = f"""WITH grid AS (
  SELECT unnest(generate_series(TIMESTAMP '2024-03-25 00:01:00', TIMESTAMP '2024-04-01 00:00:00', INTERVAL 1 MINUTE)) AS now
), d AS (SELECT {_DOC_T} AS t, v FROM {_DOCS})
SELECT now, count(d.t) AS doc_count, CAST(coalesce(sum(d.v), 0) AS BIGINT) AS v
FROM grid LEFT JOIN d ON d.t >= now - INTERVAL 1 HOUR AND d.t < now GROUP BY now"""

_OBJ = "CASE WHEN s IS NOT NULL AND json_valid(s) THEN json_type(s) = 'OBJECT' ELSE false END"


def _loaded_field(f: str) -> str:
    return f"""CASE WHEN {_OBJ} THEN
           CASE WHEN json_type(s, '$.{f}') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(s, '$.{f}') AS BIGINT)
                WHEN json_type(s, '$.{f}') = 'VARCHAR' THEN
                  CASE WHEN regexp_full_match(json_extract_string(s, '$.{f}'), '[0-9]+')
                       THEN TRY_CAST(json_extract_string(s, '$.{f}') AS BIGINT) END END END"""


_LOADED = f"""(
  SELECT "timestamp" AS sent, {_loaded_field('ts')} AS ts, {_loaded_field('v')} AS v, {_OBJ} AS is_object
  FROM (SELECT "timestamp", try(decode(value)) AS s FROM topic_messages
        WHERE topic = 'rollup-output' AND value IS NOT NULL AND octet_length(value) > 0)
)"""

ROLLUP_LOADER_SQL = f"""SELECT doc_time, ts, v, tags, CAST(doc_time AS DATE) AS day FROM (
  SELECT coalesce(make_timestamp(ts * 1000), make_timestamp(epoch_us(sent))) AS doc_time, ts, v,
         CASE WHEN is_object AND ts IS NOT NULL THEN NULL
              WHEN is_object THEN ['_dateparsefailure']
              ELSE ['_jsonparsefailure', '_dateparsefailure'] END AS tags
  FROM {_LOADED})"""

DASHBOARD_FROM_TOPIC_SQL = f"""SELECT date_trunc('second', doc_time) AS bucket, count(*) AS doc_count,
       CAST(coalesce(sum(v), 0) AS BIGINT) AS v FROM ({ROLLUP_LOADER_SQL}) GROUP BY 1"""

STORED_ROLLUP_DRIFT_SQL = f"""WITH rc AS ({READING_ROLLUP_SQL}),
st AS (
  SELECT make_timestamp(ts * 1000) AS ts, min(v) AS stored_v, count(DISTINCT v) AS stored_versions
  FROM rollup_docs WHERE index_name = 'rollups' AND ts IS NOT NULL AND ts % 1000 = 0 GROUP BY 1
)
SELECT * FROM (
  SELECT coalesce(st.ts, rc.ts) AS ts, stored_v, stored_versions, rc.v AS recomputed_v,
         CASE WHEN st.ts IS NULL THEN 'missing_stored'
              WHEN rc.ts IS NULL THEN 'missing_recomputed'
              WHEN stored_versions <> 1 OR stored_v <> rc.v THEN 'differs' END AS status
  FROM st FULL OUTER JOIN rc ON st.ts = rc.ts
) WHERE status IS NOT NULL"""

ALL: dict[str, str] = {
    "stored_rollup_drift": STORED_ROLLUP_DRIFT_SQL,
    "reading_rollup": READING_ROLLUP_SQL,
    "rollup_restart_replay": READING_ROLLUP_SQL,
    "reading_rollup_hourly": READING_ROLLUP_HOURLY_SQL,
    "reading_rollup_native": READING_ROLLUP_NATIVE_SQL,
    "reading_rollup_wide_delay": READING_ROLLUP_WIDE_DELAY_SQL,
    "combined_topic_rollup": COMBINED_TOPIC_ROLLUP_SQL,
    "device_second_sums": DEVICE_SECOND_SUMS_SQL,
    "rollup_messages": ROLLUP_MESSAGES_SQL,
    "readings_typed": READINGS_TYPED_SQL,
    "reading_watermarks": READING_WATERMARKS_SQL,
    "late_readings": LATE_READINGS_SQL,
    "reading_second_sums": READING_SECOND_SUMS_SQL,
    "late_counts_by_log": LATE_COUNTS_BY_LOG_SQL,
    "late_corrections": LATE_CORRECTIONS_SQL,
    "late_causes": LATE_CAUSES_SQL,
    "device_sessions": DEVICE_SESSIONS_SQL,
    "device_last_readings": DEVICE_LAST_READINGS_SQL,
    "rollup_store_rebuild": ROLLUP_STORE_REBUILD_SQL,
    "top_pages_daily": TOP_PAGES_DAILY_SQL,
    "edit_job_backlog": EDIT_JOB_BACKLOG_SQL,
    "device_totals": DEVICE_TOTALS_SQL,
    "late_share_by_hour": LATE_SHARE_BY_HOUR_SQL,
    "reading_record_lines": READING_RECORD_LINES_SQL,
    "restamped_readings": RESTAMPED_READINGS_SQL,
    "topic_replay": TOPIC_REPLAY_SQL,
    "log_positions": LOG_POSITIONS_SQL,
    "resent_messages_by_log": RESENT_MESSAGES_BY_LOG_SQL,
    "reading_rejects": READING_REJECTS_SQL,
    "topic_archive": TOPIC_ARCHIVE_SQL,
    "archive_rejects": ARCHIVE_REJECTS_SQL,
    "archive_lines": ARCHIVE_LINES_SQL,
    "edit_volume": EDIT_VOLUME_SQL,
    "edit_volume_daily": EDIT_VOLUME_DAILY_SQL,
    "edit_window_fold": EDIT_WINDOW_FOLD_SQL,
    "edit_user_totals": EDIT_USER_TOTALS_SQL,
    "word_totals": WORD_TOTALS_SQL,
    "word_total_lines": WORD_TOTAL_LINES_SQL,
    "rollup_index_union": ROLLUP_INDEX_UNION_SQL,
    "recent_docs": RECENT_DOCS_SQL,
    "dashboard_trailing_total": DASHBOARD_TRAILING_TOTAL_SQL,
    "dashboard_second_histogram": DASHBOARD_SECOND_HISTOGRAM_SQL,
    "dashboard_minute_histogram": DASHBOARD_MINUTE_HISTOGRAM_SQL,
    "dashboard_day_histogram": DASHBOARD_DAY_HISTOGRAM_SQL,
    "trailing_hour_series": TRAILING_HOUR_SERIES_SQL,
    "rollup_loader": ROLLUP_LOADER_SQL,
    "dashboard_from_topic": DASHBOARD_FROM_TOPIC_SQL,
}
