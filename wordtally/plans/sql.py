"""Reference SQL of the jobs, in the DuckDB dialect, over the tables as views.

Each constant states what one job returns, independently of the Spark code,
and the tests compare the two.  Jobs whose input must be decoded from UTF-8
bytes with replacement characters have no SQL here; their tests compare
against a plain Python version instead.
"""

# Tokens of a relation `src` with a `line` column: split on U+0020, trailing empty
# tokens dropped, an empty line gives one empty token, a line of spaces none.
_TOKEN_LISTS = """
toklist AS (
  SELECT *, CASE WHEN line = '' THEN ['']
                 WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                 ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM src)"""

_SOCKET_TOKENS = f"""
WITH src AS (SELECT received_at, conn_id, seq, line FROM socket_lines),
{_TOKEN_LISTS},
tokens AS (SELECT received_at, conn_id, seq, unnest(toks) AS word,
                  CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos FROM toklist)"""

_SOCKET_TOTALS = _SOCKET_TOKENS + """,
totals AS (SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word)"""

SOCKET_PAIR_TEXT_SQL = _SOCKET_TOTALS + """
SELECT word, '(' || word || ',' || CAST(cnt AS VARCHAR) || ')' AS line FROM totals"""

SOCKET_KEY_COUNT_TEXT_SQL = _SOCKET_TOTALS + """
SELECT word, ' key:' || word || ' cnt:' || CAST(cnt AS VARCHAR) AS line FROM totals"""

SOCKET_TOTALS_AS_RECORDS_SQL = _SOCKET_TOTALS + """
SELECT CAST(NULL AS BIGINT) AS id, word AS name, cnt, CAST(NULL AS TIMESTAMPTZ) AS update_time FROM totals"""

SOCKET_NONEMPTY_TOTALS_SQL = _SOCKET_TOTALS + """
SELECT word, cnt FROM totals WHERE word <> ''"""

SOCKET_TOKEN_PAIRS_SQL = _SOCKET_TOKENS + """
SELECT conn_id, seq, pos, word, CAST(1 AS BIGINT) AS cnt FROM tokens"""

SOCKET_TOKEN_WINDOWS_SQL = _SOCKET_TOKENS + """
SELECT conn_id, seq, pos, word,
       to_timestamp(floor(epoch_us(received_at) / 15000000) * 15) AS window_start,
       to_timestamp(floor(epoch_us(received_at) / 15000000) * 15 + 15) AS window_end
FROM tokens"""

SOCKET_WINDOW_COUNTS_SQL = _SOCKET_TOKENS + """
SELECT to_timestamp(floor(epoch_us(received_at) / 15000000) * 15) AS window_start,
       to_timestamp(floor(epoch_us(received_at) / 15000000) * 15 + 15) AS window_end,
       word, CAST(count(*) AS BIGINT) AS cnt
FROM tokens GROUP BY ALL"""

# Alerts: breaches numbered per word in window order, full runs of three kept.
_ALERT_RUNS = """
breaches AS (SELECT word, window_end, cnt,
                    (row_number() OVER (PARTITION BY word ORDER BY window_end) - 1) // 3 AS alert_no
             FROM counts WHERE cnt > 10)
SELECT word, max(window_end) AS fired_at,
       word || ' 超过指定阀值:10,2次' AS message,
       list(cnt ORDER BY window_end) AS breaches
FROM breaches GROUP BY word, alert_no HAVING count(*) = 3"""

SOCKET_THRESHOLD_ALERTS_SQL = _SOCKET_TOKENS + """,
counts AS (SELECT word, to_timestamp(floor(epoch_us(received_at) / 30000000) * 30 + 30) AS window_end,
                  CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY ALL),""" + _ALERT_RUNS

# Inbox files: split on \\n, no line after a final line end, one trailing \\r dropped.
_INBOX_LINES = """
WITH parts AS (SELECT file_id, modified_at, string_split(content, chr(10)) AS p FROM text_files),
trimmed AS (SELECT file_id, modified_at,
                   CASE WHEN p[-1] = '' THEN p[1:len(p) - 1] ELSE p END AS p FROM parts),
raw AS (SELECT file_id, modified_at, unnest(p) AS raw_line,
               CAST(generate_subscripts(p, 1) AS BIGINT) AS line_no FROM trimmed),
src AS (SELECT file_id, modified_at, line_no,
               CASE WHEN suffix(raw_line, chr(13)) THEN substr(raw_line, 1, length(raw_line) - 1)
                    ELSE raw_line END AS line FROM raw)"""

INBOX_LINES_SQL = _INBOX_LINES + """
SELECT file_id, line_no, line FROM src"""

_INBOX_TOKENS = _INBOX_LINES + f""",
{_TOKEN_LISTS},
tokens AS (SELECT file_id, line_no, modified_at, unnest(toks) AS word,
                  CAST(generate_subscripts(toks, 1) - 1 AS INTEGER) AS pos FROM toklist)"""

INBOX_WORD_TOTALS_SQL = _INBOX_TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"""

INBOX_PAIR_LINES_SQL = _INBOX_TOKENS + """
SELECT '(' || word || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM tokens GROUP BY word"""

INBOX_ROUTES_SQL = _INBOX_TOKENS + """
SELECT file_id, line_no, pos, word,
       CASE WHEN starts_with(word, 'kafka_') THEN 'kafka' ELSE 'local' END AS route FROM tokens"""

INBOX_KAFKA_ROUTE_TOTALS_SQL = _INBOX_TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens WHERE starts_with(word, 'kafka_') GROUP BY word"""

INBOX_KEYWORDS_SQL = _INBOX_TOKENS + """,
in_file AS (SELECT file_id, word, CAST(count(*) AS BIGINT) AS cnt FROM tokens WHERE word <> '' GROUP BY file_id, word),
held AS (SELECT *, count(*) OVER (PARTITION BY word) AS files FROM in_file),
scored AS (SELECT *, round(cnt * ln((SELECT count(*) FROM text_files) / files), 6) AS score FROM held),
placed AS (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, word) AS place FROM scored WHERE score > 0)
SELECT file_id, place, word, cnt, files, score FROM placed WHERE place <= 10"""

INBOX_TOTALS_INTO_HASH_SQL = _INBOX_TOKENS + """,
totals AS (SELECT word, CAST(count(*) AS VARCHAR) AS value FROM tokens WHERE word <> '' GROUP BY word),
expiry AS (SELECT max(expires_at) AS e FROM kv_entries WHERE key = 'wordcount')
SELECT key, field, value, expires_at FROM kv_entries e
WHERE NOT (key = 'wordcount' AND field IN (SELECT word FROM totals))
UNION ALL
SELECT 'wordcount', word, value, (SELECT e FROM expiry) FROM totals"""

# Key-value store at 2025-03-03 01:00:00 UTC.
_VISIBLE = """
WITH vis AS (SELECT * FROM kv_entries
             WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-03 01:00:00+00')"""

KV_LOOKUP_SQL = _VISIBLE + """
SELECT r.request_id, e.value FROM kv_requests r
LEFT JOIN vis e ON e.key = r.key AND e.field IS NULL
WHERE r.op = 'get'
UNION ALL
SELECT r.request_id, e.value FROM kv_requests r
LEFT JOIN vis e ON e.key = r.key AND e.field = r.field
WHERE r.op = 'hget'"""

KV_EXISTS_SQL = _VISIBLE + """
SELECT r.request_id, r.key IN (SELECT key FROM vis) AS found
FROM kv_requests r WHERE r.op = 'exists'"""

KV_TTL_SQL = _VISIBLE + """,
keys AS (SELECT key, max(expires_at) AS e FROM vis GROUP BY key)
SELECT r.request_id,
       CASE WHEN k.key IS NULL THEN NULL
            WHEN k.e IS NULL THEN -1
            ELSE CAST(floor((epoch_us(k.e) - epoch_us(TIMESTAMPTZ '2025-03-03 01:00:00+00')) / 1000000) AS BIGINT)
       END AS ttl
FROM kv_requests r LEFT JOIN keys k ON k.key = r.key WHERE r.op = 'ttl'"""

KV_DELETE_SQL = _VISIBLE + """
SELECT key, field, value, expires_at FROM vis e
WHERE e.key NOT IN (SELECT key FROM kv_requests WHERE op = 'del')
  AND NOT EXISTS (SELECT 1 FROM kv_requests r
                  WHERE r.op = 'hdel' AND r.key = e.key AND r.field = e.field)"""

KV_EXPIRE_SQL = _VISIBLE + """,
latest AS (SELECT key, arg_max(seconds, request_id) AS seconds FROM kv_requests
           WHERE op = 'expire' AND seconds IS NOT NULL GROUP BY key),
upd AS (SELECT e.key, e.field, e.value,
               CASE WHEN l.key IS NOT NULL
                    THEN TIMESTAMPTZ '2025-03-03 01:00:00+00' + to_seconds(l.seconds)
                    ELSE e.expires_at END AS expires_at
        FROM vis e LEFT JOIN latest l ON l.key = e.key)
SELECT * FROM upd WHERE expires_at IS NULL OR expires_at > TIMESTAMPTZ '2025-03-03 01:00:00+00'"""

KV_SEARCH_KEYS_SQL = _VISIBLE + """
SELECT DISTINCT r.request_id, e.key FROM kv_requests r JOIN vis e ON contains(e.key, r.key)
WHERE r.op = 'keys'"""

KV_HASH_ENTRIES_SQL = _VISIBLE + """
SELECT r.request_id, e.field, e.value FROM kv_requests r
JOIN vis e ON e.key = r.key AND e.field IS NOT NULL WHERE r.op = 'hgetall'"""

KV_PURGE_EXPIRED_SQL = _VISIBLE + """
SELECT key, field, value, expires_at FROM vis"""

WORD_STORE_RECORD_TEXT_SQL = """
SELECT id, 'WordCntResultDo{id=' || coalesce(CAST(id AS VARCHAR), 'null')
        || ', name=''' || coalesce(name, 'null')
        || ''', cnt=' || coalesce(CAST(cnt AS VARCHAR), 'null')
        || ', update_time=' || coalesce(strftime(timezone('UTC', update_time), '%Y-%m-%d %H:%M:%S.%f'), 'null')
        || '}' AS line
FROM word_store"""

WATCH_WORD_ALERT_TEXT_SQL = """
SELECT DISTINCT word, word || ' 超过指定阀值:10,2次' AS message FROM watch_words WHERE word IS NOT NULL"""

# Shared documents: lines split on \\n only.
_DOCUMENT_TOKENS = f"""
WITH src AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL),
{_TOKEN_LISTS},
tokens AS (SELECT doc_id, unnest(toks) AS word FROM toklist)"""

DOCUMENT_WORD_TOTALS_SQL = _DOCUMENT_TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens GROUP BY word"""

DOCUMENT_ALLOWED_WORD_TOTALS_SQL = _DOCUMENT_TOKENS + """
SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM tokens WHERE word IN ('the', 'of', 'and') GROUP BY word"""

DOCUMENT_PREFIX_ROUTE_SIZES_SQL = _DOCUMENT_TOKENS + """
SELECT CASE WHEN starts_with(word, 'de') THEN 'kafka' ELSE 'local' END AS route,
       CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT word) AS BIGINT) AS words
FROM tokens GROUP BY route"""

# Shared events as words; ts is a UTC timestamp without zone.
_EVENT_WORDS = """
WITH ev AS (SELECT event_id, ts, event_type AS word FROM events
            WHERE ts IS NOT NULL AND event_type IS NOT NULL)"""

EVENT_TYPE_RUNNING_COUNT_SQL = _EVENT_WORDS + """
SELECT event_id, ts, word,
       CAST(row_number() OVER (PARTITION BY word ORDER BY ts, event_id) AS BIGINT) AS cnt FROM ev"""

_EVENT_30S = _EVENT_WORDS + """,
counts AS (SELECT make_timestamp(CAST(floor(epoch_us(ts) / 30000000) * 30000000 AS BIGINT)) AS window_start,
                  make_timestamp(CAST(floor(epoch_us(ts) / 30000000) * 30000000 + 30000000 AS BIGINT)) AS window_end,
                  word, CAST(count(*) AS BIGINT) AS cnt
           FROM ev GROUP BY ALL)"""

EVENT_TYPE_WINDOW_COUNTS_SQL = _EVENT_30S + """
SELECT window_start, window_end, word, cnt FROM counts"""

EVENT_TYPE_LATEST_WINDOW_SQL = _EVENT_30S + """
SELECT word, max(window_end) AS window_end, arg_max(cnt, window_end) AS cnt FROM counts GROUP BY word"""

_EVENT_DAYS = _EVENT_WORDS + """,
counts AS (SELECT CAST(date_trunc('day', ts) + INTERVAL 1 DAY AS TIMESTAMP) AS window_end, word,
                  CAST(count(*) AS BIGINT) AS cnt
           FROM ev GROUP BY ALL)"""

EVENT_TYPE_DAY_ALERTS_SQL = _EVENT_DAYS + "," + _ALERT_RUNS

EVENT_TYPE_PENDING_BREACHES_SQL = _EVENT_DAYS + """,
b AS (SELECT word, window_end, cnt,
             count(*) FILTER (WHERE cnt > 10) OVER (PARTITION BY word ORDER BY window_end
                                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS b
      FROM counts)
SELECT word, window_end, cnt,
       CAST(CASE WHEN cnt > 10 THEN (b - 1) % 3 + 1 ELSE b % 3 END AS INTEGER) AS pending FROM b"""

# Bus records: delivery checks need no decoding.
REDELIVERY_AUDIT_SQL = """
SELECT topic, partition, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT "offset") AS BIGINT) AS records,
       CAST(count(*) - count(DISTINCT "offset") AS BIGINT) AS repeats,
       min("offset") AS min_offset, max("offset") AS max_offset
FROM topic_records GROUP BY topic, partition"""

LATE_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp" FROM topic_records),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max FROM r)
SELECT topic, partition, "offset", "timestamp",
       (epoch_us(prior_max) - epoch_us("timestamp")) / 1000000.0 AS behind_seconds
FROM p WHERE epoch_us(prior_max) - epoch_us("timestamp") > 60000000"""

QUARANTINED_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT topic, partition, "offset", "timestamp", value FROM topic_records)
SELECT topic, partition, "offset", "timestamp",
       CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason
FROM r WHERE value IS NULL OR try(decode(value)) IS NULL"""

LATE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT partition, "offset", epoch_us("timestamp") AS us FROM topic_records
           WHERE topic = 'feed.main' AND value IS NOT NULL),
p AS (SELECT us - us % 30000000 AS start_us, max(us) OVER (PARTITION BY partition ORDER BY "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 60000000 AS watermark FROM r)
SELECT make_timestamp(start_us) AS window_start, make_timestamp(start_us + 30000000) AS window_end, count(*) AS records,
       count(*) FILTER (WHERE start_us + 30000000 <= watermark) AS dropped FROM p GROUP BY start_us"""
