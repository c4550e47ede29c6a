"""Reference SQL (DuckDB dialect) for the feed jobs, used by the tests.

Over the table ``feed_lines`` registered as a view.  A line is valid when,
trimmed of surrounding white space, it is one JSON object; its kind is
'delete' or 'limit' when it has that top-level key, else 'message'.
"""

from wordsurge.plans.archive_sql import exact_words_of

LINES = r"""
trimmed AS (
    SELECT *, trim(value, ' ' || chr(9) || chr(13) || chr(10)) AS text_doc FROM feed_lines
),
lines AS (
    SELECT * EXCLUDE (text_doc), CASE WHEN json_valid(text_doc) THEN text_doc::JSON END AS any_doc
    FROM trimmed
),
typed AS (
    SELECT *, coalesce(json_type(any_doc) = 'OBJECT', false) AS ok FROM lines
),
kinds AS (
    SELECT *, CASE WHEN NOT ok THEN NULL
                   WHEN json_exists(doc, '$.delete') THEN 'delete'
                   WHEN json_exists(doc, '$.limit') THEN 'limit'
                   ELSE 'message' END AS kind,
              CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
                   THEN TRY_CAST(json_extract(doc, '$.id') AS BIGINT) END AS raw_id
    FROM (SELECT *, CASE WHEN ok THEN any_doc END AS doc FROM typed)
),
msgs AS (
    SELECT line_id, feed_partition, arrival_ts, value, raw_id AS id,
           CASE WHEN json_type(doc, '$.created_at') = 'VARCHAR' THEN json_extract_string(doc, '$.created_at') END
               AS created_at
    FROM kinds WHERE kind = 'message'
),
firsts AS (
    SELECT id, arg_min(line_id, (arrival_ts, line_id)) AS line_id, min(arrival_ts) AS arrival_ts
    FROM msgs WHERE id IS NOT NULL GROUP BY id
)"""

QUARANTINE_BAD_LINES = (
    f"WITH {LINES} SELECT line_id, feed_partition, arrival_ts, value FROM kinds WHERE NOT ok"
)

DEDUPE_FEED_MESSAGES = f"WITH {LINES} SELECT id, line_id, arrival_ts FROM firsts"

FEED_LINE_AUDIT = f"""WITH {LINES},
statused AS (
    SELECT feed_partition, CASE WHEN ok THEN kind ELSE 'corrupt' END AS status,
           row_number() OVER (PARTITION BY value ORDER BY arrival_ts, line_id) > 1 AS dup
    FROM kinds
)
SELECT feed_partition, status, count(*) AS lines, sum(dup::INT)::BIGINT AS duplicates
FROM statused GROUP BY ALL"""

LATE_OR_UNTIMED_MESSAGES = f"""WITH {LINES},
timed AS (
    SELECT f.id, f.line_id, f.arrival_ts,
           CASE WHEN regexp_matches(m.created_at,
               '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}$')
               THEN try_strptime(m.created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
    FROM firsts f JOIN msgs m ON m.line_id = f.line_id
)
SELECT id, line_id, CASE WHEN ts IS NULL THEN 'untimed' ELSE 'late' END AS reason
FROM timed WHERE ts IS NULL OR ts < arrival_ts - INTERVAL 3 HOUR"""

SOURCE_MESSAGE_STREAM = "SELECT line_id, arrival_ts, value FROM feed_lines"

# All-time location words of English authors, one line per message id
# (lines without an id count each); a JSON-null location is the word 'null'.
LOCATION_TOTALS_JOB = f"""WITH {LINES},
located AS (
    SELECT line_id, arrival_ts, raw_id AS id,
           CASE WHEN json_type(doc, '$.user.lang') = 'VARCHAR' THEN json_extract_string(doc, '$.user.lang') END
               AS user_lang,
           CASE json_type(doc, '$.user.location')
               WHEN 'VARCHAR' THEN json_extract_string(doc, '$.user.location')
               WHEN 'NULL' THEN 'null' END AS location
    FROM kinds WHERE kind = 'message'
),
one_per_message AS (
    SELECT * FROM located
    QUALIFY row_number() OVER (PARTITION BY coalesce(id, -1 - line_id), id IS NULL ORDER BY arrival_ts, line_id) = 1
),
english AS (SELECT * FROM one_per_message WHERE user_lang = 'en'),""" + exact_words_of("loc", "location", "english") + """
SELECT word, count(*) AS count FROM words_loc WHERE word <> '' GROUP BY word"""
