"""Reference SQL (DuckDB dialect) for the archive jobs, used by the tests.

Each constant states, over the tables ``posts`` and ``word_lists`` registered
as views, what the job of the same name returns.  They are written from the
definitions, independently of the Spark plans, and share a few fragments.

A message is the earliest landed copy of its post_id (smallest ingested_at).
"""


def first_landed(**fields: str) -> str:
    """Subquery: one row per post_id with ``fields`` of its earliest landed copy."""
    packed = ", ".join(f"'{k}': {v}" for k, v in fields.items())
    cols = ", ".join(f"m.{k} AS {k}" for k in fields)
    return (f"(SELECT post_id, {cols} FROM (SELECT post_id, arg_min({{{packed}}}, ingested_at) AS m "
            f"FROM posts GROUP BY post_id))")

# English messages, one per post_id, with the instant of created_at.
ENGLISH_MESSAGES = r"""
english AS (
    SELECT * FROM """ + first_landed(created_at="created_at", text="text", author_text="author.text",
                                     author_id="author.id", lang="author.lang") + r""" WHERE lang = 'en'
),
timed AS (
    SELECT *, CASE WHEN regexp_matches(created_at,
        '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
        THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
    FROM english
)"""

# Exact-mode words: split on space/tab/LF/CR/FF, drop vertical tabs,
# lower-case (with the JVM's dotted I and final sigma), mask non-letters
# (two spaces for a character outside the BMP), drop empty tokens.
EXACT_WORDS = r"""
tokens AS (
    SELECT post_id, ts, author_id, unnest(toks) AS tok, generate_subscripts(toks, 1) AS pos
    FROM (SELECT *, list_filter(regexp_split_to_array(coalesce(text, author_text), '[ \t\n\r\f]+'),
                                lambda x: x <> '') AS toks FROM timed)
),
normalized AS (
    SELECT post_id, ts, author_id, pos,
        regexp_replace(regexp_replace(
            lower(regexp_replace(replace(replace(tok, chr(11), ''), 'İ', 'i' || chr(775)),
                  '(\p{L}\p{M}*)Σ(\P{L}|$)', '\1ς\2', 'g')),
            '[\x{10000}-\x{10FFFF}]', '  ', 'g'), '\P{L}', ' ', 'g') AS word
    FROM tokens
),
words AS (
    SELECT post_id AS id, ts, author_id,
           CAST(row_number() OVER (PARTITION BY post_id ORDER BY pos) - 1 AS INTEGER) AS pos, word
    FROM normalized WHERE word <> ''
)"""

STOP = r"""
stop AS (SELECT DISTINCT line AS word FROM word_lists WHERE list_name = 'stop' AND line <> ''),
content AS (SELECT * FROM words WHERE word NOT IN (SELECT word FROM stop))"""

WINDOW_COUNTS = r"""
counts AS (
    SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start,
           to_timestamp(floor(epoch_us(ts) / 10000000) * 10 + 10) AS window_end,
           word, count(*) AS count
    FROM content WHERE ts IS NOT NULL GROUP BY ALL
)"""

EXTRACT_WORDS = f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS} SELECT id, ts, pos, word FROM words"

REMOVE_STOP_WORDS = f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS},{STOP} SELECT id, ts, pos, word FROM content"

EVENT_WINDOW_COUNTS = f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS},{STOP},{WINDOW_COUNTS} SELECT * FROM counts"

TRENDING_WORDS = (
    f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS},{STOP},{WINDOW_COUNTS} "
    "SELECT * FROM counts WHERE count > 10"
)

# Messages, one per post_id, with the fields subscriptions test.
POINTS = r"""
points AS (
    SELECT post_id, text, author_id, reply_to,
           CASE WHEN len(coords) = 2 THEN coords[1] END AS lon,
           CASE WHEN len(coords) = 2 THEN coords[2] END AS lat
    FROM """ + first_landed(text="text", author_id="author.id", reply_to="in_reply_to_user_id",
                            coords="coordinates.coordinates") + r"""
)"""

# Lower-cased letter/digit/underscore runs, with the JVM's dotted capital I.
RUNS = r"""regexp_extract_all(lower(replace({0}, 'İ', 'i' || chr(775))), '[\p{{L}}\p{{N}}_]+')"""

TERM_HITS = r"""
terms AS (
    SELECT DISTINCT line AS term FROM word_lists WHERE list_name = 'track' AND line <> ''
),
term_runs AS (
    SELECT term, list_distinct(""" + RUNS.format("term") + r""") AS runs FROM terms
),
text_runs AS (
    SELECT post_id, list_distinct(""" + RUNS.format("text") + r""") AS runs FROM points
),
term_hits AS (
    SELECT DISTINCT p.post_id, t.term FROM text_runs p JOIN term_runs t
      ON len(t.runs) > 0 AND len(list_intersect(t.runs, p.runs)) = len(t.runs)
)"""

BOX_HITS = r"""
box_hits AS (
    SELECT post_id FROM points
    WHERE lon IS NOT NULL AND lat IS NOT NULL AND (
        (lat BETWEEN 0 AND 70 AND lon BETWEEN -130 AND 30)
        OR (lat BETWEEN -50 AND 10 AND (lon >= 170 OR lon <= -170)))
)"""

USER_HITS = r"""
user_hits AS (
    SELECT post_id FROM points
    WHERE author_id IN (7700000000000002, 7700000000000003, 1000000005)
       OR reply_to IN (7700000000000002, 7700000000000003, 1000000005)
)"""

FILTER_LANGUAGE = "SELECT post_id FROM " + first_landed(lang="author.lang") + " WHERE lang = 'en'"

FILTER_TRACK_TERMS = f"WITH {POINTS},{TERM_HITS} SELECT DISTINCT post_id FROM term_hits"

FILTER_BOUNDING_BOXES = f"WITH {POINTS},{BOX_HITS} SELECT post_id FROM box_hits"

FILTER_FOLLOWED_USERS = f"WITH {POINTS},{USER_HITS} SELECT post_id FROM user_hits"

FILTER_SUBSCRIPTION = (
    f"WITH {POINTS},{TERM_HITS},{BOX_HITS},{USER_HITS} "
    "SELECT post_id FROM term_hits UNION SELECT post_id FROM box_hits "
    "UNION SELECT post_id FROM user_hits"
)

EXPLODE_TOKENS = r"""
WITH msgs AS """ + first_landed(text="text") + r""",
toks AS (SELECT post_id, regexp_extract_all(text, '[^ \t\n\r\f]+') AS t FROM msgs)
SELECT post_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token FROM toks
"""

MASK_NON_LETTERS = r"""
WITH msgs AS """ + first_landed(text="text") + r"""
SELECT post_id, regexp_replace(regexp_replace(text, '[\x{10000}-\x{10FFFF}]', '  ', 'g'),
                               '\P{L}', ' ', 'g') AS masked FROM msgs
"""

# Exact-mode words of an arbitrary source column ``src`` of ``msgs``.
_EXACT_OF = r"""
tok_{0} AS (
    SELECT *, unnest(toks) AS tok, generate_subscripts(toks, 1) AS tpos
    FROM (SELECT *, list_filter(regexp_split_to_array({1}, '[ \t\n\r\f]+'), lambda x: x <> '') AS toks
          FROM {2})
),
words_{0} AS (
    SELECT * EXCLUDE (toks, tok),
        regexp_replace(regexp_replace(
            lower(regexp_replace(replace(replace(tok, chr(11), ''), 'İ', 'i' || chr(775)),
                  '(\p{{L}}\p{{M}}*)Σ(\P{{L}}|$)', '\1ς\2', 'g')),
            '[\x{{10000}}-\x{{10FFFF}}]', '  ', 'g'), '\P{{L}}', ' ', 'g') AS word
    FROM tok_{0}
)"""


def exact_words_of(name: str, source: str, relation: str) -> str:
    """CTEs ``tok_<name>`` and ``words_<name>``: exact-mode words of ``source``."""
    return _EXACT_OF.format(name, source, relation)


LOCATION_COUNTS = (
    "WITH loc AS (SELECT * FROM " + first_landed(location="author.location", lang="author.lang")
    + " WHERE lang = 'en'),"
    + exact_words_of("loc", "coalesce(location, 'null')", "loc")
    + " SELECT word, count(*) AS count FROM words_loc WHERE word <> '' GROUP BY word"
)

CLEAN_RUNS = r"""regexp_extract_all(lower(regexp_replace(replace({0}, 'İ', 'i' || chr(775)),
                  '(\p{{L}}\p{{M}}*)Σ(\P{{L}}|$)', '\1ς\2', 'g')), '\p{{L}}+')"""

LOCATION_COUNTS_CLEAN = (
    "WITH loc AS (SELECT * FROM " + first_landed(location="author.location", lang="author.lang")
    + " WHERE lang = 'en'), "
    "w AS (SELECT unnest(" + CLEAN_RUNS.format("location") + ") AS word FROM loc) "
    "SELECT word, count(*) AS count FROM w WHERE word <> 'null' GROUP BY word"
)

TRENDING_WORDS_CLEAN = (
    f"WITH {ENGLISH_MESSAGES}, "
    "w AS (SELECT ts, unnest(" + CLEAN_RUNS.format("coalesce(text, author_text)") + ") AS word FROM timed), "
    "stop AS (SELECT DISTINCT line AS word FROM word_lists WHERE list_name = 'stop' AND line <> '') "
    "SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, "
    "to_timestamp(floor(epoch_us(ts) / 10000000) * 10 + 10) AS window_end, word, count(*) AS count "
    "FROM w WHERE ts IS NOT NULL AND word <> 'null' AND word NOT IN (SELECT word FROM stop) "
    "GROUP BY ALL HAVING count(*) > 10"
)

TRENDING_WORDS_BY_LANGUAGE = (
    "WITH msgs AS (SELECT * FROM " + first_landed(created_at="created_at", src="coalesce(text, author.text)",
                                                  lang="author.lang") + " WHERE lang IS NOT NULL), "
    + r"""timed AS (
    SELECT *, CASE WHEN regexp_matches(created_at,
        '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
        THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
    FROM msgs
),"""
    + exact_words_of("m", "src", "timed")
    + """, stop AS (SELECT DISTINCT line AS word FROM word_lists WHERE list_name = 'stop' AND line <> '')
SELECT lang, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 10000000) * 10 + 10) AS window_end, word, count(*) AS count
FROM words_m WHERE ts IS NOT NULL AND word <> '' AND word NOT IN (SELECT word FROM stop)
GROUP BY ALL HAVING count(*) > 10"""
)

_COUNTS = f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS},{STOP},{WINDOW_COUNTS} "

FILTER_COUNT_ABOVE = _COUNTS + "SELECT * FROM counts WHERE count > 20"

COUNTS_AS_TABLE = _COUNTS + "SELECT word, count FROM counts WHERE count > 10"

TABLE_WHERE = _COUNTS + "SELECT word, count FROM counts WHERE count > 10 AND count > 25"

SINK_CSV = COUNTS_AS_TABLE

TOP_WORDS_PER_WINDOW = _COUNTS + (
    "SELECT window_start, CAST(rank AS INTEGER) AS rank, word, count FROM ("
    "SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word COLLATE C) AS rank "
    "FROM counts) WHERE rank <= 10"
)

ENCODE_COUNT_RECORDS = _COUNTS + (
    "SELECT window_start, word, json_object('word', word, 'count', count, "
    "'time', epoch_ms(window_end))::VARCHAR AS value FROM counts WHERE count > 10"
)

CHART_FEED = _COUNTS + (
    "SELECT word, max(count) AS count, max(count) / (SELECT max(count) FROM counts WHERE count > 10) "
    "AS height FROM counts WHERE count > 10 GROUP BY word"
)

DISTINCT_AUTHORS_PER_TRENDING_WORD = (
    f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS},{STOP} "
    "SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, word, "
    "count(*) AS count, count(DISTINCT author_id) AS authors FROM content WHERE ts IS NOT NULL "
    "GROUP BY ALL HAVING count(*) > 10"
)

_WORDS = f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS} "

RUNNING_WORD_COUNTS = _WORDS + (
    "SELECT id, pos, ts, word, row_number() OVER (PARTITION BY word ORDER BY ts ASC NULLS FIRST, "
    "id, pos) AS count FROM words"
)

LATEST_BY_KEY = _WORDS + (
    "SELECT word, arg_max(id, (coalesce(epoch_us(ts), -9223372036854775807), id, pos)) AS id, "
    "arg_max(ts, (coalesce(epoch_us(ts), -9223372036854775807), id, pos)) AS ts, "
    "arg_max(pos, (coalesce(epoch_us(ts), -9223372036854775807), id, pos)) AS pos FROM words GROUP BY word"
)

NEW_WORDS_PER_WINDOW = _WORDS + (
    ", w AS (SELECT word, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start "
    "FROM words WHERE ts IS NOT NULL) "
    "SELECT word, window_start, count(*) AS count FROM w "
    "WHERE (word, window_start) IN (SELECT (word, min(window_start)) FROM w GROUP BY word) "
    "GROUP BY ALL"
)

TRACKED_TERM_WINDOW_COUNTS = (
    f"WITH {POINTS},{TERM_HITS}, "
    r"""tmsg AS """ + first_landed(created_at="created_at") + r""",
tt AS (SELECT post_id, CASE WHEN regexp_matches(created_at,
        '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
        THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts FROM tmsg)
SELECT h.term, to_timestamp(floor(epoch_us(tt.ts) / 10000000) * 10) AS window_start, count(*) AS messages
FROM term_hits h JOIN tt USING (post_id) WHERE tt.ts IS NOT NULL GROUP BY ALL"""
)

SOURCE_WORD_LIST = "SELECT DISTINCT list_name, line AS word FROM word_lists WHERE line <> ''"

LATEST_AUTHOR_PROFILE = (
    "SELECT author_id, m.screen_name AS screen_name, m.lang AS lang, m.location AS location, "
    "m.text AS text, m.post_id AS post_id FROM (SELECT author.id AS author_id, "
    "arg_max({'screen_name': author.screen_name, 'lang': author.lang, 'location': author.location, "
    "'text': author.text, 'post_id': post_id}, (post_id, ingested_at)) AS m "
    "FROM posts WHERE author.id IS NOT NULL GROUP BY author.id)"
)

TRENDING_HASHTAGS = (
    "WITH msgs AS (SELECT * FROM " + first_landed(created_at="created_at", hashtags="hashtags",
                                                   lang="author.lang") + " WHERE lang = 'en'), "
    + r"""timed AS (
    SELECT *, CASE WHEN regexp_matches(created_at,
        '^(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Za-z]{3} [0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}$')
        THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END AS ts
    FROM msgs
),
tags AS (SELECT post_id, ts, unnest(list_distinct(list_transform(hashtags, lambda h: lower(h)))) AS hashtag
         FROM timed WHERE ts IS NOT NULL)
SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start,
       to_timestamp(floor(epoch_us(ts) / 10000000) * 10 + 10) AS window_end, hashtag, count(*) AS count
FROM tags WHERE hashtag <> '' GROUP BY ALL HAVING count(*) > 10"""
)

TOP_AUTHOR_SHARE_PER_TRENDING_WORD = (
    f"WITH {ENGLISH_MESSAGES},{EXACT_WORDS},{STOP}, "
    "per_author AS (SELECT to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, word, "
    "author_id, count(*) AS n FROM content WHERE ts IS NOT NULL GROUP BY ALL), "
    "ranked AS (SELECT *, sum(n) OVER (PARTITION BY window_start, word) AS count, "
    "row_number() OVER (PARTITION BY window_start, word ORDER BY (author_id IS NULL), n DESC, author_id) AS r "
    "FROM per_author) "
    "SELECT window_start, word, count, CASE WHEN author_id IS NOT NULL THEN author_id END AS top_author_id, "
    "CASE WHEN author_id IS NOT NULL THEN n END AS top_author_count, "
    "CASE WHEN author_id IS NOT NULL THEN n / count END AS share "
    "FROM ranked WHERE r = 1 AND count > 10"
)

SINK_KAFKA_STRINGS = _COUNTS + (
    "SELECT 'trending-words' AS topic, json_object('word', word, 'count', count, "
    "'time', epoch_ms(window_end))::VARCHAR AS value FROM counts WHERE count > 10"
)

SUB_HITS = r"""
subs AS (SELECT sub_id, terms, boxes, user_ids FROM subscriptions),
sub_terms AS (
    SELECT DISTINCT sub_id, term, list_distinct(""" + RUNS.format("term") + r""") AS runs
    FROM (SELECT sub_id, unnest(terms) AS term FROM subs) WHERE term IS NOT NULL
),
msg_runs AS (SELECT post_id, list_distinct(""" + RUNS.format("text") + r""") AS runs FROM points),
by_term AS (
    SELECT DISTINCT t.sub_id, m.post_id FROM msg_runs m JOIN sub_terms t
      ON len(t.runs) > 0 AND len(list_intersect(t.runs, m.runs)) = len(t.runs)
),
sub_boxes AS (SELECT sub_id, unnest(boxes) AS b FROM subs),
by_box AS (
    SELECT DISTINCT s.sub_id, p.post_id FROM points p JOIN sub_boxes s
      ON p.lon IS NOT NULL AND p.lat IS NOT NULL AND p.lat BETWEEN s.b.south AND s.b.north
     AND CASE WHEN s.b.west <= s.b.east THEN p.lon BETWEEN s.b.west AND s.b.east
              ELSE p.lon >= s.b.west OR p.lon <= s.b.east END
),
sub_users AS (SELECT sub_id, unnest(user_ids) AS uid FROM subs),
by_user AS (
    SELECT DISTINCT s.sub_id, p.post_id FROM points p JOIN sub_users s
      ON p.author_id = s.uid OR p.reply_to = s.uid
),
sub_hits AS (SELECT * FROM by_term UNION SELECT * FROM by_box UNION SELECT * FROM by_user)"""

SUBSCRIPTION_MATCHES = f"WITH {POINTS},{SUB_HITS} SELECT sub_id, post_id FROM sub_hits"

SUBSCRIPTION_TRENDING_WORDS = (
    f"WITH {POINTS},{SUB_HITS},{ENGLISH_MESSAGES},{EXACT_WORDS},{STOP} "
    "SELECT h.sub_id, to_timestamp(floor(epoch_us(c.ts) / 10000000) * 10) AS window_start, "
    "to_timestamp(floor(epoch_us(c.ts) / 10000000) * 10 + 10) AS window_end, c.word, count(*) AS count "
    "FROM content c JOIN sub_hits h ON h.post_id = c.id WHERE c.ts IS NOT NULL "
    "GROUP BY ALL HAVING count(*) > 10"
)

# Rising patterns, stated with correlated subqueries: for each window above
# 15, the next later window above 20, then the next window above that one.
PATTERNS = r"""
tw AS (SELECT * FROM counts WHERE count > 10),
firsts AS (SELECT word, window_start AS first_start, count AS first_count FROM tw WHERE count > 15),
seconds AS (
    SELECT f.*, (SELECT min(t.window_start) FROM tw t
                 WHERE t.word = f.word AND t.window_start > f.first_start AND t.count > 20) AS increasing_start
    FROM firsts f
),
pairs AS (
    SELECT s.*, t.count AS increasing_count FROM seconds s
    JOIN tw t ON t.word = s.word AND t.window_start = s.increasing_start
),
thirds AS (
    SELECT p.*, (SELECT min(t.window_start) FROM tw t
                 WHERE t.word = p.word AND t.window_start > p.increasing_start
                   AND t.count > p.increasing_count) AS end_start
    FROM pairs p
),
rising AS (
    SELECT h.*, t.count AS end_count FROM thirds h
    JOIN tw t ON t.word = h.word AND t.window_start = h.end_start
)"""

_PATTERNS = _COUNTS + "," + PATTERNS + " "

MATCH_FOLLOWED_BY = _PATTERNS + (
    "SELECT word, first_start, first_count, increasing_start, increasing_count FROM pairs")

MATCH_RISING = _PATTERNS + (
    "SELECT word, first_start, first_count, increasing_start, increasing_count, end_start, end_count "
    "FROM rising")

MATCH_RISING_WITHIN = MATCH_RISING + " WHERE end_start - first_start <= INTERVAL 60 SECOND"

FORMAT_ALERTS = _PATTERNS + (
    "SELECT word, first_start, 'the word {first=[(' || word || ',' || first_count || ')], increasing=[(' "
    "|| word || ',' || increasing_count || ')], End=[(' || word || ',' || end_count || ')]}' AS value "
    "FROM rising")

TREND_ALERTS_ARCHIVE = "SELECT value FROM (" + FORMAT_ALERTS + ")"

SINK_TEXT = TREND_ALERTS_ARCHIVE

WORD_BURST_SCORES = _COUNTS + (
    "SELECT window_start, word, count, trailing_mean, count / (trailing_mean + 1) AS score FROM ("
    "SELECT *, coalesce(sum(count) OVER (PARTITION BY word ORDER BY epoch(window_start) "
    "RANGE BETWEEN 60 PRECEDING AND 10 PRECEDING), 0) / 6 AS trailing_mean FROM counts) "
    "WHERE count > 10"
)

TREND_EPISODES_JOB = _COUNTS + (
    ", t AS (SELECT *, epoch(window_start) - 10 * row_number() OVER (PARTITION BY word ORDER BY window_start) AS run "
    "FROM counts WHERE count > 10) "
    "SELECT word, min(window_start) AS episode_start, max(window_end) AS episode_end, count(*) AS windows, "
    "CAST(sum(count) AS BIGINT) AS total, max(count) AS peak_count, "
    "arg_min(window_start, (-count, window_start)) AS peak_start FROM t GROUP BY word, run"
)

# How often each message uses each clean-mode word, by window.
MESSAGE_WORDS = (
    "w AS (SELECT post_id, ts, unnest(" + CLEAN_RUNS.format("coalesce(text, author_text)") + ") AS word FROM timed), "
    "stop AS (SELECT DISTINCT line AS word FROM word_lists WHERE list_name = 'stop' AND line <> ''), "
    "c AS (SELECT post_id, to_timestamp(floor(epoch_us(ts) / 10000000) * 10) AS window_start, word, count(*) AS n FROM w "
    "WHERE ts IS NOT NULL AND word <> 'null' AND word NOT IN (SELECT word FROM stop) GROUP BY ALL)"
)

TREND_CONTEXT_WORDS = (
    f"WITH {ENGLISH_MESSAGES}, {MESSAGE_WORDS}, "
    "hot AS (SELECT window_start, word FROM c GROUP BY ALL HAVING sum(n) > 10), "
    "pairs AS (SELECT a.window_start, a.word, b.word AS context_word, count(*) AS messages FROM hot "
    "JOIN c a USING (window_start, word) JOIN c b ON a.post_id = b.post_id AND a.word <> b.word GROUP BY ALL) "
    "SELECT *, CAST(row_number() OVER (PARTITION BY window_start, word ORDER BY messages DESC, context_word COLLATE C) "
    "AS INTEGER) AS rank FROM pairs QUALIFY rank <= 5"
)
