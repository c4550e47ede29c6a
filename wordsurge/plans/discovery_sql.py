"""Reference SQL (DuckDB dialect) for the discovery jobs, used by the tests."""

from wordsurge.plans.archive_sql import ENGLISH_MESSAGES, MESSAGE_WORDS, POINTS, RUNS, SUB_HITS

TREND_TOPICS_JOB = f"""
WITH RECURSIVE {ENGLISH_MESSAGES}, {MESSAGE_WORDS},
trending AS (SELECT window_start, word, CAST(sum(n) AS BIGINT) AS count, count(*) AS messages FROM c GROUP BY ALL HAVING sum(n) > 10),
hot AS (SELECT c.post_id, trending.* FROM trending JOIN c USING (window_start, word)),
links AS (
    SELECT a.window_start, a.word, b.word AS other FROM hot a JOIN hot b ON a.post_id = b.post_id AND a.word <> b.word
    GROUP BY a.window_start, a.word, b.word, a.messages, b.messages HAVING count(*) >= 0.5 * (a.messages + b.messages - count(*))
),
reached AS (
    SELECT window_start, word, word AS other FROM trending
    UNION SELECT r.window_start, r.word, l.other FROM reached r JOIN links l ON l.window_start = r.window_start AND l.word = r.other
),
named AS (
    SELECT r.window_start, r.word, arg_min(r.other, (-t.count, r.other)) AS topic, count(*) AS topic_words
    FROM reached r JOIN trending t ON t.window_start = r.window_start AND t.word = r.other GROUP BY ALL
),
reach AS (SELECT window_start, topic, count(DISTINCT post_id) AS topic_messages FROM named JOIN hot USING (window_start, word) GROUP BY ALL)
SELECT window_start, word, count, topic, topic_words, topic_messages
FROM trending JOIN named USING (window_start, word) JOIN reach USING (window_start, topic)
"""

SUGGEST_TRACK_TERMS_JOB = f"""
WITH {POINTS},{SUB_HITS},
used AS (SELECT post_id, unnest(list_distinct({RUNS.format("text")})) AS word FROM points),
totals AS (SELECT word, count(*) AS t FROM used GROUP BY word),
sizes AS (SELECT sub_id, count(*) AS m, (SELECT count(*) FROM points) AS n FROM sub_hits GROUP BY sub_id),
found AS (SELECT sub_id, word, count(*) AS k FROM sub_hits JOIN used USING (post_id) GROUP BY ALL),
cells AS (
    SELECT sub_id, word, k, t, n, unnest([
        {{'o': k, 'r': m, 'c': t}}, {{'o': m - k, 'r': m, 'c': n - t}},
        {{'o': t - k, 'r': n - m, 'c': t}}, {{'o': n - m - t + k, 'r': n - m, 'c': n - t}}]) AS x
    FROM found JOIN totals USING (word) JOIN sizes USING (sub_id) WHERE k / m > t / n
),
scored AS (
    SELECT sub_id, word, k AS matched, t AS total,
           2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o * n::DOUBLE / (x.r * x.c::DOUBLE)) ELSE 0 END) AS score
    FROM cells GROUP BY ALL
),
own AS (SELECT sub_id, unnest({RUNS.format("term")}) AS word FROM (SELECT sub_id, unnest(terms) AS term FROM subscriptions))
SELECT sub_id, CAST(row_number() OVER (PARTITION BY sub_id ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank, word, matched, total, score
FROM scored WHERE score >= 10.83 AND word NOT IN (SELECT line FROM word_lists WHERE list_name = 'stop')
  AND (sub_id, word) NOT IN (SELECT (sub_id, word) FROM own WHERE word IS NOT NULL)
QUALIFY rank <= 10
"""
