"""Archive jobs against their reference SQL on the sf0.01 tables."""

import pytest

from tests.oracle import assert_same, duck
from wordsurge.plans import archive, archive_sql

JOBS = [
    "extract_words", "remove_stop_words", "event_window_counts", "trending_words",
    "trending_words_clean", "trending_words_by_language", "filter_count_above", "counts_as_table",
    "table_where", "sink_csv", "top_words_per_window", "encode_count_records", "chart_feed",
    "distinct_authors_per_trending_word", "running_word_counts", "latest_by_key",
    "new_words_per_window", "tracked_term_window_counts", "source_word_list",
    "latest_author_profile", "filter_language", "filter_track_terms", "filter_bounding_boxes",
    "filter_followed_users", "filter_subscription", "explode_tokens", "mask_non_letters",
    "location_counts", "location_counts_clean", "trending_hashtags",
    "top_author_share_per_trending_word", "sink_kafka_strings", "subscription_matches",
    "subscription_trending_words", "match_followed_by", "match_rising", "match_rising_within",
    "format_alerts", "trend_alerts_archive", "sink_text", "word_burst_scores",
    "trend_episodes_job", "trend_context_words",
]


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf01, con, name):
    df = getattr(archive, name)(spark, sf01)
    assert_same(df, con, getattr(archive_sql, name.upper()), digits=6)
