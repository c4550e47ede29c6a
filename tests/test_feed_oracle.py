"""Feed jobs against their reference SQL on the sf0.01 and odd tables."""

import pytest

from tests.oracle import assert_same, duck
from wordsurge.plans import feed, feed_sql, streams

JOBS = ["quarantine_bad_lines", "dedupe_feed_messages", "feed_line_audit", "late_or_untimed_messages",
        "source_message_stream", "location_totals_job"]


@pytest.mark.parametrize("folder", ["sf01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_feed_job_matches_sql(spark, request, folder, name):
    data = request.getfixturevalue(folder)
    job = getattr(feed, name, None) or getattr(streams, name)
    assert_same(job(spark, data), duck(data), getattr(feed_sql, name.upper()))
