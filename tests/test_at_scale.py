"""Verify that queries return the same rows on their non-broadcast code paths."""

import pytest

from marketlake.catalog import QUERIES
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "backfill_mentions_as_of",
        "check_bar_feed",
        "company_version_history",
        "link_topics_by_title",
        "load_fact_news_companies",
        "merge_bar_corrections",
        "promising_industries",
        "story_clusters",
        "trading_rollup",
    ],
)
def test_non_broadcast_queries_match_reference_sql(spark, at_scale, awkward_dir, name):
    assert_matches_sql(QUERIES[name](spark, awkward_dir), QUERIES[name], awkward_dir)
