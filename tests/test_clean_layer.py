"""Each clean table against its reference SQL over the raw exports."""

from __future__ import annotations

import pytest

from sparkmart.plans import clean
from tests.oracle import assert_matches_sql

CASES = [
    ("users", clean.run_clean_users, clean.CLEAN_USERS_SQL),
    ("badges", clean.run_clean_badges, clean.CLEAN_BADGES_SQL),
    ("users_badges", clean.run_clean_users_badges, clean.CLEAN_USERS_BADGES_SQL),
    ("post_types", lambda spark, _: clean.clean_post_types(spark), clean.CLEAN_POST_TYPES_SQL),
    ("posts", clean.run_clean_posts, clean.CLEAN_POSTS_SQL),
    ("posts_answers", clean.run_clean_posts_answers, clean.CLEAN_POSTS_ANSWERS_SQL),
    ("comments", clean.run_clean_comments, clean.CLEAN_COMMENTS_SQL),
    ("tags", clean.run_clean_tags, clean.CLEAN_TAGS_SQL),
    ("posts_tags", clean.run_clean_posts_tags, clean.CLEAN_POSTS_TAGS_SQL),
    ("vote_types", lambda spark, _: clean.clean_vote_types(spark), clean.CLEAN_VOTE_TYPES_SQL),
    ("votes", clean.run_clean_votes, clean.CLEAN_VOTES_SQL),
    ("post_link_types", lambda spark, _: clean.clean_post_link_types(spark), clean.CLEAN_POST_LINK_TYPES_SQL),
    ("post_links", clean.run_clean_post_links, clean.CLEAN_POST_LINKS_SQL),
    ("post_history_types", lambda spark, _: clean.clean_post_history_types(spark), clean.CLEAN_POST_HISTORY_TYPES_SQL),
    ("post_histories", clean.run_clean_post_histories, clean.CLEAN_POST_HISTORIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_clean_table_matches_sql(spark, sf_mid, name, job, sql):
    assert_matches_sql(job(spark, sf_mid), sql, sf_mid)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_clean_table_on_odd_rows(spark, data_root, name, job, sql):
    odd = f"{data_root}/odd"
    assert_matches_sql(job(spark, odd), sql, odd)
