"""Envelope reshaping, compaction and merge jobs against expected-result SQL."""

from __future__ import annotations

import pytest

from changefold.jobs import compaction, envelope, merges
from tests.helpers import assert_matches_sql, duck

CASES = [
    (envelope.scan_posts, envelope.SCAN_POSTS_SQL),
    (envelope.posts_upserts, envelope.POSTS_UPSERTS_SQL),
    (envelope.posts_deletes, envelope.POSTS_DELETES_SQL),
    (envelope.users_after_images, envelope.USERS_AFTER_IMAGES_SQL),
    (envelope.persons_before_images, envelope.PERSONS_BEFORE_IMAGES_SQL),
    (envelope.companies_upsert_payloads, envelope.COMPANIES_UPSERT_PAYLOADS_SQL),
    (envelope.persons_without_landing, envelope.PERSONS_WITHOUT_LANDING_SQL),
    (compaction.newest_post_per_key, compaction.NEWEST_POST_PER_KEY_SQL),
    (compaction.address_by_updated_at, compaction.ADDRESS_BY_UPDATED_AT_SQL),
    (compaction.newest_person_spread_by_gender, compaction.NEWEST_PERSON_PER_KEY_SQL),
    (compaction.membership_delete_key_count, compaction.MEMBERSHIP_DELETE_KEY_COUNT_SQL),
    (compaction.newest_person_delete, compaction.NEWEST_PERSON_DELETE_SQL),
    (compaction.newest_post_events, compaction.NEWEST_POST_EVENTS_SQL),
    (compaction.compacted_posts, compaction.COMPACTED_POSTS_SQL),
    (merges.persons_upserted, merges.PERSONS_UPSERTED_SQL),
    (merges.persons_upserted_on_gender, merges.PERSONS_UPSERTED_ON_GENDER_SQL),
    (merges.persons_upserted_by_name, merges.PERSONS_UPSERTED_SQL),
    (merges.posts_minus_deleted, merges.POSTS_MINUS_DELETED_SQL),
    (merges.users_without_listed_keys, merges.USERS_WITHOUT_LISTED_KEYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), duck(data_dir), sql)
