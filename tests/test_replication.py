"""Replication jobs: loads, merges, reruns, restarts and the declared table list."""

from __future__ import annotations

import os

import pytest

from changefold.jobs import replication as rj
from changefold.jobs.common import table
from changefold.plans.replicate import replicate_tables
from changefold.plans.spec import specs_from_table
from changefold.sources import replica
from tests.helpers import assert_matches_sql, duck, spark_rows

CASES = [
    (rj.replicate_persons, rj.PERSONS_UPSERT_STATE_SQL),
    (rj.replicate_addresses, rj.ADDRESSES_UPSERT_STATE_SQL),
    (rj.replicate_companies, rj.COMPANIES_UPSERT_STATE_SQL),
    (rj.replicate_persons_companies, rj.MEMBERSHIPS_STATE_SQL),
    (rj.replicate_users, rj.USERS_UPSERT_STATE_SQL),
    (rj.replicate_posts, rj.POSTS_STATE_SQL),
    (rj.persons_full_load, rj.PERSONS_STATE_SQL),
    (rj.addresses_incremental, rj.ADDRESSES_INCREMENTAL_SQL),
    (rj.addresses_last_hour, rj.ADDRESSES_LAST_HOUR_SQL),
    (rj.posts_by_key_bucket, rj.POSTS_STATE_SQL),
    (rj.posts_merge_record, rj.POSTS_MERGE_RECORD_SQL),
    (rj.addresses_without_march_5, rj.ADDRESSES_WITHOUT_MARCH_5_SQL),
    (rj.persons_two_runs, rj.PERSONS_STATE_SQL),
    (rj.users_rerun, rj.USERS_STATE_SQL),
    (rj.users_delete_always, rj.USERS_DELETE_ALWAYS_SQL),
    (rj.addresses_matched_on_country, rj.ADDRESSES_MATCHED_ON_COUNTRY_SQL),
    (rj.declared_list_problems, rj.DECLARED_LIST_PROBLEMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), duck(data_dir), sql)


def test_hourly_replay(spark, small_dir):
    assert_matches_sql(rj.memberships_hourly(spark, small_dir), duck(small_dir), rj.MEMBERSHIPS_HOURLY_SQL)


def _expected_report(data_dir):
    con = duck(data_dir)
    states = {
        "persons_changes": (rj.PERSONS_UPSERT_STATE_SQL, rj.PERSONS_STATE_SQL),
        "addresses_changes": (rj.ADDRESSES_UPSERT_STATE_SQL, rj.ADDRESSES_STATE_SQL),
        "companies_changes": (rj.COMPANIES_UPSERT_STATE_SQL, None),
        "persons_companies_changes": (None, rj.MEMBERSHIPS_STATE_SQL),
        "users_changes": (rj.USERS_UPSERT_STATE_SQL, rj.USERS_STATE_SQL),
        "posts_changes": (None, rj.POSTS_STATE_SQL),
    }
    out = []
    for name, source, deletes in con.execute(
        "SELECT table_name, source_table, coalesce(process_delete, false) FROM replication_specs"
    ).fetchall():
        if source not in states:
            out.append((name, "skipped", None, None))
            continue
        sql = states[source][1 if deletes else 0]
        n, k = con.execute(f"SELECT count(*), count(DISTINCT id) FROM ({sql})").fetchone()
        out.append((name, "written", n, k))
    return sorted(out)


@pytest.mark.parametrize("which", ["sf_dir", "odd_dir"])
def test_declared_tables_report(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert sorted(spark_rows(rj.declared_tables(spark, data_dir))) == _expected_report(data_dir)


def test_a_restarted_list_goes_on_where_it_stopped(spark, small_dir, scratch, monkeypatch):
    spec_table = table(spark, small_dir, "replication_specs")
    specs = sorted(specs_from_table(spec_table, small_dir, scratch), key=lambda s: s.run_order)
    fourth = specs[3].target_path
    promote = replica.promote

    def stop(spark, stage, live):
        if live == fourth:
            raise KeyboardInterrupt
        promote(spark, stage, live)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(replica, "promote", stop)
        replicate_tables(spark, specs, spec_table, small_dir, f"{scratch}/finished")
    before = [os.stat(s.target_path).st_ino for s in specs[:3]]
    report = replicate_tables(spark, specs, spec_table, small_dir, f"{scratch}/finished")
    assert sorted(spark_rows(report)) == _expected_report(small_dir)
    assert [os.stat(s.target_path).st_ino for s in specs[:3]] == before
