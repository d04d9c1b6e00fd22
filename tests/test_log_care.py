"""Trimmed logs, lost events, past accounts and pseudonyms."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from changefold.jobs import upkeep
from changefold.jobs.common import table
from changefold.operators.compact import current_state
from changefold.operators.gaps import broken_chains
from changefold.operators.pseudonyms import pseudonym
from changefold.operators.trim import trimmed_log
from tests.helpers import assert_matches_sql, duck, same_rows, spark_rows

JOBS = [(upkeep.trimmed_posts_log, upkeep.TRIMMED_POSTS_LOG_SQL), (upkeep.posts_with_authors, upkeep.POSTS_WITH_AUTHORS_SQL)]


@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), duck(odd_dir), sql)


@pytest.mark.parametrize("deletes", [True, False])
def test_a_trimmed_log_gives_the_same_replica(spark, small_dir, deletes):
    log = table(spark, small_dir, "posts_changes")
    short = trimmed_log(log, F.expr("day < 8"))
    assert short.count() < log.count() and short.columns == log.columns
    whole, trimmed = (current_state(x, process_delete=deletes, fields=["id", "title", "updated_at"]) for x in (log, short))
    same_rows(spark_rows(trimmed), spark_rows(whole))


def test_pseudonyms_are_keyed_digests(spark):
    secret = b"made up for the test"
    texts = ["123", "Łódź", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "value string").select("value", pseudonym(F.col("value"), secret).alias("token"))
    expected = {t: None if t is None else hmac.new(secret, t.encode(), hashlib.sha256).hexdigest() for t in texts}
    assert {r["value"]: r["token"] for r in rows.collect()} == expected


def test_only_events_after_a_gap_are_reported(spark):
    image = "struct<id:int,v:string>"
    schema = f"before {image}, after {image}, source struct<lsn:long>, op string, ts_ms long"
    hour = 3_600_000
    chain = [
        (None, (1, "a"), (1,), "c", 1),
        ((1, "a"), (1, None), (2,), "u", 2),
        ((1, "a"), (1, None), (2,), "u", 2),
        ((1, None), (1, "c"), (3,), "u", 3 * hour),
        ((1, "x"), None, (4,), "d", 9 * hour),
        (None, (1, "d"), (5,), "c", 9 * hour),
        ((2, "b"), (2, "c"), (6,), "u", 5),
    ]
    found = broken_chains(spark.createDataFrame(chain, schema)).collect()
    assert sorted(map(tuple, found), key=str) == [(1, 9 * hour, 4, 3 * hour), (2, 5, 6, None)]
