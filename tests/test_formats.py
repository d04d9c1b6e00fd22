"""Change logs stored as ORC or JSON lines read back like the Parquet original."""

from __future__ import annotations

import pytest

from changefold.jobs.common import table
from changefold.jobs.envelope import scan_json_users, scan_posts
from changefold.operators.envelope import flatten_events
from changefold.sources.changelog import read_changelog, write_changelog
from tests.helpers import same_rows, spark_rows


@pytest.mark.parametrize("fmt", ["orc", "json"])
def test_posts_scan_in_other_formats(spark, small_dir, scratch, fmt):
    log = table(spark, small_dir, "posts_changes")
    write_changelog(log, f"{scratch}/posts_changes.{fmt}", fmt)
    if fmt == "json":
        got = read_changelog(spark, f"{scratch}/posts_changes.json", "json", schema=log.schema)
        got = flatten_events(got, "id", ("title", "content"))
    else:
        got = scan_posts(spark, scratch, fmt)
    same_rows(spark_rows(got), spark_rows(scan_posts(spark, small_dir)))


def test_json_users_keep_nulls_and_text(spark, odd_dir, scratch):
    log = table(spark, odd_dir, "users_changes")
    write_changelog(log, f"{scratch}/users.json", "json")
    got = spark_rows(scan_json_users(spark, f"{scratch}/users.json", log.schema))
    parquet = read_changelog(spark, f"{odd_dir}/users_changes.parquet")
    want = spark_rows(flatten_events(parquet, "id", ("email", "username", "avatar"), source_fields=("lsn",)))
    same_rows(got, want)
    assert not any(v == "null" for row in got for v in row)
