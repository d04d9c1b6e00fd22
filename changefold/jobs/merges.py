"""Jobs that merge change sets into a target table with joins."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.jobs.common import first_batch, key_list, second_batch, table
from changefold.operators.compact import change_events, latest_per_key, newest_event_per_key
from changefold.operators.merge import delete_where_key_in, merge_delete, merge_upsert
from changefold.sources.bucketed import merge_bucketed, write_bucketed
from changefold.sources.workspace import fresh_folder


def _persons_batches(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    log = table(spark, data_dir, "persons_changes")
    return latest_per_key(first_batch(log), "id"), latest_per_key(second_batch(log), "id")


def persons_upserted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The increment's newest person images upserted by key into the initial load's."""
    target, updates = _persons_batches(spark, data_dir)
    return merge_upsert(target, updates, "id")


def persons_upserted_into_buckets(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """As :func:`persons_upserted`, into a table kept in buckets of its key, whose rows the merge never shuffles."""
    target, updates = _persons_batches(spark, data_dir)
    root = fresh_folder(spark, "bucketed_merge")
    name = f"persons_{uuid.uuid4().hex}"
    write_bucketed(target, name, "id", buckets, f"{root}/loaded")
    return merge_bucketed(spark, name, updates.select(F.col("id").alias("key")), updates, f"{name}_merged", f"{root}/merged")


def persons_upserted_on_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`persons_upserted`, matching on key and gender: moved or null-gender keys repeat."""
    target, updates = _persons_batches(spark, data_dir)
    return merge_upsert(target, updates, "id", partition_by="gender")


def persons_upserted_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert update rows whose columns arrive in reverse order plus ``ts_ms``, matched by name."""
    log = table(spark, data_dir, "persons_changes")
    target = latest_per_key(first_batch(log), "id")
    newest = newest_event_per_key(change_events(second_batch(log), "id", ("r", "c", "u")))
    fields = list(reversed(target.columns))
    updates = newest.select(*[F.col("image").getField(f).alias(f) for f in fields], "ts_ms")
    return merge_upsert(target, updates, "id")


def posts_minus_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest post images minus every key any delete names, whatever the times."""
    log = table(spark, data_dir, "posts_changes")
    deletes = log.where(F.col("op") == "d").select(F.col("before").getField("id").alias("id"))
    return merge_delete(latest_per_key(log, "id"), deletes, "id")


def users_without_listed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial-load users minus the keys its deletes name; the key list also holds a null."""
    batch = first_batch(table(spark, data_dir, "users_changes"))
    return delete_where_key_in(latest_per_key(batch, "id"), "id", key_list(batch, "id"))


_BATCH1 = "(year * 1000000 + month * 10000 + day * 100 + hour) < 2026030600"
_BATCH2 = "(year * 1000000 + month * 10000 + day * 100 + hour) >= 2026030600"


def _newest_upserts(tbl: str, where: str) -> str:
    return f"""(SELECT after.* FROM {tbl}
  WHERE op IN ('r', 'c', 'u') AND after.id IS NOT NULL AND {where}
  QUALIFY row_number() OVER (PARTITION BY after.id
                             ORDER BY ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1)"""


# Expected-result SQL (DuckDB, tables as views) for the jobs above.
PERSONS_UPSERTED_SQL = f"""
WITH t AS {_newest_upserts('persons_changes', _BATCH1)}, u AS {_newest_upserts('persons_changes', _BATCH2)}
SELECT * FROM u
UNION ALL
SELECT * FROM t WHERE id NOT IN (SELECT id FROM u)
"""

PERSONS_UPSERTED_ON_GENDER_SQL = f"""
WITH t AS {_newest_upserts('persons_changes', _BATCH1)}, u AS {_newest_upserts('persons_changes', _BATCH2)}
SELECT * FROM u
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = t.id AND u.gender = t.gender)
"""

POSTS_MINUS_DELETED_SQL = f"""
WITH t AS {_newest_upserts('posts_changes', 'true')}
SELECT * FROM t WHERE id NOT IN (SELECT before.id FROM posts_changes
                                 WHERE op = 'd' AND before.id IS NOT NULL)
"""

USERS_WITHOUT_LISTED_KEYS_SQL = f"""
WITH t AS {_newest_upserts('users_changes', _BATCH1)}
SELECT * FROM t WHERE id NOT IN (SELECT before.id FROM users_changes
                                 WHERE op = 'd' AND before.id IS NOT NULL AND {_BATCH1})
"""
