"""Jobs that compact a change log to one row per key, or rank its events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.jobs.common import table
from changefold.operators.compact import (
    compact_changelog,
    delete_key_count,
    latest_delete_per_key,
    latest_per_key,
    latest_per_key_by_column,
    latest_per_key_repartitioned,
    newest_events,
)


def newest_post_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest upsert image of every post (the hot live thread is one row like any other)."""
    return latest_per_key(table(spark, data_dir, "posts_changes"), "id")


def address_by_updated_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """One address image per key, chosen by the greatest ``updated_at`` text, nulls last."""
    return latest_per_key_by_column(table(spark, data_dir, "addresses_changes"), "id", "updated_at")


def newest_person_spread_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest person image per key after redistributing the log by gender."""
    return latest_per_key_repartitioned(table(spark, data_dir, "persons_changes"), "id", "gender")


def membership_delete_key_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys deleted in the persons-companies log."""
    return delete_key_count(table(spark, data_dir, "persons_companies_changes"), "id")


def newest_person_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest delete image of every person key: the delete set replication applies."""
    return latest_delete_per_key(table(spark, data_dir, "persons_changes"), "id")


def newest_post_events(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` newest posts events, in a total order."""
    return newest_events(table(spark, data_dir, "posts_changes"), n, "id")


def compacted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest event of every post key, deletes included."""
    return compact_changelog(table(spark, data_dir, "posts_changes"), "id")


def _newest_upserts_sql(tbl: str) -> str:
    return f"""
SELECT after.* FROM {tbl}
WHERE op IN ('r', 'c', 'u') AND after.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY after.id
                           ORDER BY ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1
"""


# Expected-result SQL (DuckDB, tables as views) for the jobs above.
NEWEST_POST_PER_KEY_SQL = _newest_upserts_sql("posts_changes")

NEWEST_PERSON_PER_KEY_SQL = _newest_upserts_sql("persons_changes")

ADDRESS_BY_UPDATED_AT_SQL = """
SELECT after.* FROM addresses_changes
WHERE op IN ('r', 'c', 'u') AND after.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY after.id
    ORDER BY after.updated_at DESC NULLS LAST, source.lsn DESC NULLS LAST, ts_ms DESC NULLS LAST) = 1
"""

MEMBERSHIP_DELETE_KEY_COUNT_SQL = """
SELECT count(DISTINCT before.id) AS delete_keys FROM persons_companies_changes WHERE op = 'd'
"""

NEWEST_PERSON_DELETE_SQL = """
SELECT before.*, ts_ms FROM persons_changes
WHERE op = 'd' AND before.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY before.id
                           ORDER BY ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1
"""

NEWEST_POST_EVENTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts_ms DESC, source_lsn DESC NULLS LAST, op ASC NULLS LAST,
                                        id ASC NULLS LAST) AS INTEGER) AS pos,
       op, ts_ms, source_lsn, id
FROM (SELECT op, ts_ms, source.lsn AS source_lsn,
             CASE WHEN after IS NOT NULL THEN after.id ELSE before.id END AS id
      FROM posts_changes WHERE ts_ms IS NOT NULL)
ORDER BY pos LIMIT 100
"""

# Events of a log normalised to (k, op, ts_ms, lsn, after, before); shared by later SQL.
EVENTS_CTE = """
ev AS (
  SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k,
         op, ts_ms, source.lsn AS lsn, after, before
  FROM {tbl} WHERE op IN ('r', 'c', 'u', 'd')
), ev1 AS (SELECT * FROM ev WHERE k IS NOT NULL),
newest AS (
  SELECT * FROM ev1
  QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
)"""

COMPACTED_POSTS_SQL = (
    "WITH "
    + EVENTS_CTE.format(tbl="posts_changes")
    + """
SELECT k AS id, op, ts_ms, lsn AS source_lsn, op = 'd' AS deleted FROM newest
"""
)
