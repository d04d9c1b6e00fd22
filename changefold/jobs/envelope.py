"""Jobs that scan a change log and reshape its envelope (no shuffle)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from changefold.jobs.common import table
from changefold.operators.envelope import (
    after_image,
    before_image,
    drop_event_time,
    drop_landing_columns,
    filter_deletes,
    filter_upserts,
    flatten_events,
)
from changefold.sources.changelog import read_changelog


def scan_posts(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """Every stored posts event, flattened: envelope, key, title and content, landing columns.

    ``fmt`` is the storage format of the log (``parquet``, ``orc`` or ``json``).
    """
    log = read_changelog(spark, f"{data_dir.rstrip('/')}/posts_changes.{fmt}", fmt)
    return flatten_events(log, "id", ("title", "content"))


def scan_json_users(spark: SparkSession, json_path: str, schema: StructType) -> DataFrame:
    """A users change log landed as JSON lines, read with the log's schema and flattened."""
    log = read_changelog(spark, json_path, "json", schema=schema)
    return flatten_events(log, "id", ("email", "username", "avatar"), source_fields=("lsn",))


def persons_without_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """persons events with the landing-folder columns removed, envelope untouched."""
    return drop_landing_columns(table(spark, data_dir, "persons_changes"))


def posts_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot, create and update events of posts, flattened."""
    log = filter_upserts(table(spark, data_dir, "posts_changes"))
    return flatten_events(log, "id", source_fields=("lsn",), key_from="after")


def posts_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete events of posts, flattened."""
    log = filter_deletes(table(spark, data_dir, "posts_changes"))
    return flatten_events(log, "id", source_fields=("lsn",), key_from="before")


def users_after_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """After images of users upserts as columns, with the event time."""
    return after_image(filter_upserts(table(spark, data_dir, "users_changes")))


def persons_before_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Before images of persons deletes as columns, with the event time."""
    return before_image(filter_deletes(table(spark, data_dir, "persons_changes")))


def companies_upsert_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """After images of companies upserts as payload columns only."""
    return drop_event_time(after_image(filter_upserts(table(spark, data_dir, "companies_changes"))))


# Expected-result SQL (DuckDB, tables as views) for the jobs above.
SCAN_POSTS_SQL = """
SELECT op, ts_ms, source.ts_ms AS source_ts_ms, source.lsn AS source_lsn,
       CASE WHEN after IS NOT NULL THEN after.id ELSE before.id END AS id,
       after.title AS title, after.content AS content, year, month, day, hour
FROM posts_changes
"""

SCAN_USERS_SQL = """
SELECT op, ts_ms, source.lsn AS source_lsn,
       CASE WHEN after IS NOT NULL THEN after.id ELSE before.id END AS id,
       after.email AS email, after.username AS username, after.avatar AS avatar,
       year, month, day, hour
FROM users_changes
"""

PERSONS_WITHOUT_LANDING_SQL = "SELECT before, after, source, op, ts_ms FROM persons_changes"

POSTS_UPSERTS_SQL = """
SELECT op, ts_ms, source.lsn AS source_lsn, after.id AS id, year, month, day, hour
FROM posts_changes WHERE op IN ('r', 'c', 'u')
"""

POSTS_DELETES_SQL = """
SELECT op, ts_ms, source.lsn AS source_lsn, before.id AS id, year, month, day, hour
FROM posts_changes WHERE op = 'd'
"""

USERS_AFTER_IMAGES_SQL = """
SELECT after.id, after.cpf, after.email, after.username, after.password, after.avatar,
       after.created_at, after.updated_at, ts_ms
FROM users_changes WHERE op IN ('r', 'c', 'u')
"""

PERSONS_BEFORE_IMAGES_SQL = """
SELECT before.id, before.cpf, before.name, before.email, before.gender, before.birth_date,
       before.created_at, before.updated_at, before.phone, ts_ms
FROM persons_changes WHERE op = 'd'
"""

COMPANIES_UPSERT_PAYLOADS_SQL = """
SELECT after.id, after.name, after.email, after.phone, after.website, after.created_at, after.updated_at
FROM companies_changes WHERE op IN ('r', 'c', 'u')
"""


def json_copy_path(base: str) -> str:
    """Where a JSON-lines copy of the users change log goes under ``base``."""
    return f"{base.rstrip('/')}/users_changes.json"

