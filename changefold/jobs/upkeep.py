"""Jobs that keep derived data right: profiles, drift checks, erasure."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changefold.functions.events import DELETE_OP, LANDING_COLUMNS, UPSERT_OPS, landed_before, landing_day
from changefold.jobs.common import first_batch, second_batch, table
from changefold.jobs.replication import LAST_HOUR
from changefold.operators.compact import change_events, current_state
from changefold.operators.enrich import latest_at
from changefold.operators.erase import without_deleted_data
from changefold.operators.gaps import broken_chains
from changefold.operators.profiles import People, person_profiles, persons_behind
from changefold.operators.pseudonyms import pseudonym
from changefold.operators.reconcile import replica_drift
from changefold.operators.trim import trimmed_log
from changefold.plans.replicate import apply_change_set, live_rows, load_rows, merge_newest_events, replay_by_landing
from changefold.plans.spec import TableSpec
from changefold.sources.replica import read_replica, write_replica
from changefold.sources.workspace import fresh_folder

KEY_BUCKETS = 16
TRIM_BEFORE = datetime(2026, 3, 8)

_PEOPLE = {
    "persons": "persons_changes",
    "addresses": "addresses_changes",
    "companies": "companies_changes",
    "links": "persons_companies_changes",
}


def refreshed_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build person profiles, then merge the last landing hour and refresh only the persons it affects."""
    root = fresh_folder(spark, "profiles")
    logs = {name: table(spark, data_dir, source) for name, source in _PEOPLE.items()}

    def merge(batch) -> None:
        for name, log in logs.items():
            merge_newest_events(spark, f"{root}/{name}", batch(log, LAST_HOUR), "id", KEY_BUCKETS)

    def current() -> People:
        return People(**{name: live_rows(read_replica(spark, f"{root}/{name}")) for name in logs})

    def stored(keys: DataFrame, name: str) -> DataFrame:
        keys.write.parquet(f"{root}/{name}")
        return spark.read.schema(keys.schema).parquet(f"{root}/{name}")

    merge(first_batch)
    write_replica(person_profiles(current()), f"{root}/profiles", buckets=("id", KEY_BUCKETS))
    changed = People(**{name: change_events(second_batch(log, LAST_HOUR), fields=["id"]).select("key").distinct() for name, log in logs.items()})
    before = stored(persons_behind(current(), changed), "affected-before")
    merge(second_batch)
    affected = stored(before.unionByName(persons_behind(current(), changed)).distinct(), "affected")
    apply_change_set(spark, f"{root}/profiles", "id", affected, person_profiles(current(), affected), key_buckets=KEY_BUCKETS)
    return read_replica(spark, f"{root}/profiles")


def trimmed_posts_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a shorter posts log, without superseded events that landed before 8 March, and flatten it."""
    path = f"{fresh_folder(spark, 'trimmed')}/posts_changes"
    log = table(spark, data_dir, "posts_changes")
    short = trimmed_log(log, landed_before(TRIM_BEFORE))
    short.hint("rebalance", *LANDING_COLUMNS).write.partitionBy(*LANDING_COLUMNS).parquet(path)
    return spark.read.schema(log.schema).parquet(path).select(
        "op", "ts_ms", F.col("source.lsn").alias("source_lsn"), F.col("before.id").alias("before_id"),
        F.col("after.id").alias("after_id"), "after.title", "after.content", *LANDING_COLUMNS,
    )


def posts_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a post with its author's account as it stood at that moment."""
    versions = (
        table(spark, data_dir, "posts_changes")
        .where(F.col("op").isin(*UPSERT_OPS) & F.col("after.id").isNotNull())
        .select("after", "ts_ms", F.col("source.lsn").alias("source_lsn"))
        .distinct()
        .select("after.id", "ts_ms", "source_lsn", "after.user_id")
    )
    users = change_events(table(spark, data_dir, "users_changes"), fields=["id", "username", "email"])
    accounts = users.select("key", "ts_ms", "lsn", "op", "image.username", "image.email")
    latest = latest_at(versions, "user_id", "ts_ms", accounts, "author")
    there = F.col("author.op") != DELETE_OP
    author = [F.when(there, F.col(f"author.{c}")).alias(name) for c, name in (("username", "username"), ("email", "email"), ("ts_ms", "author_ts_ms"))]
    return latest.select("id", "ts_ms", "source_lsn", "user_id", *author)


def published_accounts(spark: SparkSession, data_dir: str, secret: bytes) -> DataFrame:
    """Write persons and users with pseudonyms in place of cpf and email, which join across both."""
    path = f"{fresh_folder(spark, 'published')}/accounts"

    def rows(source: str, log: str, *fields: str) -> DataFrame:
        current = current_state(table(spark, data_dir, log), fields=["id", "cpf", "email", "created_at", *fields])
        return current.select(
            F.lit(source).alias("source"),
            "id",
            pseudonym(F.col("cpf"), secret).alias("cpf_token"),
            pseudonym(F.lower(F.trim("email")), secret).alias("email_token"),
            (F.col("gender") if fields else F.lit(None).cast("string")).alias("gender"),
            "created_at",
        )

    rows("person", "persons_changes", "gender").unionByName(rows("user", "users_changes")).write.parquet(path)
    return spark.read.parquet(path)


def register_gaps(logs: dict[str, DataFrame]) -> DataFrame:
    """Where the named change logs of one database lack events."""
    found = [broken_chains(log).select(F.lit(name).alias("table_name"), "*") for name, log in logs.items()]
    return reduce(DataFrame.unionByName, found)


def drifted_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge posts one landing day at a time, then list the keys that differ from a rebuild of the whole log.

    Daily merges keep no versions, so an event that landed days late can
    override a newer one; this check finds those keys.
    """
    root = fresh_folder(spark, "reconcile")
    log = table(spark, data_dir, "posts_changes")
    spec = TableSpec("posts", "id", "", f"{root}/posts", process_delete=True, key_buckets=KEY_BUCKETS)
    replay_by_landing(spark, spec, log, f"{root}/per_day", landing_day())
    return replica_drift(read_replica(spark, spec.target_path), load_rows(log, spec), "id")


def persons_log_without_deleted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the persons log anew without the personal data of deleted persons, and flatten what was written."""
    log = table(spark, data_dir, "persons_changes")
    path = f"{fresh_folder(spark, 'erase')}/persons_changes"
    without_deleted_data(log).hint("rebalance", *LANDING_COLUMNS).write.partitionBy(*LANDING_COLUMNS).parquet(path)
    written = spark.read.schema(log.schema).parquet(path)
    fields = ("id", "cpf", "name", "email", "gender", "birth_date", "phone")
    images = [F.col(f"{image}.{f}").alias(f"{image}_{f}") for image in ("before", "after") for f in fields]
    return written.select("op", "ts_ms", F.col("source.lsn").alias("source_lsn"), *images, *LANDING_COLUMNS)


# What the jobs above return, in SQL over the same tables.
_NEWEST = """
SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k FROM {log}
WHERE op IN ('r', 'c', 'u', 'd') AND CASE WHEN op = 'd' THEN before.id ELSE after.id END IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY {first} ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1
"""


def _live(log: str, first: str = "") -> str:
    return f"(SELECT after.* FROM ({_NEWEST.format(log=log, first=first)}) WHERE op <> 'd')"


REFRESHED_PROFILES_SQL = f"""
SELECT id, name, email,
  (SELECT count(*) FROM {_live('addresses_changes')} a WHERE a.person_id = p.id) AS addresses,
  (SELECT count(DISTINCT l.company_id) FROM {_live('persons_companies_changes')} l
   JOIN {_live('companies_changes')} c ON c.id = l.company_id WHERE l.person_id = p.id) AS companies
FROM {_live('persons_changes')} p
"""

_POST_FIELDS = ("id", "user_id", "title", "keywords", "content", "ip", "mac", "created_at", "updated_at")
_CHANGED = ", ".join(f"CASE WHEN a.{f} IS DISTINCT FROM b.{f} THEN '{f}' END" for f in _POST_FIELDS)
DRIFTED_POSTS_SQL = f"""
SELECT * FROM (
  SELECT coalesce(a.id, b.id) AS id,
    CASE WHEN a.id IS NULL THEN 'missing' WHEN b.id IS NULL THEN 'extra' ELSE 'changed' END AS difference,
    CASE WHEN a.id IS NOT NULL AND b.id IS NOT NULL THEN concat_ws(',', {_CHANGED}) END AS changed_fields
  FROM {_live('posts_changes', 'year * 10000 + month * 100 + day DESC,')} a
  FULL JOIN {_live('posts_changes')} b ON a.id = b.id)
WHERE changed_fields IS NULL OR changed_fields <> ''
"""

_ERASED = ", ".join(
    f"CASE WHEN {image}.id IN (SELECT k FROM gone) THEN NULL ELSE {image}.{f} END AS {image}_{f}" if f != "id" else f"{image}.id AS {image}_id"
    for image in ("before", "after")
    for f in ("id", "cpf", "name", "email", "gender", "birth_date", "phone")
)
PERSONS_WITHOUT_DELETED_SQL = f"""
WITH gone AS (SELECT k FROM ({_NEWEST.format(log='persons_changes', first='')}) WHERE op = 'd')
SELECT op, ts_ms, source.lsn AS source_lsn, {_ERASED}, year, month, day, hour FROM persons_changes
"""


TRIMMED_POSTS_LOG_SQL = """
WITH l AS (
  SELECT *, CASE WHEN op = 'd' THEN before.id WHEN op IN ('r', 'c', 'u') THEN after.id END AS k,
         year * 1000000 + month * 10000 + day * 100 + hour AS landing FROM posts_changes),
o AS (SELECT * FROM l WHERE landing < 2026030800 AND k IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k, ts_ms, source.lsn, op ORDER BY landing) = 1),
kept AS (
  SELECT * FROM o QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1
      OR (op <> 'd' AND row_number() OVER (PARTITION BY k, op = 'd' ORDER BY ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1))
SELECT op, ts_ms, source.lsn AS source_lsn, before.id AS before_id, after.id AS after_id, after.title AS title,
       after.content AS content, year, month, day, hour
FROM (SELECT * FROM kept UNION ALL SELECT * FROM l WHERE landing >= 2026030800)
"""

POSTS_WITH_AUTHORS_SQL = """
WITH v AS (SELECT DISTINCT after, ts_ms, source.lsn AS lsn FROM posts_changes WHERE op IN ('r', 'c', 'u') AND after.id IS NOT NULL),
n AS (SELECT *, row_number() OVER () AS row FROM v),
u AS (SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k, op, ts_ms, source.lsn AS lsn, after
      FROM users_changes WHERE op IN ('r', 'c', 'u', 'd')),
a AS (SELECT n.row, u.op, u.after, u.ts_ms FROM n JOIN u ON u.k = n.after.user_id AND u.ts_ms <= n.ts_ms
      QUALIFY row_number() OVER (PARTITION BY n.row ORDER BY u.ts_ms DESC, u.lsn DESC NULLS LAST) = 1)
SELECT n.after.id AS id, n.ts_ms, n.lsn AS source_lsn, n.after.user_id AS user_id, a.after.username AS username,
       a.after.email AS email, a.ts_ms AS author_ts_ms
FROM n LEFT JOIN a ON a.row = n.row AND a.op <> 'd'
"""
