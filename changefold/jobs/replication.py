"""Replication jobs over the change tables and their declared table list.

Each job builds replicas under a fresh folder of the session's shared work
folder, then returns what it reads back from storage.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefold.jobs.common import first_batch, second_batch, table, table_path
from changefold.plans.landings import DAILY, merge_new_landings, merge_record, withdraw_landings
from changefold.plans.replicate import (
    full_load,
    incremental_apply,
    live_rows,
    merge_newest_events,
    replay_by_landing,
    replicate_table,
    replicate_tables,
)
from changefold.plans.spec import TableSpec, specs_from_table, validate_specs
from changefold.sources.replica import read_replica
from changefold.sources.workspace import fresh_folder

# Start of the last landing hour of the tables: a small increment after everything else.
LAST_HOUR = datetime(2026, 3, 8, 23)


def _spec(data_dir: str, source_table: str, root: str, **settings) -> TableSpec:
    return TableSpec(
        table_name=source_table.removesuffix("_changes"),
        primary_key="id",
        source_path=table_path(data_dir, source_table),
        target_path=f"{root}/{source_table.removesuffix('_changes')}",
        **settings,
    )


def declared_spec(spark: SparkSession, data_dir: str, source_table: str, root: str) -> TableSpec:
    """The spec the declared table list gives for ``source_table``."""
    specs = table(spark, data_dir, "replication_specs").where(F.col("source_table") == source_table)
    found = specs_from_table(specs, data_dir, root)
    if len(found) != 1:
        raise LookupError(f"expected one declared spec for {source_table}, found {len(found)}")
    return found[0]


def replicate_declared(spark: SparkSession, data_dir: str, source_table: str) -> DataFrame:
    """Replicate one change table with its declared settings and read the replica back."""
    spec = declared_spec(spark, data_dir, source_table, fresh_folder(spark, "declared"))
    replicate_table(spark, spec)
    return read_replica(spark, spec.target_path)


def replicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons replica as declared (key id, laid out by gender, deletes off)."""
    return replicate_declared(spark, data_dir, "persons_changes")


def replicate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses replica as declared (key id, laid out by country, deletes off)."""
    return replicate_declared(spark, data_dir, "addresses_changes")


def replicate_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Companies replica as declared (key id, no layout, deletes off)."""
    return replicate_declared(spark, data_dir, "companies_changes")


def replicate_persons_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person-company links replica as declared (key id, no layout, deletes on)."""
    return replicate_declared(spark, data_dir, "persons_companies_changes")


def replicate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users replica as declared (key id, no layout, deletes off)."""
    return replicate_declared(spark, data_dir, "users_changes")


def replicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts replica as declared (key id, no layout, deletes on)."""
    return replicate_declared(spark, data_dir, "posts_changes")


def persons_full_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """First load of the persons replica from its whole log, deletes on, laid out by gender."""
    root = fresh_folder(spark, "full_load")
    spec = _spec(data_dir, "persons_changes", root, partition_by="gender", process_delete=True)
    full_load(spark, spec)
    return read_replica(spark, spec.target_path)


def addresses_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load addresses from the first landings, then merge only the later landings into it."""
    root = fresh_folder(spark, "incremental_apply")
    spec = _spec(data_dir, "addresses_changes", root, partition_by="country", process_delete=True)
    log = table(spark, data_dir, "addresses_changes")
    full_load(spark, spec, first_batch(log))
    incremental_apply(spark, spec, second_batch(log))
    return read_replica(spark, spec.target_path)


def addresses_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the last landing hour into addresses by country; countries it does not touch keep their files."""
    spec = _spec(
        data_dir, "addresses_changes", fresh_folder(spark, "last_hour"), partition_by="country", process_delete=True
    )
    log = table(spark, data_dir, "addresses_changes")
    full_load(spark, spec, first_batch(log, LAST_HOUR))
    incremental_apply(spark, spec, second_batch(log, LAST_HOUR))
    return read_replica(spark, spec.target_path)


def posts_by_key_bucket(spark: SparkSession, data_dir: str, buckets: int = 16) -> DataFrame:
    """Posts kept in hash buckets of their key, with versions; the last landing hour rewrites only its buckets."""
    path = f"{fresh_folder(spark, 'key_buckets')}/posts"
    log = table(spark, data_dir, "posts_changes")
    for batch in (first_batch(log, LAST_HOUR), second_batch(log, LAST_HOUR)):
        merge_newest_events(spark, path, batch, "id", buckets)
    return live_rows(read_replica(spark, path))


def posts_merge_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge posts one landing day at a time, run again over the same log, and return the record of the merges."""
    path = f"{fresh_folder(spark, 'merge_history')}/posts"
    log = table(spark, data_dir, "posts_changes")
    merge_new_landings(spark, path, log)
    merge_new_landings(spark, path, log)
    return merge_record(spark, path, log.select(*DAILY).schema)


def addresses_without_march_5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build addresses by country from the whole log, then withdraw everything that landed on 5 March."""
    spec = _spec(data_dir, "addresses_changes", fresh_folder(spark, "withdraw"), partition_by="country", process_delete=True)
    log = table(spark, data_dir, "addresses_changes")
    full_load(spark, spec, log)
    withdraw_landings(spark, spec, log, F.expr("year = 2026 and month = 3 and day = 5"))
    return read_replica(spark, spec.target_path)


def persons_two_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1 sees the first landings and creates the replica; run 2 reads the whole log and merges."""
    root = fresh_folder(spark, "replicate_table")
    spec = _spec(data_dir, "persons_changes", root, partition_by="gender", process_delete=True)
    log = table(spark, data_dir, "persons_changes")
    replicate_table(spark, spec, first_batch(log))
    replicate_table(spark, spec)
    return read_replica(spark, spec.target_path)


def users_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate users twice over the same log; the second run is a merge that changes nothing."""
    root = fresh_folder(spark, "rerun")
    spec = _spec(data_dir, "users_changes", root, process_delete=True)
    first = replicate_table(spark, spec)
    second = replicate_table(spark, spec)
    if (first.mode, second.mode) != ("load", "merge"):
        raise RuntimeError(f"unexpected run modes {first.mode}, {second.mode}")
    return read_replica(spark, spec.target_path)


def declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate every declared table in list order and report each one's outcome."""
    spec_table = table(spark, data_dir, "replication_specs")
    specs = specs_from_table(spec_table, data_dir, fresh_folder(spark, "replicate_tables"))
    return replicate_tables(spark, specs, spec_table, data_dir)


def declared_list_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every problem of the declared table list, checked before any replication."""
    return validate_specs(spark, table(spark, data_dir, "replication_specs"), data_dir)


def memberships_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the person-company links log one landing hour at a time, in hour order.

    Each hour is applied as its own batch (newest event of the hour decides,
    deletes on), as an hourly scheduled run would apply it.
    """
    root = fresh_folder(spark, "hourly_replay")
    spec = _spec(data_dir, "persons_companies_changes", root, process_delete=True, key_buckets=8)
    replay_by_landing(spark, spec, table(spark, data_dir, "persons_companies_changes"), f"{root}/per_hour")
    return read_replica(spark, spec.target_path)


def users_from_log(spark: SparkSession, path: str, fmt: str, schema: StructType) -> DataFrame:
    """Replicate a users log stored as ``fmt``, with its schema declared in the table's settings."""
    target = f"{fresh_folder(spark, 'declared_schema')}/users"
    spec = TableSpec("users", "id", path, target, fmt, process_delete=True, source_schema=schema)
    replicate_table(spark, spec)
    return read_replica(spark, target)


def users_delete_always(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users replica with deletes applied after upserts: any delete removes its key for good."""
    root = fresh_folder(spark, "delete_always")
    spec = _spec(data_dir, "users_changes", root, process_delete=True, delete_policy="always")
    replicate_table(spark, spec)
    return read_replica(spark, spec.target_path)


def addresses_matched_on_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first landings, then merge the whole log matching on key *and* country."""
    root = fresh_folder(spark, "match_partition")
    spec = _spec(data_dir, "addresses_changes", root, partition_by="country", match_partition=True)
    log = table(spark, data_dir, "addresses_changes")
    replicate_table(spark, spec, first_batch(log))
    replicate_table(spark, replace(spec))
    return read_replica(spark, spec.target_path)


def persons_with_added_field(spark: SparkSession, first_landing: DataFrame, whole_log: DataFrame) -> DataFrame:
    """Create a persons replica from a landing that predates a field, then merge the whole log.

    The replica keeps the schema of its first load; the added field is dropped.
    """
    root = fresh_folder(spark, "schema_drift")
    spec = TableSpec("persons", "id", f"{root}/source", f"{root}/persons", process_delete=True)
    replicate_table(spark, spec, first_landing)
    replicate_table(spark, spec, whole_log)
    return read_replica(spark, spec.target_path)


def persons_of_mixed_landings(spark: SparkSession, source_path: str) -> DataFrame:
    """Replicate a persons log whose landings differ in payload fields and types, laid out by gender."""
    root = fresh_folder(spark, "mixed_landings")
    spec = TableSpec(
        "persons", "id", source_path, f"{root}/persons", partition_by="gender", process_delete=True, schema_record=f"{root}/log_schema"
    )
    replicate_table(spark, spec)
    return read_replica(spark, spec.target_path)


# Expected-result SQL (DuckDB, tables as views) for the jobs above.
def _state_sql(tbl: str, deletes: bool, where: str = "true") -> str:
    ops = "('r', 'c', 'u', 'd')" if deletes else "('r', 'c', 'u')"
    return f"""
SELECT after.* FROM (
  SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k, op, ts_ms, source.lsn AS lsn, after
  FROM {tbl} WHERE op IN {ops} AND {where}) WHERE k IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
    AND op <> 'd'
"""


_B1 = "(year * 1000000 + month * 10000 + day * 100 + hour) < 2026030600"
_B2 = "(year * 1000000 + month * 10000 + day * 100 + hour) >= 2026030600"

PERSONS_STATE_SQL = _state_sql("persons_changes", True)
PERSONS_UPSERT_STATE_SQL = _state_sql("persons_changes", False)
ADDRESSES_UPSERT_STATE_SQL = _state_sql("addresses_changes", False)
COMPANIES_UPSERT_STATE_SQL = _state_sql("companies_changes", False)
MEMBERSHIPS_STATE_SQL = _state_sql("persons_companies_changes", True)
USERS_UPSERT_STATE_SQL = _state_sql("users_changes", False)
USERS_STATE_SQL = _state_sql("users_changes", True)
POSTS_STATE_SQL = _state_sql("posts_changes", True)
ADDRESSES_STATE_SQL = _state_sql("addresses_changes", True)



def _increment_sql(before: str, after: str) -> str:
    return f"""
WITH t AS ({_state_sql('addresses_changes', True, before)}),
n AS (SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k, op, ts_ms, source.lsn AS lsn, after
      FROM addresses_changes WHERE op IN ('r', 'c', 'u', 'd') AND {after}),
n1 AS (SELECT * FROM n WHERE k IS NOT NULL QUALIFY row_number() OVER (
         PARTITION BY k ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1)
SELECT * FROM t WHERE id NOT IN (SELECT k FROM n1)
UNION ALL
SELECT after.* FROM n1 WHERE op <> 'd'
"""


ADDRESSES_INCREMENTAL_SQL = _increment_sql(_B1, _B2)
ADDRESSES_LAST_HOUR_SQL = _increment_sql(_B1.replace("2026030600", "2026030823"), _B2.replace("2026030600", "2026030823"))

USERS_DELETE_ALWAYS_SQL = f"""
SELECT * FROM ({_state_sql('users_changes', False)})
WHERE id NOT IN (SELECT before.id FROM users_changes WHERE op = 'd' AND before.id IS NOT NULL)
"""

ADDRESSES_MATCHED_ON_COUNTRY_SQL = f"""
WITH t AS ({_state_sql('addresses_changes', False, _B1)}), u AS ({_state_sql('addresses_changes', False)})
SELECT * FROM u
UNION ALL
SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.id = t.id AND u.country = t.country)
"""

ADDRESSES_WITHOUT_MARCH_5_SQL = _state_sql("addresses_changes", True, "NOT (year = 2026 AND month = 3 AND day = 5)")

POSTS_MERGE_RECORD_SQL = """
WITH e AS (
  SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k, op, ts_ms, source.lsn AS lsn, after,
         year * 10000 + month * 100 + day AS d
  FROM posts_changes WHERE op IN ('r', 'c', 'u', 'd')),
days AS (
  SELECT *, lag(d) OVER (ORDER BY d) AS before FROM (
    SELECT DISTINCT year, month, day, year * 10000 + month * 100 + day AS d FROM posts_changes)),
live AS (
  SELECT * FROM (
    SELECT days.d, k, op, after FROM days JOIN e ON e.d <= days.d AND k IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY days.d, k ORDER BY ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1)
  WHERE op <> 'd'),
steps AS (
  SELECT days.d, n.k AS new_k, o.k AS old_k, n.after IS DISTINCT FROM o.after AS differs
  FROM days JOIN live n ON n.d = days.d LEFT JOIN live o ON o.d = days.before AND o.k = n.k
  UNION ALL
  SELECT days.d, NULL, o.k, true FROM days JOIN live o ON o.d = days.before
  WHERE NOT EXISTS (SELECT 1 FROM live n WHERE n.d = days.d AND n.k = o.k))
SELECT year, month, day, (SELECT count(*) FROM e WHERE e.d = days.d AND k IS NOT NULL) AS events,
       count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NULL) AS inserted,
       count(*) FILTER (WHERE new_k IS NOT NULL AND old_k IS NOT NULL AND differs) AS updated,
       count(*) FILTER (WHERE new_k IS NULL AND old_k IS NOT NULL) AS deleted,
       count(new_k) AS replica_rows
FROM days LEFT JOIN steps USING (d) GROUP BY year, month, day, days.d
"""

MEMBERSHIPS_HOURLY_SQL = """
SELECT after.* FROM (
  SELECT CASE WHEN op = 'd' THEN before.id ELSE after.id END AS k, op, ts_ms, source.lsn AS lsn, after,
         (year * 1000000 + month * 10000 + day * 100 + hour) AS landing
  FROM persons_companies_changes WHERE op IN ('r', 'c', 'u', 'd')) WHERE k IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY k ORDER BY landing DESC, ts_ms DESC NULLS LAST, lsn DESC NULLS LAST) = 1
    AND op <> 'd'
"""

DECLARED_LIST_PROBLEMS_SQL = """
WITH s AS (SELECT *, count(*) OVER (PARTITION BY table_name) AS dups FROM replication_specs),
known AS (SELECT * FROM (VALUES
  ('persons_changes'), ('addresses_changes'), ('companies_changes'),
  ('persons_companies_changes'), ('users_changes'), ('posts_changes')) v(t))
SELECT table_name, problem FROM (
  SELECT table_name, 'missing_source' AS problem FROM s WHERE source_table NOT IN (SELECT t FROM known)
  UNION ALL SELECT table_name, 'unknown_format' FROM s
    WHERE source_format IS NULL OR source_format NOT IN ('parquet', 'orc', 'json', 'xml')
  UNION ALL SELECT table_name, 'duplicate_name' FROM s WHERE dups > 1
  UNION ALL SELECT table_name, 'empty_path' FROM s WHERE target_path IS NULL OR trim(target_path) = '')
"""
