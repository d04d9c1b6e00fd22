"""Jobs that write replicas and read them back by path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changefold.jobs.common import first_batch, table
from changefold.operators.compact import current_state, latest_per_key
from changefold.sources.replica import preview, read_replica, write_replica
from changefold.sources.workspace import fresh_folder


def companies_overwritten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the initial-load companies replica, replace it with the whole-log one, read it back."""
    log = table(spark, data_dir, "companies_changes")
    path = fresh_folder(spark, "companies_snapshot")
    write_replica(latest_per_key(first_batch(log), "id"), path)
    write_replica(latest_per_key(log, "id"), path)
    return read_replica(spark, path)


def companies_overwritten_narrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a full companies replica with one of only ``id, name``; the old schema is gone."""
    log = table(spark, data_dir, "companies_changes")
    path = fresh_folder(spark, "companies_narrow")
    write_replica(latest_per_key(first_batch(log), "id"), path)
    write_replica(latest_per_key(log, "id").select("id", "name"), path)
    return read_replica(spark, path)


def addresses_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses current state written with one folder per country (null included), read back."""
    log = table(spark, data_dir, "addresses_changes")
    path = fresh_folder(spark, "addresses_by_country")
    write_replica(current_state(log, "id", process_delete=True), path, "country")
    return read_replica(spark, path)


def persons_by_gender_reopened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons current state stored by gender, then opened by its path."""
    log = table(spark, data_dir, "persons_changes")
    path = fresh_folder(spark, "persons_by_gender")
    write_replica(current_state(log, "id", process_delete=True), path, "gender")
    return read_replica(spark, path)


def companies_first_rows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` rows, in key order, of a stored companies replica."""
    log = table(spark, data_dir, "companies_changes")
    path = fresh_folder(spark, "companies_preview")
    write_replica(latest_per_key(log, "id"), path)
    return preview(spark, path, "id", n)


# Expected-result SQL (DuckDB, tables as views) for the jobs above.
_COMPANIES_STATE = """
SELECT after.* FROM companies_changes WHERE op IN ('r', 'c', 'u') AND after.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY after.id ORDER BY ts_ms DESC NULLS LAST, source.lsn DESC NULLS LAST) = 1
"""

COMPANIES_FIRST_ROWS_SQL = f"SELECT * FROM ({_COMPANIES_STATE}) ORDER BY id LIMIT 20"

COMPANIES_OVERWRITTEN_NARROWER_SQL = f"SELECT id, name FROM ({_COMPANIES_STATE})"
