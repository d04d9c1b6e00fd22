"""Validation of a declared table list, built by the test with one problem per row."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from changefold.plans.replicate import replicate_tables
from changefold.plans.spec import InvalidSpecs, specs_from_table, validate_specs

SPECS = StructType(
    [
        StructField("table_name", StringType()),
        StructField("primary_key", StringType()),
        StructField("source_table", StringType()),
        StructField("source_format", StringType()),
        StructField("target_path", StringType()),
        StructField("partition_by", StringType()),
        StructField("process_delete", BooleanType()),
        StructField("database_name", StringType()),
        StructField("run_order", IntegerType()),
    ]
)

ROWS = [
    ("ok", "id", "companies_changes", "parquet", "replicas/ok", None, True, "db", 1),
    ("missing", "id", "invoices_changes", "parquet", "replicas/missing", None, True, "db", 2),
    ("fmt", "id", "companies_changes", "csv", "replicas/fmt", None, None, "db", 3),
    ("key", "ID", "companies_changes", "parquet", "replicas/key", None, False, "db", 4),
    ("part", "id", "companies_changes", "parquet", "replicas/part", "country", False, "db", 5),
    ("dup", "id", "companies_changes", "parquet", "replicas/dup1", None, False, "db", 6),
    ("dup", "id", "companies_changes", "parquet", "replicas/dup2", None, False, "db", 7),
    ("blank", "id", "companies_changes", "parquet", "   ", None, False, "db", 8),
]


def test_every_problem_is_reported(spark, small_dir):
    problems = validate_specs(spark, spark.createDataFrame(ROWS, SPECS), small_dir)
    got = sorted((r.table_name, r.problem) for r in problems.collect())
    assert got == [
        ("blank", "empty_path"),
        ("dup", "duplicate_name"),
        ("dup", "duplicate_name"),
        ("fmt", "unknown_format"),
        ("key", "bad_key"),
        ("missing", "missing_source"),
        ("part", "bad_partition"),
    ]


def test_problems_stop_the_job_before_any_write(spark, small_dir, scratch):
    table = spark.createDataFrame(ROWS, SPECS)
    specs = specs_from_table(table, small_dir, scratch)
    with pytest.raises(InvalidSpecs):
        replicate_tables(spark, specs, table, small_dir)
    assert not os.path.exists(os.path.join(scratch, "replicas"))


def test_missing_source_alone_is_skipped(spark, small_dir, scratch):
    table = spark.createDataFrame(ROWS[:2], SPECS)
    specs = specs_from_table(table, small_dir, scratch)
    report = sorted(tuple(r) for r in replicate_tables(spark, specs, table, small_dir).collect())
    assert report[0][:2] == ("missing", "skipped") and report[0][2:] == (None, None)
    assert report[1][:2] == ("ok", "written") and report[1][2] == report[1][3] > 0
