"""Message streams must lose nothing: late first copies, tables of several files, text after the JSON."""

from __future__ import annotations

from datetime import datetime

import pytest
from changefold.plans.replicate import replicate_table
from changefold.plans.spec import InvalidSpecs, specs_from_table

COLUMNS = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def landing(spark, folder, offset, day, value=b"{}"):
    row = (b"{}", bytearray(value), "t", 0, offset, datetime(2026, 3, day), 0)
    spark.createDataFrame([row], COLUMNS).write.mode("append").parquet(f"{folder}/change_messages.parquet")


def test_a_blank_target_path_is_refused(spark):
    columns = "table_name string, primary_key string, source_table string, source_format string, target_path string, partition_by string, process_delete boolean, database_name string, run_order int"
    specs = spark.createDataFrame([("t", "id", "s", "parquet", "\t", None, True, "d", 1)], columns)
    with pytest.raises(InvalidSpecs):
        replicate_table(spark, specs_from_table(specs, "/in", "/out")[0])
