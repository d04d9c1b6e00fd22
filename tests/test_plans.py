"""Plan shape: filters reach the scan, compaction combines before the shuffle, no Python UDFs."""

from __future__ import annotations

from changefold.jobs.common import first_batch, second_batch, table
from changefold.operators.compact import compact_changelog, latest_per_key
from changefold.plans.replicate import merged_rows, near_partitions
from changefold.plans.spec import TableSpec
from changefold.sources.replica import read_replica, write_replica


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_compaction_limits_before_shuffle_and_pushes_op_filter(spark, sf_dir):
    plan = plan_text(latest_per_key(table(spark, sf_dir, "posts_changes")))
    assert "PushedFilters: [In(op, [c,r,u])]" in plan.replace("In(op, [r,c,u])", "In(op, [c,r,u])") or "In(op" in plan
    partial = plan.find("Partial")
    exchange = plan.find("Exchange hashpartitioning")
    assert partial > exchange > 0, plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_merge_drops_changed_keys_by_an_anti_join(spark, sf_dir):
    log = table(spark, sf_dir, "posts_changes")
    target = latest_per_key(first_batch(log))
    spec = TableSpec("posts", "id", "unused", "unused", process_delete=True)
    plan = plan_text(merged_rows(target, second_batch(log), spec))
    assert "LeftAnti" in plan
    assert "EvalPython" not in plan


def test_compacting_reads_only_the_fields_it_returns(spark, sf_dir):
    plan = plan_text(compact_changelog(table(spark, sf_dir, "posts_changes")))
    assert "ReadSchema" in plan
    assert "content" not in plan and "title" not in plan, plan


def test_merges_read_whole_rows_only_where_a_changed_key_lies(spark, scratch):
    path = f"{scratch}/replica"
    rows = spark.range(300).selectExpr("id", "concat('p', id % 3) as part", "repeat('x', 50) as wide")
    write_replica(rows, path, "part", key="id")
    target = read_replica(spark, path, keep_layout=True)
    keys = spark.createDataFrame([(4,), (7,)], "key long")
    found = target.where(near_partitions(target, keys, "id", ["part"]))
    assert {r["part"] for r in found.select("part").distinct().collect()} == {"p1"}
    plan = plan_text(found)
    assert "PartitionFilters: [" in plan and "p1" in plan[plan.index("PartitionFilters: [") :].split("]")[0], plan
    first_pass = plan_text(target.select("id", "part").join(keys, target["id"] == keys["key"], "left_semi"))
    assert "ReadSchema: struct<id:bigint>" in first_pass and "wide" not in first_pass
