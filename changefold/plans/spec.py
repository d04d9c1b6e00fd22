"""The declared list of tables to replicate, and its validation.

A job is a list of table specs, normally kept as a small table with one row
per replicated table (``table_name, primary_key, source_table,
source_format, target_path, partition_by, process_delete, database_name,
run_order``).  The list is configuration: it is read once on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefold.functions.events import DEFAULT_VERSION
from changefold.sources.changelog import CHANGELOG_FORMATS, read_changelog
from changefold.sources.log_schema import stored_schema
from changefold.sources.replica import path_exists


@dataclass(frozen=True)
class TableSpec:
    """Settings for replicating one change log into one replica.

    ``delete_policy`` says how deletes meet upserts when ``process_delete`` is
    on: ``"ordered"`` (the newest event of a key wins, so a re-created key
    comes back) or ``"always"`` (any delete removes its key for good).
    ``match_partition`` makes a merge match on key *and* layout value, which
    duplicates a key whose value changed; it exists to reproduce replicas
    built that way and is off by default.  A laid-out replica is merged
    partition by partition.  ``key_buckets`` lays a replica out by that many
    hash buckets of its key (inside each layout value, if there is a layout
    column), so merges into a large replica rewrite only touched buckets.  ``source_schema`` declares the
    change log's schema: JSON and XML logs then keep their types and absent
    fields, and Parquet logs are opened without reading every file's footer.
    ``schema_record`` is for Parquet logs whose schema is not declared and may
    grow: a folder of this log's own that remembers it (see
    :func:`changefold.sources.log_schema.stored_schema`).
    """

    table_name: str
    primary_key: str
    source_path: str
    target_path: str
    source_format: str = "parquet"
    partition_by: str | None = None
    process_delete: bool = False
    delete_policy: str = "ordered"
    match_partition: bool = False
    version: tuple[str, ...] = field(default=DEFAULT_VERSION)
    database_name: str | None = None
    run_order: int = 0
    key_buckets: int = 0
    source_schema: StructType | None = None
    schema_record: str | None = None


def log_schema(spark: SparkSession, spec: TableSpec) -> StructType | None:
    """The declared or remembered schema of a spec's log; None when opening the log must find it."""
    if spec.source_schema is None and spec.schema_record and spec.source_format == "parquet":
        return stored_schema(spark, spec.source_path, spec.schema_record)
    return spec.source_schema


def source_location(root: str, source_table: str, source_format: str) -> str:
    """Where a change table named in the list is stored under ``root``."""
    return f"{root.rstrip('/')}/{source_table}.{source_format}"


def specs_from_table(
    specs: DataFrame,
    source_root: str,
    target_root: str,
    **overrides,
) -> list[TableSpec]:
    """Turn the declared table list into specs, in ``run_order``.

    ``source_table`` is resolved under ``source_root`` and ``target_path``
    under ``target_root``; ``overrides`` set any other spec field for all.
    """
    rows = specs.orderBy(F.col("run_order").asc_nulls_last(), F.col("table_name")).collect()
    out = []
    for r in rows:
        target = (r["target_path"] or "").strip().strip("/")
        out.append(
            TableSpec(
                table_name=r["table_name"],
                primary_key=r["primary_key"],
                source_path=source_location(source_root, r["source_table"], r["source_format"]),
                # A blank path must not stand for the root of all replicas.
                target_path=f"{target_root.rstrip('/')}/{target}" if target else "",
                source_format=r["source_format"],
                partition_by=r["partition_by"],
                process_delete=bool(r["process_delete"]),
                database_name=r["database_name"],
                run_order=r["run_order"] if r["run_order"] is not None else 0,
                **overrides,
            )
        )
    return out


_CHECKED = "table_name string, primary_key string, partition_by string, source_format string, target_path string, fields array<string>"


def _payload_fields(spark: SparkSession, path: str, fmt: str, schema: StructType | None = None) -> list[str] | None:
    """Field names of a change log's after image; None when there is no log at ``path``."""
    if fmt not in CHANGELOG_FORMATS or not path_exists(spark, path):
        return None
    schema = schema or read_changelog(spark, path, fmt).schema
    return list(schema["after"].dataType.names) if "after" in schema.names else []


def _problems(specs: DataFrame) -> DataFrame:
    """``table_name, problem`` of specs that carry the ``fields`` of their source (null: no source)."""
    exists = F.col("fields").isNotNull()
    checks = [
        ("missing_source", ~exists),
        ("unknown_format", F.col("source_format").isNull() | ~F.col("source_format").isin(*CHANGELOG_FORMATS)),
        ("bad_key", exists & (F.col("primary_key").isNull() | ~F.array_contains("fields", F.col("primary_key")))),
        (
            "bad_partition",
            exists & F.col("partition_by").isNotNull() & ~F.array_contains("fields", F.col("partition_by")),
        ),
        ("duplicate_name", F.col("__dups") > 1),
        ("empty_path", F.col("target_path").isNull() | F.col("target_path").rlike(r"(?U)^\s*$")),
    ]
    found = F.array(*[F.when(cond, F.lit(code)) for code, cond in checks])
    return (
        specs.withColumn("__dups", F.count("*").over(Window.partitionBy("table_name")))
        .select("table_name", F.explode(found).alias("problem"))
        .where(F.col("problem").isNotNull())
    )


def validate_specs(spark: SparkSession, specs: DataFrame, source_root: str) -> DataFrame:
    """One row per problem in the declared list: ``table_name, problem``.

    Problems: ``missing_source`` (no such change table), ``unknown_format``
    (not parquet, orc, json or xml), ``bad_key`` / ``bad_partition`` (not a
    field of the source's after image; checked only when the source exists),
    ``duplicate_name`` (reported by every row sharing a name) and
    ``empty_path`` (null or blank target).  Names compare exactly.
    """
    names = [r[0] for r in specs.select("source_table").distinct().collect() if r[0] is not None]
    found = []
    for name in names:
        for fmt in CHANGELOG_FORMATS:
            fields = _payload_fields(spark, source_location(source_root, name, fmt), fmt)
            if fields is not None:
                found.append((name, fields))
                break
    sources = spark.createDataFrame(found, "source_table string, fields array<string>")
    return _problems(specs.join(sources, "source_table", "left"))


def spec_problems(spark: SparkSession, specs: Sequence[TableSpec]) -> DataFrame:
    """The problems of :func:`validate_specs` for a plain list; a source counts only in its declared format."""
    rows = [
        (
            s.table_name,
            s.primary_key,
            s.partition_by,
            s.source_format,
            s.target_path,
            _payload_fields(spark, s.source_path, s.source_format, log_schema(spark, s) if path_exists(spark, s.source_path) else None),
        )
        for s in specs
    ]
    return _problems(spark.createDataFrame(rows, _CHECKED))


class InvalidSpecs(ValueError):
    """The declared list has problems that must be fixed before any write."""


def check_specs(problems: DataFrame, tolerated: Sequence[str] = ("missing_source",)) -> list[tuple[str, str]]:
    """Raise :class:`InvalidSpecs` on any problem not in ``tolerated``; return all problems."""
    rows = [(r["table_name"], r["problem"]) for r in problems.collect()]
    fatal = [p for p in rows if p[1] not in tolerated]
    if fatal:
        raise InvalidSpecs(f"replication list has problems: {fatal}")
    return rows
