"""Tables kept in buckets of their key, so that a merge never shuffles them.

A merge joins a large table with a change set.  When the change set is too
large to broadcast, Spark moves both sides over the network by key.  A table
written in buckets of its key already lies that way: only the change set
moves, and the merged table is written from where its rows are.

Such tables live in the session's catalog, which knows their buckets.  A
merge writes a new table and leaves the old one as it is; a view over the
newest one gives readers a fixed name.

Folders can be kept in buckets too: :func:`save_in_buckets` writes one and
:func:`open_in_buckets` opens it.  The catalog holds their names only meanwhile.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from changefold.operators.merge import align_columns


def write_bucketed(rows: DataFrame, name: str, key: str, buckets: int, path: str | None = None) -> DataFrame:
    """Create the table ``name`` of ``rows`` in ``buckets`` buckets of ``key``; an existing one is an error.

    ``path`` is a new folder for its files, by default one in the warehouse.
    """
    _save(rows.repartition(buckets, key), name, key, buckets, path)
    return rows.sparkSession.table(name)


def _save(rows: DataFrame, name: str, key: str, buckets: int, path: str | None) -> None:
    writer = rows.write.bucketBy(buckets, key).sortBy(key)
    (writer.option("path", path) if path else writer).saveAsTable(name)


def buckets_of(spark: SparkSession, name: str) -> tuple[str, int]:
    """The key and number of buckets of a table."""
    keys = [c.name for c in spark.catalog.listColumns(name) if c.isBucket]
    if len(keys) != 1:
        raise ValueError(f"table {name} is not kept in buckets of one key")
    described = spark.sql(f"DESCRIBE EXTENDED {name}").where(F.col("col_name") == "Num Buckets")
    return keys[0], int(described.first()["data_type"])


def merged_by_bucket(target: DataFrame, keys: DataFrame, rows: DataFrame, key: str, buckets: int) -> DataFrame:
    """Rows of a bucketed table whose key is not in ``keys`` (one column ``key``), plus the new ``rows``.

    Keys and rows are dealt to the table's buckets; its own rows stay where
    they are.  A null key matches nothing.
    """
    kind = target.schema[key].dataType
    changed = keys.select(F.col("key").cast(kind).alias(key)).repartition(buckets, key)
    return target.join(changed, key, "left_anti").unionByName(align_columns(rows, target.schema).repartition(buckets, key))


def merge_bucketed(spark: SparkSession, name: str, keys: DataFrame, rows: DataFrame, into: str, path: str | None = None) -> DataFrame:
    """Merge a change set into the bucketed table ``name``, as the new table ``into`` with the same buckets.

    ``keys`` names every changed key, ``rows`` what they now hold; a key
    without a row is deleted.
    """
    key, buckets = buckets_of(spark, name)
    _save(merged_by_bucket(spark.table(name), keys, rows, key, buckets), into, key, buckets, path)
    return spark.table(into)


def save_in_buckets(rows: DataFrame, path: str, key: str, buckets: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` to the new folder ``path``, in buckets of ``key`` inside each ``partition_by`` folder."""
    name = f"written_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(buckets, key).sortBy(key).option("path", path).option("compression", "zstd")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    rows.sparkSession.sql(f"DROP TABLE {name}")


def open_in_buckets(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> DataFrame:
    """Open a folder (or one partition of it) that :func:`save_in_buckets` wrote; joins by ``key`` leave its rows in place."""
    name = f"opened_{uuid.uuid4().hex}"
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{location}'")
    rows = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return rows
