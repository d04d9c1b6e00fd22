"""Row-level changes applied to a target table with joins.

Parquet has no ``MERGE``; a merge is a join that produces the whole new table.

* :func:`apply_changes` is the form replication uses: ``left_anti`` of the
  target against the changed keys, plus the new rows.  The join side is the
  change set; with adaptive execution on, Spark broadcasts it only when the
  shuffle statistics it measured at runtime prove it small, and otherwise
  runs a sort-merge join that AQE can split when a key is skewed.
* :func:`merge_upsert` is the general form: a ``full_outer`` join of whole-row
  structs, so it is also right when the target holds duplicate keys (which
  a key-and-partition match produces).  Whole rows are coalesced, never
  single columns, so an update that sets a field to null keeps the null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class SchemaMismatch(ValueError):
    """Update rows lack a column the target table has."""


def align_columns(updates: DataFrame, target_schema: StructType) -> DataFrame:
    """Select the target's columns from ``updates`` by name, in target order and types.

    Columns only the updates have (such as ``ts_ms``) are dropped.  A target
    column missing from the updates is an error rather than a silent null.
    """
    have = set(updates.columns)
    missing = [f.name for f in target_schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"update rows lack target columns {missing}")
    return updates.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])


def merge_upsert(
    target: DataFrame,
    updates: DataFrame,
    key: str,
    partition_by: str | None = None,
) -> DataFrame:
    """Replace matched target rows whole, add unmatched updates, keep other rows.

    Rows match on ``key`` and, when ``partition_by`` is given, also on that
    column; both comparisons use ``=``, so a null never matches.  Matching on
    the layout column reproduces a known hazard: a key whose value changed, or
    is null, is added again instead of replaced.
    """
    updates = align_columns(updates, target.schema)
    cols = target.columns
    on = [key] + ([partition_by] if partition_by else [])
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in on], F.struct(*cols).alias("__t"))
    u = updates.select(*[F.col(c).alias(f"__u_{c}") for c in on], F.struct(*cols).alias("__u"))
    cond = [F.col(f"__t_{c}") == F.col(f"__u_{c}") for c in on]
    joined = t.join(u, cond, "full_outer")
    row = F.when(F.col("__u").isNotNull(), F.col("__u")).otherwise(F.col("__t"))
    return joined.select(row.alias("__row")).select("__row.*")


def apply_changes(
    target: DataFrame,
    changed_keys: DataFrame,
    new_rows: DataFrame,
    key: str,
) -> DataFrame:
    """Target rows whose key did not change, plus the new rows.

    ``changed_keys`` has one column ``key`` with every key the batch touches
    (upserted or deleted); ``new_rows`` holds the surviving upserted rows in
    any column order.  Target keys are assumed unique.
    """
    keep = target.join(changed_keys.withColumnRenamed("key", key), key, "left_anti")
    return keep.unionByName(align_columns(new_rows, target.schema))


def merge_delete(target: DataFrame, delete_keys: DataFrame, key: str) -> DataFrame:
    """Remove target rows whose key is in ``delete_keys`` (one column ``key``), in any partition."""
    keys = delete_keys.select(F.col(delete_keys.columns[0]).alias(key)).where(F.col(key).isNotNull())
    return target.join(keys, key, "left_anti")


def delete_where_key_in(target: DataFrame, key: str, keys: DataFrame | Sequence) -> DataFrame:
    """Target rows whose key equals no non-null value of ``keys``.

    A null in the list removes nothing; unlike ``NOT IN``, it does not empty
    the result.  ``keys`` is a one-column DataFrame, or a small literal list.
    """
    if not isinstance(keys, DataFrame):
        values = [k for k in keys if k is not None]
        if not values:
            return target
        return target.where(~F.col(key).isin(*values) | F.col(key).isNull())
    return merge_delete(target, keys, key)
