"""Compares a stored replica with the rows it should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changefold.functions.events import comparable


def replica_drift(held: DataFrame, expected: DataFrame, key: str) -> DataFrame:
    """One row per key on which the two disagree: ``key, difference, changed_fields``.

    ``difference`` is ``missing`` (not in ``held``), ``extra`` (only in
    ``held``) or ``changed``; ``changed_fields`` then names the differing
    fields in column order, joined by commas.  Two nulls are equal.  Keys are
    unique on both sides and not null.
    """
    names = expected.columns
    a = held.select(F.col(key).alias("a_key"), F.struct(*names).alias("a"))
    b = expected.select(F.col(key).alias("b_key"), F.struct(*names).alias("b"))
    differing = [
        F.when(~comparable(f"a.{f.name}", f.dataType).eqNullSafe(comparable(f"b.{f.name}", f.dataType)), F.lit(f.name))
        for f in expected.schema.fields
    ]
    both = F.col("a").isNotNull() & F.col("b").isNotNull()
    difference = F.when(F.col("a").isNull(), "missing").when(F.col("b").isNull(), "extra").otherwise("changed")
    return (
        a.join(b, F.col("a_key") == F.col("b_key"), "full_outer")
        .select(
            F.coalesce("a_key", "b_key").alias(key),
            difference.alias("difference"),
            F.when(both, F.array_join(F.array_compact(F.array(*differing)), ",")).alias("changed_fields"),
        )
        .where(F.col("changed_fields").isNull() | (F.col("changed_fields") != ""))
    )
