"""Column expressions over the change-event envelope.

A change event carries ``before`` and ``after`` row images, an ``op`` code and a
``ts_ms`` event time, plus optional ``source`` metadata and landing-folder
columns.  Everything here is a plain ``Column`` built from
``pyspark.sql.functions`` so it stays inside whole-stage codegen and can be
pushed towards the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

# Operation codes of a change event: snapshot read, create, update, delete.
UPSERT_OPS = ("r", "c", "u")
DELETE_OP = "d"
EVENT_OPS = UPSERT_OPS + (DELETE_OP,)

# Folder partitions a change connector adds when it lands files by hour.
LANDING_COLUMNS = ("year", "month", "day", "hour")

# Event ordering used by default: connector time first, then log position.
DEFAULT_VERSION = ("ts_ms", "source.lsn")


def has_field(df: DataFrame, dotted: str) -> bool:
    """True when ``dotted`` (``a`` or ``a.b``) resolves in ``df``'s schema."""
    dtype = df.schema
    for part in dotted.split("."):
        names = getattr(dtype, "names", None)
        if not names or part not in names:
            return False
        dtype = dtype[part].dataType
    return True


def is_upsert(op: Column | None = None) -> Column:
    op = F.col("op") if op is None else op
    return op.isin(*UPSERT_OPS)


def is_delete(op: Column | None = None) -> Column:
    op = F.col("op") if op is None else op
    return op == F.lit(DELETE_OP)


def event_image(fields: Sequence[str] | None = None) -> Column:
    """The image an event applies: ``after`` for upserts, ``before`` for deletes.

    With ``fields`` the image holds only those, picked one by one, so that a
    columnar scan reads no other part of the images.
    """
    if fields is None:
        return F.when(is_upsert(), F.col("after")).when(is_delete(), F.col("before"))
    return F.struct(*[event_key(f).alias(f) for f in fields])


def event_key(key: str = "id") -> Column:
    """Key of the row an event changes: ``after.key`` for r/c/u, ``before.key`` for d."""
    return (
        F.when(is_upsert(), F.col("after").getField(key))
        .when(is_delete(), F.col("before").getField(key))
    )


def any_image_key(key: str = "id") -> Column:
    """``after.key`` when there is an after image, else ``before.key``."""
    return F.when(F.col("after").isNotNull(), F.col("after").getField(key)).otherwise(
        F.col("before").getField(key)
    )


def _has_map(dtype: DataType) -> bool:
    if isinstance(dtype, MapType):
        return True
    if isinstance(dtype, StructType):
        return any(_has_map(f.dataType) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _has_map(dtype.elementType)
    return False


def comparable(column: str, dtype: DataType) -> Column:
    """A row image that can be compared and hashed.

    Spark does neither to maps, so an image holding a map becomes its JSON text.
    """
    return F.to_json(F.col(column)) if _has_map(dtype) else F.col(column)


def fingerprint(column: str, dtype: DataType) -> Column:
    """A 64-bit hash of a row image, used only to make tie-breaks repeatable."""
    return F.xxhash64(comparable(column, dtype))


def landing_hour() -> Column:
    """Start of the UTC landing hour named by the folder columns, as a TIMESTAMP."""
    return F.make_timestamp(
        F.col("year"), F.col("month"), F.col("day"), F.col("hour"),
        F.lit(0), F.lit(0), F.lit("UTC"),
    )


def landing_day() -> Column:
    """Start of the UTC landing day named by the folder columns, as a TIMESTAMP."""
    return F.make_timestamp(F.col("year"), F.col("month"), F.col("day"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def landed_before(instant: datetime) -> Column:
    """Rows whose landing hour starts before ``instant`` (UTC).

    Written as a lexicographic comparison of the four folder columns, so the
    predicate is made of simple comparisons that Parquet filter pushdown and
    partition pruning both understand.
    """
    if instant.tzinfo is not None:
        instant = instant.astimezone(timezone.utc).replace(tzinfo=None)
    parts = [("year", instant.year), ("month", instant.month), ("day", instant.day), ("hour", instant.hour)]
    exact_hour = instant == instant.replace(minute=0, second=0, microsecond=0)
    pred = None
    for i in range(len(parts) - 1, -1, -1):
        name, value = parts[i]
        if i == len(parts) - 1:
            pred = F.col(name) < value if exact_hour else F.col(name) <= value
        else:
            pred = (F.col(name) < value) | ((F.col(name) == value) & pred)
    return pred
