"""Replaces identifying values by tokens that only the holder of a secret can compute."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64


def pseudonym(value: Column, secret: bytes) -> Column:
    """HMAC-SHA-256 of a text as lower-case hex; null stays null.

    Equal texts get equal tokens in every table and run with the same secret.
    """
    if not secret or len(secret) > _BLOCK:
        raise ValueError(f"the secret must have 1 to {_BLOCK} bytes")
    inner, outer = (F.lit(bytes(b ^ pad for b in secret.ljust(_BLOCK, b"\0"))) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))
    return F.sha2(F.concat(outer, digest), 256)
