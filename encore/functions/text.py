"""Text helpers measured in UTF-8 bytes, as the warehouse stores text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def byte_length(c) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def utf8_prefix(c, max_bytes: int | None = 256) -> Column:
    """Longest prefix of at most ``max_bytes`` UTF-8 bytes ending on a whole character.

    A UTF-8 character takes at most four bytes, so one of the cuts at
    ``max_bytes`` down to ``max_bytes - 3`` bytes ends on a character boundary;
    the longest cut that is valid UTF-8 is the answer.  NULL stays NULL and
    values that already fit are returned unchanged.
    """
    c = _col(c)
    if max_bytes is None:
        return c
    raw = F.encode(c, "UTF-8")
    cuts = [F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
            for k in range(4) if max_bytes - k > 0]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*cuts))
