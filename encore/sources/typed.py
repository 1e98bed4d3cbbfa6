"""Staging rows from already typed activity-log and catalog tables.

Text is cut to the staging width, epoch milliseconds become UTC wall-clock
timestamps and fractional numbers become the staging decimals, rounded half
away from zero.  Repeated input rows stay repeated and each gets its own key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import epoch_millis_to_timestamp, half_away_decimal, utf8_prefix
from encore.operators.surrogate import surrogate_id


def stage_listen_log(log: DataFrame, max_bytes: int | None = schemas.TEXT_MAX_BYTES,
                     scale: int = schemas.STAGING_SCALE) -> DataFrame:
    """Activity-log records as ``event_staging`` rows."""
    cols = []
    for name in schemas.LOG_COLUMNS:
        c = F.col(name)
        if name in schemas.LOG_DECIMAL_COLUMNS:
            c = half_away_decimal(c, 18, scale)
        elif name in schemas.LOG_EPOCH_COLUMNS:
            c = epoch_millis_to_timestamp(c)
        elif name in schemas.LOG_INTEGER_COLUMNS:
            c = c.cast("int")
        else:
            c = utf8_prefix(c.cast("string"), max_bytes)
        cols.append(c.alias(name))
    return log.select(surrogate_id().alias("id"), *cols)


def stage_song_catalog(catalog: DataFrame, max_bytes: int | None = schemas.TEXT_MAX_BYTES,
                       scale: int = schemas.STAGING_SCALE) -> DataFrame:
    """Catalog records as ``song_staging`` rows."""
    cols = []
    for name in schemas.SONG_COLUMNS:
        c = F.col(name)
        if name in schemas.SONG_DECIMAL_COLUMNS:
            c = half_away_decimal(c, 18, scale)
        elif name in schemas.SONG_INTEGER_COLUMNS:
            c = c.cast("int")
        else:
            c = utf8_prefix(c.cast("string"), max_bytes)
        cols.append(c.alias(name))
    return catalog.select(surrogate_id().alias("id"), *cols)
