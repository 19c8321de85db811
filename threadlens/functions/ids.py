"""Row identifiers derived from row keys, so every copy of a row carries the same id."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_key(c) -> Column:
    """Exact microseconds of a timestamp, for use as a ``row_uuid`` key."""
    return F.unix_micros(_col(c))


def row_uuid(*keys) -> Column:
    """A UUID-shaped id (8-4-4-4-12 lower-case hex) from the md5 of the keys.

    Pass timestamps through ``time_key`` so their exact microseconds count.
    Equal keys give equal ids in every job, batch and task retry, so an alert
    carries the id of the row stored for it.  Nulls are encoded apart from text.
    """
    text = F.concat_ws("\u001f", *[F.coalesce(_col(k).cast("string"), F.lit("\u0000")) for k in keys])
    h = F.md5(text)
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
