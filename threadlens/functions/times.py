"""Event and processing times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(c) -> Column:
    """Epoch seconds to the exact UTC instant (``api_timestamp``).

    Widened to 64 bits first: 32-bit epochs end in 2038.
    """
    return F.timestamp_seconds(_col(c).cast("long"))


def legacy_event_time(c) -> Column:
    """Epoch seconds rounded to the nearest 32-bit float first, as the old jobs stored them.

    Current dates then snap to a 128-second grid (up to 64 s off); rounding is
    to nearest, ties to even, which is what the float cast does.
    """
    # Adding a float zero keeps the optimizer from folding int -> float -> double
    # into a single exact int -> double cast, which would skip the rounding.
    as_float = _col(c).cast("float") + F.lit(0.0).cast("float")
    return F.timestamp_seconds(as_float.cast("double"))


def ingest_time(clock: Column | None = None) -> Column:
    """Processing time of a row; a fixed clock column can be injected for repeatable runs."""
    return clock if clock is not None else F.current_timestamp()


def epoch_seconds(c) -> Column:
    """Whole epoch seconds of a timestamp or a float epoch, truncated toward zero."""
    seconds = _col(c).cast("double")
    return F.when(seconds >= 0, F.floor(seconds)).otherwise(F.ceil(seconds)).cast("long")
