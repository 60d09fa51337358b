"""Exact conversions between zone-less wall times and instants.

Event-time watermarks need ``timestamp`` (instant) columns, while stored times
are ``timestamp_ntz`` wall times in UTC. Casting between the two goes through
the session time zone, which shifts values and breaks window alignment in
zones with daylight saving or half-hour offsets. These expressions map a wall
time to the instant with the same epoch microseconds and back, independent of
the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def wall_to_instant(c: Column | str) -> Column:
    """``timestamp_ntz`` wall time (UTC) to the ``timestamp`` of the same epoch micros."""
    c = F.col(c) if isinstance(c, str) else c
    # A wall time rendered as text and read back with an explicit UTC offset.
    return F.concat(c.cast("string"), F.lit("Z")).cast("timestamp")


def instant_to_wall(c: Column | str) -> Column:
    """``timestamp`` instant back to its ``timestamp_ntz`` UTC wall time."""
    c = F.col(c) if isinstance(c, str) else c
    return F.timestamp_add("MICROSECOND", F.unix_micros(c), F.expr(_EPOCH_NTZ))
