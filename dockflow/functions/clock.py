"""Clock arithmetic on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing ids count microseconds since this instant (2026-01-01T00:00:00Z),
# shifted left by 10 bits.
LANDING_EPOCH = 1767225600
LANDING_SHIFT = 1024


def landing_time(batch_id: Column) -> Column:
    """When a landed document arrived, in epoch seconds, from its landing id."""
    # Integer division (ids are positive): a double quotient would round ids
    # beyond 2^53.
    micros = F.shiftright(batch_id, 10)
    return micros / F.lit(1e6) + F.lit(float(LANDING_EPOCH))


def hour_of_day(epoch_seconds: Column) -> Column:
    """UTC hour of day (0-23) of epoch seconds, fraction dropped."""
    return F.pmod(F.floor(epoch_seconds / 3600), F.lit(24)).cast("int")


def hour_start(epoch_seconds: Column) -> Column:
    """Start of the UTC clock hour holding ``epoch_seconds``, in epoch seconds."""
    return (F.floor(epoch_seconds / 3600) * 3600).cast("bigint")


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of epoch seconds, whatever the session time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"),
                      F.floor(epoch_seconds / 86400).cast("int"))
