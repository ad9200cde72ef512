"""Time as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_utc(ts: Column) -> Column:
    """ISO-8601 text of an instant in UTC: ``YYYY-MM-DDTHH:MM:SS.ffffff+00:00``.

    The fraction is left out when it is zero, as Python's ``isoformat`` does.
    The result does not depend on the session time zone.
    """
    micros = F.unix_micros(ts)
    # A timestamp without a zone knows no clock changes.
    seconds = F.floor(micros / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)")
    wall = (F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)).cast("string")
    fraction = F.pmod(micros, F.lit(1_000_000).cast("long"))
    written = F.when(fraction > 0, F.concat(F.lit("."), F.lpad(fraction.cast("string"), 6, "0"))).otherwise("")
    return F.concat(F.replace(wall, F.lit(" "), F.lit("T")), written, F.lit("+00:00"))
