"""Time handling: minute rounding of run parameters and ISO text for documents.

Invoice-run parameters are held at minute precision: a time is rounded to the
nearest minute, where 29.999 seconds and above round up and anything below
rounds down. Only parameters are rounded; ledger times keep their
microseconds and are compared exactly.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF_MINUTE = timedelta(seconds=30, milliseconds=1)


def round_to_minute(value: datetime) -> datetime:
    """Round a parameter time to the minute (29.999 s and above round up)."""
    # 29.999 s + 30.001 s reaches the next minute; 29.998999 s does not.
    shifted = value + _HALF_MINUTE
    return shifted.replace(second=0, microsecond=0)


def ntz_literal(value: datetime) -> Column:
    """A timestamp_ntz literal holding the wall time `value`. Built from its
    ISO text: a datetime literal would be read in the driver's local zone and
    cast back in the session zone, moving it when the two differ."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def round_to_minute_col(c: Column) -> Column:
    """Column form of `round_to_minute` for timestamp_ntz columns. The minute
    is rebuilt from the shifted time's own fields, so the session time zone
    plays no part (a cast through a zoned timestamp would move wall times
    that fall in a daylight-saving gap)."""
    shifted = c.cast("timestamp_ntz") + F.expr("INTERVAL '30.001' SECOND")
    return F.make_timestamp_ntz(
        F.year(shifted),
        F.month(shifted),
        F.dayofmonth(shifted),
        F.hour(shifted),
        F.minute(shifted),
        F.lit(0),
    )


def iso_text(c: Column) -> Column:
    """ISO 8601 text of a timestamp_ntz: `T` separator, fractional seconds only
    when they are not zero (then with as many digits as needed, up to six).
    Built from the time's own fields, so the session time zone plays no part."""
    seconds = F.date_part(F.lit("SECOND"), c)
    whole = F.floor(seconds).cast("int")
    micros = ((seconds - whole) * 1_000_000).cast("int")
    base = F.format_string(
        "%04d-%02d-%02dT%02d:%02d:%02d", F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), whole
    )
    trimmed = F.regexp_replace(F.format_string("%06d", micros), "0+$", "")
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.when(trimmed == "", base).otherwise(F.concat(base, F.lit("."), trimmed))
    )
