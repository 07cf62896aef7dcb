"""Parsing the report feed's US-style modification times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The two layouts the feed uses: 12-hour with AM/PM, and 24-hour.
US_TIME_12H = "M/d/yyyy h:mm:ss a"
US_TIME_24H = "M/d/yyyy H:mm:ss"
PACIFIC = "America/Los_Angeles"


def parse_us_time(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a 12- or 24-hour US time; null if unparsable."""
    parsed = F.coalesce(F.try_to_timestamp(text, F.lit(US_TIME_12H)),
                        F.try_to_timestamp(text, F.lit(US_TIME_24H)))
    return parsed.cast("timestamp_ntz")


def to_zone(local: Column, source_zone: str, target_zone: str = PACIFIC) -> Column:
    """Re-express a wall-clock time of ``source_zone`` in ``target_zone``."""
    return F.convert_timezone(F.lit(source_zone), F.lit(target_zone), local)


def iso_with_offset(local: Column, source: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS±HH:MM`` for ``local``, whose offset is ``local - source``."""
    minutes = F.timestamp_diff("MINUTE", source, local)
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    magnitude = F.abs(minutes)
    offset = F.concat(sign, F.lpad((magnitude / 60).cast("int").cast("string"), 2, "0"), F.lit(":"),
                      F.lpad((magnitude % 60).cast("string"), 2, "0"))
    return F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), offset)
