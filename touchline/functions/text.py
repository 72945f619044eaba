"""Text helpers: normalised team names and UTC renderings of timestamps."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

ISO_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def normal_name(name) -> Column:
    """Team name with surrounding (Unicode) white space removed, lower-cased."""
    c = F.col(name) if isinstance(name, str) else name
    return F.lower(F.regexp_replace(c, r"(?U)^\s+|\s+$", ""))


def utc_text(ts, spark: SparkSession, fmt: str = ISO_MICROS) -> Column:
    """Render a timestamp as UTC wall-clock text whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    zone = spark.conf.get("spark.sql.session.timeZone")
    return F.date_format(F.to_utc_timestamp(c, zone), fmt)
