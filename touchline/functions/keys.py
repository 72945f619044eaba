"""The staged match key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# text that stands in for a null field inside the key, so that nulls still hash
NULL_SENTINEL = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*cols) -> Column:
    """Lower-case hex MD5 of the fields as text joined by '-', nulls replaced by a sentinel."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_SENTINEL)) for c in cols]
    return F.md5(F.concat_ws("-", *parts))
